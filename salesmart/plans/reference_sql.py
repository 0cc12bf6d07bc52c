"""Independent SQL statements of what some reports return, for testing.

Each constant is a complete DuckDB query over the bronze tables registered as
views under their own names. They restate the cleaning rules in plain SQL
(title case spelled out word by word, dates from the leading yyyy-MM-dd,
money through TRY_CAST), so comparing them with the Spark jobs checks the
jobs against a second, separately written statement of the same rules.
"""

# Title case: lower-case everything, then upper-case the first character of
# each space-separated word.
_TITLE = "array_to_string(list_transform(string_split(lower({x}), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"
_DATE = "TRY_CAST(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN substr({x}, 1, 10) END AS DATE)"
_DEC10 = "TRY_CAST(trim({x}, ' ') AS DECIMAL(10,4))"


def title(x: str) -> str:
    return _TITLE.format(x=x)


def date(x: str) -> str:
    return _DATE.format(x=x)


def dec10(x: str) -> str:
    return _DEC10.format(x=x)


# Current order versions, the store duplicate map and FactSales as loaded into
# an empty warehouse (rows breaking a constraint left out).
FACT_SALES_CTE = f"""
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY SalesOrderID ORDER BY ExtractedAt DESC) AS rn
    FROM sales_order_header) WHERE rn = 1
),
store_clean AS (
  SELECT BusinessEntityID, {title("trim(Name, ' ')")} AS Name,
         {date("ModifiedDate")} AS ModifiedDate
  FROM store
),
store_groups AS (
  SELECT Name, min(BusinessEntityID) AS smallest, count(*) AS group_size
  FROM store_clean GROUP BY Name
),
store_map AS (
  SELECT s.BusinessEntityID, s.Name, g.smallest
  FROM store_clean s JOIN store_groups g ON s.Name IS NOT DISTINCT FROM g.Name
  WHERE s.BusinessEntityID <> g.smallest
),
dim_store AS (
  SELECT s.* FROM store_clean s JOIN store_groups g
    ON s.Name IS NOT DISTINCT FROM g.Name AND s.BusinessEntityID = g.smallest
  WHERE coalesce(length(s.Name) <= 255, true)
),
fact_all AS (
  SELECT o.SalesOrderID, c.PersonID, coalesce(m.smallest, c.StoreID) AS StoreID,
         CAST(c.TerritoryID AS BIGINT) AS TerritoryID,
         o.BillToAddressID, o.ShipToAddressID, CAST(o.ShipMethodID AS BIGINT) AS ShipMethodID,
         o.CreditCardID, o.CurrencyRateID, c.AccountNumber,
         {date("o.OrderDate")} AS OrderDate, {date("o.DueDate")} AS DueDate,
         {date("o.ShipDate")} AS ShipDate, o.Status,
         {dec10("o.SubTotal")} AS SubTotal, {dec10("o.TaxAmt")} AS TaxAmt,
         {dec10("o.Freight")} AS Freight, {dec10("o.TotalDue")} AS TotalDue,
         {date("o.ModifiedDate")} AS ModifiedDate
  FROM cur o
  JOIN sales_customer c ON o.CustomerID = c.CustomerID
  LEFT JOIN store_map m ON c.StoreID = m.BusinessEntityID
),
fact AS (
  SELECT * FROM fact_all WHERE coalesce(length(AccountNumber) <= 255, true)
)
"""

REVENUE_BY_STORE_SQL = f"""
WITH {FACT_SALES_CTE}
SELECT f.StoreID, d.Name AS StoreName, count(*) AS orders,
       CAST(sum(f.TotalDue) AS DECIMAL(20,4)) AS revenue
FROM fact f LEFT JOIN dim_store d ON f.StoreID = d.BusinessEntityID
GROUP BY f.StoreID, d.Name
"""

CURRENT_ORDER_SNAPSHOT_SQL = f"""
WITH {FACT_SALES_CTE}
SELECT * FROM cur
"""

FACT_SALES_SQL = f"""
WITH {FACT_SALES_CTE}
SELECT * FROM fact
"""

STORE_DUPLICATE_MAP_SQL = f"""
WITH {FACT_SALES_CTE}
SELECT BusinessEntityID, Name, smallest FROM store_map
"""


def dec(x: str, p: int) -> str:
    return f"TRY_CAST(trim({x}, ' ') AS DECIMAL({p},4))"


def _fits(cols: dict[str, int]) -> str:
    return " AND ".join(f"coalesce(length({c}) <= {n}, true)" for c, n in cols.items())


# All silver tables as loaded into an empty warehouse on the current date:
# ``<table>_pre`` are the cleaned rows before constraint quarantine.
SILVER_CTE = FACT_SALES_CTE + f""",
address_pre AS (
  SELECT AddressID, {title("trim(AddressLine1, ' ')")} AS AddressLine1,
         {title("trim(AddressLine2, ' ')")} AS AddressLine2, {title("trim(City, ' ')")} AS City,
         StateProvinceID, PostalCode, CURRENT_DATE AS ModifiedDate
  FROM address WHERE AddressLine1 IS NOT NULL
),
dim_address AS (
  SELECT * FROM address_pre
  WHERE {_fits({"AddressLine1": 255, "AddressLine2": 255, "City": 255, "PostalCode": 255})}
),
card_clean AS (
  SELECT CreditCardID, {title("CardType")} AS CardType, CardNumber,
         CASE WHEN ExpMonth < 1 THEN 1 WHEN ExpMonth > 12 THEN 12 ELSE ExpMonth END AS ExpMonth,
         ExpYear, {date("ModifiedDate")} AS ModifiedDate
  FROM credit_card WHERE length(CardNumber) = 14
),
card_groups AS (SELECT CardNumber, min(CreditCardID) AS smallest FROM card_clean GROUP BY CardNumber),
card_pre AS (
  SELECT c.* FROM card_clean c JOIN card_groups g ON c.CardNumber = g.CardNumber AND c.CreditCardID = g.smallest
),
dim_credit_card AS (
  SELECT * FROM card_pre WHERE CardType IS NOT NULL AND {_fits({"CardType": 255, "CardNumber": 255})}
),
territory_clean AS (
  SELECT CAST(TerritoryID AS BIGINT) AS TerritoryID, {title("trim(Name, ' ')")} AS Name,
         upper(trim(CountryRegionCode, ' ')) AS CountryRegionCode, {title('trim("Group", \' \')')} AS "Group",
         {dec("SalesYTD", 20)} AS SalesYTD, {dec("SalesLastYear", 20)} AS SalesLastYear,
         {dec("CostYTD", 20)} AS CostYTD, {dec("CostLastYear", 20)} AS CostLastYear,
         {date("ModifiedDate")} AS ModifiedDate
  FROM sales_territory
),
territory_groups AS (SELECT Name, min(TerritoryID) AS smallest FROM territory_clean GROUP BY Name),
territory_pre AS (
  SELECT t.* FROM territory_clean t JOIN territory_groups g
    ON t.Name IS NOT DISTINCT FROM g.Name AND t.TerritoryID = g.smallest
),
dim_territory AS (
  SELECT * FROM territory_pre
  WHERE Name IS NOT NULL AND {_fits({"Name": 255, "CountryRegionCode": 2, '"Group"': 255})}
),
ship_clean AS (
  SELECT CAST(ShipMethodID AS BIGINT) AS ShipMethodID, upper(trim(Name, ' ')) AS Name,
         {dec("ShipBase", 10)} AS ShipBase, {dec("ShipRate", 10)} AS ShipRate,
         {date("ModifiedDate")} AS ModifiedDate
  FROM ship_method
),
ship_groups AS (SELECT Name, min(ShipMethodID) AS smallest FROM ship_clean GROUP BY Name),
ship_pre AS (
  SELECT s.* FROM ship_clean s JOIN ship_groups g ON s.Name IS NOT DISTINCT FROM g.Name AND s.ShipMethodID = g.smallest
),
dim_ship_method AS (SELECT * FROM ship_pre WHERE {_fits({"Name": 255})}),
store_pre AS (
  SELECT s.* FROM store_clean s JOIN store_groups g
    ON s.Name IS NOT DISTINCT FROM g.Name AND s.BusinessEntityID = g.smallest
),
person_pre AS (
  SELECT BusinessEntityID, upper(coalesce(PersonType, 'OT')) AS PersonType,
         {title("coalesce(Title, 'Mx.')")} AS Title, {title("FirstName")} AS FirstName,
         {title("MiddleName")} AS MiddleName, {title("LastName")} AS LastName,
         {title("Suffix")} AS Suffix, EmailPromotion, {date("ModifiedDate")} AS ModifiedDate
  FROM person
),
dim_person AS (
  SELECT * FROM person_pre
  WHERE {_fits({"PersonType": 2, "Title": 255, "FirstName": 255, "MiddleName": 255, "LastName": 255, "Suffix": 255})}
),
currency_pre AS (
  SELECT CurrencyRateID, {date("CurrencyRateDate")} AS CurrencyRateDate,
         upper(FromCurrencyCode) AS FromCurrencyCode, upper(ToCurrencyCode) AS ToCurrencyCode,
         {dec("AverageRate", 10)} AS AverageRate, {dec("EndOfDayRate", 10)} AS EndOfDayRate,
         {date("ModifiedDate")} AS ModifiedDate
  FROM currency_rate
),
dim_currency_rate AS (SELECT * FROM currency_pre WHERE {_fits({"FromCurrencyCode": 255, "ToCurrencyCode": 255})}),
usd_rates AS (
  SELECT *, trim(ToCurrencyCode, ' ') AS currency FROM dim_currency_rate
  WHERE trim(FromCurrencyCode, ' ') = 'USD' AND CurrencyRateDate IS NOT NULL
)
"""

_W = f"WITH {SILVER_CTE}\n"
_REV = "CAST(sum(TotalDue) AS DECIMAL(20,4))"
_MONTH = "CAST(date_trunc('month', OrderDate) AS DATE)"

LOAD_DIM_ADDRESS_SQL = _W + "SELECT * FROM dim_address"
LOAD_DIM_CREDIT_CARD_SQL = _W + "SELECT * FROM dim_credit_card"
LOAD_DIM_TERRITORY_SQL = _W + "SELECT * FROM dim_territory"
LOAD_DIM_SHIP_METHOD_SQL = _W + "SELECT * FROM dim_ship_method"
LOAD_DIM_STORE_SQL = _W + "SELECT * FROM dim_store"
LOAD_DIM_PERSON_SQL = _W + "SELECT * FROM dim_person"
LOAD_DIM_CURRENCY_RATE_SQL = _W + "SELECT * FROM dim_currency_rate"
LOAD_FACT_SALES_SQL = _W + "SELECT * FROM fact"

SALES_SUMMARY_SQL = _W + f"""
SELECT CAST(year(f.OrderDate) AS INTEGER) AS order_year, f.TerritoryID, t.Name AS TerritoryName, count(*) AS orders,
       CAST(sum(SubTotal) AS DECIMAL(20,4)) AS subtotal, CAST(sum(TaxAmt) AS DECIMAL(20,4)) AS tax,
       CAST(sum(Freight) AS DECIMAL(20,4)) AS freight, {_REV} AS revenue
FROM fact f LEFT JOIN dim_territory t ON f.TerritoryID = t.TerritoryID
GROUP BY 1, 2, 3
"""

MONTHLY_REVENUE_BY_TERRITORY_SQL = _W + f"""
SELECT {_MONTH} AS order_month, TerritoryID, count(*) AS orders, {_REV} AS revenue
FROM fact WHERE OrderDate IS NOT NULL GROUP BY 1, 2
"""

REVENUE_PIVOT_YEAR_MONTH_SQL = _W + "SELECT CAST(year(OrderDate) AS INTEGER) AS order_year, " + ", ".join(
    f"CAST(sum(CASE WHEN month(OrderDate) = {k} THEN TotalDue END) AS DECIMAL(20,4)) AS m{k:02d}" for k in range(1, 13)
) + f", {_REV} AS total FROM fact WHERE OrderDate IS NOT NULL GROUP BY 1"

TOP_STORES_PER_TERRITORY_SQL = _W + f"""
SELECT TerritoryID, CAST(rnk AS INTEGER) AS rank, StoreID, d.Name AS StoreName, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY TerritoryID ORDER BY revenue DESC NULLS LAST, StoreID) AS rnk FROM (
    SELECT TerritoryID, StoreID, {_REV} AS revenue FROM fact
    WHERE TerritoryID IS NOT NULL AND StoreID IS NOT NULL GROUP BY 1, 2)) r
LEFT JOIN dim_store d ON r.StoreID = d.BusinessEntityID
WHERE rnk <= 5
"""

TOP_ACCOUNTS_BY_REVENUE_SQL = _W + f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, AccountNumber) AS INTEGER) AS rank,
       AccountNumber, orders, revenue
FROM (SELECT AccountNumber, count(*) AS orders, {_REV} AS revenue FROM fact GROUP BY 1)
QUALIFY rank <= 100
"""

RUNNING_REVENUE_BY_TERRITORY_SQL = _W + f"""
SELECT TerritoryID, order_month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY TerritoryID ORDER BY order_month) AS DECIMAL(20,4)) AS cumulative_revenue
FROM (SELECT TerritoryID, {_MONTH} AS order_month, {_REV} AS revenue FROM fact
      WHERE OrderDate IS NOT NULL GROUP BY 1, 2)
"""

MONTHLY_REVENUE_GROWTH_SQL = _W + f"""
, monthly AS (SELECT {_MONTH} AS order_month, count(*) AS orders, {_REV} AS revenue
              FROM fact WHERE OrderDate IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH)) AS DATE) AS order_month FROM monthly),
full_months AS (SELECT c.order_month, coalesce(m.orders, 0) AS orders, m.revenue FROM cal c LEFT JOIN monthly m USING (order_month))
SELECT order_month, orders, revenue, lag(revenue) OVER (ORDER BY order_month) AS prev_revenue,
       CASE WHEN lag(revenue) OVER (ORDER BY order_month) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(lag(revenue) OVER (ORDER BY order_month) AS DOUBLE) - 1 END AS growth
FROM full_months
""".replace("WITH ", "WITH ", 1)

ACCOUNT_ORDER_GAPS_SQL = _W + """
SELECT AccountNumber, SalesOrderID, OrderDate,
       lag(OrderDate) OVER w AS prev_order_date,
       CAST(OrderDate - lag(OrderDate) OVER w AS INTEGER) AS gap_days
FROM fact WHERE OrderDate IS NOT NULL
WINDOW w AS (PARTITION BY AccountNumber ORDER BY OrderDate, SalesOrderID)
"""

ACCOUNT_FIRST_LAST_ORDER_SQL = _W + f"""
SELECT AccountNumber, min(OrderDate) AS first_order_date, max(OrderDate) AS last_order_date,
       count(*) AS orders, {_REV} AS revenue, count(DISTINCT {_MONTH}) AS active_months
FROM fact GROUP BY 1
"""

REPEAT_PURCHASE_SHARE_SQL = _W + """
SELECT TerritoryID, count(*) AS accounts, count(*) FILTER (WHERE n >= 2) AS repeat_accounts,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM (SELECT TerritoryID, AccountNumber, count(*) AS n FROM fact GROUP BY 1, 2) GROUP BY 1
"""

COHORT_RETENTION_SQL = _W + f"""
, active AS (SELECT DISTINCT AccountNumber, {_MONTH} AS m FROM fact WHERE OrderDate IS NOT NULL),
cohort AS (SELECT AccountNumber, min(m) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.m) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active_accounts, CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM active a JOIN cohort c USING (AccountNumber) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2, 3
"""

LATE_SHIPMENTS_SQL = _W + """
SELECT ShipMethodID, CAST(year(OrderDate) AS INTEGER) AS order_year, count(*) AS shipped,
       count(*) FILTER (WHERE ShipDate > DueDate) AS late,
       CAST(count(*) FILTER (WHERE ShipDate > DueDate) AS DOUBLE) / count(*) AS late_share,
       avg(CASE WHEN ShipDate > DueDate THEN ShipDate - DueDate END) AS avg_days_late
FROM fact WHERE ShipDate IS NOT NULL AND DueDate IS NOT NULL AND OrderDate IS NOT NULL
GROUP BY 1, 2
"""

ORDER_TOTAL_MISMATCH_SQL = _W + """
SELECT SalesOrderID, SubTotal, TaxAmt, Freight, TotalDue,
       CAST(TotalDue - (SubTotal + TaxAmt + Freight) AS DECIMAL(13,4)) AS difference
FROM fact
WHERE SubTotal IS NOT NULL AND TaxAmt IS NOT NULL AND Freight IS NOT NULL AND TotalDue IS NOT NULL
  AND TotalDue <> SubTotal + TaxAmt + Freight
"""

ORDER_DATE_ANOMALIES_SQL = _W + """
SELECT * FROM (
  SELECT SalesOrderID, 'ship_before_order' AS anomaly, Status, OrderDate, DueDate, ShipDate FROM fact WHERE ShipDate < OrderDate
  UNION ALL SELECT SalesOrderID, 'due_before_order', Status, OrderDate, DueDate, ShipDate FROM fact WHERE DueDate < OrderDate
  UNION ALL SELECT SalesOrderID, 'shipped_without_date', Status, OrderDate, DueDate, ShipDate FROM fact WHERE Status = 5 AND ShipDate IS NULL
  UNION ALL SELECT SalesOrderID, 'dated_but_not_shipped', Status, OrderDate, DueDate, ShipDate FROM fact WHERE Status <> 5 AND ShipDate IS NOT NULL
  UNION ALL SELECT SalesOrderID, 'no_order_date', Status, OrderDate, DueDate, ShipDate FROM fact WHERE OrderDate IS NULL)
"""

EXPIRED_CARD_ORDERS_SQL = _W + """
SELECT f.SalesOrderID, f.CreditCardID, f.OrderDate, c.ExpYear, c.ExpMonth
FROM fact f JOIN dim_credit_card c ON f.CreditCardID = c.CreditCardID
WHERE c.ExpYear IS NOT NULL AND c.ExpMonth IS NOT NULL AND f.OrderDate IS NOT NULL
  AND c.ExpYear * 12 + c.ExpMonth < year(f.OrderDate) * 12 + month(f.OrderDate)
"""

PERSONS_WITHOUT_ORDERS_SQL = _W + """
SELECT BusinessEntityID, PersonType FROM dim_person
WHERE BusinessEntityID NOT IN (SELECT PersonID FROM fact WHERE PersonID IS NOT NULL)
"""

STORES_WITHOUT_ORDERS_SQL = _W + """
SELECT BusinessEntityID, Name FROM dim_store
WHERE BusinessEntityID NOT IN (SELECT StoreID FROM fact WHERE StoreID IS NOT NULL)
"""

BILL_SHIP_ADDRESS_SPLIT_SQL = _W + """
SELECT TerritoryID, count(*) AS orders,
       count(*) FILTER (WHERE BillToAddressID <> ShipToAddressID) AS split_orders,
       CAST(count(*) FILTER (WHERE BillToAddressID <> ShipToAddressID) AS DOUBLE) / count(*) AS split_share
FROM fact GROUP BY 1
"""

REVENUE_BY_SALES_PERSON_SQL = _W + f"""
SELECT c.SalesPersonID, p.FirstName, p.LastName, count(*) AS orders,
       CAST(sum({dec10("c.TotalDue")}) AS DECIMAL(20,4)) AS revenue
FROM cur c LEFT JOIN dim_person p ON c.SalesPersonID = p.BusinessEntityID
GROUP BY 1, 2, 3
"""

ONLINE_VS_RESELLER_REVENUE_SQL = _W + f"""
SELECT CAST(year({date("OrderDate")}) AS INTEGER) AS order_year, OnlineOrderFlag, count(*) AS orders,
       CAST(sum({dec10("TotalDue")}) AS DECIMAL(20,4)) AS revenue,
       CAST(sum({dec10("TotalDue")}) AS DOUBLE) / count({dec10("TotalDue")}) AS avg_order_value
FROM cur GROUP BY 1, 2
"""

ORDER_VERSION_HISTORY_SQL = """
SELECT SalesOrderID, count(DISTINCT ExtractedAt) AS extracts, count(*) AS rows_count,
       min(ExtractedAt) AS first_extracted_at, max(ExtractedAt) AS last_extracted_at,
       max(RevisionNumber) AS max_revision, arg_max(RevisionNumber, ExtractedAt) AS current_revision,
       arg_max(RevisionNumber, ExtractedAt) < max(RevisionNumber) AS stale_last
FROM sales_order_header GROUP BY 1
"""

DUPLICATE_CARD_NUMBERS_SQL = """
SELECT CardNumber, count(*) AS cards, min(CreditCardID) AS smallest_id, list_sort(list(CreditCardID)) AS card_ids
FROM credit_card WHERE CardNumber IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

STORE_DUPLICATE_GROUPS_SQL = _W + """
SELECT s.BusinessEntityID, s.Name, r.Name AS raw_name, g.group_size, g.smallest
FROM store_clean s JOIN store_groups g ON s.Name IS NOT DISTINCT FROM g.Name
JOIN store r ON r.BusinessEntityID = s.BusinessEntityID
WHERE g.group_size > 1
"""

DUPLICATE_CURRENCY_RATES_SQL = _W + """
SELECT currency, CurrencyRateDate AS rate_date, count(*) AS rows_count, list_sort(list(CurrencyRateID)) AS rate_ids,
       min(AverageRate) AS min_rate, max(AverageRate) AS max_rate
FROM usd_rates GROUP BY 1, 2 HAVING count(*) > 1
"""

CURRENCY_RATE_MONTHLY_SQL = _W + """
SELECT currency, CAST(date_trunc('month', CurrencyRateDate) AS DATE) AS rate_month,
       count(DISTINCT CurrencyRateDate) AS days, avg(CAST(AverageRate AS DOUBLE)) AS avg_rate,
       min(EndOfDayRate) AS min_eod, max(EndOfDayRate) AS max_eod
FROM usd_rates GROUP BY 1, 2
"""

CURRENCY_RATE_GAPS_SQL = _W + """
SELECT currency, d + 1 AS gap_start, nxt - 1 AS gap_end, CAST(nxt - d - 1 AS INTEGER) AS days FROM (
  SELECT currency, d, lead(d) OVER (PARTITION BY currency ORDER BY d) AS nxt
  FROM (SELECT DISTINCT currency, CurrencyRateDate AS d FROM usd_rates))
WHERE nxt - d > 1
"""

DAILY_RATES_FILLED_SQL = _W + """
, per_day AS (
  SELECT currency, CurrencyRateDate AS d, arg_max(AverageRate, CurrencyRateID) AS a, arg_max(EndOfDayRate, CurrencyRateID) AS e
  FROM usd_rates GROUP BY 1, 2),
days AS (
  SELECT currency, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS rate_date
  FROM per_day GROUP BY 1)
SELECT days.rate_date, days.currency, p.d AS source_date, p.d < days.rate_date AS filled,
       p.a AS AverageRate, p.e AS EndOfDayRate
FROM days ASOF JOIN per_day p ON days.currency = p.currency AND days.rate_date >= p.d
"""

REVENUE_BY_CITY_SQL = _W + f"""
SELECT a.City AS BillToAddressCity, count(*) AS orders, {_REV} AS revenue
FROM fact f LEFT JOIN dim_address a ON f.BillToAddressID = a.AddressID GROUP BY 1
"""

SALES_BY_CURRENCY_SQL = _W + """
SELECT trim(r.ToCurrencyCode, ' ') AS currency, count(*) AS orders, CAST(sum(f.SubTotal) AS DECIMAL(20,4)) AS subtotal
FROM fact f LEFT JOIN dim_currency_rate r ON f.CurrencyRateID = r.CurrencyRateID GROUP BY 1
"""

SALES_ROLLUP_TERRITORY_GROUP_SQL = _W + f"""
SELECT CASE grouping(t."Group", t.Name) WHEN 0 THEN 'territory' WHEN 1 THEN 'group' ELSE 'total' END AS level,
       t."Group" AS TerritoryGroup, t.Name AS TerritoryName, count(*) AS orders, {_REV} AS revenue
FROM fact f LEFT JOIN dim_territory t ON f.TerritoryID = t.TerritoryID
GROUP BY ROLLUP (t."Group", t.Name)
"""

SALES_CUBE_SHIP_METHOD_STATUS_SQL = _W + f"""
SELECT CAST(grouping(s.Name, f.Status) AS INTEGER) AS grouping, s.Name AS ShipMethodName, f.Status,
       count(*) AS orders, {_REV} AS revenue
FROM fact f LEFT JOIN dim_ship_method s ON f.ShipMethodID = s.ShipMethodID
GROUP BY CUBE (s.Name, f.Status)
"""

ORPHAN_FOREIGN_KEYS_SQL = _W + " UNION ALL ".join(
    f"""SELECT '{fk}' AS fk_column, '{dim}' AS dim_table, count(*) AS orphan_rows, count(DISTINCT f.{fk}) AS orphan_keys
    FROM fact f WHERE f.{fk} IS NOT NULL AND f.{fk} NOT IN (SELECT {pk} FROM {cte})"""
    for fk, dim, pk, cte in [
        ("PersonID", "DimPerson", "BusinessEntityID", "dim_person"),
        ("StoreID", "DimStore", "BusinessEntityID", "dim_store"),
        ("TerritoryID", "DimTerritory", "TerritoryID", "dim_territory"),
        ("BillToAddressID", "DimAddress", "AddressID", "dim_address"),
        ("ShipToAddressID", "DimAddress", "AddressID", "dim_address"),
        ("ShipMethodID", "DimShipMethod", "ShipMethodID", "dim_ship_method"),
        ("CreditCardID", "DimCreditCard", "CreditCardID", "dim_credit_card"),
        ("CurrencyRateID", "DimCurrencyRate", "CurrencyRateID", "dim_currency_rate"),
    ]
)

LATE_ARRIVING_ORDERS_SQL = f"""
SELECT SalesOrderID, {date("arg_min(OrderDate, ExtractedAt)")} AS OrderDate, min(ExtractedAt) AS first_extracted_at,
       CAST(CAST(min(ExtractedAt) AS DATE) - {date("arg_min(OrderDate, ExtractedAt)")} AS INTEGER) AS days_late
FROM sales_order_header GROUP BY SalesOrderID
HAVING CAST(min(ExtractedAt) AS DATE) - {date("arg_min(OrderDate, ExtractedAt)")} >= 31
"""

TERRITORY_ORDER_MISMATCH_SQL = _W + """
SELECT o.SalesOrderID, o.CustomerID, o.TerritoryID AS order_territory, c.TerritoryID AS customer_territory,
       o.AccountNumber AS order_account, c.AccountNumber AS customer_account,
       CASE WHEN o.TerritoryID IS DISTINCT FROM c.TerritoryID AND o.AccountNumber IS DISTINCT FROM c.AccountNumber THEN 'both'
            WHEN o.TerritoryID IS DISTINCT FROM c.TerritoryID THEN 'territory' ELSE 'account' END AS mismatch
FROM cur o JOIN sales_customer c ON o.CustomerID = c.CustomerID
WHERE o.TerritoryID IS DISTINCT FROM c.TerritoryID OR o.AccountNumber IS DISTINCT FROM c.AccountNumber
"""


# -- profiles ------------------------------------------------------------------
# Each metric as (entity, instance, name, DuckDB aggregate). Ratios are rounded
# half up in integer arithmetic so that no binary fraction gets in the way.


def _ratio(num: str, den: str) -> str:
    return f"CAST((2 * 10000 * ({num}) + ({den})) // (2 * ({den})) AS DECIMAL(20,4)) / 10000"


def _m_size():
    return ("Dataset", "*", "Size", "count(*)")


def _m_compl(c):
    return ("Column", c, "Completeness", f"CASE WHEN count(*) > 0 THEN {_ratio(f'count({q(c)})', 'count(*)')} END")


def _m_range(c, p=None):
    x = f"TRY_CAST(trim(CAST({q(c)} AS VARCHAR), ' ') AS DECIMAL({p},4))" if p else q(c)
    return [("Column", c, "Minimum", f"min({x})"), ("Column", c, "Maximum", f"max({x})")]


def _m_len(c):
    return [("Column", c, "MinLength", f"min(length({q(c)}))"), ("Column", c, "MaxLength", f"max(length({q(c)}))")]


def _m_distinct(*cols):
    if len(cols) == 1:
        return ("Column", cols[0], "CountDistinct", f"count(DISTINCT {q(cols[0])})")
    tup = "row(" + ", ".join(q(c) for c in cols) + ")"
    any_set = " OR ".join(f"{q(c)} IS NOT NULL" for c in cols)
    return ("Multicolumn", ",".join(cols), "CountDistinct", f"count(DISTINCT CASE WHEN {any_set} THEN {tup} END)")


def q(c: str) -> str:
    return f'"{c}"'


PROFILE_METRICS = {
    "address": ("Address", [_m_size(), _m_compl("AddressLine1"), *_m_range("StateProvinceID"),
                            _m_distinct("AddressLine1", "AddressLine2", "City", "StateProvinceID", "PostalCode"),
                            *_m_len("AddressLine1"), *_m_len("City")]),
    "credit_card": ("CreditCard", [_m_size(), *_m_len("CardNumber"), _m_distinct("CardNumber"), *_m_range("ExpMonth")]),
    "ship_method": ("ShipMethod", [_m_size(), _m_distinct("Name"), *_m_range("ShipBase", 10), *_m_range("ShipRate", 10)]),
    "sales_territory": ("Territory", [_m_size(), _m_distinct("Name"), _m_compl("Name"), _m_compl("CountryRegionCode"),
                                      _m_compl("Group"), *_m_range("SalesYTD", 20), *_m_range("SalesLastYear", 20),
                                      *_m_range("CostYTD", 20), *_m_range("CostLastYear", 20)]),
    "store": ("Store", [_m_size(), _m_distinct("Name")]),
    "person": ("Person", [_m_size(), _m_compl("PersonType"), _m_compl("Title"), *_m_len("FirstName"),
                          *_m_len("MiddleName"), *_m_len("LastName")]),
    "currency_rate": ("CurrencyRate", [_m_size(), *_m_len("FromCurrencyCode"), *_m_len("ToCurrencyCode"),
                                       *_m_range("AverageRate", 10), *_m_range("EndOfDayRate", 10)]),
    "sales_order_header": ("SalesOrderHeader", [_m_size(), *_m_range("SubTotal", 10), *_m_range("TaxAmt", 10),
                                                *_m_range("Freight", 10), *_m_range("TotalDue", 10)]),
}

_STORE_UNIQUENESS = f"""
SELECT 'Column' AS Entity, 'Name' AS Instance, 'Uniqueness' AS Name,
       {_ratio("count(*) FILTER (WHERE n = 1)", "sum(n)")} AS v
FROM (SELECT Name, count(*) AS n FROM {{src}} WHERE Name IS NOT NULL GROUP BY Name)
HAVING sum(n) > 0
"""


def profile_sql(source: str, relation: str, status: str) -> str:
    """Tagged metric rows of one profile over ``relation`` (a table or CTE name)."""
    label, metrics = PROFILE_METRICS[source]
    parts = [
        f"SELECT '{e}' AS Entity, '{i}' AS Instance, '{n}' AS Name, CAST({expr} AS DECIMAL(38,4)) AS v FROM {relation}"
        for e, i, n, expr in metrics
    ]
    if source == "store":
        parts.append(_STORE_UNIQUENESS.format(src=relation))
    body = "\nUNION ALL ".join(parts)
    return (
        f"SELECT '{label}' AS TableName, '{status}' AS Status, Entity, Instance, Name, "
        f"CAST(v AS DECIMAL(20,4)) AS Value, CURRENT_DATE AS CreatedAt FROM ({body}) WHERE v IS NOT NULL"
    )


PROFILE_ADDRESS_SQL = profile_sql("address", "address", "Before")
PROFILE_CREDIT_CARD_SQL = profile_sql("credit_card", "credit_card", "Before")
PROFILE_SHIP_METHOD_SQL = profile_sql("ship_method", "ship_method", "Before")
PROFILE_TERRITORY_SQL = profile_sql("sales_territory", "sales_territory", "Before")
PROFILE_STORE_SQL = profile_sql("store", "store", "Before")
PROFILE_PERSON_SQL = profile_sql("person", "person", "Before")
PROFILE_CURRENCY_RATE_SQL = profile_sql("currency_rate", "currency_rate", "Before")
PROFILE_SALES_ORDER_HEADER_SQL = profile_sql("sales_order_header", "sales_order_header", "Before")

_SILVER_OF = {
    "address": "dim_address",
    "credit_card": "dim_credit_card",
    "ship_method": "dim_ship_method",
    "sales_territory": "dim_territory",
    "store": "dim_store",
    "person": "dim_person",
    "currency_rate": "dim_currency_rate",
    "sales_order_header": "fact",
}

# Metric rows of one refresh into an empty warehouse: Before over bronze, After over silver.
REFRESH_WAREHOUSE_SQL = _W + "\nUNION ALL\n".join(
    f"({profile_sql(src, src, 'Before')})\nUNION ALL\n({profile_sql(src, dim, 'After')})" for src, dim in _SILVER_OF.items()
)

PROFILE_BEFORE_AFTER_SQL = f"""
SELECT TableName, Entity, Instance, Name,
       max(Value) FILTER (WHERE Status = 'Before') AS before_value,
       max(Value) FILTER (WHERE Status = 'After') AS after_value,
       CAST(max(Value) FILTER (WHERE Status = 'After') - max(Value) FILTER (WHERE Status = 'Before') AS DECIMAL(21,4)) AS change
FROM ({REFRESH_WAREHOUSE_SQL}) GROUP BY 1, 2, 3, 4
"""

ARCHIVE_STORE_DUPLICATES_SQL = _W + "SELECT BusinessEntityID, Name, smallest FROM store_map"

GOLD_FULL_VIEW_SQL = _W + """
SELECT f.*,
  ba.AddressLine1 AS BillToAdressLine1, ba.AddressLine2 AS BillToAddressLine2, ba.City AS BillToAddressCity,
  ba.StateProvinceID AS BillToAddressStateProvinceID, ba.PostalCode AS BillToAddressPostalCode,
  sa.AddressLine1 AS ShipToAdressLine1, sa.AddressLine2 AS ShipToAddressLine2, sa.City AS ShipToAddressCity,
  sa.StateProvinceID AS ShipToAddressStateProvinceID, sa.PostalCode AS ShipToAddressPostalCode,
  cc.CardType AS CreditCardType, cc.CardNumber AS CreditCardNumber, cc.ExpMonth AS CreditCardExpMonth,
  cc.ExpYear AS CreditCardExpYear,
  p.PersonType, p.Title AS PersonTitle, p.FirstName AS PersonFirstName, p.MiddleName AS PersonMiddleName,
  p.LastName AS PersonLastName, p.Suffix AS PersonSuffix, p.EmailPromotion AS PersonEmailPromotion,
  sm.Name AS ShipMethodName, sm.ShipBase AS ShipMethodBase, sm.ShipRate AS ShipMethodRate,
  st.Name AS StoreName,
  t.Name AS TerritoryName, t.CountryRegionCode AS TerritoryCountryRegionCode, t."Group" AS TerritoryGroup,
  t.SalesYTD AS TerritorySalesYTD, t.SalesLastYear AS TerritorySalesLastYear, t.CostYTD AS TerritoryCostYTD,
  t.CostLastYear AS TerritoryCostLastYear,
  r.CurrencyRateDate, r.FromCurrencyCode, r.ToCurrencyCode, r.AverageRate, r.EndOfDayRate
FROM fact f
LEFT JOIN dim_address ba ON f.BillToAddressID = ba.AddressID
LEFT JOIN dim_address sa ON f.ShipToAddressID = sa.AddressID
LEFT JOIN dim_credit_card cc ON f.CreditCardID = cc.CreditCardID
LEFT JOIN dim_person p ON f.PersonID = p.BusinessEntityID
LEFT JOIN dim_ship_method sm ON f.ShipMethodID = sm.ShipMethodID
LEFT JOIN dim_store st ON f.StoreID = st.BusinessEntityID
LEFT JOIN dim_territory t ON f.TerritoryID = t.TerritoryID
LEFT JOIN dim_currency_rate r ON f.CurrencyRateID = r.CurrencyRateID
"""


# -- constraints and rejected rows -----------------------------------------------
# (silver table, pre-quarantine relation, key, NOT NULL columns, string limits)
_CONSTRAINTS = [
    ("DimAddress", "address_pre", "AddressID", ["AddressLine1"],
     {"AddressLine1": 255, "AddressLine2": 255, "City": 255, "PostalCode": 255}),
    ("DimCreditCard", "card_pre", "CreditCardID", ["CardType", "CardNumber"], {"CardType": 255, "CardNumber": 255}),
    ("DimTerritory", "territory_pre", "TerritoryID", ["Name"], {"Name": 255, "CountryRegionCode": 2, "Group": 255}),
    ("DimShipMethod", "ship_pre", "ShipMethodID", [], {"Name": 255}),
    ("DimStore", "store_pre", "BusinessEntityID", [], {"Name": 255}),
    ("DimPerson", "person_pre", "BusinessEntityID", ["PersonType"],
     {"PersonType": 2, "Title": 255, "FirstName": 255, "MiddleName": 255, "LastName": 255, "Suffix": 255}),
    ("DimCurrencyRate", "currency_pre", "CurrencyRateID", [], {"FromCurrencyCode": 255, "ToCurrencyCode": 255}),
    ("FactSales", "fact_all", "SalesOrderID", [], {"AccountNumber": 255}),
]


def _constraint_rows(table, rel, key, not_null, limits):
    rules = [(f"not_null:{key}", f"count(*) FILTER (WHERE {q(key)} IS NULL)"),
             (f"unique:{key}", f"count({q(key)}) - count(DISTINCT {q(key)})")]
    rules += [(f"not_null:{c}", f"count(*) FILTER (WHERE {q(c)} IS NULL)") for c in not_null]
    rules += [(f"max_length:{c}", f"count(*) FILTER (WHERE length({q(c)}) > {n})") for c, n in limits.items()]
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{r}' AS rule, CAST({e} AS BIGINT) AS violations FROM {rel}" for r, e in rules
    )


CONSTRAINT_VIOLATIONS_SQL = _W + "\nUNION ALL ".join(_constraint_rows(*c) for c in _CONSTRAINTS)


def _fails(limits, not_null=()):
    conds = [f"{q(c)} IS NULL" for c in not_null] + [f"coalesce(length({q(c)}) > {n}, false)" for c, n in limits.items()]
    return " OR ".join(conds)


REJECTED_ROWS_REPORT_SQL = _W + f"""
SELECT 'address' AS source_table, AddressID AS source_key, 'null_address_line1' AS reason, CAST(NULL AS BIGINT) AS kept_key
  FROM address WHERE AddressLine1 IS NULL
UNION ALL SELECT 'address', AddressID, 'constraint', NULL FROM address_pre WHERE {_fails(_CONSTRAINTS[0][4])}
UNION ALL SELECT 'credit_card', CreditCardID, 'card_number_length', NULL FROM credit_card WHERE coalesce(length(CardNumber) <> 14, true)
UNION ALL SELECT 'credit_card', c.CreditCardID, 'duplicate', g.smallest FROM card_clean c JOIN card_groups g
  ON c.CardNumber = g.CardNumber WHERE c.CreditCardID <> g.smallest
UNION ALL SELECT 'credit_card', CreditCardID, 'constraint', NULL FROM card_pre WHERE {_fails(_CONSTRAINTS[1][4], ["CardType"])}
UNION ALL SELECT 'sales_territory', t.TerritoryID, 'duplicate', g.smallest FROM territory_clean t JOIN territory_groups g
  ON t.Name IS NOT DISTINCT FROM g.Name WHERE t.TerritoryID <> g.smallest
UNION ALL SELECT 'sales_territory', TerritoryID, 'constraint', NULL FROM territory_pre WHERE {_fails(_CONSTRAINTS[2][4], ["Name"])}
UNION ALL SELECT 'ship_method', s.ShipMethodID, 'duplicate', g.smallest FROM ship_clean s JOIN ship_groups g
  ON s.Name IS NOT DISTINCT FROM g.Name WHERE s.ShipMethodID <> g.smallest
UNION ALL SELECT 'ship_method', ShipMethodID, 'constraint', NULL FROM ship_pre WHERE {_fails(_CONSTRAINTS[3][4])}
UNION ALL SELECT 'store', BusinessEntityID, 'duplicate', smallest FROM store_map
UNION ALL SELECT 'store', BusinessEntityID, 'constraint', NULL FROM store_pre WHERE {_fails(_CONSTRAINTS[4][4])}
UNION ALL SELECT 'person', BusinessEntityID, 'constraint', NULL FROM person_pre WHERE {_fails(_CONSTRAINTS[5][4])}
UNION ALL SELECT 'currency_rate', CurrencyRateID, 'constraint', NULL FROM currency_pre WHERE {_fails(_CONSTRAINTS[6][4])}
UNION ALL SELECT 'sales_order_header', SalesOrderID, 'no_customer', NULL FROM cur
  WHERE CustomerID IS NULL OR CustomerID NOT IN (SELECT CustomerID FROM sales_customer WHERE CustomerID IS NOT NULL)
UNION ALL SELECT 'sales_order_header', SalesOrderID, 'constraint', NULL FROM fact_all WHERE {_fails(_CONSTRAINTS[7][4])}
"""


# -- every column of every bronze table -------------------------------------------

def _bronze_columns():
    from salesmart.schemas import BRONZE_SCHEMAS

    for table, ddl in BRONZE_SCHEMAS.items():
        for part in ddl.split(", "):
            name, typ = part.rsplit(" ", 1)
            yield table, name.strip("`"), typ


PROFILE_ALL_COLUMNS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count(*) - count({q(c)}) AS null_count, "
    f"count(DISTINCT CAST({q(c)} AS VARCHAR)) AS distinct_count, "
    + (f"min(length({q(c)})) AS min_length, max(length({q(c)})) AS max_length, " if typ == "string"
       else "CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length, ")
    + (f"CAST(min({q(c)}) AS BIGINT) AS min_int, CAST(max({q(c)}) AS BIGINT) AS max_int" if typ in ("int", "bigint")
       else "CAST(NULL AS BIGINT) AS min_int, CAST(NULL AS BIGINT) AS max_int")
    + f" FROM {t}"
    for t, c, typ in _bronze_columns()
)


def _landing_sql() -> str:
    from salesmart.schemas import BRONZE_TABLES, SOURCE_NAMES

    return "\nUNION ALL ".join(
        f"SELECT '{SOURCE_NAMES[t]}' AS table_name, '{SOURCE_NAMES[t]}.parquet' AS file_name, "
        f"count(*) AS row_count, CURRENT_DATE AS load_date FROM {t}"
        for t in BRONZE_TABLES
    )


LAND_BRONZE_SNAPSHOTS_SQL = _landing_sql()


def _schema_sql() -> str:
    expected = ",\n  ".join(f"('{t}', '{c}', '{typ}')" for t, c, typ in _bronze_columns())
    # DuckDB's names of the Spark types the extracts use.
    spark_names = "CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' " \
        "WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END"
    return f"""
WITH expected(table_name, column_name, expected_type) AS (VALUES
  {expected}),
found AS (
  SELECT table_name, column_name, {spark_names} AS found_type FROM information_schema.columns
  WHERE table_name IN (SELECT DISTINCT table_name FROM expected))
SELECT coalesce(e.table_name, f.table_name) AS table_name, coalesce(e.column_name, f.column_name) AS column_name,
       e.expected_type, f.found_type,
       CASE WHEN f.found_type IS NULL THEN 'missing' WHEN e.expected_type IS NULL THEN 'extra'
            WHEN e.expected_type = f.found_type THEN 'ok' ELSE 'type_mismatch' END AS status
FROM expected e FULL JOIN found f ON e.table_name = f.table_name AND lower(e.column_name) = lower(f.column_name)
"""


VALIDATE_BRONZE_SCHEMA_SQL = _schema_sql()


CUSTOMER_TYPE_MIX_SQL = _W + f"""
SELECT CASE WHEN PersonID IS NOT NULL AND StoreID IS NOT NULL THEN 'store_contact'
            WHEN PersonID IS NOT NULL THEN 'individual' WHEN StoreID IS NOT NULL THEN 'store'
            ELSE 'unknown' END AS customer_type,
       count(*) AS orders, {_REV} AS revenue
FROM fact GROUP BY 1
"""

REVENUE_BY_CARD_TYPE_SQL = _W + f"""
SELECT c.CardType AS CreditCardType, count(*) AS orders, {_REV} AS revenue
FROM fact f LEFT JOIN dim_credit_card c ON f.CreditCardID = c.CreditCardID GROUP BY 1
"""

APPROX_HEAVY_ACCOUNTS_SQL = _W + """
SELECT AccountNumber, count(*) AS approx_orders FROM fact GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM fact)
"""

ORDER_STATUS_SUMMARY_SQL = _W + f"""
SELECT Status, CASE Status WHEN 1 THEN 'in process' WHEN 2 THEN 'approved' WHEN 3 THEN 'backordered'
                           WHEN 4 THEN 'rejected' WHEN 5 THEN 'shipped' WHEN 6 THEN 'cancelled' END AS status_name,
       count(*) AS orders, {_REV} AS revenue
FROM fact GROUP BY 1
"""

SALES_BY_PERSON_TYPE_SQL = _W + f"""
SELECT p.PersonType, count(*) AS orders, {_REV} AS revenue
FROM fact f LEFT JOIN dim_person p ON f.PersonID = p.BusinessEntityID GROUP BY 1
"""
