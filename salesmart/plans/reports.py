"""Sales reports over FactSales and its dimensions.

Every report aggregates the fact first and joins dimension attributes to the
(much smaller) aggregate afterwards. Revenue is the sum of non-NULL TotalDue
as DECIMAL(20,4); order counts count fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.cleaning import cast_date, cast_decimal


def revenue(col: str = "TotalDue") -> Column:
    return F.sum(col).cast("decimal(20,4)")


def revenue_by_store(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Orders and revenue per StoreID (NULL included) with the store's name."""
    agg = fact.groupBy("StoreID").agg(F.count(F.lit(1)).alias("orders"), revenue().alias("revenue"))
    names = dim_store.select(F.col("BusinessEntityID").alias("_sid"), F.col("Name").alias("StoreName"))
    return agg.join(names, agg["StoreID"] == names["_sid"], "left").select(
        "StoreID", "StoreName", "orders", "revenue"
    )


def _orders_revenue() -> list[Column]:
    return [F.count(F.lit(1)).alias("orders"), revenue().alias("revenue")]


def order_month(col: str = "OrderDate") -> Column:
    return F.trunc(F.col(col), "month")


def sales_summary(fact: DataFrame, dim_territory: DataFrame) -> DataFrame:
    """Orders and money totals per order year and territory, with the territory's name."""
    agg = fact.groupBy(F.year("OrderDate").alias("order_year"), "TerritoryID").agg(
        F.count(F.lit(1)).alias("orders"),
        revenue("SubTotal").alias("subtotal"),
        revenue("TaxAmt").alias("tax"),
        revenue("Freight").alias("freight"),
        revenue("TotalDue").alias("revenue"),
    )
    names = dim_territory.select(F.col("TerritoryID").alias("_tid"), F.col("Name").alias("TerritoryName"))
    return agg.join(names, agg["TerritoryID"] == names["_tid"], "left").select(
        "order_year", "TerritoryID", "TerritoryName", "orders", "subtotal", "tax", "freight", "revenue"
    )


def monthly_revenue_by_territory(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("OrderDate").isNotNull())
        .groupBy(order_month().alias("order_month"), "TerritoryID")
        .agg(*_orders_revenue())
    )


def revenue_pivot_year_month(fact: DataFrame) -> DataFrame:
    """One row per year, one revenue column per calendar month, and the year's total.

    One pivot aggregation; the total is the sum of the month columns (NULL only
    when every month is), so the fact is aggregated once.
    """
    dated = fact.where(F.col("OrderDate").isNotNull()).select(
        F.year("OrderDate").alias("order_year"), F.month("OrderDate").alias("m"), "TotalDue"
    )
    grid = dated.groupBy("order_year").pivot("m", list(range(1, 13))).agg(revenue())
    months = [F.col(str(k)) for k in range(1, 13)]
    any_month = F.lit(False)
    total = F.lit(0).cast("decimal(20,4)")
    for m in months:
        any_month = any_month | m.isNotNull()
        total = total + F.coalesce(m, F.lit(0))
    return grid.select(
        "order_year",
        *[m.alias(f"m{k:02d}") for k, m in enumerate(months, start=1)],
        F.when(any_month, total).cast("decimal(20,4)").alias("total"),
    )


def top_stores_per_territory(fact: DataFrame, dim_store: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` stores with the highest revenue in each territory.

    Revenue per (territory, store) is aggregated first; the per-territory
    ranking is a window whose ``rank <= k`` filter Spark applies per partition
    before the shuffle, so a territory with many stores still moves only k rows
    per partition.
    """
    agg = (
        fact.where(F.col("TerritoryID").isNotNull() & F.col("StoreID").isNotNull())
        .groupBy("TerritoryID", "StoreID")
        .agg(revenue().alias("revenue"))
    )
    w = Window.partitionBy("TerritoryID").orderBy(F.col("revenue").desc_nulls_last(), F.col("StoreID"))
    top = agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = dim_store.select(F.col("BusinessEntityID").alias("_sid"), F.col("Name").alias("StoreName"))
    return top.join(names, top["StoreID"] == names["_sid"], "left").select(
        "TerritoryID", F.col("rank").cast("int").alias("rank"), "StoreID", "StoreName", "revenue"
    )


def top_accounts_by_revenue(fact: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` accounts with the highest revenue (ties by account, binary order)."""
    agg = fact.groupBy("AccountNumber").agg(*_orders_revenue())
    order = [F.col("revenue").desc_nulls_last(), F.col("AccountNumber").asc()]
    top = agg.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "AccountNumber",
        "orders",
        "revenue",
    )


def running_revenue_by_territory(fact: DataFrame) -> DataFrame:
    """Monthly revenue per territory and the cumulative revenue to date."""
    monthly = (
        fact.where(F.col("OrderDate").isNotNull())
        .groupBy("TerritoryID", order_month().alias("order_month"))
        .agg(revenue().alias("revenue"))
    )
    w = Window.partitionBy("TerritoryID").orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_revenue", F.sum("revenue").over(w).cast("decimal(20,4)"))


def monthly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last order month, with growth over the previous.

    The fact is aggregated once to one row per month; those rows (bounded by
    the calendar, not by the data) are gathered into a single row, which is
    exploded over the full month sequence, so gaps get zero orders without a
    second pass over the fact.
    """
    monthly = (
        fact.where(F.col("OrderDate").isNotNull())
        .groupBy(order_month().alias("order_month"))
        .agg(*_orders_revenue())
    )
    gathered = monthly.agg(
        F.min("order_month").alias("lo"),
        F.max("order_month").alias("hi"),
        F.map_from_entries(F.collect_list(F.struct("order_month", F.struct("orders", "revenue")))).alias("by_month"),
    )
    full = gathered.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("order_month"), "by_month"
    ).select(
        "order_month",
        F.coalesce(F.col("by_month")[F.col("order_month")]["orders"], F.lit(0)).cast("bigint").alias("orders"),
        F.col("by_month")[F.col("order_month")]["revenue"].alias("revenue"),
    )
    prev = F.lag("revenue").over(Window.orderBy("order_month"))
    growth = F.when(
        F.col("revenue").isNotNull() & F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1,
    )
    return full.withColumn("prev_revenue", prev).withColumn("growth", growth)


def account_order_gaps(fact: DataFrame) -> DataFrame:
    """Days since the account's previous order, for every dated order.

    Orders are ordered by (OrderDate, SalesOrderID) within an account. Only the
    first order of a date follows one of an earlier date; the others follow an
    order of the same date. So the window runs over an account's distinct dates,
    which the calendar bounds, and never over its orders.
    """
    rows = fact.where(F.col("OrderDate").isNotNull()).select("AccountNumber", "SalesOrderID", "OrderDate")
    dates = rows.groupBy("AccountNumber", "OrderDate").agg(F.min("SalesOrderID").alias("_first"))
    earlier = F.lag("OrderDate").over(Window.partitionBy("AccountNumber").orderBy("OrderDate"))
    prev = F.when(F.col("SalesOrderID") == F.col("_first"), F.col("_earlier")).otherwise(F.col("OrderDate"))
    return rows.join(dates.withColumn("_earlier", earlier), ["AccountNumber", "OrderDate"]).select(
        "AccountNumber",
        "SalesOrderID",
        "OrderDate",
        prev.alias("prev_order_date"),
        F.datediff("OrderDate", prev).cast("int").alias("gap_days"),
    )


def account_first_last_order(fact: DataFrame) -> DataFrame:
    return fact.groupBy("AccountNumber").agg(
        F.min("OrderDate").alias("first_order_date"),
        F.max("OrderDate").alias("last_order_date"),
        *_orders_revenue(),
        F.count_distinct(order_month()).alias("active_months"),
    )


def repeat_purchase_share(fact: DataFrame) -> DataFrame:
    per_account = fact.groupBy("TerritoryID", "AccountNumber").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_account.groupBy("TerritoryID")
        .agg(F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("n") >= 2).alias("repeat_accounts"))
        .withColumn("repeat_share", F.col("repeat_accounts") / F.col("accounts"))
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that ordered again n months later.

    Works on distinct (account, month) pairs, whose count per account is
    bounded by the calendar, so no account's rows are ever gathered whole.
    """
    active = (
        fact.where(F.col("OrderDate").isNotNull())
        .select("AccountNumber", order_month().alias("month"))
        .distinct()
    )
    cohorts = active.groupBy(F.col("AccountNumber").alias("_acct")).agg(F.min("month").alias("cohort_month"))
    tagged = active.join(cohorts, active["AccountNumber"] == cohorts["_acct"]).select(
        "AccountNumber",
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    )
    sizes = cohorts.groupBy(F.col("cohort_month").alias("_c")).agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = tagged.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_accounts"))
    return counts.join(sizes, counts["cohort_month"] == sizes["_c"]).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_accounts",
        (F.col("active_accounts") / F.col("cohort_size")).alias("retention"),
    )


def late_shipments(fact: DataFrame) -> DataFrame:
    shipped = fact.where(
        F.col("ShipDate").isNotNull() & F.col("DueDate").isNotNull() & F.col("OrderDate").isNotNull()
    )
    late = F.col("ShipDate") > F.col("DueDate")
    return (
        shipped.groupBy("ShipMethodID", F.year("OrderDate").alias("order_year"))
        .agg(
            F.count(F.lit(1)).alias("shipped"),
            F.count_if(late).alias("late"),
            F.avg(F.when(late, F.datediff("ShipDate", "DueDate"))).alias("avg_days_late"),
        )
        .select(
            "ShipMethodID",
            "order_year",
            "shipped",
            "late",
            (F.col("late") / F.col("shipped")).alias("late_share"),
            "avg_days_late",
        )
    )


def order_total_mismatch(fact: DataFrame) -> DataFrame:
    amounts = ["SubTotal", "TaxAmt", "Freight", "TotalDue"]
    total = F.col("SubTotal") + F.col("TaxAmt") + F.col("Freight")
    complete = fact.dropna(subset=amounts)
    return complete.where(F.col("TotalDue") != total).select(
        "SalesOrderID", *amounts, (F.col("TotalDue") - total).cast("decimal(13,4)").alias("difference")
    )


def order_date_anomalies(fact: DataFrame) -> DataFrame:
    """One row per order and date anomaly it shows; comparisons with NULL raise nothing."""
    checks = [
        ("ship_before_order", F.col("ShipDate") < F.col("OrderDate")),
        ("due_before_order", F.col("DueDate") < F.col("OrderDate")),
        ("shipped_without_date", (F.col("Status") == 5) & F.col("ShipDate").isNull()),
        ("dated_but_not_shipped", (F.col("Status") != 5) & F.col("ShipDate").isNotNull()),
        ("no_order_date", F.col("OrderDate").isNull()),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    found = F.filter(flags, lambda x: x.isNotNull())
    return fact.select(
        "SalesOrderID", F.explode(found).alias("anomaly"), "Status", "OrderDate", "DueDate", "ShipDate"
    )


def expired_card_orders(fact: DataFrame, dim_card: DataFrame) -> DataFrame:
    """Orders paid with a card whose expiry month lies before the order month."""
    cards = dim_card.select(F.col("CreditCardID").alias("_cid"), "ExpYear", "ExpMonth").dropna()
    orders = fact.where(F.col("CreditCardID").isNotNull() & F.col("OrderDate").isNotNull())
    j = orders.join(cards, orders["CreditCardID"] == cards["_cid"])
    expired = (F.col("ExpYear") * 12 + F.col("ExpMonth")) < (F.year("OrderDate") * 12 + F.month("OrderDate"))
    return j.where(expired).select("SalesOrderID", "CreditCardID", "OrderDate", "ExpYear", "ExpMonth")


def persons_without_orders(fact: DataFrame, dim_person: DataFrame) -> DataFrame:
    used = fact.select(F.col("PersonID").alias("_pid")).where(F.col("_pid").isNotNull()).distinct()
    return dim_person.join(used, dim_person["BusinessEntityID"] == used["_pid"], "left_anti").select(
        "BusinessEntityID", "PersonType"
    )


def stores_without_orders(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    used = fact.select(F.col("StoreID").alias("_sid")).where(F.col("_sid").isNotNull()).distinct()
    return dim_store.join(used, dim_store["BusinessEntityID"] == used["_sid"], "left_anti").select(
        "BusinessEntityID", "Name"
    )


def bill_ship_address_split(fact: DataFrame) -> DataFrame:
    split = (
        F.col("BillToAddressID").isNotNull()
        & F.col("ShipToAddressID").isNotNull()
        & (F.col("BillToAddressID") != F.col("ShipToAddressID"))
    )
    return (
        fact.groupBy("TerritoryID")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(split).alias("split_orders"))
        .withColumn("split_share", F.col("split_orders") / F.col("orders"))
    )


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of TotalDue per territory from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group and partition, so
    memory does not grow with a territory's order count; rank error is about
    1/accuracy of the group size.
    """
    q = F.percentile_approx("TotalDue", [0.5, 0.9, 0.99], accuracy)
    agg = (
        fact.where(F.col("TotalDue").isNotNull())
        .groupBy("TerritoryID")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    return agg.select(
        "TerritoryID",
        "n",
        *[F.col("_q")[i].cast("decimal(10,4)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def approx_heavy_accounts(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``share`` of all orders, in one pass over the fact.

    Counts are combined per partition before the shuffle (one row per account
    per partition). The total comes from a scalar subquery over those same
    counts, so Spark reuses the aggregate's shuffle instead of reading the
    fact again, and no account list passes through the driver.
    """
    counts = fact.groupBy("AccountNumber").agg(F.count(F.lit(1)).alias("approx_orders"))
    total = counts.select(F.sum("approx_orders")).scalar()
    return counts.where(F.col("approx_orders") >= F.lit(share) * total)


def revenue_by_sales_person(current_orders: DataFrame, dim_person: DataFrame) -> DataFrame:
    """Orders and revenue per SalesPersonID over every current order version."""
    agg = current_orders.groupBy("SalesPersonID").agg(
        F.count(F.lit(1)).alias("orders"), revenue_expr(cast_decimal("TotalDue", 10, 4)).alias("revenue")
    )
    people = dim_person.select(F.col("BusinessEntityID").alias("_pid"), "FirstName", "LastName")
    return agg.join(people, agg["SalesPersonID"] == people["_pid"], "left").select(
        "SalesPersonID", "FirstName", "LastName", "orders", "revenue"
    )


def revenue_expr(c: Column) -> Column:
    return F.sum(c).cast("decimal(20,4)")


def online_vs_reseller_revenue(current_orders: DataFrame) -> DataFrame:
    typed = current_orders.select(
        F.year(cast_date("OrderDate")).alias("order_year"),
        "OnlineOrderFlag",
        cast_decimal("TotalDue", 10, 4).alias("TotalDue"),
    )
    return (
        typed.groupBy("order_year", "OnlineOrderFlag")
        .agg(F.count(F.lit(1)).alias("orders"), revenue().alias("revenue"), F.count("TotalDue").alias("_n"))
        .select(
            "order_year",
            "OnlineOrderFlag",
            "orders",
            "revenue",
            (F.col("revenue").cast("double") / F.col("_n")).alias("avg_order_value"),
        )
    )


def late_arriving_orders(orders: DataFrame, min_days: int = 31) -> DataFrame:
    """Orders whose first extract arrived at least ``min_days`` after their OrderDate.

    Incremental loads and month-end reports must expect such orders: a month
    keeps changing long after it ends. One row per order, from all extracts.
    """
    first = orders.groupBy("SalesOrderID").agg(
        F.min("ExtractedAt").alias("first_extracted_at"),
        F.min_by("OrderDate", "ExtractedAt").alias("_od"),
    )
    typed = first.select(
        "SalesOrderID", cast_date("_od").alias("OrderDate"), "first_extracted_at"
    ).withColumn("days_late", F.datediff(F.to_date("first_extracted_at"), "OrderDate"))
    return typed.where(F.col("days_late") >= min_days)


def territory_order_mismatch(current_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Current orders whose own TerritoryID or AccountNumber disagrees with their customer's.

    The fact takes both from the customer; this report shows where the order
    header says otherwise.
    """
    c = customers.select(
        "CustomerID", F.col("TerritoryID").alias("customer_territory"), F.col("AccountNumber").alias("customer_account")
    )
    o = current_orders.select(
        "SalesOrderID", "CustomerID", F.col("TerritoryID").alias("order_territory"), F.col("AccountNumber").alias("order_account")
    )
    j = o.join(c, "CustomerID")
    terr = ~F.col("order_territory").eqNullSafe(F.col("customer_territory"))
    acct = ~F.col("order_account").eqNullSafe(F.col("customer_account"))
    kind = F.when(terr & acct, "both").when(terr, "territory").when(acct, "account")
    return j.withColumn("mismatch", kind).where(F.col("mismatch").isNotNull())


def customer_type_mix(fact: DataFrame) -> DataFrame:
    """Orders and revenue by kind of customer.

    A customer with only a person is an individual, with only a store a store,
    with both a store contact; neither is unknown.
    """
    kind = (
        F.when(F.col("PersonID").isNotNull() & F.col("StoreID").isNotNull(), "store_contact")
        .when(F.col("PersonID").isNotNull(), "individual")
        .when(F.col("StoreID").isNotNull(), "store")
        .otherwise("unknown")
    )
    return fact.groupBy(kind.alias("customer_type")).agg(*_orders_revenue())


# Order status codes of the source system and their names.
ORDER_STATUS_NAMES = {1: "in process", 2: "approved", 3: "backordered", 4: "rejected", 5: "shipped", 6: "cancelled"}


def order_status_summary(fact: DataFrame) -> DataFrame:
    """Orders and revenue per order status, with the status name (NULL for an unknown code)."""
    names = F.create_map(*[x for code, name in ORDER_STATUS_NAMES.items() for x in (F.lit(code), F.lit(name))])
    agg = fact.groupBy("Status").agg(*_orders_revenue())
    return agg.select("Status", names[F.col("Status")].alias("status_name"), "orders", "revenue")


def _score(value: Column, accounts: DataFrame, measure: str) -> Column:
    """1 to 5: one more for each fifth of the accounts that are worse in ``measure``. Greater is better, NULL worst.

    Accounts are counted per value, and running counts go over narrow ranges of
    values first, so no task has to sort all accounts.
    """
    size = F.log(F.abs(measure).cast("double") + 1) * 64
    values = accounts.groupBy(measure).agg(F.count(F.lit(1)).alias("n"))
    values = values.withColumn("range", F.when(F.col(measure) < 0, -F.floor(size)).otherwise(F.floor(size)))
    order = F.asc_nulls_first("range")
    below = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy("range").agg(F.sum("n").alias("m")).select(
        "range", F.coalesce(F.sum("m").over(below), F.lit(0)).alias("below"), F.sum("m").over(Window.partitionBy()).alias("all")
    )
    inside = Window.partitionBy("range").orderBy(measure).rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.withColumn("worse", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(ranges, values["range"].eqNullSafe(ranges["range"]))
    scored = ranked.select(measure, (1 + F.floor(5 * (F.col("below") + F.col("worse")) / F.col("all"))).cast("int").alias("score"))
    least = [F.min(F.when(F.col("score") >= s, F.col(measure))).alias(f"from_{s}") for s in range(2, 6)]
    steps = scored.select(F.struct(*least)).scalar()
    return F.lit(1) + sum(F.when(value >= steps[f"from_{s}"], 1).otherwise(0) for s in range(2, 6))


def account_rfm_scores(fact: DataFrame) -> DataFrame:
    """Recency, frequency and revenue of each account, with a score from 1 (worst) to 5 for each."""
    accounts = fact.groupBy("AccountNumber").agg(
        F.max("OrderDate").alias("latest"), F.count(F.lit(1)).alias("orders"), revenue().alias("revenue")
    )
    dated = accounts.withColumn("day", F.unix_date("latest"))
    last = fact.select(F.max("OrderDate")).scalar()
    return dated.select(
        "AccountNumber", F.datediff(last, "latest").alias("recency_days"), "orders", F.col("revenue").cast("decimal(20,4)").alias("revenue"),
        _score(F.col("day"), dated, "day").alias("recency_score"),
        _score(F.col("orders"), dated, "orders").alias("frequency_score"),
        _score(F.col("revenue"), dated, "revenue").alias("monetary_score"),
    )
