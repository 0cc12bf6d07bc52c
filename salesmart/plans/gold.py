"""The gold layer: a denormalised reporting view and the reports over it.

``full_view`` looks every fact row up in its dimensions with left joins on
unique keys, so the row count is the fact's. Reports that need only some
attributes ask for only those lookups; the result is the same as reading the
full view, without joining dimensions nobody reads (Catalyst cannot drop a
left join on its own unless it can prove the right side unique).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.keys import dimension_lookup
from salesmart.plans.reports import revenue
from salesmart.schemas import FACT_SALES

VIEW_NAME = "FullView"

# Lookup name: (dimension table, fact key, dimension key, {dimension column: view column}).
# Two view column names keep their historical spelling (BillToAdressLine1,
# ShipToAdressLine1) for compatibility with existing reports.
LOOKUPS = {
    "bill_to": (
        "DimAddress",
        "BillToAddressID",
        "AddressID",
        {
            "AddressLine1": "BillToAdressLine1",
            "AddressLine2": "BillToAddressLine2",
            "City": "BillToAddressCity",
            "StateProvinceID": "BillToAddressStateProvinceID",
            "PostalCode": "BillToAddressPostalCode",
        },
    ),
    "ship_to": (
        "DimAddress",
        "ShipToAddressID",
        "AddressID",
        {
            "AddressLine1": "ShipToAdressLine1",
            "AddressLine2": "ShipToAddressLine2",
            "City": "ShipToAddressCity",
            "StateProvinceID": "ShipToAddressStateProvinceID",
            "PostalCode": "ShipToAddressPostalCode",
        },
    ),
    # CreditCardNumber carries full card numbers: restrict access to the view accordingly.
    "credit_card": (
        "DimCreditCard",
        "CreditCardID",
        "CreditCardID",
        {
            "CardType": "CreditCardType",
            "CardNumber": "CreditCardNumber",
            "ExpMonth": "CreditCardExpMonth",
            "ExpYear": "CreditCardExpYear",
        },
    ),
    "person": (
        "DimPerson",
        "PersonID",
        "BusinessEntityID",
        {
            "PersonType": "PersonType",
            "Title": "PersonTitle",
            "FirstName": "PersonFirstName",
            "MiddleName": "PersonMiddleName",
            "LastName": "PersonLastName",
            "Suffix": "PersonSuffix",
            "EmailPromotion": "PersonEmailPromotion",
        },
    ),
    "ship_method": (
        "DimShipMethod",
        "ShipMethodID",
        "ShipMethodID",
        {"Name": "ShipMethodName", "ShipBase": "ShipMethodBase", "ShipRate": "ShipMethodRate"},
    ),
    "store": ("DimStore", "StoreID", "BusinessEntityID", {"Name": "StoreName"}),
    "territory": (
        "DimTerritory",
        "TerritoryID",
        "TerritoryID",
        {
            "Name": "TerritoryName",
            "CountryRegionCode": "TerritoryCountryRegionCode",
            "Group": "TerritoryGroup",
            "SalesYTD": "TerritorySalesYTD",
            "SalesLastYear": "TerritorySalesLastYear",
            "CostYTD": "TerritoryCostYTD",
            "CostLastYear": "TerritoryCostLastYear",
        },
    ),
    "currency_rate": (
        "DimCurrencyRate",
        "CurrencyRateID",
        "CurrencyRateID",
        {
            "CurrencyRateDate": "CurrencyRateDate",
            "FromCurrencyCode": "FromCurrencyCode",
            "ToCurrencyCode": "ToCurrencyCode",
            "AverageRate": "AverageRate",
            "EndOfDayRate": "EndOfDayRate",
        },
    ),
}


def full_view(tables: dict[str, DataFrame], lookups: Iterable[str] | None = None) -> DataFrame:
    """FactSales with the attributes of its dimensions, one row per fact row."""
    view = tables["FactSales"]
    for name in lookups if lookups is not None else LOOKUPS:
        dim, fk, pk, aliases = LOOKUPS[name]
        view = dimension_lookup(view, tables[dim], fk, pk, aliases, row_key=FACT_SALES.key)
    return view


# Dimensions of a few rows, which are sent to every task instead of shuffled.
SMALL_LOOKUPS = ("ship_method", "territory")


def stored_full_view(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of :func:`full_view` over stored tables, where each order has one fact row.

    Looking up one dimension after the other would shuffle the whole row, ever wider, for each of them.
    Here only order and foreign key go to a dimension, and the attributes found come back
    to the order. So the fact and each attribute are shuffled once.
    """
    fact = view = tables["FactSales"]
    key = FACT_SALES.key
    for name, (dim, fk, pk, aliases) in LOOKUPS.items():
        if name not in SMALL_LOOKUPS:
            side = tables[dim].select(F.col(pk).alias(fk), *(F.col(c).alias(a) for c, a in aliases.items()))
            view = view.join(fact.select(key, fk).join(side, fk).drop(fk), key, "left")
    for name in SMALL_LOOKUPS:
        dim, fk, pk, aliases = LOOKUPS[name]
        view = dimension_lookup(view, tables[dim], fk, pk, aliases, row_key=key)
    return view.select(*fact.columns, *(a for *_, aliases in LOOKUPS.values() for a in aliases.values()))


def publish_full_view(spark: SparkSession, tables: dict[str, DataFrame], name: str = VIEW_NAME) -> DataFrame:
    """Register the view under ``name`` over the given stored tables, not a copy of them."""
    stored_full_view(tables).createOrReplaceTempView(name)
    return spark.table(name)


def _orders_revenue():
    return [F.count(F.lit(1)).alias("orders"), revenue().alias("revenue")]


def summarize_sales(view: DataFrame, group_cols: list[str]) -> DataFrame:
    """Order count and money totals by any columns of the view (year, territory, city, ...)."""
    return view.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("orders"),
        revenue("SubTotal").alias("subtotal"),
        revenue("TaxAmt").alias("tax"),
        revenue("Freight").alias("freight"),
        revenue("TotalDue").alias("revenue"),
    )


def sales_by_person_type(view: DataFrame) -> DataFrame:
    """Orders and revenue by the buying person's type; NULL for orders without a known person."""
    return view.groupBy("PersonType").agg(*_orders_revenue())


def revenue_by_card_type(view: DataFrame) -> DataFrame:
    """Orders and revenue by the paying card's type; NULL for orders without a known card."""
    return view.groupBy("CreditCardType").agg(*_orders_revenue())


def revenue_by_city(view: DataFrame) -> DataFrame:
    return view.groupBy("BillToAddressCity").agg(*_orders_revenue())


def sales_by_currency(view: DataFrame) -> DataFrame:
    return view.groupBy(F.trim("ToCurrencyCode").alias("currency")).agg(
        F.count(F.lit(1)).alias("orders"), revenue("SubTotal").alias("subtotal")
    )


def sales_rollup_territory_group(view: DataFrame) -> DataFrame:
    """Territory rows, group subtotals and a grand total in one rollup aggregation."""
    levels = F.when(F.col("_g") == 0, "territory").when(F.col("_g") == 1, "group").otherwise("total")
    return (
        view.rollup("TerritoryGroup", "TerritoryName")
        .agg(*_orders_revenue(), F.grouping_id().alias("_g"))
        .select(levels.alias("level"), "TerritoryGroup", "TerritoryName", "orders", "revenue")
    )


def sales_cube_ship_method_status(view: DataFrame) -> DataFrame:
    """Every (ship method, status) combination with all subtotals; ``grouping`` tells them apart."""
    return (
        view.cube("ShipMethodName", "Status")
        .agg(F.grouping_id().cast("int").alias("grouping"), *_orders_revenue())
        .select("grouping", "ShipMethodName", "Status", "orders", "revenue")
    )
