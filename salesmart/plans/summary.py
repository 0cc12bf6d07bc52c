"""Stored sales totals, kept up to date from the orders that a load changes.

The totals are sums, so a load needs no second look at the other orders: those it
replaces are taken out of their year and territory, and their new versions are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.sources.warehouse import Warehouse

SALES_TOTALS = "SalesTotals"
_KEYS = ("order_year", "TerritoryID")
# ``priced`` counts the orders with an amount; without any, revenue is NULL.
_SUMS = {"orders": "bigint", "priced": "bigint", "revenue": "decimal(20,4)"}


def _schema() -> T.StructType:
    schema = T.StructType().add("order_year", "integer").add("TerritoryID", "long").add("orders", "long").add("priced", "long")
    money = T.DecimalType(20, 4)
    return schema.add("revenue", money).add("orders_change", "long").add("revenue_change", money)


def _totals(fact: DataFrame, sign: int) -> DataFrame:
    amount = F.coalesce(F.sum("TotalDue"), F.lit(0)).cast("decimal(20,4)")
    sums = {"orders": F.count("*"), "priced": F.count("TotalDue"), "revenue": amount}
    return fact.groupBy(F.year("OrderDate").alias("order_year"), F.col("TerritoryID").cast("bigint").alias("TerritoryID")).agg(
        *((sign * value).cast(_SUMS[name]).alias(name) for name, value in sums.items())
    )


def read_sales_totals(wh: Warehouse) -> DataFrame:
    """Orders and revenue per order year and territory, and what the latest load changed about each."""
    return wh.read(SALES_TOTALS, _schema()).drop("priced")


def update_sales_totals(wh: Warehouse, stored: DataFrame, leaving: DataFrame, entering: DataFrame) -> None:
    """Store the totals after a load that replaces the fact rows ``leaving`` by ``entering``.

    ``stored`` is the fact before the load; it is totalled only if no totals are kept yet. Groups without orders disappear.
    """
    if wh.exists(SALES_TOTALS):
        before = wh.read(SALES_TOTALS, _schema()).select(*_KEYS, *_SUMS).withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(_SUMS["revenue"]))
    else:
        before = _totals(stored, 1)
    changes = _totals(entering, 1).union(_totals(leaving, -1))
    rows = before.withColumn("changed", F.lit(0)).union(changes.withColumn("changed", F.lit(1)))
    sums = [F.sum(name).cast(kind).alias(name) for name, kind in _SUMS.items()]
    moved = [F.sum(F.col(name) * F.col("changed")).cast(_SUMS[name]).alias(f"{name}_change") for name in ("orders", "revenue")]
    after = rows.groupBy(*_KEYS).agg(*sums, *moved).where("orders > 0").withColumn("revenue", F.when(F.col("priced") > 0, F.col("revenue")))
    wh.write(SALES_TOTALS, after.select(*_schema().names))
