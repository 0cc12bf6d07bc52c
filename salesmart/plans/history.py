"""FactSales over time: which version of each order it showed, and the order book at each month end.

An order has one version per extract that carried it. From that extract until the
order's next version, FactSales shows the version, or nothing if the load drops or
quarantines it. Everything here follows from that list of versions, so past states
are never rebuilt load by load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart import schemas as S
from salesmart.operators.constraints import split_quarantine
from salesmart.plans.silver import fact_sales_from_current

_VERSION = ["SalesOrderID", "ExtractedAt"]


def fact_versions(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order version: SalesOrderID, ExtractedAt, whether FactSales shows it, its Status and TotalDue.

    Rows that repeat a version count once. Store keys play no part in whether a
    version is stored, so no store map is needed.
    """
    versions = orders.dropDuplicates(_VERSION)
    no_map = orders.sparkSession.createDataFrame([], "BusinessEntityID bigint, smallest bigint")
    cleaned = fact_sales_from_current(versions, customers, no_map, keep=["ExtractedAt"])
    clean, _ = split_quarantine(cleaned, S.FACT_SALES, check_unique=False)
    shown = clean.select(*_VERSION, "Status", "TotalDue", F.lit(True).alias("shown"))
    return versions.select(*_VERSION).join(shown, _VERSION, "left").withColumn("shown", F.col("shown").isNotNull())


def fact_sales_scd_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order and unbroken run of versions with the same Status, with its validity interval."""
    in_order = Window.partitionBy("SalesOrderID").orderBy("ExtractedAt")
    state = F.struct("shown", "Status")
    changes = (
        fact_versions(orders, customers)
        .withColumn("_before", F.lag(state).over(in_order))
        .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state))
    )
    return (
        changes.withColumn("valid_to", F.lead("ExtractedAt").over(in_order))
        .where("shown")
        .select("SalesOrderID", "Status", F.col("ExtractedAt").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))
    )


def month_end_order_book(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and their value per status, as FactSales stood at the end of each month of extracts.

    A version enters the book in its month and leaves it in the month of the order's
    next version. Entries and exits are summed per month and status first, so running
    totals and the calendar only handle those few sums.
    """
    in_order = Window.partitionBy("SalesOrderID").orderBy("ExtractedAt")
    month = F.trunc(F.col("ExtractedAt").cast("date"), "month")
    versions = fact_versions(orders, customers).withColumn("month", month)
    versions = versions.withColumn("ended", F.lead("month").over(in_order)).where("shown and not (month <=> ended)")
    moves = versions.select(
        "Status", "TotalDue", F.inline(F.array(F.struct("month", F.lit(1).alias("sign")), F.struct(F.col("ended").alias("month"), F.lit(-1).alias("sign"))))
    ).where("month is not null")
    sums = moves.groupBy("Status", "month").agg(
        F.sum("sign").alias("orders"),
        F.sum(F.when(F.col("TotalDue").isNotNull(), F.col("sign"))).alias("valued"),
        F.sum(F.col("TotalDue") * F.col("sign")).cast("decimal(20,4)").alias("value"),
    )
    so_far = Window.partitionBy("Status").orderBy("month")
    totals = [F.sum(c).over(so_far).alias(c) for c in ("orders", "valued", "value")]
    last = orders.select(F.max(month)).scalar()
    until = F.coalesce(F.add_months(F.lead("month").over(so_far), -1), last)
    book = sums.select("Status", "month", *totals, until.alias("until")).where("orders > 0")
    return book.select(
        F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"), "Status",
        F.col("orders").cast("bigint").alias("orders"), F.when(F.col("valued") > 0, F.col("value")).cast("decimal(20,4)").alias("order_value"),
    )
