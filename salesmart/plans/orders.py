"""The accumulated order extracts and their current state.

``sales_order_header`` holds one row per order per extract that carried it
(``ExtractedAt``); rows with equal order and extract are identical copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_order_snapshot(orders: DataFrame) -> DataFrame:
    """One row per SalesOrderID: the row of its latest extract, columns unchanged.

    The last arrival wins even when it is an older revision (a stale resend).
    ``row_number() == 1`` over the order key lets Spark keep only each order's
    latest row per partition before the shuffle, and the order key has no hot
    values.
    """
    w = Window.partitionBy("SalesOrderID").orderBy(F.col("ExtractedAt").desc())
    return orders.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def order_version_history(orders: DataFrame) -> DataFrame:
    """Per order: extracts, rows, first and last extract, highest and current revision.

    One aggregation; ``max_by`` picks the revision of the latest extract
    (copies within one extract are identical, so ties do not matter).
    """
    return (
        orders.groupBy("SalesOrderID")
        .agg(
            F.count_distinct("ExtractedAt").alias("extracts"),
            F.count(F.lit(1)).alias("rows_count"),
            F.min("ExtractedAt").alias("first_extracted_at"),
            F.max("ExtractedAt").alias("last_extracted_at"),
            F.max("RevisionNumber").alias("max_revision"),
            F.max_by("RevisionNumber", "ExtractedAt").alias("current_revision"),
        )
        .withColumn("stale_last", F.col("current_revision") < F.col("max_revision"))
    )
