"""Daily sales that are published once, when a day closes, from arriving order extracts.

Most orders arrive within a few days of their date. So a day stays open for a
week, then its totals are published and never change. What arrives later is set
aside for review. Time is read from the extracts' own stamps, not from the
batches they come in, so that any split of the stream into batches, or a stop
in between, gives the same days. (A built-in watermark moves between batches
only, which would make late rows depend on the split.)

Each batch keeps the orders of the days still open, about a week of them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas as S
from salesmart.functions.cleaning import cast_date, cast_decimal
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.orders import read_extract_stream, run_batches

DAILY_SALES = "DailySales"
LATE_ORDERS = "DailySalesLateOrders"
_ORDERS = "DailySalesOrders"
_CLOCK = "DailySalesClock"

_DAILY_DDL = "order_date date, orders bigint, revenue decimal(20,4), part string"
_ORDERS_DDL = "order_date date, SalesOrderID bigint, ExtractedAt timestamp_ntz, TotalDue decimal(10,4), part string"

# A day closes at the midnight that ends the seventh day after it.
DAYS_TO_CLOSE = 8


def _closes_at(order_date: Column) -> Column:
    return F.date_add(order_date, DAYS_TO_CLOSE).cast("timestamp_ntz")


def _stamp(moment: _dt.datetime | None) -> Column:
    return F.lit(None if moment is None else moment.isoformat()).cast("timestamp_ntz")


def close_days(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Add a batch of extracts to the open days, and publish the days that close with it.

    A row counts for its order's date if it was extracted before that day closed. Of several
    such rows of an order the one extracted last gives its value. Rows that come after the close, or
    after an extract that closed the day, or have no order date, are set aside whole.
    """
    token, previous = f"b{batch_id:09d}", f"b{batch_id - 1:09d}"
    earlier = wh.read_log(_CLOCK, "ExtractedAt timestamp_ntz, part string").where(F.col("part") < token)
    before = earlier.agg(F.max("ExtractedAt")).first()[0]
    newest = batch.agg(F.max("ExtractedAt")).first()[0]
    now = max((moment for moment in (before, newest) if moment), default=None)

    closes = _closes_at(cast_date("OrderDate"))
    in_time = F.coalesce((F.col("ExtractedAt") < closes) & F.coalesce(closes > _stamp(before), F.lit(True)), F.lit(False))
    counted = batch.where(in_time).select(
        cast_date("OrderDate").alias("order_date"), "SalesOrderID", "ExtractedAt", cast_decimal("TotalDue", 10, 4).alias("TotalDue")
    )
    still_open = wh.read_log(_ORDERS, _ORDERS_DDL).where((F.col("part") == previous) & (_closes_at(F.col("order_date")) > _stamp(before)))
    orders = still_open.drop("part").unionByName(counted).groupBy("order_date", "SalesOrderID").agg(
        F.max("ExtractedAt").alias("ExtractedAt"), F.max_by("TotalDue", "ExtractedAt").alias("TotalDue")
    )
    wh.append(_ORDERS, orders, token)
    wh.append(LATE_ORDERS, batch.where(~in_time), token)
    closing = wh.read_log(_ORDERS, _ORDERS_DDL).where((F.col("part") == token) & (_closes_at(F.col("order_date")) <= _stamp(now)))
    wh.append(DAILY_SALES, closing.groupBy("order_date").agg(
        F.count("*").alias("orders"), F.sum("TotalDue").cast("decimal(20,4)").alias("revenue")
    ), token)
    wh.append(_CLOCK, batch.sparkSession.createDataFrame([(now,)], "ExtractedAt timestamp_ntz"), token)


def read_daily_sales(wh: Warehouse) -> DataFrame:
    """Orders and revenue of every published day."""
    return wh.read_log(DAILY_SALES, _DAILY_DDL).drop("part")


def read_late_orders(wh: Warehouse) -> DataFrame:
    """Extract rows that no published day counts, as they arrived."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.bronze_schema("sales_order_header"))
    return wh.read_log(LATE_ORDERS, f"{columns}, part string").drop("part")


def stream_daily_sales_close(
    spark: SparkSession, landing_dir: str, wh: Warehouse, checkpoint: str, files_per_trigger: int | None = 1, available_now: bool = True
) -> DataFrame:
    """Publish each day's sales as the extracts in ``landing_dir`` arrive, and return the days published so far.

    The extracts must arrive in the order of their stamps. A stream that stopped goes on after its last
    finished batch when it is started with the same ``checkpoint`` and warehouse.
    """
    run_batches(read_extract_stream(spark, landing_dir, files_per_trigger), lambda batch, batch_id: close_days(wh, batch, batch_id), checkpoint, available_now)
    return read_daily_sales(wh)
