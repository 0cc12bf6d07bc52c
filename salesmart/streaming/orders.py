"""Continuous loads and monitoring of arriving order extracts.

The extracts arrive as files in a landing folder, oldest first. Each
micro-batch is handed to ``foreachBatch``, which runs ordinary batch plans on
it, and the stream's checkpoint records which files are done, so a restart
resumes after the last committed batch. ``foreachBatch`` runs at least once:
everything a batch writes is keyed by its batch id and written once, so a
replayed batch finds its parts already there and adds nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart import schemas as S
from salesmart.plans.loading import load_fact
from salesmart.sources.paths import no_rows
from salesmart.sources.warehouse import Warehouse


def read_extract_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = 1) -> DataFrame:
    """The order extracts of ``landing_dir`` as a stream, oldest files first.

    Without ``files_per_trigger`` a batch takes every file that is new. Extracts that are written as
    several files need that, as a limit could part their rows.
    """
    stream = spark.readStream.schema(S.bronze_schema("sales_order_header"))
    if files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(landing_dir)


def run_batches(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> None:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()


def stream_fact_sales(
    spark: SparkSession,
    landing_dir: str,
    customers: DataFrame,
    archive_path: str,
    wh: Warehouse,
    checkpoint: str,
    run_date: _dt.date,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> DataFrame:
    """Bring FactSales up to date with every arriving batch of order extracts.

    Within a batch the latest extract of each order wins; across batches the
    later batch wins, as files arrive in extract order. Before and After
    metrics are logged once per batch id. With ``available_now`` the stream
    consumes what has landed, stops, and the stored FactSales is returned.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        load_fact(wh, batch, customers, archive_path, run_date, f"batch-{batch_id:09d}", replace=True)

    run_batches(read_extract_stream(spark, landing_dir, files_per_trigger), apply, checkpoint, available_now)
    return wh.read(S.FACT_SALES.name, S.FACT_SALES.schema)


MONITOR_DDL = "ExtractedAt timestamp_ntz, rows_count bigint, orders bigint, new_orders bigint, repeat_rows bigint, stale_orders bigint"
_STATE_DDL = "SalesOrderID bigint, max_revision int"


def monitor_batch(batch: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-extract monitor rows of one batch, and the order state after it.

    ``state`` holds, per order seen in earlier batches, the highest revision
    seen. Copies of one order within one extract are identical, so distinct
    rows of an extract are its distinct orders.
    """
    per_order = batch.groupBy("ExtractedAt", "SalesOrderID").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("RevisionNumber").alias("_rev")
    )
    earlier = Window.partitionBy("SalesOrderID").orderBy("ExtractedAt").rowsBetween(Window.unboundedPreceding, -1)
    s = state.select(F.col("SalesOrderID").alias("_sid"), F.col("max_revision").alias("_seen"))
    flagged = (
        per_order.withColumn("_batch_prior", F.max("_rev").over(earlier))
        .join(s, per_order["SalesOrderID"] == s["_sid"], "left")
        .withColumn("_prior", F.greatest("_seen", "_batch_prior"))
    )
    rows = flagged.groupBy("ExtractedAt").agg(
        F.sum("_rows").alias("rows_count"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_prior").isNull()).alias("new_orders"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("repeat_rows"),
        F.count_if(F.col("_rev") < F.col("_prior")).alias("stale_orders"),
    )
    batch_max = per_order.groupBy("SalesOrderID").agg(F.max("_rev").alias("_b"))
    merged = state.join(batch_max, "SalesOrderID", "full_outer").select(
        "SalesOrderID", F.greatest("max_revision", "_b").cast("int").alias("max_revision")
    )
    return rows.selectExpr(*[c.split()[0] for c in MONITOR_DDL.split(", ")]), merged


def stream_extract_monitor(
    spark: SparkSession,
    landing_dir: str,
    wh: Warehouse,
    checkpoint: str,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> DataFrame:
    """Monitor rows of every arriving extract; returns all rows written so far.

    The order state after batch ``b`` is written under ``b``; batch ``b`` reads
    the state of ``b - 1``, so a replayed batch sees the same state again.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            state = no_rows(spark, _STATE_DDL)
        else:
            seen = wh.read_log("ExtractMonitorState", f"{_STATE_DDL}, part string")
            state = seen.where(F.col("part") == f"b{batch_id - 1:09d}").drop("part")
        rows, new_state = monitor_batch(batch, state)
        wh.append("ExtractMonitorState", new_state, f"b{batch_id:09d}")
        wh.append("ExtractMonitor", rows, f"b{batch_id:09d}")

    run_batches(read_extract_stream(spark, landing_dir, files_per_trigger), apply, checkpoint, available_now)
    return wh.read_log("ExtractMonitor", S_MONITOR).drop("part")


S_MONITOR = MONITOR_DDL + ", part string"
