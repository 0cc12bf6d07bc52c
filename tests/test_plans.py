"""Physical plans stay on the JVM, never form a cartesian product, and push scans down."""

import pytest

from compare import data_dir
from salesmart import jobs

PLAN_JOBS = [
    "revenue_by_store",
    "sales_summary",
    "account_order_gaps",
    "cohort_retention",
    "top_stores_per_territory",
    "orphan_foreign_keys",
    "revenue_by_city",
    "profile_all_columns",
    "rejected_rows_report",
    "daily_rates_filled",
    "approx_heavy_accounts",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_cartesian_product_and_no_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.monthly_revenue_by_territory(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "sales_order_header" in line and "ReadSchema" in line]
    assert scan and "Comment" not in scan[0] and "Demographics" not in plan


def test_reports_with_store_keys_read_few_order_columns(spark):
    """Repairing and looking up keys must not make the scan read whole order rows."""
    import re

    plan = _plan(jobs.revenue_by_store(spark, data_dir("sf0.001")))
    read = {re.search(r"ReadSchema: struct<(.*?)>", line)[1] for line in plan.splitlines() if "sales_order_header" in line and "ReadSchema" in line}
    assert [{column.split(":")[0] for column in columns.split(",")} for columns in read] == [{"SalesOrderID", "CustomerID", "TotalDue", "ExtractedAt"}]


def test_incremental_filter_reaches_the_scan(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from salesmart.sources.bronze import read_bronze

    orders = read_bronze(spark, data_dir("sf0.001"), "sales_order_header")
    plan = _plan(orders.where(F.col("ExtractedAt") > F.lit(dt.datetime(2024, 1, 1))))
    assert "GreaterThan(ExtractedAt" in plan


def test_command_line_runs_a_job(tmp_path):
    import os
    import subprocess
    import sys

    out = tmp_path / "result"
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    proc = subprocess.run(
        [sys.executable, "-m", "salesmart", "revenue_by_store", data_dir("sf0.001"), "--output", str(out), "--master", "local[2]"],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert proc.returncode == 0, proc.stderr[-2000:]
    import pyarrow.parquet as pq

    assert pq.read_table(str(out)).column_names == ["StoreID", "StoreName", "orders", "revenue"]


def test_hot_customer_is_split_across_tasks(spark, tmp_path):
    """One customer holding a third of the orders: the join's hot partition is split, also for stored customers."""
    from pyspark.sql import functions as F

    from salesmart.plans.silver import order_customer_join

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        n = 30000
        orders = spark.range(n).select(
            F.col("id").alias("SalesOrderID"),
            F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 997 + 1000).alias("CustomerID"),
            *[F.lit(None).cast(t).alias(c) for c, t in [
                ("BillToAddressID", "bigint"), ("ShipToAddressID", "bigint"), ("ShipMethodID", "int"),
                ("CreditCardID", "bigint"), ("CurrencyRateID", "bigint"), ("OrderDate", "string"),
                ("DueDate", "string"), ("ShipDate", "string"), ("Status", "int"), ("SubTotal", "string"),
                ("TaxAmt", "string"), ("Freight", "string"), ("TotalDue", "string"), ("ModifiedDate", "string")]],
        )
        customers = spark.range(7, 2000).select(
            F.col("id").alias("CustomerID"), F.col("id").alias("PersonID"), F.lit(None).cast("bigint").alias("StoreID"),
            F.lit(1).alias("TerritoryID"), F.concat(F.lit("AC"), F.col("id")).alias("AccountNumber"),
        ).where((F.col("CustomerID") == 7) | (F.col("CustomerID") >= 1000))
        customers.write.parquet(str(tmp_path / "customers"))
        for given in (customers, spark.read.parquet(str(tmp_path / "customers"))):
            joined = order_customer_join(orders, given)
            rows = joined.collect()
            assert len(rows) == n and sum(1 for r in rows if r.PersonID == 7) == n // 3
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert "isFinalPlan=true" in plan
            assert "SortMergeJoin(skew=true)" in plan and "AQEShuffleRead skewed" in plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_heavy_accounts_read_the_fact_once(spark):
    df = jobs.approx_heavy_accounts(spark, data_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "sales_order_header" in line]
    assert scans and all("TotalDue" not in s and "Comment" not in s for s in scans)


def test_stored_view_shuffles_fact_rows_once(spark):
    import contextlib
    import datetime as dt
    import io
    import re

    from salesmart.plans import gold
    from salesmart.plans.model import SilverModel
    from salesmart.sources.bronze import read_all_bronze

    bronze = read_all_bronze(spark, data_dir("sf0.001"))
    tables = SilverModel(bronze, dt.date(2025, 3, 4)).tables()
    tables["FactSales"] = spark.createDataFrame(tables["FactSales"].collect(), tables["FactSales"].schema)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        large = {name: df.limit(0) if name in ("DimShipMethod", "DimTerritory") else df for name, df in tables.items()}
        view = gold.publish_full_view(spark, large, "ShuffledOnce")
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            view.explain("formatted")
        widths = [int(n) for n in re.findall(r"Exchange\nInput \[(\d+)\]", plan.getvalue())]
        assert sum(n >= len(tables["FactSales"].columns) for n in widths) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    shown, expected = gold.publish_full_view(spark, tables, "ShuffledOnce"), gold.full_view(tables)
    assert shown.dtypes == expected.dtypes
    assert sorted(map(repr, shown.collect())) == sorted(map(repr, expected.collect()))
