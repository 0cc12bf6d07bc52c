"""Bucketed tables, commits of several tables, and logs that stay short to read."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import data_dir
from salesmart.operators.upsert import upsert_by_key
from salesmart.plans import loading
from salesmart.plans.model import SilverModel
from salesmart.sources.bronze import read_all_bronze
from salesmart.sources.commits import CommitLog
from salesmart.sources.warehouse import Warehouse

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_writes_only_the_buckets_it_touches(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    wh = Warehouse(spark, root, rows_per_bucket=100)
    expected = spark.range(1000).select("id", F.lit("old").alias("v"))
    wh.upsert("T", SCHEMA, expected, "id")
    before = wh.paths("T")
    assert len(before) == 11
    for batch in ([(7, "new")], [(7, "newer"), (5000, "x")], []):
        frame = spark.createDataFrame(batch, SCHEMA)
        touched = set(wh.buckets_with("T", frame, "id"))
        wh.upsert("T", SCHEMA, frame, "id")
        expected = upsert_by_key(expected, frame, "id")
        after = Warehouse(spark, root).paths("T")
        assert after == wh.paths("T") and {b for b in after if after[b] != before.get(b)} == touched
        before = after
    assert _rows(Warehouse(spark, root).read("T")) == _rows(expected)
    assert _rows(wh.stored_rows("T", SCHEMA, spark.createDataFrame([(7,), (-1,)], "id bigint"), "id")) == [(7, "newer")]
    # Keys that leave without a new row may empty a bucket, and the whole table.
    wh.upsert("T", SCHEMA, expected.limit(0), "id", touched=expected)
    assert wh.read("T", SCHEMA).count() == 0 and Warehouse(spark, root).exists("T") and not wh.paths("T")
    # A table written as a whole is dealt into buckets by the next upsert.
    wh.write("T", spark.createDataFrame([(i, "w") for i in range(150)], SCHEMA))
    wh.upsert("T", SCHEMA, spark.createDataFrame([(3, "b")], SCHEMA), "id")
    assert sorted(wh.paths("T")) == [0, 1] and wh.read("T").where("v = 'w'").count() == 149


def test_one_order_leaves_other_buckets_of_the_fact_alone(spark):
    bronze = read_all_bronze(spark, data_dir("sf0.001"))
    orders, customers = bronze["sales_order_header"], bronze["sales_customer"]
    root, archive = tempfile.mkdtemp(prefix="wh-"), f"{tempfile.mkdtemp()}/archive.csv"
    wh = Warehouse(spark, root, rows_per_bucket=100)
    run = dt.date(2025, 3, 4)
    loading.archive_store_duplicates(bronze["store"], archive)
    loading.load_fact(wh, orders, customers, archive, run, "a")
    before = wh.paths("FactSales")
    one = wh.read("FactSales").agg(F.min("SalesOrderID")).first()[0]
    newer = orders.where(F.col("SalesOrderID") == one).limit(1).withColumns(
        {"TotalDue": F.lit("1.5"), "ExtractedAt": F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz")}
    )
    loading.load_fact(wh, newer, customers, archive, run, "b", replace=True)
    after = wh.paths("FactSales")
    assert len(before) > 5 and sum(before[b] != after[b] for b in before) == 1
    full = SilverModel(bronze | {"sales_order_header": orders.unionByName(newer)}, run).fact()
    assert _rows(wh.read("FactSales")) == _rows(full)


def test_several_tables_become_current_together(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    wh = Warehouse(spark, root)
    with pytest.raises(RuntimeError), wh.one_commit():
        wh.write("A", spark.range(1))
        raise RuntimeError
    assert not wh.exists("A")
    with wh.one_commit():
        wh.write("A", spark.range(2))
        wh.upsert("B", SCHEMA, spark.createDataFrame([(1, "b")], SCHEMA), "id")
        assert not Warehouse(spark, root).exists("A")
    again = Warehouse(spark, root)
    assert again.read("A").count() == 2 and again.read("B").count() == 1


def test_a_long_history_is_read_from_few_files(spark):
    folder = tempfile.mkdtemp(prefix="log-")

    def last(rows):
        return rows.groupBy("name").agg(F.max("n").alias("n"))

    log = CommitLog(spark, folder, "name string, n bigint", last, tail=3)
    for i in range(25):
        log.add([(f"t{i % 2}", i), ("both", i)])
        assert len(log.files()) <= 3
    again = CommitLog(spark, folder, "name string, n bigint", last, tail=3)
    assert _rows(again.records()) == [("both", 24), ("t0", 24), ("t1", 23)]
    assert len(again.files()) <= 3
    # An epoch whose first file never became complete does not count.
    import os

    os.makedirs(f"{folder}/{again._latest() + 1:08d}/base/_temporary")
    assert _rows(CommitLog(spark, folder, "name string, n bigint", last).records()) == _rows(again.records())


def _fact_rows(orders, customers, store, run):
    return SilverModel({"sales_order_header": orders, "sales_customer": customers, "store": store}, run).fact()
