"""Loads after failures and corrections: nothing is lost, doubled or left behind."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from salesmart.operators import keys as K
from salesmart.plans import loading
from salesmart.plans.model import SilverModel
from salesmart.plans.stores import store_key_closure
from salesmart.sources.archive import read_key_map, read_key_map_archive, write_key_map_archive
from salesmart.sources.bronze import read_all_bronze
from salesmart.sources.warehouse import Warehouse

RUN = dt.date(2025, 3, 4)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_part_of_a_failed_write_is_written_again(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    bad = spark.range(4).select(F.when(F.col("id") == 3, F.raise_error(F.lit("made up failure"))).otherwise(F.col("id")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="made up failure"):
        wh.append("Log", bad, "t1")
    # What a writer that died half way leaves behind.
    os.makedirs(f"{wh.root}/Log/part=t1/attempt=dead/_temporary", exist_ok=True)
    spark.range(2).coalesce(1).write.mode("append").parquet(f"{wh.root}/Log/part=t1/attempt=dead")
    for _ in range(2):
        Warehouse(spark, wh.root).append("Log", spark.range(4), "t1")
    assert _rows(wh.read_log("Log", "id bigint, part string")) == [(i, "t1") for i in range(4)]


def test_corrected_order_leaves_the_fact_as_in_a_full_load(spark):
    bronze = read_all_bronze(spark, data_dir("sf0.001"))
    orders = bronze["sales_order_header"]
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    archive = f"{tempfile.mkdtemp()}/archive.csv"
    loading.archive_store_duplicates(bronze["store"], archive)
    loading.incremental_fact_load(wh, orders, bronze["sales_customer"], archive, RUN, "a")
    one = wh.read("FactSales").agg(F.min("SalesOrderID")).first()[0]
    # A newer version of one order names a customer that does not exist.
    newer = orders.where(F.col("SalesOrderID") == one).limit(1).withColumns(
        {"CustomerID": F.lit(-5).cast("bigint"), "ExtractedAt": F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz")}
    )
    every = orders.unionByName(newer)
    out = loading.incremental_fact_load(wh, every, bronze["sales_customer"], archive, RUN, "b")
    full = SilverModel(bronze | {"sales_order_header": every}, RUN).fact()
    assert out.where(F.col("SalesOrderID") == one).count() == 0
    assert _rows(out) == _rows(full)


class _Stopping(Warehouse):
    """A warehouse whose writer fails at one step."""

    stop_at = ""

    def append(self, name, df, token):
        if self.stop_at and token.endswith(self.stop_at):
            raise RuntimeError("made up failure")
        super().append(name, df, token)


def test_a_stopped_refresh_resumes_where_it_stopped(spark):
    bronze = read_all_bronze(spark, data_dir("sf0.001"))
    root, archive = tempfile.mkdtemp(prefix="wh-"), f"{tempfile.mkdtemp()}/archive.csv"
    for stop_at, finished in (("ship_method-after", 2), ("store-before", 4), ("store-after", 4), ("", 8)):
        wh = _Stopping(spark, root)
        wh.stop_at = stop_at
        if stop_at:
            with pytest.raises(RuntimeError, match="made up"):
                loading.refresh_warehouse(spark, bronze, wh, archive, RUN, "nightly")
        else:
            metrics = loading.refresh_warehouse(spark, bronze, wh, archive, RUN, "nightly")
        assert loading.finished_tables(Warehouse(spark, root), RUN, "nightly") == loading.REFRESH_ORDER[:finished]
    assert metrics.count() == loading.read_metrics(wh).count() == 128
    pairs = _rows(read_key_map_archive(spark, archive))
    assert pairs and len(pairs) == len(set(pairs))
    model = SilverModel(bronze, RUN).tables()
    versions = {name: wh.paths(name) for name in model}
    for name, expected in model.items():
        assert _rows(wh.read(name)) == _rows(expected), name
    # Resuming a finished refresh changes nothing.
    loading.refresh_warehouse(spark, bronze, Warehouse(spark, root), archive, RUN, "nightly")
    again = Warehouse(spark, root)
    assert {name: again.paths(name) for name in model} == versions and _rows(read_key_map_archive(spark, archive)) == pairs


def test_rows_without_a_key_are_spread(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 4 == 0, F.col("id") % 50).alias("fk"))
    key_map = spark.createDataFrame([(4, 1), (8, 2), (0, 7)], "BusinessEntityID bigint, smallest bigint")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = K.remap_foreign_key(rows, "fk", key_map)
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id().alias("p")).count().collect()]
        looked_up = K.dimension_lookup(rows, key_map, "fk", "BusinessEntityID", {"smallest": "s"})
        assert looked_up.count() == 20_000 and looked_up.where("s is not null").count() == 600  # 3 of 25 keys
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])
    assert max(sizes) < 0.3 * 20_000
    new = {4: 1, 8: 2, 0: 7}
    assert _rows(out.where("fk is not null")) == sorted((i, new.get(i % 50, i % 50)) for i in range(0, 20_000, 4))
    assert out.where("fk is null").count() == 15_000


def test_archive_keeps_names_with_line_breaks(spark):
    archive = f"{tempfile.mkdtemp()}/archive.csv"
    names = ["Foo\nBar", "100%0A", "a\r\nb"]
    rows = [(10 + i, name, i + 1) for i, name in enumerate(names)]
    write_key_map_archive(spark.createDataFrame(rows, "BusinessEntityID bigint, Name string, smallest bigint"), archive)
    assert sorted(r.Name for r in read_key_map_archive(spark, archive).collect()) == sorted(names)
    assert _rows(read_key_map(spark, archive)) == [(10, 1), (11, 2), (12, 3)]


def test_chains_with_several_parents_and_cycles(spark):
    def chain(rows):
        return store_key_closure(spark.createDataFrame(rows, "BusinessEntityID bigint, smallest bigint"))

    assert _rows(chain([(5, 3), (5, 2), (3, 2)])) == [(3, 2, 1), (5, 2, 1)]
    with pytest.raises(ValueError, match="cycle"):
        chain([(1, 2), (2, 1), (9, 8)])
