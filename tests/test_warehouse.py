"""Loads, refreshes, the gold view and the streaming loaders against a real warehouse folder."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import data_dir
from salesmart import jobs
from salesmart import schemas as S
from salesmart.plans import gold, loading
from salesmart.plans.model import SilverModel
from salesmart.sources.archive import read_key_map, read_key_map_archive
from salesmart.sources.bronze import read_all_bronze, read_bronze
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.orders import stream_extract_monitor, stream_fact_sales

RUN = dt.date(2025, 3, 4)


def _fresh(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    return Warehouse(spark, f"{root}/silver"), f"{root}/archive.csv"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_of_a_load_changes_nothing(spark):
    wh, archive = _fresh(spark)
    raw = read_bronze(spark, data_dir("odd"), "store")
    loading.archive_store_duplicates(raw, archive)
    loading.load_dimension(wh, "store", raw, RUN, "run1")
    first = _rows(wh.read("DimStore"))
    loading.archive_store_duplicates(raw, archive)
    loading.load_dimension(wh, "store", raw, RUN, "run2")
    assert _rows(wh.read("DimStore")) == first
    names = [r.Name for r in wh.read("DimStore").collect()]
    assert len(names) == len(set(names))


def test_archive_round_trip_keeps_spaces_and_reduces(spark):
    _, archive = _fresh(spark)
    key_map = spark.createDataFrame([(5, " a b ", 3), (3, " a b ", 1)], "BusinessEntityID bigint, Name string, smallest bigint")
    from salesmart.sources.archive import write_key_map_archive

    write_key_map_archive(key_map, archive)
    write_key_map_archive(key_map.where("BusinessEntityID = 5").withColumn("smallest", F.lit(2)), archive)
    assert sorted(r.Name for r in read_key_map_archive(spark, archive).collect()) == [" a b ", " a b ", " a b "]
    assert _rows(read_key_map(spark, archive)) == [(3, 1), (5, 2)]
    assert read_key_map(spark, archive + ".missing").count() == 0


def test_refresh_logs_before_and_after_and_feeds_the_view(spark):
    wh, archive = _fresh(spark)
    bronze = read_all_bronze(spark, data_dir("sf0.001"))
    metrics = loading.refresh_warehouse(spark, bronze, wh, archive, RUN)
    assert metrics.count() == 128
    assert {r.Status for r in metrics.select("Status").distinct().collect()} == {"Before", "After"}
    assert metrics.where(F.col("CreatedAt") != F.lit(RUN)).count() == 0
    tables = {n: wh.read(n, spec.schema) for n, spec in S.SILVER_TABLES.items()}
    view = gold.publish_full_view(spark, tables)
    assert len(view.columns) == 56
    assert view.count() == tables["FactSales"].count()
    assert spark.table(gold.VIEW_NAME).count() == view.count()
    # The stored tables equal the plan-only model of the same refresh.
    model = SilverModel(bronze, RUN).tables()
    for name in S.SILVER_TABLES:
        assert _rows(tables[name]) == _rows(model[name]), name
    # A second refresh leaves silver unchanged and logs the metrics again.
    loading.refresh_warehouse(spark, bronze, wh, archive, RUN)
    for name, spec in S.SILVER_TABLES.items():
        assert _rows(wh.read(name, spec.schema)) == _rows(tables[name]), name
    assert loading.read_metrics(wh).count() == 256


def test_quarantine_keeps_bad_rows_out(spark):
    wh, _ = _fresh(spark)
    raw = spark.createDataFrame(
        [(1, "Name", " usa ", "g", "1", "1", "1", "1", "x", "2020-01-01"), (2, None, "us", "g", "1", "1", "1", "1", "x", "2020-01-01"),
         (3, "Other", "fr", "g", "1", "1", "1", "1", "x", "2020-01-01")],
        S.BRONZE_SCHEMAS["sales_territory"],
    )
    loading.load_dimension(wh, "sales_territory", raw, RUN, "t")
    assert sorted(r.TerritoryID for r in wh.read("DimTerritory").collect()) == [3]
    q = wh.read_log(loading.QUARANTINE_LOG, loading.QUARANTINE_DDL + ", part string").collect()
    assert sorted((r.RowKey, r.Rule) for r in q) == [(1, "max_length:CountryRegionCode"), (2, "not_null:Name")]


def test_incremental_load_equals_full_load(spark):
    folder = data_dir("sf0.001")
    orders = read_bronze(spark, folder, "sales_order_header")
    customers = read_bronze(spark, folder, "sales_customer")
    wh, archive = _fresh(spark)
    loading.archive_store_duplicates(read_bronze(spark, folder, "store"), archive)
    cut = dt.datetime(2023, 6, 1)
    loading.incremental_fact_load(wh, orders.where(F.col("ExtractedAt") < cut), customers, archive, RUN, "a")
    assert loading.fact_high_water(wh) < cut
    out = loading.incremental_fact_load(wh, orders, customers, archive, RUN, "b")
    assert _rows(out) == _rows(SilverModel(read_all_bronze(spark, folder), RUN).fact())


def _land_extracts(folder, chunks):
    """Split the order extracts into files of consecutive extracts with increasing modification times."""
    landing = tempfile.mkdtemp(prefix="extracts-")
    table = pq.read_table(f"{folder}/sales_order_header.parquet")
    stamps = sorted(set(table.column("ExtractedAt").to_pylist()))
    per = -(-len(stamps) // chunks)
    paths = []
    for n, i in enumerate(range(0, len(stamps), per)):
        keep = set(stamps[i : i + per])
        mask = [s in keep for s in table.column("ExtractedAt").to_pylist()]
        path = os.path.join(landing, f"x-{n:04d}.parquet")
        pq.write_table(table.filter(mask), path)
        os.utime(path, (1_600_000_000 + n, 1_600_000_000 + n))
        paths.append(path)
    return landing


def test_stream_load_equals_batch_and_survives_restart(spark):
    folder = data_dir("sf0.001")
    landing = _land_extracts(folder, 6)
    wh, archive = _fresh(spark)
    loading.archive_store_duplicates(read_bronze(spark, folder, "store"), archive)
    customers = read_bronze(spark, folder, "sales_customer")
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    out = stream_fact_sales(spark, landing, customers, archive, wh, ckpt, RUN, files_per_trigger=2)
    expected = _rows(SilverModel(read_all_bronze(spark, folder), RUN).fact())
    assert _rows(out) == expected
    metrics_before = loading.read_metrics(wh).count()
    # Restarting from the checkpoint finds nothing new and changes nothing.
    out2 = stream_fact_sales(spark, landing, customers, archive, wh, ckpt, RUN, files_per_trigger=2)
    assert _rows(out2) == expected
    assert loading.read_metrics(wh).count() == metrics_before


def test_extract_monitor_independent_of_batching(spark):
    folder = data_dir("sf0.001")
    orders = read_bronze(spark, folder, "sales_order_header").toPandas()
    landing = _land_extracts(folder, 5)
    results = []
    for per_trigger in (1, 3):
        wh, _ = _fresh(spark)
        ckpt = tempfile.mkdtemp(prefix="ckpt-")
        results.append(_rows(stream_extract_monitor(spark, landing, wh, ckpt, files_per_trigger=per_trigger)))
    assert results[0] == results[1]
    # Brute force over the extracts in order.
    seen_rev = {}
    expected = []
    for ts, grp in sorted(orders.groupby("ExtractedAt"), key=lambda g: g[0]):
        ids = grp["SalesOrderID"]
        new = sum(1 for i in set(ids) if i not in seen_rev)
        revs = grp.groupby("SalesOrderID")["RevisionNumber"].max()
        stale = sum(1 for i, r in revs.items() if i in seen_rev and r < seen_rev[i])
        expected.append((ts.to_pydatetime(), len(grp), ids.nunique(), new, len(grp) - len(grp.drop_duplicates(["SalesOrderID"])), stale))
        for i, r in revs.items():
            seen_rev[i] = max(seen_rev.get(i, r), r)
    assert results[0] == sorted(expected)


def test_orphans_never_on_store_keys(spark):
    rows = {r.fk_column: r for r in jobs.orphan_foreign_keys(spark, data_dir("sf0.01")).collect()}
    assert len(rows) == 8 and rows["StoreID"].orphan_rows == 0


def test_repeated_load_token_adds_no_metrics(spark):
    folder = data_dir("sf0.001")
    wh, archive = _fresh(spark)
    loading.archive_store_duplicates(read_bronze(spark, folder, "store"), archive)
    orders = read_bronze(spark, folder, "sales_order_header")
    customers = read_bronze(spark, folder, "sales_customer")
    loading.load_fact(wh, orders, customers, archive, RUN, "batch-7")
    first = _rows(wh.read("FactSales"))
    n = loading.read_metrics(wh).count()
    loading.load_fact(wh, orders, customers, archive, RUN, "batch-7")
    assert _rows(wh.read("FactSales")) == first
    assert loading.read_metrics(wh).count() == n


def test_stream_resumes_after_a_stop_without_loss_or_doubling(spark):
    folder = data_dir("sf0.001")
    all_files = _land_extracts(folder, 6)
    landing = tempfile.mkdtemp(prefix="arriving-")
    names = sorted(os.listdir(all_files))
    wh, archive = _fresh(spark)
    loading.archive_store_duplicates(read_bronze(spark, folder, "store"), archive)
    customers = read_bronze(spark, folder, "sales_customer")
    ckpt = tempfile.mkdtemp(prefix="ckpt-")

    def arrive(batch_names):
        for n in batch_names:
            data = open(os.path.join(all_files, n), "rb").read()
            path = os.path.join(landing, n)
            with open(path, "wb") as out:
                out.write(data)
            st = os.stat(os.path.join(all_files, n))
            os.utime(path, (st.st_mtime, st.st_mtime))

    arrive(names[:3])
    stream_fact_sales(spark, landing, customers, archive, wh, ckpt, RUN, files_per_trigger=1)
    arrive(names[3:])
    out = stream_fact_sales(spark, landing, customers, archive, wh, ckpt, RUN, files_per_trigger=1)
    assert _rows(out) == _rows(SilverModel(read_all_bronze(spark, folder), RUN).fact())
    parts = {r.part for r in loading.read_metrics(wh).select("part").distinct().collect()}
    assert len(parts) == 2 * len(names)  # Before and After of each batch


def test_refresh_stops_at_the_first_table_with_a_bad_schema(spark):
    import pytest

    wh, archive = _fresh(spark)
    bronze = read_all_bronze(spark, data_dir("sf0.001"))
    bronze["ship_method"] = bronze["ship_method"].withColumnRenamed("ShipRate", "Rate")
    with pytest.raises(ValueError):
        loading.refresh_warehouse(spark, bronze, wh, archive, RUN)
    assert wh.exists("DimAddress") and wh.exists("DimCreditCard")
    assert not wh.exists("DimShipMethod") and not wh.exists("FactSales")


def test_extract_monitor_resumes_after_a_stop(spark):
    folder = data_dir("sf0.001")
    all_files = _land_extracts(folder, 6)
    names = sorted(os.listdir(all_files))
    landing = tempfile.mkdtemp(prefix="arriving-")

    def arrive(batch_names):
        for n in batch_names:
            src = os.path.join(all_files, n)
            dst = os.path.join(landing, n)
            with open(src, "rb") as inp, open(dst, "wb") as out:
                out.write(inp.read())
            st = os.stat(src)
            os.utime(dst, (st.st_mtime, st.st_mtime))

    wh, _ = _fresh(spark)
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    arrive(names[:2])
    stream_extract_monitor(spark, landing, wh, ckpt, files_per_trigger=1)
    arrive(names[2:])
    resumed = _rows(stream_extract_monitor(spark, landing, wh, ckpt, files_per_trigger=1))
    whole_wh, _ = _fresh(spark)
    whole = _rows(stream_extract_monitor(spark, all_files, whole_wh, tempfile.mkdtemp(prefix="ckpt-"), files_per_trigger=3))
    assert resumed == whole


def test_reading_a_log_shuffles_none_of_its_rows(spark):
    wh, _ = _fresh(spark)
    wh.append("Seen", spark.range(1000), "a")
    wh.append("Seen", spark.range(5), "b")
    wh.append("Seen", spark.range(7), "b")  # finished before, so it adds nothing
    log = wh.read_log("Seen", "id bigint, part string").where("part = 'a'")
    plan = log._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(attempt" not in plan
    assert log.count() == 1000 and wh.read_log("Seen", "id bigint, part string").count() == 1005
