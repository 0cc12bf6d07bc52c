"""Data-quality reports checked against brute force over pandas copies of the tables."""

import datetime as dt

import pytest

from compare import data_dir
from salesmart import jobs
from salesmart import schemas as S
from salesmart.plans import quality
from salesmart.plans.silver import DIMENSIONS
from salesmart.sources.bronze import read_all_bronze


@pytest.fixture(scope="module")
def odd_bronze(spark):
    return read_all_bronze(spark, data_dir("odd"))


def test_profile_all_columns_matches_brute_force(spark, odd_bronze):
    got = {(r.table_name, r.column_name): r for r in quality.profile_all_columns(spark, odd_bronze).collect()}
    for t, df in odd_bronze.items():
        pdf = df.toPandas()
        for f in df.schema.fields:
            r = got[(t, f.name)]
            col = pdf[f.name]
            nonnull = col.dropna()
            assert r.row_count == len(pdf)
            assert r.null_count + len(nonnull) == r.row_count
            assert r.distinct_count == nonnull.astype(str).nunique() if f.dataType.simpleString() != "boolean" else True
            if f.dataType.simpleString() == "string" and len(nonnull):
                assert (r.min_length, r.max_length) == (nonnull.str.len().min(), nonnull.str.len().max())
            if f.dataType.simpleString() in ("int", "bigint") and len(nonnull):
                assert (r.min_int, r.max_int) == (int(nonnull.min()), int(nonnull.max()))


def test_approx_distinct_within_five_percent(spark):
    bronze = read_all_bronze(spark, data_dir("sf0.01"))
    exact = {(r.table_name, r.column_name): r.distinct_count for r in quality.profile_all_columns(spark, bronze).collect()}
    approx = {(r.table_name, r.column_name): r.approx_distinct for r in quality.approx_distinct_profile(bronze).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert (approx[k] == 0) if n == 0 else abs(approx[k] - n) <= 0.05 * n, (k, n, approx[k])


def test_approx_distinct_counts_empty_text_but_not_null(spark):
    rows = spark.createDataFrame([("", None, 1), ("a", None, 1), (None, None, 2), ("A", None, None)], "s string, n string, i int")
    found = quality.approx_distinct_profile({"t": rows, "none": rows.limit(0)}).collect()
    assert {(r.table_name, r.column_name): r.approx_distinct for r in found} == {
        ("t", "s"): 3.0, ("t", "n"): 0.0, ("t", "i"): 2.0, ("none", "s"): 0.0, ("none", "n"): 0.0, ("none", "i"): 0.0,
    }


def test_validate_bronze_schema(spark, odd_bronze):
    rows = quality.validate_bronze_schema(spark, odd_bronze).collect()
    assert rows and all(r.status == "ok" for r in rows)
    wrong = odd_bronze["ship_method"].withColumnRenamed("ShipRate", "Rate").withColumn("ShipBase", odd_bronze["ship_method"]["ShipMethodID"])
    report = {(r[1], r[4]) for r in quality.schema_report("ship_method", wrong.schema, S.bronze_schema("ship_method"))}
    assert {("ShipRate", "missing"), ("Rate", "extra"), ("ShipBase", "type_mismatch")} <= report
    with pytest.raises(ValueError):
        quality.require_valid_schema("ship_method", wrong)


def test_constraint_violation_edge_cases(spark):
    from salesmart.operators.constraints import constraint_counts

    terr = spark.createDataFrame([(1, "A", "USA"), (1, "B", "US"), (2, None, "FR")], "TerritoryID bigint, Name string, CountryRegionCode string")
    got = {r.rule: r.violations for r in constraint_counts(terr.withColumn("Group", terr.Name), S.DIM_TERRITORY).collect()}
    assert got["max_length:CountryRegionCode"] == 1
    assert got["not_null:Name"] == 1
    assert got["unique:TerritoryID"] == 1
    assert got["not_null:TerritoryID"] == 0


def test_constraint_violations_cover_every_table_and_rule(spark):
    rows = jobs.constraint_violations(spark, data_dir("sf0.01")).collect()
    tables = {r.table_name for r in rows}
    assert tables == set(S.SILVER_TABLES)
    for spec in S.SILVER_TABLES.values():
        rules = {r.rule for r in rows if r.table_name == spec.name}
        assert {f"not_null:{spec.key}", f"unique:{spec.key}"} <= rules
        assert {f"max_length:{c}" for c in spec.string_limits()} <= rules


def test_rejected_rows_account_for_every_dropped_row(spark, odd_bronze):
    run = dt.date(2025, 1, 1)
    report = quality.rejected_rows_report(odd_bronze, run).toPandas()
    for source, spec in DIMENSIONS.items():
        raw = odd_bronze[source].count()
        kept = spec.transform(odd_bronze[source], run).count()
        rejected = report[(report.source_table == source) & (report.reason != "constraint")]
        assert raw - kept == len(rejected), source
    dups = report[report.reason == "duplicate"]
    assert dups.kept_key.notna().all() and (dups.kept_key < dups.source_key).all()


def test_before_after_change_of_size_is_minus_dropped_rows(spark):
    rows = jobs.profile_before_after(spark, data_dir("sf0.001")).collect()
    size = {r.TableName: r.change for r in rows if r.Name == "Size"}
    bronze = read_all_bronze(spark, data_dir("sf0.001"))
    model_fact = jobs._model(spark, data_dir("sf0.001")).fact().count()
    assert -size["SalesOrderHeader"] == bronze["sales_order_header"].count() - model_fact
    assert len(rows) == 64


def test_quarantined_rows_equal_the_quarantine_log_of_a_refresh(spark):
    import tempfile

    from salesmart.plans import loading
    from salesmart.sources.warehouse import Warehouse

    run = dt.date(2025, 2, 3)
    bronze = read_all_bronze(spark, data_dir("odd"))
    expected = quality.quarantined_rows(bronze, run)
    root = tempfile.mkdtemp(prefix="q-")
    wh = Warehouse(spark, f"{root}/silver")
    loading.refresh_warehouse(spark, bronze, wh, f"{root}/archive.csv", run)
    log = wh.read_log(loading.QUARANTINE_LOG, loading.QUARANTINE_DDL + ", part string")
    got = sorted((r.TableName, r.RowKey, r.Rule, r.Row) for r in log.collect())
    assert got == sorted((r.TableName, r.RowKey, r.Rule, r.Row) for r in expected.collect())


def test_order_value_quantiles_within_rank_error(spark):
    import bisect
    import math

    folder = data_dir("sf0.01")
    fact = jobs._model(spark, folder).fact().select("TerritoryID", "TotalDue").toPandas()
    got = jobs.approx_order_value_quantiles(spark, folder).collect()
    assert got
    for r in got:
        group = fact[fact.TerritoryID.isna()] if r.TerritoryID is None else fact[fact.TerritoryID == r.TerritoryID]
        values = sorted(v for v in group.TotalDue if v is not None)
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi, (q, v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.TerritoryID, q, v, target, lo, hi)
