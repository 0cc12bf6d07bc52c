"""Upsert semantics and quality metrics."""

import datetime as dt
from decimal import Decimal

from salesmart.operators import metrics as M
from salesmart.operators.upsert import one_row_per_key, upsert_by_key
from salesmart.plans.profiles import profile


def test_upsert_replaces_whole_rows_and_keeps_others(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    batch = spark.createDataFrame([(2, None), (3, "c")], "k bigint, v string")
    out = upsert_by_key(stored, batch, "k")
    assert sorted(out.collect()) == sorted([(1, "a"), (2, None), (3, "c")])
    again = upsert_by_key(out, batch, "k")
    assert sorted(again.collect()) == sorted(out.collect())


def test_one_row_per_key_prefers_order_column(spark):
    df = spark.createDataFrame([(1, 1, "old"), (1, 2, "new"), (2, 1, "x")], "k bigint, seq int, v string")
    assert sorted(one_row_per_key(df, "k", ["seq"]).collect()) == [(1, 2, "new"), (2, 1, "x")]


def _metric(df, metric):
    rows = M.profile_table(df, [metric]).collect()
    return rows[0].Value if rows else None


def test_uniqueness_and_count_distinct(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "x string")
    assert _metric(df, M.uniqueness("x")) == Decimal("0.3333")
    pairs = spark.createDataFrame([(1, None), (1, 2), (None, None)], "a int, b int")
    assert _metric(pairs, M.count_distinct("a", "b")) == Decimal("2.0000")


def test_metric_without_input_yields_no_row(spark):
    df = spark.createDataFrame([(None,), (None,)], "x string")
    assert _metric(df, M.max_length("x")) is None
    assert _metric(df, M.completeness("x")) == Decimal("0.0000")


def test_empty_person_profile_is_size_zero(spark):
    empty = spark.createDataFrame(
        [],
        "BusinessEntityID bigint, PersonType string, Title string, FirstName string, MiddleName string, LastName string",
    )
    rows = profile("person", empty, dt.date(2025, 1, 2)).collect()
    assert [(r.Name, r.Value) for r in rows] == [("Size", Decimal("0.0000"))]


def test_profile_labels_and_rounding(spark):
    df = spark.createDataFrame([(1, "2"), (2, "2.00005"), (3, None)], "id int, ShipBase string")
    rows = M.profile_table(df, [M.completeness("ShipBase"), M.maximum("ShipBase", (10, 4)), M.size()]).collect()
    got = {(r.Entity, r.Instance, r.Name): r.Value for r in rows}
    assert got == {
        ("Column", "ShipBase", "Completeness"): Decimal("0.6667"),
        ("Column", "ShipBase", "Maximum"): Decimal("2.0001"),
        ("Dataset", "*", "Size"): Decimal("3.0000"),
    }
