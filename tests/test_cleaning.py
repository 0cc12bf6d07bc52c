"""Edge cases of the column cleaning rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions import cleaning as C


def _one(spark, values, expr, ddl="x string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    assert _one(spark, ["  a b  ", "\ta\t", " a ", None], C.trim_text) == ["a b", "\ta\t", " a ", None]


def test_title_case(spark):
    assert _one(spark, ["o'NEIL mary-ann", "III", " 1 MAIN st ", ""], C.title_case) == [
        "O'neil Mary-ann",
        "Iii",
        " 1 Main St ",
        "",
    ]


def test_clamp_keeps_null(spark):
    got = _one(spark, [-1, 0, 6, 13, None], lambda c: C.clamp_range(c, 1, 12), "x int")
    assert got == [1, 1, 6, 12, None]


def test_fill_default_keeps_empty(spark):
    assert _one(spark, [None, ""], lambda c: C.fill_default(c, "Mx.")) == ["Mx.", ""]


def test_cast_decimal_rounds_half_away_and_nulls_bad_values(spark):
    got = _one(
        spark,
        ["1.00005", "-1.00005", "999999.99995", " 12.5 ", "1,250.00", "n/a", "0,79", None],
        lambda c: C.cast_decimal(c, 10, 4),
    )
    assert got == [Decimal("1.0001"), Decimal("-1.0001"), None, Decimal("12.5000"), None, None, None, None]


def test_cast_date_leading_iso_date(spark):
    got = _one(spark, ["2011-05-31 00:00:00.0", "junk", "unknown", "2011-02-30", " 2011-05-31", None], C.cast_date)
    assert got == [dt.date(2011, 5, 31), None, None, None, None, None]


def test_filter_by_length_and_require_not_null(spark):
    df = spark.createDataFrame([("a" * 13,), ("a" * 14,), ("a" * 15,), (None,)], "x string")
    assert [r.x for r in C.filter_by_length(df, "x", 14).collect()] == ["a" * 14]
    df2 = spark.createDataFrame([(None,), ("   ",)], "x string")
    assert [r.x for r in C.require_not_null(df2, ["x"]).collect()] == ["   "]


def test_capitalize_column_names(spark):
    df = spark.createDataFrame([(1,)], "tableNAME int")
    assert C.capitalize_column_names(df).columns == ["Tablename"]
