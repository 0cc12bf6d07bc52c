"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = [
    "address",
    "credit_card",
    "sales_territory",
    "ship_method",
    "store",
    "person",
    "currency_rate",
    "sales_customer",
    "sales_order_header",
]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = normalized(got), normalized(expected)
    for a, b in zip(g, e):
        assert a == b, (a, b)
