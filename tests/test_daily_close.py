"""Days of sales that close a week later, over made-up order extracts."""

import datetime as dt
import tempfile
from decimal import Decimal

from salesmart import schemas as S
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.daily_close import read_late_orders, stream_daily_sales_close

# Order, revision, order date, total, day of January on which it was extracted.
EXTRACTS = [
    [(1, 1, "2024-01-01 00:00:00.0", "10.0000", 2), (1, 1, "2024-01-01 00:00:00.0", "10.0000", 2), (2, 3, "2024-01-01", "5.5", 2)],
    [(3, 1, "2024-01-02", "n/a", 3), (4, 1, None, "1", 3), (5, 1, "unknown", "1", 3)],
    [(2, 2, "2024-01-01", "7.5", 8), (6, 1, "2024-01-03", "2", 8)],  # an older revision that came last
    [(7, 1, "2024-01-01", "100", 9), (6, 2, "2024-01-03", None, 9)],  # too late by no more than an instant
    [(8, 1, "2024-01-04", "4", 10), (3, 2, "2024-01-02", "9", 10)],
    [(9, 1, "2024-01-01", "100", 11), (10, 1, "2024-01-11", "3", 11)],
]
PUBLISHED = {
    (dt.date(2024, 1, 1), 2, Decimal("17.5000")),
    (dt.date(2024, 1, 2), 1, None),
    (dt.date(2024, 1, 3), 1, None),
}
LATE = [3, 4, 5, 7, 9]


def _arrive(spark, landing, extracts):
    schema = S.bronze_schema("sales_order_header")
    for extract in extracts:
        rows = []
        for order, revision, day, total, extracted in extract:
            known = {"SalesOrderID": order, "RevisionNumber": revision, "OrderDate": day, "TotalDue": total, "ExtractedAt": dt.datetime(2024, 1, extracted)}
            rows.append(tuple(known.get(f.name) for f in schema))
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def _folders():
    return (tempfile.mkdtemp(prefix=f"{name}-") for name in ("landing", "warehouse", "checkpoint"))


def test_days_are_published_once_and_late_rows_set_aside(spark):
    landing, root, checkpoint = _folders()
    _arrive(spark, landing, EXTRACTS[:4])
    first = stream_daily_sales_close(spark, landing, Warehouse(spark, root), checkpoint)
    assert {tuple(r) for r in first.collect()} == {r for r in PUBLISHED if r[0].day == 1}
    _arrive(spark, landing, EXTRACTS[4:])
    wh = Warehouse(spark, root)
    rows = stream_daily_sales_close(spark, landing, wh, checkpoint, files_per_trigger=2).collect()
    assert len(rows) == len(PUBLISHED) and {tuple(r) for r in rows} == PUBLISHED
    assert sorted(r.SalesOrderID for r in read_late_orders(wh).collect()) == LATE


def test_one_batch_gives_the_same_days(spark):
    landing, root, checkpoint = _folders()
    _arrive(spark, landing, EXTRACTS)
    wh = Warehouse(spark, root)
    rows = stream_daily_sales_close(spark, landing, wh, checkpoint, files_per_trigger=100).collect()
    assert {tuple(r) for r in rows} == PUBLISHED
    assert sorted(r.SalesOrderID for r in read_late_orders(wh).collect()) == LATE


def test_an_extract_of_several_files_is_one_batch(spark):
    landing, root, checkpoint = _folders()
    wh = Warehouse(spark, root)
    for day in range(0, len(EXTRACTS), 2):
        for extract in reversed(EXTRACTS[day : day + 2]):  # files of one delivery come in any order
            _arrive(spark, landing, [[row] for row in extract])
        rows = stream_daily_sales_close(spark, landing, wh, checkpoint, files_per_trigger=None).collect()
    assert {tuple(r) for r in rows} == PUBLISHED
    assert sorted(r.SalesOrderID for r in read_late_orders(wh).collect()) == LATE
