"""States over time, snapshots and account scores, against hand-written rows and brute force."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from salesmart.plans import history, loading, stores
from salesmart.plans.model import SilverModel
from salesmart.plans.reports import account_rfm_scores
from salesmart.sources.bronze import read_all_bronze
from salesmart.sources.warehouse import Warehouse

RUN = dt.date(2025, 3, 4)


@pytest.fixture(scope="module")
def bronze(spark):
    return read_all_bronze(spark, data_dir("sf0.001"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _versions(bronze, rows):
    """Made-up versions (order, extract day, status, customer known) in the shape of the order extract."""
    orders = bronze["sales_order_header"]
    known = bronze["sales_customer"].agg(F.min("CustomerID")).first()[0]
    made = orders.sparkSession.createDataFrame(
        [(o, dt.datetime(2024, *day), s, known if ok else -5, "10.5") for o, day, s, ok in rows],
        "SalesOrderID bigint, ExtractedAt timestamp_ntz, Status int, CustomerID bigint, TotalDue string",
    )
    template = orders.where("OrderDate is not null and DueDate is not null").drop(*made.columns).limit(1)
    return made.crossJoin(template).select(orders.columns)


VERSIONS = [
    (1, (1, 5), 1, True), (1, (1, 9), 1, True), (1, (1, 9), 1, True), (1, (2, 3), 5, True), (1, (4, 1), 1, True),
    (2, (1, 31), 2, True), (2, (2, 1), 2, False), (2, (4, 2), 2, True), (3, (2, 2), 2, False),
]


def test_status_history(bronze):
    def day(m, d):
        return dt.datetime(2024, m, d)

    out = history.fact_sales_scd_history(_versions(bronze, VERSIONS), bronze["sales_customer"])
    assert _rows(out) == sorted([
        (1, 1, day(1, 5), day(2, 3), False), (1, 5, day(2, 3), day(4, 1), False), (1, 1, day(4, 1), None, True),
        (2, 2, day(1, 31), day(2, 1), False), (2, 2, day(4, 2), None, True),
    ], key=repr)


def test_month_end_order_book(bronze):
    out = history.month_end_order_book(_versions(bronze, VERSIONS), bronze["sales_customer"])
    found = [(r.month.month, r.Status, r.orders, float(r.order_value)) for r in out.collect()]
    assert sorted(found) == [(1, 1, 1, 10.5), (1, 2, 1, 10.5), (2, 5, 1, 10.5), (3, 5, 1, 10.5), (4, 1, 1, 10.5), (4, 2, 1, 10.5)]


def test_history_agrees_with_full_loads(bronze):
    orders, customers = bronze["sales_order_header"], bronze["sales_customer"]
    current = history.fact_sales_scd_history(orders, customers).where("is_current").select("SalesOrderID", "Status")
    assert _rows(current) == _rows(SilverModel(bronze, RUN).fact().select("SalesOrderID", "Status"))
    book = history.month_end_order_book(orders, customers)
    earlier = orders.where(F.col("ExtractedAt") < F.lit(dt.datetime(2023, 7, 1)))
    fact = SilverModel(bronze | {"sales_order_header": earlier}, RUN).fact()
    expected = fact.groupBy("Status").agg(F.count("*"), F.sum("TotalDue").cast("decimal(20,4)"))
    assert _rows(book.where("month = '2023-06-01'").drop("month")) == _rows(expected)


def test_account_scores(bronze):
    fact = SilverModel(bronze, RUN).fact()
    rows = account_rfm_scores(fact).collect()
    assert len(rows) == fact.select("AccountNumber").distinct().count()
    keys = {"recency_score": lambda r: -10**9 if r.recency_days is None else -r.recency_days, "frequency_score": lambda r: r.orders,
            "monetary_score": lambda r: -10**9 if r.revenue is None else r.revenue}
    for score, key in keys.items():
        values = [key(r) for r in rows]
        for r, value in zip(rows, values):
            assert r[score] == 1 + 5 * sum(v < value for v in values) // len(rows)


def test_store_changes(spark):
    ddl = "BusinessEntityID bigint, Name string"
    before = spark.createDataFrame([(5, "Foo"), (7, " foo"), (8, "Bar"), (9, None)], ddl)
    after = spark.createDataFrame([(2, "FOO"), (5, "Foo"), (7, "foo"), (9, "")], ddl)
    assert _rows(stores.store_survivor_changes(before, after)) == [(5, 5, 2), (7, 5, 2)]
    assert stores.store_survivor_changes(before, before).count() == 0
    changes = {r.BusinessEntityID: (r.change, r.changed_columns) for r in stores.snapshot_changes(before, after, "BusinessEntityID").collect()}
    assert changes == {2: ("added", None), 7: ("changed", ["Name"]), 8: ("removed", None), 9: ("changed", ["Name"])}


def test_merged_keys_point_at_the_kept_row(spark, bronze):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    fact = SilverModel(bronze, RUN).fact()
    wh.write("FactSales", fact)
    cards = bronze["credit_card"].where("length(CardNumber) = 14").select("CreditCardID", "CardNumber").collect()
    kept = {}
    for c in sorted(cards):
        kept.setdefault(c.CardNumber, c.CreditCardID)
    survivor = {c.CreditCardID: kept[c.CardNumber] for c in cards}
    expected = sorted((r.SalesOrderID, survivor.get(r.CreditCardID, r.CreditCardID)) for r in fact.collect())
    once = loading.repair_merged_fact_keys(wh, bronze, RUN)
    assert sorted((r.SalesOrderID, r.CreditCardID) for r in once.collect()) == expected
    assert _rows(loading.repair_merged_fact_keys(wh, bronze, RUN)) == _rows(once)
