"""As-of rates, similar names, revenue reconciliation and changed schemas. Names and rates here are made up."""

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from compare import data_dir
from salesmart import jobs
from salesmart.plans.currency import revenue_in_currencies
from salesmart.plans.stores import similar_store_names
from salesmart.sources.bronze import read_bronze


def test_orders_take_the_last_rate_up_to_their_day(spark):
    rates = [(1, "2024-01-05", "USD", "EUR", "0.9"), (2, "2024-01-05", "USD ", "EUR", "0.8"), (3, "2024-01-20", "USD", "EUR", None),
             (4, "2024-02-01", "USD", "EUR", "0.7"), (5, "2024-01-10", "USD", " GBP", "0.5"), (6, "2024-01-01", "EUR", "GBP", "9"), (7, None, "USD", "JPY", "150")]
    orders = [("2024-01-04", "10.01"), ("2024-01-05", "20.02"), ("2024-01-19", "1.5"), ("2024-01-19", "1.5"), ("2024-01-25", "4"), ("2024-02-01", "100"),
              ("2030-02-01", "7"), (None, "5"), ("2024-01-19", None)]
    typed = spark.createDataFrame(rates, "CurrencyRateID bigint, d string, FromCurrencyCode string, ToCurrencyCode string, r string").selectExpr(
        "CurrencyRateID", "cast(d as date) CurrencyRateDate", "FromCurrencyCode", "ToCurrencyCode", "cast(r as decimal(10,4)) AverageRate", "cast(r as decimal(10,4)) EndOfDayRate")
    fact = spark.createDataFrame(orders, "d string, t string").selectExpr("cast(d as date) OrderDate", "cast(t as decimal(10,4)) TotalDue")
    expected = {}
    for day, total in orders:
        if day and total:
            for currency in ("EUR", "GBP"):
                known = [(d, i, r) for i, d, source, target, r in rates if d and d <= day and source.strip() == "USD" and target.strip() == currency]
                rate = max(known)[2] if known else None
                row = expected.setdefault((dt.date.fromisoformat(day[:7] + "-01"), currency), [0, 0, None])
                row[0] += 1
                if rate:
                    row[1] += 1
                    row[2] = (row[2] or 0) + Decimal(total) * Decimal(rate)
    got = revenue_in_currencies(fact, typed)
    assert {tuple(r)[:2]: list(tuple(r)[2:]) for r in got.collect()} == expected
    assert got.schema["revenue"].dataType.simpleString() == "decimal(31,8)"


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_are_found_like_by_comparing_all(spark):
    names = ["Bike Shop", "Bkie Shop", " BIKE SHOP ", "Bike Shops", "Bikes Shops", "Bike  Shop", "A", "B", "Ab", "", " ", "Äb", "Straße", "Strasse", None, None, "Bike\tShop"]
    names += [f"Bike Store Number {i}" for i in range(0, 4000, 97)]
    store = spark.createDataFrame(list(enumerate(names, 5)), "BusinessEntityID bigint, Name string")
    cleaned = {}
    for i, name in enumerate(names, 5):
        if name is not None:
            cleaned.setdefault(" ".join(w[:1].upper() + w[1:].lower() for w in name.strip(" ").split(" ")), i)
    close = [(i, a, j, b, _distance(a.lower(), b.lower())) for a, i in cleaned.items() for b, j in cleaned.items() if i < j]
    got = similar_store_names(store)
    assert Counter(map(tuple, got.collect())) == Counter(r for r in close if r[4] in (1, 2))
    assert similar_store_names(store.limit(0)).count() == 0


def test_reconciled_orders_add_up(spark):
    folder = data_dir("sf0.01")
    rows = jobs.reconcile_revenue(spark, folder).collect()
    orders = read_bronze(spark, folder, "sales_order_header")
    assert sum(r.orders for r in rows) == orders.select("SalesOrderID").distinct().count()
    reported = {r.order_year: r.source_revenue for r in rows if r.outcome == "reported"}
    shown = jobs.sales_summary(spark, folder).groupBy("order_year").agg(F.sum("revenue")).collect()
    assert {year: revenue for year, revenue in shown} == reported
    assert len(rows) == len({(r.order_year, r.outcome) for r in rows}) and len({r.outcome for r in rows}) > 2
