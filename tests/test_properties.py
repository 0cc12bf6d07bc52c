"""Edge cases of the silver transforms and properties of upserts, key repair and the view."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart import schemas as S
from salesmart.operators.keys import remap_foreign_key
from salesmart.operators.upsert import upsert_by_key
from salesmart.plans import gold
from salesmart.plans.silver import dim_address, dim_credit_card

RUN = dt.date(2025, 5, 6)


def test_dim_address_edge_rows(spark):
    raw = spark.createDataFrame(
        [(1, None, None, "x", 1, "p", "2020-01-01"), (2, "   ", None, " new city ", 1, "p", "2020-01-01"),
         (3, " 1 MAIN st ", " apt 2", "CITY", None, None, "junk")],
        S.BRONZE_SCHEMAS["address"],
    )
    got = {r.AddressID: (r.AddressLine1, r.AddressLine2, r.City, r.ModifiedDate) for r in dim_address(raw, RUN).collect()}
    assert got == {2: ("", None, "New City", RUN), 3: ("1 Main St", "Apt 2", "City", RUN)}


def test_dim_credit_card_keeps_smallest_id_per_number(spark):
    # Card numbers below are made up for the test.
    raw = spark.createDataFrame(
        [(5, "gold CARD", "11112222333344", 13, 2030, "2020-01-01 00:00:00.0"),
         (3, " travel", "11112222333344", 0, 2030, "2020-01-01"),
         (4, "x", "1111222233334", 5, 2030, "2020-01-01"),
         (6, None, None, 5, 2030, "2020-01-01")],
        S.BRONZE_SCHEMAS["credit_card"],
    )
    rows = dim_credit_card(raw, RUN).collect()
    assert [(r.CreditCardID, r.CardType, r.ExpMonth, r.ModifiedDate) for r in rows] == [(3, " Travel", 1, dt.date(2020, 1, 1))]


keys = st.integers(0, 30)
rows = st.lists(st.tuples(keys, st.sampled_from(["a", "b", None])), max_size=25)


@settings(max_examples=15, deadline=None)
@given(rows, rows)
def test_upsert_is_idempotent_and_keeps_one_row_per_key(spark, stored, batch):
    stored = list({k: (k, v) for k, v in stored}.values())
    batch = list({k: (k, v) for k, v in batch}.values())
    t = spark.createDataFrame(stored, "k bigint, v string")
    b = spark.createDataFrame(batch, "k bigint, v string")
    once = upsert_by_key(t, b, "k")
    twice = upsert_by_key(once, b, "k")
    got = sorted(once.collect(), key=repr)
    assert got == sorted(twice.collect(), key=repr)
    expected = {k: v for k, v in stored}
    expected.update({k: v for k, v in batch})
    assert sorted((r.k, r.v) for r in once.collect()) == sorted(expected.items(), key=lambda x: x[0])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(keys, keys), max_size=20), st.lists(st.one_of(st.none(), keys), max_size=30))
def test_remap_keeps_row_count_and_maps_one_hop(spark, pairs, fks):
    key_map = spark.createDataFrame(pairs, "BusinessEntityID bigint, smallest bigint")
    fact = spark.createDataFrame([(i, fk) for i, fk in enumerate(fks)], "o bigint, fk bigint")
    out = {r.o: r.fk for r in remap_foreign_key(fact, "fk", key_map).collect()}
    best = {}
    for k, v in pairs:
        best[k] = min(best.get(k, v), v)
    assert len(out) == len(fks)
    assert out == {i: (best.get(fk, fk) if fk is not None else None) for i, fk in enumerate(fks)}


def test_full_view_keeps_orders_whose_card_was_dropped(spark):
    empty = {n: spark.createDataFrame([], spec.schema) for n, spec in S.SILVER_TABLES.items()}
    fact = spark.createDataFrame(
        [(1, None, None, None, None, None, None, 77, None, "AC1", None, None, None, 5, None, None, None, None, None)],
        S.FACT_SALES.schema,
    )
    # A made-up card number for the test.
    cards = spark.createDataFrame([(78, "Gold", "12345678901234", 1, 2030, None)], S.DIM_CREDIT_CARD.schema)
    view = gold.full_view({**empty, "FactSales": fact, "DimCreditCard": cards})
    rows = view.collect()
    assert len(rows) == 1 and rows[0].CreditCardID == 77 and rows[0].CreditCardNumber is None
    assert len(view.columns) == 56 and view.columns[19] == "BillToAdressLine1"
    assert view.where(F.col("CreditCardType").isNotNull()).count() == 0
