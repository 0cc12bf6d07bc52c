"""Duplicate maps, dedup, key repair and key chains, checked against brute force."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.operators import keys as K


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_duplicate_key_map_raw_and_grouped_nulls(spark):
    df = spark.createDataFrame([(1, "A"), (2, "A"), (3, "a"), (4, None), (5, None)], "id bigint, name string")
    assert _rows(K.duplicate_key_map(df, "id", "name")) == [(2, "A", 1)]
    grouped = K.duplicate_key_map(df, "id", "name", null_group=True)
    assert _rows(grouped) == [(2, "A", 1), (5, None, 4)]


def test_remap_foreign_key_one_hop_and_row_count(spark):
    key_map = spark.createDataFrame([(5, 3), (5, 3), (3, 1)], "BusinessEntityID bigint, smallest bigint")
    fact = spark.createDataFrame([(10, 5), (11, 3), (12, 9), (13, None)], "o bigint, fk bigint")
    out = K.remap_foreign_key(fact, "fk", key_map)
    assert _rows(out) == [(10, 3), (11, 1), (12, 9), (13, None)]


def test_remap_with_empty_map_is_identity(spark):
    key_map = spark.createDataFrame([], "BusinessEntityID bigint, smallest bigint")
    fact = spark.createDataFrame([(10, 5), (11, None)], "o bigint, fk bigint")
    assert _rows(K.remap_foreign_key(fact, "fk", key_map)) == [(10, 5), (11, None)]


def test_dedup_keeps_smallest_key_and_groups_nulls(spark):
    df = spark.createDataFrame(
        [(3, "x", "c"), (1, "x", "a"), (2, "y", "b"), (7, None, "n1"), (6, None, "n2")], "id bigint, k string, v string"
    )
    assert _rows(K.dedup_by_key(df, "id", ["k"])) == [(1, "x", "a"), (2, "y", "b"), (6, None, "n2")]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.sampled_from(["a", "b", "c", None])), max_size=40, unique_by=lambda t: t[0]))
def test_dedup_matches_brute_force_under_any_partitioning(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, k string")
    best = {}
    for i, k in rows:
        best[k] = min(best.get(k, i), i)
    expected = sorted((i, k) for k, i in best.items())
    for n in (1, 3):
        assert _rows(K.dedup_by_key(df.repartition(n), "id", ["k"])) == expected


def test_resolve_key_chains_against_brute_force(spark):
    random.seed(7)
    edges, ids = [], list(range(1, 400))
    random.shuffle(ids)
    # Chains of random length: each id points at the id placed before it in its chain.
    pos = 0
    while pos < len(ids):
        length = random.randint(1, 40)
        chain = ids[pos : pos + length]
        edges += [(chain[i], chain[i - 1]) for i in range(1, len(chain))]
        pos += length
    df = spark.createDataFrame(edges, "BusinessEntityID bigint, parent bigint")
    parent = dict(edges)

    def follow(k):
        hops = 0
        while k in parent:
            k, hops = parent[k], hops + 1
        return k, hops

    expected = sorted((k, *follow(k)) for k in parent)
    assert _rows(K.resolve_key_chains(df)) == expected


def test_sort_by_key_orders_globally(spark):
    df = spark.createDataFrame([(i,) for i in random.Random(3).sample(range(1000), 300)], "k bigint").repartition(7)
    got = [r.k for r in K.sort_by_key(df, "k").collect()]
    assert got == sorted(got)


def test_hot_name_holding_a_third_of_rows(spark):
    # One cleaned name holds a third of the stores (in several spellings); the rest are unique.
    from pyspark.sql import functions as F

    from salesmart.plans.silver import dim_store, store_duplicate_map

    n = 3000
    rows = [(i, (" hot SHOP " if i % 2 else "Hot Shop") if i % 3 == 0 else f"store {i}", "2020-01-01") for i in range(1, n + 1)]
    store = spark.createDataFrame(rows, "BusinessEntityID bigint, Name string, ModifiedDate string")
    key_map = store_duplicate_map(store)
    hot_ids = [i for i in range(1, n + 1) if i % 3 == 0]
    assert key_map.count() == len(hot_ids) - 1
    assert key_map.where(F.col("smallest") != min(hot_ids)).count() == 0
    kept = dim_store(store.repartition(5), __import__("datetime").date(2025, 1, 1))
    assert kept.count() == n - len(hot_ids) + 1
