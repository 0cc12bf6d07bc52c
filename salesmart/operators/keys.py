"""Duplicate detection, key maps and key repair.

A duplicate group is the set of rows sharing a business value (a cleaned
store name, a card number). The survivor of a group is its smallest primary
key. All group work is done with ``groupBy().agg(min)``, which combines
partially before the shuffle, and a join back; a window over the business
value would put a hot value (one name holding a third of the rows) into a
single task's buffer. The join back has one group row per value on its
right side, so a hot value on the left is a skewed partition that adaptive
execution splits across tasks (or the group side is broadcast when small).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import checkpoint_root

# Join keys over which rows without a foreign key are dealt.
NULL_SPREAD = 10_000


def group_smallest(df: DataFrame, key: str, cols: Sequence[str], null_group: bool = True) -> DataFrame:
    """One row per group of ``cols``: the group's smallest ``key`` and its size.

    With ``null_group`` all rows whose value is NULL form one group; without
    it they are left out, as NULL never equals NULL.
    """
    src = df if null_group else df.dropna(subset=list(cols))
    return src.groupBy(*cols).agg(
        F.min(key).alias("smallest"),
        F.count(F.lit(1)).alias("group_size"),
    )


def duplicate_rows(df: DataFrame, key: str, col: str, null_group: bool = False) -> DataFrame:
    """Every member of a group of two or more rows, with ``smallest`` and ``group_size``."""
    groups = (
        group_smallest(df, key, [col], null_group)
        .where(F.col("group_size") > 1)
        .withColumnRenamed(col, "_grp")
    )
    return df.join(groups, df[col].eqNullSafe(groups["_grp"]), "inner").drop("_grp")


def duplicate_key_map(df: DataFrame, key: str, col: str, null_group: bool = False) -> DataFrame:
    """One row ``(key, col, smallest)`` for every duplicate that loses to its group's smallest key.

    ``null_group=False`` is the raw rule (NULL values never match);
    ``null_group=True`` makes all NULL values one group.
    """
    members = duplicate_rows(df.select(key, col), key, col, null_group)
    return members.where(F.col(key) != F.col("smallest")).select(key, col, "smallest")


def dedup_by_key(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Keep, per group of ``cols`` (NULLs form one group), only the row with the smallest ``key``.

    The survivors are found by a partial-combining aggregation and kept with a
    semi join on ``(cols, key)``; hashing on the key as well spreads a hot
    group across partitions.
    """
    groups = [F.col(f"`{c}`").alias(f"_g{i}") for i, c in enumerate(cols)]
    winners = df.groupBy(*groups).agg(F.min(key).alias("_k"))
    cond = [df[f"`{c}`"].eqNullSafe(winners[f"_g{i}"]) for i, c in enumerate(cols)]
    return df.join(winners, cond + [df[key] == winners["_k"]], "left_semi")


def reduce_key_map(key_map: DataFrame, key: str = "BusinessEntityID", target: str = "smallest") -> DataFrame:
    """One replacement per key: the least target recorded for it in any run."""
    return key_map.groupBy(key).agg(F.min(target).alias(target))


def _spread_nulls(df: DataFrame, fk: str, row_key: str | None) -> Column:
    """Zero for rows with a key. NULL keys match nothing, so each row gets one of many other numbers.

    Joined to a constant zero next to the key, it deals out rows without a key
    over all partitions instead of sending them to one. Only the row's own key is
    read for that, so that scans stay narrow.
    """
    return F.when(df[fk].isNull(), F.pmod(F.xxhash64(df[row_key or df.columns[0]]), F.lit(NULL_SPREAD)) + 1).otherwise(F.lit(0))


def remap_foreign_key(
    df: DataFrame,
    fk: str,
    key_map: DataFrame,
    key: str = "BusinessEntityID",
    target: str = "smallest",
    row_key: str | None = None,
) -> DataFrame:
    """Rewrite ``fk`` through a key map, one hop. Unmapped and NULL keys pass through.

    The map is reduced to one row per key first, so the left join never
    multiplies rows. ``row_key`` names the column that tells rows apart, the first one by default.
    """
    reduced = reduce_key_map(key_map, key, target).select(
        F.col(key).alias("_map_key"), F.col(target).alias("_map_target"), F.lit(0).cast("bigint").alias("_keyed")
    )
    cols = df.columns
    filled = F.coalesce(df[fk], F.lit(0)) == reduced["_map_key"]
    joined = df.join(reduced, filled & (_spread_nulls(df, fk, row_key) == reduced["_keyed"]), "left")
    return joined.select(
        *[F.coalesce(F.col("_map_target"), df[fk]).alias(fk) if c == fk else df[c] for c in cols]
    )


def dimension_lookup(
    fact: DataFrame, dim: DataFrame, fk: str, pk: str, aliases: dict[str, str], row_key: str | None = None
) -> DataFrame:
    """Left join that adds renamed dimension attributes; the fact's row count is kept.

    ``aliases`` maps dimension column to output name. The dimension must be
    unique on ``pk``. ``row_key`` names the column that tells fact rows apart, the first one by default.
    """
    tag = f"_lk_{fk}"
    side = dim.select(F.col(pk).alias(tag), *[F.col(f"`{c}`").alias(a) for c, a in aliases.items()], F.lit(0).cast("bigint").alias("_keyed"))
    filled = F.coalesce(fact[fk], F.lit(0)) == side[tag]
    return fact.join(side, filled & (_spread_nulls(fact, fk, row_key) == side["_keyed"]), "left").drop(tag, "_keyed")


def resolve_key_chains(
    edges: DataFrame,
    key: str = "BusinessEntityID",
    parent: str = "parent",
) -> DataFrame:
    """Follow ``key -> parent`` mappings to each key's final survivor.

    Returns ``(key, survivor, hops)`` for every key with a mapping. Pointer
    doubling: each round every key jumps to its current target's target and
    adds that target's hop count, so a chain of length n resolves in about
    log2(n) rounds of one shuffle join each. The loop ends when no pointer
    moved; only the longest chain's length reaches the driver. Each round is
    written to the session's checkpoint folder, which cuts the lineage and
    survives lost executors. A key with several parents follows the least. A
    chain longer than the number of mappings is a cycle, which is an error.
    """
    checkpoint_root(edges.sparkSession)
    edges = reduce_key_map(edges, key, parent).checkpoint(eager=True)
    mappings = edges.count()
    state = edges.select(F.col(key), F.col(parent).alias("survivor"), F.lit(1).cast("bigint").alias("hops"))
    while True:
        nxt = state.select(
            F.col(key).alias("_via"), F.col("survivor").alias("_next"), F.col("hops").alias("_more")
        )
        stepped = (
            state.join(nxt, state["survivor"] == nxt["_via"], "left")
            .select(
                F.col(key),
                F.coalesce(F.col("_next"), F.col("survivor")).alias("survivor"),
                (F.col("hops") + F.coalesce(F.col("_more"), F.lit(0))).alias("hops"),
                F.col("_next").isNotNull().alias("_moved"),
            )
            .checkpoint(eager=True)
        )
        state = stepped.drop("_moved")
        longest = stepped.where(F.col("_moved")).agg(F.max("hops")).first()[0]
        if longest is None:
            return state
        if longest > mappings:
            raise ValueError("key chains do not end; the mappings contain a cycle")


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Global ascending order by ``key`` (range-partitioned, then sorted in each partition).

    Stored tables carry no order, so loads sort only on request; a sort costs
    a full shuffle.
    """
    return df.orderBy(F.col(key).asc())
