"""Upsert by primary key (slowly changing dimension, type 1)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, key: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Keep one row per key: the greatest by ``order_by``, ties broken on the other columns.

    A DataFrame has no arrival order, so without an explicit order column the
    choice is made on the row's own values (a row hash first, then the
    values), which keeps it deterministic.
    The window is partitioned by the primary key, which is unique or nearly
    so, and Spark limits each key's rows before the shuffle.
    """
    rest = [c for c in df.columns if c != key and c not in order_by]
    tiebreak = [F.xxhash64(*[F.col(f"`{c}`") for c in rest]).desc()] if rest else []
    order = [F.col(f"`{c}`").desc_nulls_last() for c in order_by] + tiebreak + [F.col(f"`{c}`").desc_nulls_last() for c in rest]
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def upsert_by_key(target: DataFrame, batch: DataFrame, key: str, touched: DataFrame | None = None) -> DataFrame:
    """Rows of ``target`` whose key is not in ``batch``, plus all of ``batch``.

    An incoming row replaces the whole stored row with its key; other stored
    rows stay; nothing is deleted. ``batch`` must hold one row per key. Both
    sides are shuffled on the key once; the result is idempotent: upserting
    the same batch again gives the same rows.

    ``touched`` names more keys whose stored rows go, as when the newest version
    of a row was rejected and the older one no longer holds.
    """
    kept = target.join((batch if touched is None else touched).select(key), key, "left_anti")
    return kept.unionByName(batch.select(*target.columns))
