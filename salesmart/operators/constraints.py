"""Warehouse constraints checked in Spark.

Parquet tables enforce neither NOT NULL nor PRIMARY KEY nor VARCHAR lengths,
so every load checks its cleaned rows against the table's declared rules and
quarantines offenders instead of storing them. Rule names are
``not_null:<column>``, ``unique:<key>`` and ``max_length:<column>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.schemas import SilverTable


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def row_rules(spec: SilverTable) -> list[tuple[str, Column]]:
    """Per-row rules in check order: (rule name, condition true when broken)."""
    rules = [(f"not_null:{spec.key}", _c(spec.key).isNull())]
    rules += [(f"not_null:{c}", _c(c).isNull()) for c in spec.not_null]
    rules += [
        (f"max_length:{c}", F.coalesce(F.length(_c(c)) > n, F.lit(False)))
        for c, n in spec.string_limits().items()
    ]
    return rules


def constraint_counts(df: DataFrame, spec: SilverTable) -> DataFrame:
    """One row per rule with the number of offending rows, zero counts included.

    ``unique:<key>`` counts rows beyond the first per non-NULL key value. All
    rules are counted in one aggregation.
    """
    rules = row_rules(spec)
    aggs = [F.count_if(cond).alias(f"_r{i}") for i, (_, cond) in enumerate(rules)]
    aggs.append((F.count(_c(spec.key)) - F.count_distinct(_c(spec.key))).alias("_u"))
    counts = df.agg(*aggs)
    names = [name for name, _ in rules] + [f"unique:{spec.key}"]
    cols = [f"_r{i}" for i in range(len(rules))] + ["_u"]
    rows = [
        F.struct(F.lit(spec.name).alias("table_name"), F.lit(n).alias("rule"), F.col(c).cast("bigint").alias("violations"))
        for n, c in zip(names, cols)
    ]
    return counts.select(F.inline(F.array(*rows)))


def flag_violations(df: DataFrame, spec: SilverTable, check_unique: bool = True) -> DataFrame:
    """Add ``rule``: the first rule a row breaks, or NULL for a clean row.

    Rows beyond the first per key value break ``unique:<key>``; the first is
    chosen on the row's own values (a 64-bit hash of the row, then the values
    themselves for the rare hash tie), so the choice does not depend on
    order and the sort compares one long in nearly every case. Callers whose
    keys are unique by construction pass ``check_unique=False`` and save the
    shuffle and sort by key.
    """
    rules = row_rules(spec)
    first = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        first = F.when(cond, F.lit(name)).otherwise(first)
    if not check_unique:
        return df.withColumn("rule", first)
    others = [c for c in df.columns if c != spec.key]
    order = [F.xxhash64(*[_c(c) for c in others]).desc()] + [_c(c).desc_nulls_last() for c in others]
    rn = F.row_number().over(Window.partitionBy(_c(spec.key)).orderBy(*order))
    unique_rule = F.when(_c(spec.key).isNotNull() & (rn > 1), F.lit(f"unique:{spec.key}"))
    return df.withColumn("rule", F.coalesce(first, unique_rule))


def split_quarantine(df: DataFrame, spec: SilverTable, check_unique: bool = True) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their ``rule``) of a cleaned batch."""
    flagged = flag_violations(df, spec, check_unique)
    clean = flagged.where(F.col("rule").isNull()).drop("rule")
    bad = flagged.where(F.col("rule").isNotNull())
    return clean, bad
