"""Data-quality metrics of a table, in the long (entity, instance, name, value) form.

A profile is a list of ``Metric`` definitions. All plain metrics of a table
are computed in one aggregation (one scan, partial aggregation before a
single-row exchange); uniqueness needs a frequency table and is computed as
its own aggregation and unioned in. Values are DECIMAL(20,4) rounded half away
from zero; a metric whose input has no non-NULL value yields no row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.cleaning import cast_decimal
from salesmart.operators.frames import union_all

VALUE_TYPE = "decimal(20,4)"


@dataclass(frozen=True)
class Metric:
    """One metric: ``name`` is Size, Completeness, Minimum, Maximum, MinLength,
    MaxLength, CountDistinct or Uniqueness; ``columns`` are its inputs."""

    name: str
    columns: tuple[str, ...] = ()
    # When set, the input is first read as DECIMAL(precision, scale) so that
    # minimum and maximum compare numbers, not text.
    decimal: tuple[int, int] | None = None

    @property
    def entity(self) -> str:
        if not self.columns:
            return "Dataset"
        return "Multicolumn" if len(self.columns) > 1 else "Column"

    @property
    def instance(self) -> str:
        return ",".join(self.columns) if self.columns else "*"


def size() -> Metric:
    return Metric("Size")


def completeness(col: str) -> Metric:
    return Metric("Completeness", (col,))


def minimum(col: str, decimal: tuple[int, int] | None = None) -> Metric:
    return Metric("Minimum", (col,), decimal)


def maximum(col: str, decimal: tuple[int, int] | None = None) -> Metric:
    return Metric("Maximum", (col,), decimal)


def min_length(col: str) -> Metric:
    return Metric("MinLength", (col,))


def max_length(col: str) -> Metric:
    return Metric("MaxLength", (col,))


def count_distinct(*cols: str) -> Metric:
    return Metric("CountDistinct", tuple(cols))


def uniqueness(*cols: str) -> Metric:
    return Metric("Uniqueness", tuple(cols))


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _ratio(num: Column, den: Column) -> Column:
    """Exact decimal ratio (NULL when the denominator is 0)."""
    return F.try_divide(num.cast("decimal(20,0)"), den.cast("decimal(20,0)"))


def _input(m: Metric) -> Column:
    col = _c(m.columns[0])
    return cast_decimal(col, *m.decimal) if m.decimal else col


def _any_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | _c(c).isNotNull()
    return cond


def metric_expression(m: Metric) -> Column:
    """The aggregate expression computing one plain metric."""
    if m.name == "Size":
        return F.count(F.lit(1))
    if m.name == "Completeness":
        return _ratio(F.count(_c(m.columns[0])), F.count(F.lit(1)))
    if m.name == "Minimum":
        return F.min(_input(m))
    if m.name == "Maximum":
        return F.max(_input(m))
    if m.name == "MinLength":
        return F.min(F.length(_c(m.columns[0])))
    if m.name == "MaxLength":
        return F.max(F.length(_c(m.columns[0])))
    if m.name == "CountDistinct":
        if len(m.columns) == 1:
            return F.count_distinct(_c(m.columns[0]))
        # Distinct tuples among rows not wholly NULL; NULL equals NULL inside a tuple.
        tup = F.when(_any_not_null(m.columns), F.struct(*[_c(c) for c in m.columns]))
        return F.count_distinct(tup)
    raise ValueError(f"not a plain metric: {m.name}")


def _row(m: Metric, value: Column) -> Column:
    return F.struct(
        F.lit(m.entity).alias("Entity"),
        F.lit(m.instance).alias("Instance"),
        F.lit(m.name).alias("Name"),
        value.try_cast(VALUE_TYPE).alias("Value"),
    )


def _uniqueness(df: DataFrame, m: Metric) -> DataFrame:
    """Values occurring exactly once, divided by the rows with a non-NULL value."""
    cols = list(m.columns)
    freq = df.where(_any_not_null(cols)).groupBy(*[_c(c) for c in cols]).agg(F.count(F.lit(1)).alias("n"))
    value = _ratio(F.count_if(F.col("n") == 1), F.sum("n"))
    return freq.agg(value.alias("v")).select(F.inline(F.array(_row(m, F.col("v")))))


def profile_table(df: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Run metrics over a whole table: rows ``(Entity, Instance, Name, Value)``."""
    plain = [m for m in metrics if m.name != "Uniqueness"]
    parts = []
    if plain:
        aggs = df.agg(*[metric_expression(m).alias(f"_m{i}") for i, m in enumerate(plain)])
        rows = [_row(m, F.col(f"_m{i}")) for i, m in enumerate(plain)]
        parts.append(aggs.select(F.inline(F.array(*rows))))
    for m in metrics:
        if m.name == "Uniqueness":
            parts.append(_uniqueness(df, m))
    out = union_all(parts)
    return out.where(F.col("Value").isNotNull())


def tag_metrics(metrics: DataFrame, table_name: str, status: str, run_date: _dt.date) -> DataFrame:
    """Prefix a profile with its table and status and stamp the run date."""
    return metrics.select(
        F.lit(table_name).alias("TableName"),
        F.lit(status).alias("Status"),
        "Entity",
        "Instance",
        "Name",
        "Value",
        F.lit(run_date).cast("date").alias("CreatedAt"),
    )
