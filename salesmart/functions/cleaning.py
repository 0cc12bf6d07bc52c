"""Scalar cleaning rules and the small table-shaping steps around them.

Every function returns a Spark ``Column`` or ``DataFrame`` built from
``pyspark.sql.functions``; nothing runs in Python per row, so the whole
cleaning step stays inside one whole-stage-codegen span next to the scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: ColumnOrName) -> Column:
    """Strip leading and trailing space characters; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def title_case(c: ColumnOrName) -> Column:
    """Upper-case the first character of each space-separated word, lower-case the rest.

    ``o'NEIL mary-ann`` becomes ``O'neil Mary-ann`` and ``III`` becomes ``Iii``.
    """
    return F.initcap(_col(c))


def upper_case(c: ColumnOrName) -> Column:
    return F.upper(_col(c))


def fill_default(c: ColumnOrName, default: str) -> Column:
    """Replace NULL with a default; empty strings stay."""
    return F.coalesce(_col(c), F.lit(default))


def clamp_range(c: ColumnOrName, lo: int, hi: int) -> Column:
    """Clamp to ``lo..hi`` keeping NULL as NULL (``least(greatest())`` would not)."""
    col = _col(c)
    return F.when(col < lo, F.lit(lo)).when(col > hi, F.lit(hi)).otherwise(col)


_LEADING_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def cast_date(c: ColumnOrName) -> Column:
    """DATE of the value's leading ``yyyy-MM-dd``; anything else gives NULL.

    Date and timestamp inputs are converted directly.
    """
    col = _col(c)
    return F.when(col.cast("string").rlike(_LEADING_DATE), F.substring(col.cast("string"), 1, 10).try_cast("date"))


def cast_decimal(c: ColumnOrName, precision: int, scale: int) -> Column:
    """Read as DECIMAL(p, s), rounding halves away from zero.

    Outer spaces are ignored; unparsable or oversized values give NULL instead
    of failing the job.
    """
    return F.trim(_col(c).cast("string")).try_cast(T.DecimalType(precision, scale))


def stamp_load_date(run_date: _dt.date) -> Column:
    """One load date for every row, injected by the caller so reruns repeat."""
    return F.lit(run_date).cast("date")


def select_columns(df: DataFrame, cols: Iterable[ColumnOrName]) -> DataFrame:
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop columns; absent ones are ignored."""
    return df.drop(*cols)


def require_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with NULL in any of ``cols``; blank strings survive."""
    return df.dropna(how="any", subset=list(cols))


def filter_by_length(df: DataFrame, col: str, n: int) -> DataFrame:
    """Keep rows whose value has exactly ``n`` characters (NULL is dropped)."""
    return df.where(F.length(F.col(col)) == n)


def capitalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to first letter upper, the rest lower."""
    return df.withColumnsRenamed({c: c[:1].upper() + c[1:].lower() for c in df.columns})
