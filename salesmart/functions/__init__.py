"""Column-level cleaning functions, all built from Spark's JVM-side functions."""

from salesmart.functions.cleaning import (
    capitalize_column_names,
    cast_date,
    cast_decimal,
    clamp_range,
    drop_columns,
    fill_default,
    filter_by_length,
    require_not_null,
    select_columns,
    stamp_load_date,
    title_case,
    trim_text,
    upper_case,
)

__all__ = [
    "capitalize_column_names",
    "cast_date",
    "cast_decimal",
    "clamp_range",
    "drop_columns",
    "fill_default",
    "filter_by_length",
    "require_not_null",
    "select_columns",
    "stamp_load_date",
    "title_case",
    "trim_text",
    "upper_case",
]
