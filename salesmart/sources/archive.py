"""The duplicate-key archive: CSV with a header, appended by every run.

Names keep their outer spaces; their line breaks are written as ``%0A`` and
``%0D`` (and ``%`` as ``%25``), so that every mapping is one line and files can
be split. Keys are read back as text, then converted to integers. The archive grows by one map
per run and is reduced to one replacement per key when read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.keys import reduce_key_map
from salesmart.sources.paths import read_or_empty

_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


_CODES = {"%": "%25", "\n": "%0A", "\r": "%0D"}


def _one_line(name: Column) -> Column:
    for character, code in _CODES.items():
        name = F.replace(name, F.lit(character), F.lit(code))
    return name


def _as_written(name: Column) -> Column:
    for character, code in reversed(_CODES.items()):
        name = F.replace(name, F.lit(code), F.lit(character))
    return name


def write_key_map_archive(key_map: DataFrame, path: str) -> None:
    """Append one run's map (key, name, smallest) to the archive."""
    text = [name for name, kind in key_map.dtypes if kind == "string"]
    key_map.withColumns({name: _one_line(F.col(name)) for name in text}).write.mode("append").options(**_CSV_OPTIONS).csv(path)


def read_key_map_archive(
    spark: SparkSession, path: str, key: str = "BusinessEntityID", name: str = "Name"
) -> DataFrame:
    """All archived rows as text; a missing archive is an empty map."""
    schema = f"`{key}` string, `{name}` string, smallest string"
    rows = read_or_empty(spark, schema, lambda: spark.read.schema(schema).options(**_CSV_OPTIONS).csv(path))
    return rows.withColumn(name, _as_written(F.col(name)))


def read_key_map(spark: SparkSession, path: str, key: str = "BusinessEntityID") -> DataFrame:
    """One replacement per key: the least ``smallest`` recorded in any run."""
    raw = read_key_map_archive(spark, path, key)
    typed = raw.select(
        F.col(key).try_cast("bigint").alias(key), F.col("smallest").try_cast("bigint").alias("smallest")
    ).dropna()
    return reduce_key_map(typed, key, "smallest")
