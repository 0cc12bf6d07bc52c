"""Bronze extracts: one Parquet file or folder per operational table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import BRONZE_TABLES


def bronze_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_bronze(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one bronze table with the schema stored in its Parquet footer.

    Read errors propagate: a missing extract fails the job where it is read,
    not later where its absence would be confusing.
    """
    return spark.read.parquet(bronze_path(root, table))


def read_all_bronze(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_bronze(spark, root, t) for t in BRONZE_TABLES}
