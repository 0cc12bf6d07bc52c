"""Reads of folders that may not exist yet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def no_rows(spark: SparkSession, schema: str | T.StructType) -> DataFrame:
    """An empty frame that Spark knows to be empty: joins and unions with it take no tasks and no shuffle."""
    return spark.createDataFrame([], schema).where(F.lit(False))


def read_or_empty(spark: SparkSession, schema: str, read: Callable[[], DataFrame]) -> DataFrame:
    """What ``read`` gives, or no rows if its path does not exist; any other failure is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return no_rows(spark, schema)
