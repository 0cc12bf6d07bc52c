"""As-of joins: each row takes the latest row of another table up to its own date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_up_to(times: DataFrame, history: DataFrame, key: str, at: str, tiebreak: str) -> DataFrame:
    """``times`` (``key``, ``at``) with ``latest``, the row of ``history`` of that key at that time or last before it.

    Of several rows of one time the one with the largest ``tiebreak`` counts. Without an earlier row, or with a
    NULL key or time, ``latest`` is NULL. One window per key holds its times and its history, so ask for
    distinct times, not once for every fact row.
    """
    row = F.struct(*history.columns)
    known = history.groupBy(key, at).agg(F.max_by(row, tiebreak).alias("latest")).where(F.col(key).isNotNull() & F.col(at).isNotNull())
    asked = times.select(key, at, F.lit(None).cast(known.schema["latest"].dataType).alias("latest"), F.lit(True).alias("asked"))
    both = asked.unionByName(known.withColumn("asked", F.lit(False)))
    # Rows of the same time are peers, so a time also sees the row of its own day.
    earlier = Window.partitionBy(key).orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("latest", F.last("latest", ignorenulls=True).over(earlier)).where("asked").drop("asked")
