"""Small helpers for lists of DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL of frames with the same columns, matched by name."""
    return reduce(DataFrame.unionByName, frames)
