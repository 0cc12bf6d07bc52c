"""A growing table of small records that stays quick to open.

Every append is one small file. After a number of them, all records so far are
folded into one file that opens a new epoch, so a reader finds the latest epoch and
reads that file and the few appended since, however long the history is. Nothing is
deleted; earlier epochs are simply not read any more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.paths import read_or_empty


class CommitLog:
    """Records of ``schema`` under ``folder``; ``fold`` drops those that later ones replace. One writer is assumed."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, fold: Callable[[DataFrame], DataFrame], tail: int = 50):
        self.spark, self.folder, self.schema, self.fold, self.tail = spark, folder, schema, fold, tail
        self._epoch = 0

    def _read(self, epoch: int, part: str) -> DataFrame:
        return read_or_empty(self.spark, self.schema, lambda: self.spark.read.schema(self.schema).parquet(f"{self.folder}/{epoch:08d}/{part}"))

    def _begun(self, epoch: int) -> bool:
        """Whether the epoch's first file is there; Spark shows it only once it is complete."""
        return bool(self._read(epoch, "base").inputFiles())

    def _latest(self) -> int:
        """The latest epoch, found in steps that double and then halve."""
        step = 1
        while self._begun(self._epoch + step):
            self._epoch += step
            step *= 2
        while step > 1:
            step //= 2
            if self._begun(self._epoch + step):
                self._epoch += step
        return self._epoch

    def appended(self) -> DataFrame:
        """All records, also those that later ones replace but no fold has dropped yet."""
        epoch = self._latest()
        return self._read(epoch, "base").union(self._read(epoch, "tail"))

    def records(self) -> DataFrame:
        """All records that still count."""
        return self.fold(self.appended())

    def files(self) -> list[str]:
        """The files that :meth:`records` reads."""
        epoch = self._latest()
        return [*self._read(epoch, "base").inputFiles(), *self._read(epoch, "tail").inputFiles()]

    def add(self, rows: list[tuple]) -> None:
        """Append records together: readers see all of them or none."""
        epoch = self._latest()
        records = self.spark.sparkContext.parallelize(rows, 1)
        self.spark.createDataFrame(records, self.schema).write.mode("append").parquet(f"{self.folder}/{epoch:08d}/tail")
        if len(self._read(epoch, "tail").inputFiles()) >= self.tail:
            self.records().coalesce(1).write.mode("append").parquet(f"{self.folder}/{epoch + 1:08d}/base")
