"""Token totals by source, language and tokenizer version, kept up to date by signed changes."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import bpe

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens")


def count_tokens(text: Column, rank_file: bytes) -> Column:
    """Number of byte-level BPE tokens (long) of each whole text; 0 for null."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encoded = bpe.tokenizer(rank_file).encode(t.as_py() or "" for t in texts)
        return pa.array(map(len, encoded), pa.int64())

    return count(text)


def inserted(counts: DataFrame) -> DataFrame:
    """Changes for new documents, given as rows (source, lang, tokenizer, n_tokens)."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("n_docs"), "n_tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes for documents that went, given as they were counted."""
    return counts.select(*KEYS, F.lit(-1).cast("long").alias("n_docs"), (-F.col("n_tokens")).alias("n_tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for documents whose text, source, language or tokenizer changed: the old counts go, the new ones come."""
    return deleted(before).union(inserted(after))


class TokenTotals:
    """Totals in a folder that every executor can reach.

    A batch adds one row of signed sums per key. It counts from the moment its
    attempt is entered in the list of commits, and once only: an attempt that
    died before leaves files that nobody reads, and committing the same batch
    again changes nothing. One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _read(self, part: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{part}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _commits(self) -> DataFrame:
        commits = self._read("commits", "batch string, attempt string")
        return commits.groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add the changes of a batch; false if the batch was there already."""
        if self._commits().where(F.col("batch") == batch).count():
            return False
        attempt = uuid.uuid4().hex
        sums = changes.groupBy(*KEYS).agg(*(F.sum(m).alias(m) for m in MEASURES))
        sums.write.parquet(f"{self.folder}/sums/attempt={attempt}")
        self.spark.createDataFrame([(batch, attempt)], "batch string, attempt string").coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """Totals (source, lang, tokenizer, n_docs, n_tokens) over all batches; keys left without documents are gone.

        Null sources, languages and versions are keys of their own.
        """
        sums = self._read("sums", "source string, lang string, tokenizer string, n_docs long, n_tokens long, attempt string")
        counted = sums.join(self._commits(), "attempt", "left_semi")
        return counted.groupBy(*KEYS).agg(*(F.sum(m).alias(m) for m in MEASURES)).where("n_docs != 0")
