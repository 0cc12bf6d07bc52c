"""Cleaning a corpus for training: quality, near duplicates, benchmark passages, personal data, tokens.

Each stage takes (spark, docs, folder) and returns the documents that it leaves,
with the columns of ``docs``; the last one adds their token ids. ``folder`` holds
the labels and the benchmark. Stages are meant to be written between each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import bpe, decontamination, pii, quality, simhash
from salesmart.llm.jobs import LEAST_QUALITY, read_ranks
from salesmart.llm.staging import equip_workers, shared_folder


def reject_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the labelled ones, scores below the threshold."""
    equip_workers(spark)
    model = quality.fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.quality_score(F.col("text"), model) >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked at up to 4 differing bits."""
    equip_workers(spark)
    return simhash.keep_one_per_group(docs, simhash.near_duplicates(docs, words_per_shingle=4, max_bits=4))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    equip_workers(spark)
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, decontamination.find_benchmark_passages(docs, items, window=10))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count their characters again."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def add_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the BPE token ids of each text in column ``token_ids``."""
    equip_workers(spark)
    return bpe.encode_documents(docs, read_ranks())


STAGES = [
    ("quality classifier", reject_poor_documents),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("PII", mask_personal_data),
    ("byte-level BPE encoding and decoding", add_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; what each leaves is kept in the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        kept = shared_folder(spark, "stage")
        stage(spark, docs, folder).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return docs
