"""One function per corpus job: (spark, folder with the Parquet tables) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import bpe, chat, context_tree, decontamination, hard_negatives, neighbours, periodic_runs, pii, quality, sharding, simhash, token_counts, warc
from salesmart.llm.staging import equip_workers, shared_folder, staged

# Vocabulary for texts in several languages; its folder is named by TOKENIZER_DIR.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BASIC_PII = ("email", "ip", "card", "phone")
# Documents that score below this are taken for poor ones.
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    equip_workers(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary from ``tokenizer_dir``, or from the folder that TOKENIZER_DIR names."""
    return bpe.read_rank_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint over 4-word shingles and its group at up to 4 differing bits."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), words_per_shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def chat_windows(turns: DataFrame) -> DataFrame:
    """Format conversations into windows of 2048 tokens, read them back and summarise each conversation."""
    equip_workers(turns.sparkSession)
    counted = turns.withColumn("n_tokens", token_counts.count_tokens(chat.formatted_turn(F.col("role"), F.col("text")), read_ranks()))
    return chat.summarise_windows(chat.format_conversations(counted, budget=2048, history=512))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat ten words in a row of a benchmark item, with the items and the words concerned."""
    found = decontamination.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, with their place in the shard."""
    docs = _table(spark, folder, "documents").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return sharding.shard_by_bytes(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder, read them back and list the records."""
    pages = warc.find_repeats(_table(spark, folder, "pages"), least_bytes=100)
    files = staged(warc.write_archives(pages, shared_folder(spark, "warc")))
    return warc.read_archives(files, tasks=max(1, files.count())).drop("payload")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out fifth."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit_quality_model(docs, labels.where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents by source, language and tokenizer version, and without copies in further columns.

    Rough counts by length make first totals of all documents, and exact ones replace them.
    Totals without copies leave out the rows whose text an earlier document has.
    """
    docs = _table(spark, folder, "documents").withColumn("tokenizer", F.lit(RANK_FILE))
    rough = docs.withColumn("n_tokens", F.coalesce(F.ceil(F.octet_length("text") / 4), F.lit(0)))
    everything = token_counts.TokenTotals(spark, shared_folder(spark, "token-totals"))
    everything.commit("rough", token_counts.inserted(rough))
    counts = staged(docs.select(
        "doc_id", "source", "lang", "tokenizer", F.md5("text").alias("digest"),
        token_counts.count_tokens(F.col("text"), read_ranks()).alias("n_tokens"),
    ))
    everything.commit("exact", token_counts.revised(rough, counts))

    first = counts.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = counts.join(first, "digest").where("doc_id != first")
    distinct = token_counts.TokenTotals(spark, shared_folder(spark, "distinct-token-totals"))
    distinct.commit("documents", token_counts.inserted(counts))
    distinct.commit("copies", token_counts.deleted(copies))

    measures, none = token_counts.MEASURES, F.lit(0).cast("long")
    both = everything.totals().withColumns({f"{m}_distinct": none for m in measures}).unionByName(
        distinct.totals().withColumns({f"{m}_distinct": F.col(m) for m in measures}).withColumns({m: none for m in measures})
    )
    return both.groupBy(*token_counts.KEYS).agg(*(F.sum(m).alias(m) for m in (*measures, *(f"{m}_distinct" for m in measures))))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per basic kind, and all spans as kind:start:end."""
    found = pii.find_personal_data(_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASIC_PII),
        F.sha2(listed(of(*BASIC_PII)), 256).alias("base_sha256"), listed(F.col("pii_spans")).alias("spans"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as BPE token ids and decoded again, as counts and digests."""
    ranks = read_ranks()
    encoded = bpe.encode_documents(_table(spark, folder, "documents").select("doc_id", "text"), ranks).select("doc_id", "token_ids")
    return bpe.decode_documents(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document's text is to a byte model and to word shares, learned outside the held-out seventh."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = context_tree.score_documents(_table(spark, folder, "documents"), ~held_out)
    return scored.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")


def hard_negatives_of(vectors: DataFrame) -> DataFrame:
    """Up to three hard negatives for each of the five positives of every fiftieth labelled vector."""
    equip_workers(vectors.sparkSession)
    return hard_negatives.mine_hard_negatives(vectors.where("vec_id % 50 = 0"), vectors)


def periodic_documents(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs: their number, the longest one, and digests of all runs and of the text without repeats."""
    equip_workers(docs.sparkSession)
    found = periodic_runs.find_periodic_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
