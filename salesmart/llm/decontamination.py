"""Benchmark passages inside documents.

An item of a benchmark is cut into windows of a few words, and a document is
contaminated where it repeats one word for word. Windows are joined to documents
by shingles: an exact copy holds every shingle of the window, so it is enough to
look for the rarest one, at the place where it must stand, and to compare the
words around it.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.staging import staged

# Digits, lower-case letters and everything beyond ASCII form words; the rest parts them.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

# Bits of the table that tells which shingles no item holds. Its size is fixed; a
# benchmark of millions of items fills it up, which costs time but no results.
TABLE_BITS = 23


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a text: runs of ASCII digits, ASCII letters in lower case, and characters beyond ASCII."""
    return (text or b"").translate(_WORD_BYTES).split()


def _slots(words: list[bytes], length: int) -> np.ndarray:
    """Place in the table of each run of ``length`` words."""
    count = len(words) - length + 1
    if count < 1:
        return np.empty(0, np.int64)
    single = np.fromiter(map(crc32, words), np.uint64, len(words))
    mixed = np.zeros(count, np.uint64)
    for i in range(length):
        mixed = (mixed + single[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _words_column(text: Column) -> Column:
    @F.arrow_udf("array<string>")
    def split(texts: pa.Array) -> pa.Array:
        return pa.array([words_of(t.as_py()) for t in texts.cast(pa.binary())], pa.list_(pa.binary())).cast(pa.list_(pa.string()))

    return split(text)


def _slots_column(words: Column, length: Column) -> Column:
    @F.arrow_udf("array<long>")
    def place(lists: pa.Array, lengths: pa.Array) -> pa.Array:
        pairs = zip(lists.to_pylist(), lengths.to_pylist())
        return pa.array([_slots([w.encode() for w in ws], n) for ws, n in pairs], pa.list_(pa.int64()))

    return place(words, length)


def _overlapping(first: int, stop: int, window: int) -> list[tuple[int, int]]:
    """Pieces of a stretch of words, few windows long each, so that every window lies within one."""
    step = 4 * window
    starts = [i for i in range(first, stop, step) if i == first or i + window <= stop]
    return [(i, min(stop, i + step + window - 1)) for i in starts]


def _passages_column(text: Column, tables: dict[int, tuple[int, bytes]], window: int) -> Column:
    """Word count, and the stretches of words that may hold a window, in :func:`_overlapping` pieces.

    ``tables`` has, by shingle length, the fewest shingles in a row that a window
    has and the table of the shingles that items hold.
    """

    @F.arrow_udf("struct<n_words:long,passages:array<struct<first:long,words:array<string>>>>")
    def search(texts: pa.Array) -> pa.Array:
        held = {n: (run, np.unpackbits(np.frombuffer(table, np.uint8)).view(np.int8)) for n, (run, table) in tables.items()}
        rows = []
        for text in texts.cast(pa.binary()):
            words = words_of(text.as_py())
            inside = np.zeros(len(words) + 1, np.int8)
            for length, (run, table) in held.items():
                found = table[_slots(words, length)]
                edges = np.flatnonzero(np.diff(np.concatenate(([0], found, [0]))))
                for first, stop in edges.reshape(-1, 2).tolist():
                    if stop - first >= run:
                        inside[first : stop + length - 1] = 1
            edges = np.flatnonzero(np.diff(inside, prepend=np.int8(0)))
            rows.append({"n_words": len(words), "passages": [
                {"first": a, "words": [w.decode(errors="replace") for w in words[a:b]]}
                for stretch in edges.reshape(-1, 2).tolist() for a, b in _overlapping(*stretch, window)
            ]})
        return pa.array(rows, pa.struct([
            ("n_words", pa.int64()),
            ("passages", pa.list_(pa.struct([("first", pa.int64()), ("words", pa.list_(pa.string()))]))),
        ]))

    return search(text)


def _runs(words: str, length: Column) -> Column:
    """Each run of ``length`` words in the array column ``words``, joined by blanks."""
    starts = F.sequence(F.lit(1), F.size(words) - length + 1)
    return F.transform(starts, lambda i: F.array_join(F.slice(words, i, length), " "))


def item_windows(items: DataFrame, window: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """One row (item_id, length, passage) per window of each item; an item with fewer words is one window."""
    words = items.select(F.col(item_id).alias("item_id"), _words_column(F.col(text)).alias("words")).where("size(words) > 0")
    length = F.least(F.lit(window), F.size("words"))
    return words.select("item_id", length.alias("length"), F.explode(_runs("words", length)).alias("passage"))


def find_benchmark_passages(
    docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 3,
    doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """One row per document: doc_id, text_hash, n_words, n_hit, item_ids and contaminated.

    ``n_hit`` counts the words inside any copy of a window, ``item_ids`` are the
    ids of the items behind them as sorted strings. Null and blank texts have no
    words, and items without words match nothing. Repeated documents get a row
    each, repeated items count once. Other columns are ignored.
    """
    windows = staged(item_windows(items, window, item_id, item_text).distinct())
    passages = windows.select("passage", "length").distinct().withColumn("words", F.split("passage", " "))
    passages = passages.withColumn("shingle_length", F.least(F.lit(shingle), "length"))
    tables = {}
    for n, shortest in passages.groupBy("shingle_length").agg(F.min("length")).collect():  # at most `shingle` rows
        slots = passages.where(F.col("shingle_length") == n).select(F.explode(_slots_column(F.col("words"), F.lit(n))).alias("slot"))
        table = np.zeros(1 << TABLE_BITS, np.uint8)
        table[slots.distinct().toArrow()["slot"].to_numpy()] = 1
        tables[n] = (shortest - n + 1, np.packbits(table).tobytes())

    read = staged(
        docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.monotonically_increasing_id().alias("row"), _passages_column(F.col(text), tables, window).alias("found"))
        .select("doc_id", "text_hash", "row", "found.*")
    )
    stretches = read.select("row", F.inline("passages"))
    shingles = None
    for n in tables:
        own = stretches.where(F.size("words") >= n).select("row", "first", "words", F.posexplode(_runs("words", F.lit(n))).alias("at", "shingle"))
        shingles = own if shingles is None else shingles.union(own)
    if shingles is None:
        return read.select("doc_id", "text_hash", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("item_ids"), F.lit(False).alias("contaminated"))

    rarity = shingles.groupBy("shingle").count()
    rarest = (
        passages.select("passage", "length", F.posexplode(_runs("words", F.col("shingle_length"))).alias("offset", "shingle"))
        .join(rarity, "shingle")
        .groupBy("passage", "length").agg(F.min_by(F.struct("shingle", "offset"), F.struct("count", "offset")).alias("token"))
        .select("passage", "length", "token.*")
    )
    copies = (
        shingles.join(rarest, "shingle")
        .withColumn("start", F.col("at") - F.col("offset"))
        .where("start >= 0 and start + length <= size(words)")
        .where(F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ") == F.col("passage"))
        .select("row", "passage", (F.col("first") + F.col("start")).alias("start"), "length")
        .distinct()
    )
    spans = copies.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("stop")))).alias("spans"))
    count = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], done["end"]))).alias("n"),
            F.greatest(s["stop"], done["end"]).alias("end"),
        ),
        lambda done: done["n"],
    )
    sources = copies.select("row", "passage").distinct().join(windows.select("passage", "item_id"), "passage")
    sources = sources.groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    hits = spans.select("row", count.alias("n_hit")).join(sources, "row")
    return read.join(hits, "row", "left").select(
        "doc_id", "text_hash", "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``found`` calls contaminated.

    A document is known by its id and text, so a clean one stays even if its id also stands on a contaminated one.
    """
    hit = found.where("contaminated").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["_id"]) & (F.xxhash64(docs["text"]) == hit["_hash"]), "left_anti")
