"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked if their 64-bit fingerprints differ in few bits. The
fingerprint is cut into segments so few that one of them differs in one bit at
most; each segment is indexed once per bit with that bit left out, so linked
fingerprints always meet under some key, and the whole distance is then checked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesmart.llm.components import connected_components
from salesmart.llm.staging import staged

HASH_SEED = 42
# Hashes whose bits are counted at once, which bounds memory for very long texts.
HASHES_AT_ONCE = 1 << 16


def simhash(text: bytes, words_per_shingle: int) -> int:
    """Fingerprint of one text, as a signed 64-bit integer; zero for a text without words.

    Latin letters are lower-cased and words split at ASCII white space. A bit is
    set if it is set in over half of the shingle hashes, repeats included.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    last = (starts[min(words_per_shingle, len(words)) :] - 1).tolist()
    starts = starts.tolist()
    counts = np.zeros(64, np.int64)
    for i in range(0, len(last), HASHES_AT_ONCE):
        spans = zip(starts[i : i + HASHES_AT_ONCE], last[i : i + HASHES_AT_ONCE])
        hashes = np.array([xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    bits = np.packbits(2 * counts > len(last), bitorder="little")
    return int(bits.view("<i8")[0])


def simhash_column(text: Column, words_per_shingle: int) -> Column:
    """Fingerprint (long) of each whole text; zero for null."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py() or b"", words_per_shingle) for t in texts.cast(pa.binary())], pa.int64())

    return fingerprint(text)


def _segment_cuts(max_bits: int) -> list[int]:
    """First bit of each segment, and the end: the fewest segments of which one differs in one bit at most."""
    segments = max(2, max_bits // 2 + 1)
    return [64 * i // segments for i in range(segments + 1)]


def _segment_keys(fingerprint: Column, max_bits: int) -> Column:
    """64 keys: for each bit, the segment it lies in without that bit, and the bit's number."""
    cuts = _segment_cuts(max_bits)
    keys = []
    for low, high in zip(cuts, cuts[1:]):
        segment = F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        for bit in range(high - low):
            others = segment.bitwiseAND(F.lit(((1 << (high - low)) - 1) & ~(1 << bit)))
            keys.append(others.bitwiseOR(F.lit((low + bit) << 32)))
    return F.array(*keys)


def _within(a: str, b: str, max_bits: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def link_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """One row (fingerprint, link_class) per distinct fingerprint of the given column ``fingerprint``.

    Fingerprints have the same class if a chain of links joins them, each of at
    most ``max_bits`` differing bits. A key may hold very many fingerprints of
    one large group, so pairs within a key are never listed. First each key links
    its members to one of them, which settles keys of two. What that joins
    needs no further links, so in larger keys that still hold several classes only
    the members outside the key's largest class are compared with the others.
    """
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Every fingerprint becomes 64 rows, so few small partitions would make long tasks.
    distinct = staged(fingerprints.select("fingerprint").distinct().repartition(tasks, "fingerprint"))
    keyed = distinct.select("fingerprint", F.explode(_segment_keys(F.col("fingerprint"), max_bits)).alias("key"))
    # Each key orders fingerprints in its own way, so a large group gets many different firsts.
    order = F.xxhash64("key")
    placed = F.col("fingerprint").bitwiseXOR(order)
    # Where all members agree in the bit that a key leaves out, the whole segment is equal, and the keys
    # of its other bits hold the same members: only the one of the segment's first bit is needed.
    bit = F.shiftright("key", 32)
    left_out = F.expr("shiftrightunsigned(fingerprint, cast(shiftright(key, 32) as int)) & 1")
    shared = staged(
        keyed.groupBy("key").agg(F.min(placed).alias("low"), F.max(placed).alias("high"), F.count("*").alias("n"),
             (F.min(left_out) != F.max(left_out)).alias("differs"))
        .where(F.expr("n > 1") & (F.col("differs") | bit.isin(_segment_cuts(max_bits)[:-1])))
        .select("key", F.col("low").bitwiseXOR(order).alias("first"), F.col("high").bitwiseXOR(order).alias("last"), "n")
    )
    crowded = staged(keyed.join(shared.where("n > 2").select("key", "first"), "key"))
    pairs = shared.where("n = 2").select("first", F.col("last").alias("fingerprint"))
    stars = pairs.unionByName(crowded.drop("key")).where(_within("fingerprint", "first", max_bits))
    joined = connected_components(stars.toDF("a", "b")).withColumnRenamed("node", "fingerprint")
    classed = staged(
        distinct.join(joined, "fingerprint", "left").select(
            "fingerprint", F.coalesce("component", "fingerprint").alias("part")
        )
    )

    keyed = crowded.select("key", "fingerprint").join(classed, "fingerprint")
    mixed = (
        keyed.groupBy("key", "part").agg(F.count("*").alias("n"))
        .groupBy("key").agg(F.max_by("part", F.struct("n", "part")).alias("largest"), F.count("*").alias("parts"))
        .where("parts > 1").select("key", "largest")
    )
    members = keyed.join(mixed, "key")
    others = members.where("part != largest").select(
        "key", F.col("part").alias("a"), F.col("fingerprint").alias("other")
    )
    rest = members.join(others, "key").where(F.expr("part != a") & _within("fingerprint", "other", max_bits))
    parts = connected_components(rest.select("a", F.col("part").alias("b"))).withColumnRenamed("node", "part")
    return classed.join(parts, "part", "left").select(
        "fingerprint", F.coalesce("component", "part").alias("link_class")
    )


def near_duplicates(
    docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row (doc_id, text_hash, fingerprint, component_id, link_class) per document.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. Texts without words (null, empty, blank) share fingerprint zero and
    are linked like any other. Repeated rows and ids give a row each; null ids
    never name a component unless it has no other. Rows are linked if and only if they share their
    ``link_class``, also where ids repeat. Other columns are ignored.
    """
    prints = staged(docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), simhash_column(F.col(text), words_per_shingle).alias("fingerprint")
    ))
    classes = link_fingerprints(prints, max_bits)
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).join(classes, "fingerprint")
    names = firsts.groupBy("link_class").agg(F.min("first_id").alias("component_id"))
    named = firsts.join(names, "link_class").select("fingerprint", "component_id", "link_class")
    return prints.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "link_class")


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay: of each group of near duplicates, one document with the smallest id.

    ``groups`` is the result of :func:`near_duplicates` over ``docs``. A document is known by its id
    and text, so one whose id also stands on a copy stays. Documents without an id stay only where
    their group has no other. Of rows that repeat both id and text, one stays.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    first = groups.groupBy("link_class").agg(F.min(order).alias("first")).select("first.doc_id", "first.text_hash")
    rows = groups.groupBy("doc_id", "text_hash").agg((F.count("*") > 1).alias("repeated"))
    chosen = first.join(rows, first["doc_id"].eqNullSafe(rows["doc_id"]) & (first["text_hash"] == rows["text_hash"])).select(
        first["doc_id"].alias("_id"), first["text_hash"].alias("_hash"), "repeated"
    )

    def those(which: DataFrame) -> DataFrame:
        return docs.join(which, docs["doc_id"].eqNullSafe(which["_id"]) & (F.xxhash64(docs["text"]) == which["_hash"]), "left_semi")

    return those(chosen.where("not repeated")).unionByName(those(chosen.where("repeated")).dropDuplicates(["doc_id", "text"]))
