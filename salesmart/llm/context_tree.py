"""Language-model scores of texts by context-tree weighting.

A text is read byte by byte, and each byte as eight binary choices. For every
choice, each context (the last bytes before it, from none to ``depth``) has its own
Krichevsky-Trofimov estimate from the training texts. Context-tree weighting mixes
the estimates of all depths, each weighted by how well it told the training texts.

The tree is a table with one row per context, built level by level, and a
context has at most 256 longer ones, so no group of rows grows with the corpus. Texts are
scored in blocks: each block asks for the values of its own different words and
byte strings only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from math import lgamma, log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.staging import shared_folder, staged

# Bytes of text in a block, and bytes of it that are looked up at once.
BLOCK_BYTES = 5 << 22
BYTES_AT_ONCE = 1 << 19
# Rows that a worker hands back at once.
ROWS_AT_ONCE = 1 << 14
END = b"\n"

# One binary choice in one context. ``node`` is the byte's bits so far after a leading 1.
_NODE = np.dtype([("node", "i2"), ("zeros", "i8"), ("ones", "i8"), ("weighted", "f8"), ("share", "f8")])
# The mixture down to a context: probability of a one is ``known`` + ``open`` x what longer contexts say.
_MIXTURE = np.dtype([("node", "i2"), ("known", "f8"), ("open", "f8")])


def plain_words(text: bytes) -> list[bytes]:
    """Words of a text, parted by ASCII white space, with A-Z in lower case."""
    return text.lower().split()


def contexts_of(texts: list[bytes], depth: int) -> np.ndarray:
    """For each byte of the texts, in order: that byte below the ``depth`` bytes before it, the nearest lowest.

    Every text starts as if a text had just ended.
    """
    before = END * depth
    line = np.frombuffer(b"".join(before + t for t in texts), np.uint8).astype(np.int64)
    codes = np.zeros(len(line) - depth if len(line) else 0, np.int64)
    for i in range(depth + 1):
        codes = codes << 8 | line[i : i + len(codes)]
    if len(texts) == 1:
        return codes
    inside = np.ones(len(line), bool)
    starts = np.cumsum([0, *(len(t) + depth for t in texts[:-1])]) if texts else np.empty(0, np.int64)
    for i in range(depth):
        inside[starts + i] = False
    return codes[inside[depth:]]


def estimator_log2(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log2 of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""

    def log_gamma(x: np.ndarray) -> np.ndarray:
        y = x + 8  # Stirling's series is exact enough from here on
        series = (y - 0.5) * np.log(y) - y + 0.5 * log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
        return series - np.log(np.multiply.reduce([x + i for i in range(8)]))

    return (log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - 2 * lgamma(0.5) - log_gamma(zeros + ones + 1.0)) / log(2)


def _unpacked(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Records of all rows, and the row of each."""
    rows = [x.as_py() for x in column]
    return np.frombuffer(b"".join(rows), dtype), np.repeat(np.arange(len(rows)), [len(x) // dtype.itemsize for x in rows])


def _packed(records: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    """Records as one binary value per row; ``row`` is ascending."""
    ends = np.searchsorted(row, np.arange(rows + 1)) * records.dtype.itemsize
    data = records.tobytes()
    return pa.array([data[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())], pa.binary())


def _path(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight choices of each byte: nodes and bits, a row per byte."""
    steps = np.arange(8)
    return 1 << steps | symbols[:, None] >> (8 - steps), symbols[:, None] >> (7 - steps) & 1


@F.arrow_udf(T.BinaryType())
def _leaves(symbols: pa.Array, counts: pa.Array) -> pa.Array:
    """Choices of the longest contexts, from the bytes seen after each and how often."""
    symbol, n = symbols.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy()
    row = np.repeat(np.arange(len(symbols)), np.diff(symbols.offsets.to_numpy()))
    node, bit = _path(symbol)
    slot, at = np.unique((row[:, None] << 8 | node).ravel(), return_inverse=True)
    ones = np.bincount(at, (n[:, None] * bit).ravel(), len(slot)).astype(np.int64)
    zeros = np.bincount(at, (n[:, None] * (1 - bit)).ravel(), len(slot)).astype(np.int64)
    records = np.empty(len(slot), _NODE)
    records["node"], records["zeros"], records["ones"] = slot & 255, zeros, ones
    records["weighted"], records["share"] = estimator_log2(zeros, ones), 1
    return _packed(records, slot >> 8, len(symbols))


@F.arrow_udf(T.BinaryType())
def _shorter(longer: pa.Array) -> pa.Array:
    """Choices of a context from those of the contexts one byte longer, a list of them per row."""
    of_list = np.repeat(np.arange(len(longer)), np.diff(longer.offsets.to_numpy()))
    records, item = _unpacked(longer.flatten(), _NODE)
    slot, at = np.unique(of_list[item] << 8 | records["node"], return_inverse=True)
    merged = np.empty(len(slot), _NODE)
    merged["node"] = slot & 255
    for field in ("zeros", "ones"):
        merged[field] = np.bincount(at, records[field], len(slot))
    own, apart = estimator_log2(merged["zeros"], merged["ones"]), np.bincount(at, records["weighted"], len(slot))
    merged["weighted"] = np.logaddexp2(own, apart) - 1
    merged["share"] = np.exp2(own - 1 - merged["weighted"])
    return _packed(merged, slot >> 8, len(longer))


@F.arrow_udf(T.BinaryType())
def _mixture(nodes: pa.Array, above: pa.Array) -> pa.Array:
    """The mixture down to each context, from its own choices and the mixture of the next shorter one."""
    records, row = _unpacked(nodes, _NODE)
    shorter, shorter_row = _unpacked(above, _MIXTURE)
    mixed = np.empty(len(records), _MIXTURE)
    mixed["node"] = records["node"]
    at = np.searchsorted(shorter_row << 8 | shorter["node"], row << 8 | records["node"])
    own = (records["ones"] + 0.5) / (records["zeros"] + records["ones"] + 1)
    mixed["known"] = shorter["known"][at] + shorter["open"][at] * records["share"] * own
    mixed["open"] = shorter["open"][at] * (1 - records["share"])
    return _packed(mixed, row, len(nodes))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _byte_scores(mixtures: pa.Array, symbols: pa.Array) -> pa.Array:
    """Log10 probability of each listed byte after a longest context."""
    records, row = _unpacked(mixtures, _MIXTURE)
    node, bit = _path(symbols.flatten().to_numpy().astype(np.int64))
    own_row = np.repeat(np.arange(len(symbols)), np.diff(symbols.offsets.to_numpy()))
    one = records["known"][np.searchsorted(row << 8 | records["node"], own_row[:, None] << 8 | node)]
    scores = np.log10(np.where(bit == 1, one, 1 - one)).sum(1)
    return pa.ListArray.from_arrays(symbols.offsets, scores)


# The mixture above the empty context: nothing is known yet.
_NOTHING_KNOWN = np.array([(i, 0.0, 1.0) for i in range(256)], _MIXTURE).tobytes()


def byte_model(counts: DataFrame, depth: int) -> DataFrame:
    """One row (gram, score) per row of ``counts`` (gram, n), whose grams are those of :func:`contexts_of`.

    ``n`` tells how often a gram occurs in the training texts; it may be zero.
    ``score`` is the log10 probability of the gram's last byte after the others.
    """
    context = F.shiftright("gram", 8)
    seen = counts.groupBy(context.alias("context")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("gram").bitwiseAND(F.lit(255)).cast("int").alias("symbol"), "n"))).alias("seen")
    ).select("context", F.col("seen.symbol").alias("symbols"), F.col("seen.n").alias("counts"))
    levels = [staged(seen.select("context", "symbols", _leaves("symbols", "counts").alias("nodes")))]

    def cut(length: int) -> Column:
        return F.col("context").bitwiseAND(F.lit((1 << 8 * length) - 1))

    for length in reversed(range(depth)):
        longer = levels[-1].groupBy(cut(length).alias("context")).agg(F.collect_list("nodes").alias("nodes"))
        levels.append(staged(longer.select("context", _shorter("nodes").alias("nodes"))))
    mixed = levels.pop().select("context", _mixture("nodes", F.lit(_NOTHING_KNOWN)).alias("mixture"))
    for length in range(depth):
        level = levels.pop()
        above = mixed.select(F.col("context").alias("shorter"), F.col("mixture").alias("above"))
        mixed = level.join(above, cut(length) == F.col("shorter")).select(
            *(c for c in level.columns if c != "nodes"), _mixture("nodes", "above").alias("mixture")
        )
    scored = mixed.select("context", "symbols", _byte_scores("mixture", "symbols").alias("scores"))
    return scored.select("context", F.explode(F.arrays_zip("symbols", "scores")).alias("s")).select(
        F.shiftleft("context", 8).bitwiseOR(F.col("s.symbols").cast("long")).alias("gram"), F.col("s.scores").alias("score")
    )


def _in_parts(texts: pa.ChunkedArray) -> Iterator[list[bytes]]:
    """The texts in lists of about BYTES_AT_ONCE bytes each."""
    part, size = [], 0
    for text in texts.cast(pa.binary()):
        part.append(text.as_py())
        size += len(part[-1])
        if size >= BYTES_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


# Words stay in Arrow's memory, as Python's own objects take ten times as much.
_WORD_COUNTS = pa.schema([("word", pa.binary()), ("n", pa.int64())])


def _merged(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    different, at = np.unique(np.concatenate(grams), return_inverse=True)
    return different, np.bincount(at, np.concatenate(counts), len(different)).astype(np.int64)


def _counts_of(texts: pa.ChunkedArray, training: pa.ChunkedArray, depth: int) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Different grams and words of the texts, with how often each occurs in the training ones."""
    grams, counts, words, held = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [_WORD_COUNTS.empty_table()], 0
    for learn in (True, False):
        for part in _in_parts(texts.filter(training if learn else pc.invert(training))):
            lists = [plain_words(t) for t in part]
            found = Counter(chain.from_iterable(lists))
            found[END] = len(lists)
            words.append(pa.table([list(found), [n * learn for n in found.values()]], _WORD_COUNTS))
            gram, n = np.unique(contexts_of([b" ".join(words_of) + END for words_of in lists], depth), return_counts=True)
            grams.append(gram)
            counts.append(n * learn)
            held += len(gram)
            if held > BYTES_AT_ONCE:
                (gram, n), held = _merged(grams, counts), 0
                grams, counts = [gram], [n]
    return *_merged(grams, counts), pa.concat_tables(words).group_by("word", use_threads=False).aggregate([("n", "sum")])


def counts_of_words(words: pa.Array, known: pa.Array, counts: np.ndarray) -> np.ndarray:
    """The count of each word, from the different ``known`` words, which hold them all.

    Known words are looked up among the few different ones of ``words``, not the other way round, as a lookup
    table of all known words takes longer to build than to use.
    """
    encoded = words.dictionary_encode()
    at = pc.index_in(known, encoded.dictionary)
    found = np.empty(len(encoded.dictionary), np.int64)
    found[at.drop_null().to_numpy()] = counts[at.is_valid().to_numpy(zero_copy_only=False)]
    return found[encoded.indices.to_numpy()]


def score_documents(docs: DataFrame, training: Column, depth: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: how probable its text is, after learning from the rows where ``training`` holds.

    A text counts as its words in lower case (A-Z), one blank between two, and an end.
    ``score`` is the log10 probability of these bytes, and ``bits_per_byte`` its
    code length. ``base_score`` is that of the tokens (words and end) by their own shares in the
    training texts, each counted once more than seen; ``n_known`` tokens of ``n_tokens`` occur
    there, and ``train_tokens`` is their number. A null text is an
    empty one, a null ``training`` is false, and repeated rows count each. Other columns are ignored.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    texts = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"),
    ).withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).repartition("block")

    def count(key: tuple, table: pa.Table) -> pa.Table:
        gram, n, words = _counts_of(table["text"], table["training"], depth)
        pa.default_memory_pool().release_unused()
        counted = pa.table({
            "block": pa.repeat(key[0], len(gram) + len(words)),
            "gram": pa.chunked_array([pa.array(gram), pa.repeat(pa.scalar(-1, pa.int64()), len(words))]),
            "word": pa.chunked_array([pa.repeat(pa.scalar(b"", pa.binary()), len(gram)), *words["word"].chunks]),
            "n": pa.chunked_array([pa.array(n), *words["n_sum"].chunks]),
        })
        return pa.Table.from_batches(counted.to_batches(ROWS_AT_ONCE), counted.schema)

    # Rows of grams have an empty word, and rows of words have gram -1. A block has one row at most for each.
    same = Window.partitionBy("gram", "word")
    asked = texts.groupBy("block").applyInArrow(count, "block long, gram long, word binary, n long")
    folder = shared_folder(docs.sparkSession, "contents")
    asked.select(
        "block", "gram", "word", F.sum("n").over(same).alias("n"), (F.row_number().over(same.orderBy("block")) == 1).alias("first")
    ).write.parquet(folder)
    counted = docs.sparkSession.read.parquet(folder)
    of_words, of_grams = counted.where("gram = -1"), counted.where("gram >= 0")
    train_tokens, train_words = of_words.where("first").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    model = byte_model(of_grams.where("first").select("gram", "n"), depth)
    answers = of_words.select("block", "gram", "word", "n", F.lit(0.0).alias("score")).union(
        of_grams.select("block", "gram").join(model, "gram").select("block", "gram", F.lit(b""), F.lit(0).cast("long"), "score")
    )

    result = pa.schema([("doc_id", docs.select(doc_id).limit(0).toArrow().schema.field(0).type), ("training", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("log_counts", pa.float64()), ("score", pa.float64()), ("n_bytes", pa.int64())])

    def score(table: pa.Table, values: pa.Table) -> pa.Table:
        of_grams = values.select(["gram", "score"]).filter(pc.greater_equal(values["gram"], 0)).sort_by("gram")
        grams, scores = of_grams["gram"].to_numpy(), of_grams["score"].to_numpy()
        of_words = values.select(["word", "n"]).filter(pc.less(values["gram"], 0))
        known_words = of_words["word"].combine_chunks()
        seen = of_words["n"].to_numpy()
        parts = []
        for part in _in_parts(table["text"]):
            lists = [[*plain_words(t), END] for t in part]
            lines = [b" ".join(words[:-1]) + END for words in lists]
            sizes, lengths = np.array([*map(len, lists)]), np.array([*map(len, lines)])
            n = counts_of_words(pa.array(chain.from_iterable(lists), pa.binary()), known_words, seen)
            first_word, first_byte = np.cumsum(sizes) - sizes, np.cumsum(lengths) - lengths
            codes = contexts_of(lines, depth)
            order = np.argsort(codes)
            value = np.empty(len(codes))
            value[order] = scores[np.searchsorted(grams, codes[order])]
            parts.append((sizes, np.add.reduceat(n > 0, first_word, dtype=np.int64), np.add.reduceat(np.log10(n + 1.0), first_word), np.add.reduceat(value, first_byte), lengths))
        measures = [np.concatenate(column) for column in zip(*parts)]
        pa.default_memory_pool().release_unused()  # a worker waits for its next block with little memory
        return pa.table([table["doc_id"], table["training"], *map(pa.array, measures)], result)

    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, training boolean, n_tokens long, n_known long, log_counts double, score double, n_bytes long"
    )
    return scored.select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log10(train_tokens + train_words + 1)).alias("base_score"), "score",
        (-F.col("score") / log10(2) / F.col("n_bytes")).alias("bits_per_byte"),
    )
