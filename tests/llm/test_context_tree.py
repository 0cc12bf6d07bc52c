"""Byte-model scores against context-tree weighting written out by its definition. All texts are made up."""

from collections import Counter
from fractions import Fraction
from functools import lru_cache
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.llm.context_tree import counts_of_words, score_documents

SCHEMA = "doc_id long, text string, part string, score double"
ROWS = [
    (1, "The cat  sat\ton the mat", "a", 1.0), (2, "the CAT ate", "a", 1.0), (3, None, "a", 1.0), (4, "", "b", None), (5, "a zebra ate é", "b", 1.0),
    (5, "a zebra ate é", "b", 1.0), (None, "\x00 on", "a", 1.0), (6, " \n ", "b", 1.0), (7, "cat", None, 1.0), (8, "the the the", "a", 1.0),
]


def definition(training: list[bytes], depth: int):
    """Log10 probability of a text: each bit is the ratio of the tree's weighted probabilities with and without it."""
    seen: dict[tuple[int, bytes], list[int]] = {}

    def choices(text: bytes):
        line = b"\n" * depth + text
        for i in range(depth, len(line)):
            for bit in range(8):
                yield line[i - depth : i], 1 << bit | line[i] >> (8 - bit), line[i] >> (7 - bit) & 1

    for text in training:
        for context, node, bit in choices(text):
            for length in range(depth + 1):
                seen.setdefault((node, context[depth - length :]), [0, 0])[bit] += 1

    @lru_cache(None)
    def estimate(zeros: int, ones: int) -> Fraction:
        if zeros + ones == 0:
            return Fraction(1)
        if zeros:
            return estimate(zeros - 1, ones) * Fraction(2 * zeros - 1, 2 * (zeros + ones))
        return estimate(0, ones - 1) * Fraction(2 * ones - 1, 2 * ones)

    def weighted(node: int, context: bytes, extra: tuple[bytes, int] | None) -> Fraction:
        counts = list(seen.get((node, context), [0, 0]))
        on_path = extra is not None and extra[0].endswith(context)
        if on_path:
            counts[extra[1]] += 1
        own = estimate(*counts)
        if len(context) == depth or not sum(counts):
            return own
        longer = {bytes([b]) + context for b in range(256) if (node, bytes([b]) + context) in seen}
        if on_path:
            longer.add(extra[0][depth - len(context) - 1 :])
        product = Fraction(1)
        for c in longer:
            product *= weighted(node, c, extra if on_path and extra[0].endswith(c) else None)
        return (own + product) / 2

    return lambda text: sum(log10(weighted(node, b"", (context, bit)) / weighted(node, b"", None)) for context, node, bit in choices(text))


def test_scores_follow_the_definition(spark):
    rows = score_documents(spark.createDataFrame(ROWS, SCHEMA), F.col("part") == "a", depth=2).collect()
    words = [((text or "").lower().split(), part == "a") for _, text, part, _ in ROWS]
    tokens = Counter(w for found, learn in words if learn for w in [*found, "\n"])
    total = sum(tokens.values())
    value = definition([(" ".join(found) + "\n").encode() for found, learn in words if learn], depth=2)
    expected = sorted(
        (str(doc_id), learn, len(found) + 1, sum(tokens[w] > 0 for w in [*found, "\n"]), total,
         sum(log10((tokens[w] + 1) / (total + len(tokens) + 1)) for w in [*found, "\n"]), value((" ".join(found) + "\n").encode()))
        for (doc_id, *_), (found, learn) in zip(ROWS, words)
    )
    got = sorted((str(r.doc_id), r.training, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in rows)
    assert [r[:5] for r in got] == [r[:5] for r in expected]
    assert [r[5:] for r in got] == [pytest.approx(r[5:]) for r in expected]
    assert all(0 < r.bits_per_byte < 30 for r in rows)


def test_no_rows_and_nothing_to_learn_from(spark):
    frame = spark.createDataFrame(ROWS, SCHEMA)
    assert score_documents(frame.limit(0), F.lit(True), depth=2).count() == 0
    untaught = {r.doc_id: r for r in score_documents(frame.where("doc_id < 5"), F.lit(None).cast("boolean"), depth=2).collect()}
    assert len(untaught) == 4 and untaught[1].train_tokens == 0 and untaught[1].bits_per_byte == pytest.approx(8)


def test_long_text_is_scored_like_its_start_and_rest_together(spark):
    long = " ".join(f"w{i % 977} common" for i in range(400_000))
    frame = spark.createDataFrame([(1, long, "a", None), (2, "common w5", "b", None)], SCHEMA)
    rows = {r.doc_id: r for r in score_documents(frame, F.col("part") == "a").collect()}
    assert rows[1].n_tokens == rows[1].n_known == rows[1].train_tokens == 800_001
    assert rows[1].bits_per_byte < 2 and rows[2].score > rows[2].base_score - 3


def test_counts_of_words_that_repeat():
    known, counts = pa.array([b"cat", b"\n", b"the", b"", b"zebra"]), np.array([3, 9, 0, 4, 7])
    assert counts_of_words(pa.array([b"the", b"zebra", b"the", b"\n", b"cat"]), known, counts).tolist() == [0, 7, 0, 9, 3]
