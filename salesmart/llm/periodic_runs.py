"""Stretches of text that repeat themselves with a fixed period of words.

A text is read word by word. An earlier occurrence of the last words, some words back,
lengthens the match at that lag, and a match that ends after enough words is a run.
A period of q words can only be seen where the last q words or more agree, and among
such occurrences only the latest has the smallest period. So one lag is
followed for each power of two that the words taken together reach, and a text that repeats
one word throughout costs little more than any other.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run has so many words at least, and so many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
# Bytes of texts that are searched together; longer texts are searched alone.
BYTES_AT_ONCE = 1 << 21

_BLANK = re.compile(rb"[\t-\r ]")


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """Words of the text, parted by ASCII white space, in lists of bounded size."""
    start = 0
    while start < len(text):
        blank = _BLANK.search(text, start + BYTES_AT_ONCE)
        stop = blank.start() if blank else len(text)
        yield text[start:stop].split()
        start = stop


def _repeated(grams: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where ``grams``, which start at the ascending positions ``at``, occurred before, and how far back; and which ever repeat."""
    order = np.argsort(grams, kind="stable")
    again = grams[order[1:]] == grams[order[:-1]]
    later, lag = order[1:][again], (at[order[1:]] - at[order[:-1]])[again]
    in_order = np.argsort(later)
    repeats = np.zeros(len(grams), bool)
    repeats[later] = repeats[order[:-1][again]] = True
    return at[later[in_order]], lag[in_order], repeats


def _runs(matches: Iterable[tuple[int, int]], size: int) -> Iterator[tuple[int, int, int]]:
    """Runs (start, length, period) from the places where ``size`` words occurred before, each with its lag."""
    period = length = following = 0

    def ended() -> Iterator[tuple[int, int, int]]:
        words = period + length + size - 1
        if length and words >= max(LEAST_WORDS, LEAST_PERIODS * period):
            yield following - length - period, words, period

    for at, lag in matches:
        if lag == period and at == following:
            length += 1
        else:
            yield from ended()
            period, length = lag, 1
        following = at + 1
    yield from ended()


def find_runs(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of texts given as word numbers one after the other, by start and period.

    ``text`` has the number of the text that each word belongs to; no run goes beyond a text.
    """
    grams = np.unique(text << 32 | words, return_inverse=True)[1]
    at, size, found = np.arange(len(words)), 1, []
    while len(at):
        places, lags, repeats = _repeated(grams, at)
        near = (2 * lags > size) & (lags <= size)
        found += _runs(zip(places[near].tolist(), lags[near].tolist()), size)
        # Twice as many words repeat only where both halves do.
        known = np.full(len(words) + size, -1)
        known[at[repeats]] = grams[repeats]
        at = at[repeats]
        at = at[known[at + size] >= 0]
        grams = np.unique(known[at] * (len(words) + 1) + known[at + size], return_inverse=True)[1]
        size *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


_RESULT = pa.struct([
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))), ("collapsed", pa.binary()),
])


def _search(texts: list[bytes]) -> Iterator[dict]:
    """Runs and collapsed text of each of the texts."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    words = [np.concatenate([np.empty(0, np.int64), *(np.fromiter(map(numbers.__getitem__, piece), np.int64, len(piece)) for piece in _pieces(t))]) for t in texts]
    ends = np.cumsum([len(w) for w in words])
    runs: list[list[dict]] = [[] for _ in texts]
    kept = np.ones(ends[-1], bool)
    for start, length, period in find_runs(np.concatenate(words), np.repeat(np.arange(len(texts)), [len(w) for w in words])):
        i = int(np.searchsorted(ends, start, side="right"))
        runs[i].append({"start": start - int(ends[i]) + len(words[i]), "length": length, "period": period})
        kept[start + period : start + length] = False
    for text, own, stop, n in zip(texts, runs, ends.tolist(), map(len, words)):
        keep = iter(kept[stop - n : stop].tolist())
        yield {"runs": own, "collapsed": b" ".join(word for piece in _pieces(text) for word in compress(piece, keep))}


def search_runs(text: Column) -> Column:
    """``runs`` (start, length, period of each, counted in words from 0) and ``collapsed`` text of each whole text."""

    @F.arrow_udf("struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:binary>")
    def search(column: pa.Array) -> pa.Array:
        found, held, size = [], [], 0
        for value in column.cast(pa.binary()):
            held.append(value.as_py() or b"")
            size += len(held[-1])
            if size >= BYTES_AT_ONCE:
                found += _search(held)
                held, size = [], 0
        return pa.array([*found, *(_search(held) if held else ())], _RESULT)

    # Spark may otherwise search once more for each field of the result.
    return search.asNondeterministic()(text)


def find_periodic_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with the periodic runs of each whole text, and the text with every run cut down to its first period.

    A run is a stretch of words in which words one period apart are the same, for
    the smallest such period; it has at least ``LEAST_WORDS`` words and
    ``LEAST_PERIODS`` periods, and cannot be extended. Runs are sorted by start and period and may overlap. The
    collapsed text has one blank between words. A null text has no runs and an empty collapsed text. Every row
    stays, repeated ones too; columns already called ``runs`` or ``collapsed`` are replaced.
    """
    kept = [c for c in docs.columns if c not in (runs, collapsed)]
    found = docs.select(*(F.col(f"`{c}`") for c in kept), search_runs(F.col(text)).alias("_periodic"))
    return found.select(*(F.col(f"`{c}`") for c in kept), F.col("_periodic.runs").alias(runs), F.col("_periodic.collapsed").cast("string").alias(collapsed))
