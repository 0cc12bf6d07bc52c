"""Periodic runs against a search by their definition. All texts are made up."""

import random
from collections import Counter
from time import perf_counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.periodic_runs import find_periodic_runs, find_runs


def by_definition(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(period, len(words) + 1):
            same = i < len(words) and words[i] == words[i - period]
            if same and start is None:
                start = i - period
            if not same and start is not None:
                if i - start >= max(6, 4 * period):
                    found.setdefault((start, i - start), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 9)), max_size=6))
def test_equals_the_definition(parts):
    words = [w for unit, times in parts for w in unit * times]
    assert find_runs(np.array(words, np.int64), np.zeros(len(words), np.int64)) == by_definition(words)


def test_documents(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "x\ta  b\na b a b a b y", "é é é é é é é é", "\x00 " * 7]
    texts += ["".join((" ".join(rng.choices("abc", k=rng.randint(1, 5))) + " ") * rng.randint(1, 9) for _ in range(4)) for _ in range(200)]
    texts += ["so it goes on " * 40 + "and on " * 9] * 2
    frame = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)] + [(None, "b b b b b b", "old")], "doc_id long, text string, runs string")
    got = [(r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in find_periodic_runs(frame.repartition(3)).collect()]
    expected = []
    for i, text in [*enumerate(texts), (None, "b b b b b b")]:
        words = (text or "").encode().split()
        runs = by_definition(words)
        expected.append((i, tuple(runs), collapse([w.decode() for w in words], runs)))
    assert Counter(got) == Counter(expected) and sum(len(r) for _, r, _ in got) > 50
    assert find_periodic_runs(frame.limit(0)).count() == 0


def test_very_long_texts_take_time_in_proportion():
    def seconds(n):
        start = perf_counter()
        one, line = np.zeros(n, np.int64), np.tile(np.arange(50), n // 50)
        assert find_runs(np.concatenate((one, line)), np.repeat([0, 1], [n, len(line)])) == [(0, n, 1), (n, len(line), 50)]
        return perf_counter() - start

    seconds(1000)
    assert seconds(400_000) < 40 * max(seconds(40_000), 0.02)
