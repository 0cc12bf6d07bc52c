"""Hard negatives against a search over all pairs. All vectors are made up."""

from collections import Counter
from math import floor, isfinite

import numpy as np
import pytest

from salesmart.llm import hard_negatives
from salesmart.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(anchors, rows, positives, negatives, low, high):
    def whole(row):
        vec_id, vector, label, _ = row
        if vec_id is None or label is None or not vector or any(x is None or not isfinite(x) for x in vector):
            return None
        return vec_id, [floor(256 * x) for x in vector], label

    usable = [r for r in map(whole, rows) if r]
    found = []
    for anchor_id, vector, label in filter(None, map(whole, anchors)):
        scored = sorted(
            (-sum(a * b for a, b in zip(vector, other)), i, own) for i, other, own in usable if i != anchor_id and len(other) == len(vector)
        )
        for p, positive_id, _ in [s for s in scored if s[2] == label][:positives]:
            within = [(n, i) for n, i, own in scored if own != label and low * -p <= 100 * -n <= high * -p][:negatives]
            found += [(anchor_id, positive_id, rank, i, -p, -n) for rank, (n, i) in enumerate(within, 1)]
    return Counter(found)


@pytest.fixture
def rows():
    rng = np.random.default_rng(5)
    some = [(i, (rng.normal(size=6) + 0.7).astype("f4").tolist(), i % 4, "x") for i in range(300)]
    same = [(i, [0.5, 0.5, 0.5, 0.5, 0.5, 0.25], i % 2, "x") for i in range(300, 380)]
    odd = [(400, None, 1, "x"), (401, [1.0] * 6, None, "x"), (402, [None] + [1.0] * 5, 1, "x"), (403, [float("nan")] * 6, 1, "x"),
           (404, [float("inf")] * 6, 1, "x"), (None, [1.0] * 6, 1, "x"), (405, [], 1, "x"), (406, [1.0, 1.0], 1, None), (407, [1.0, 0.75], 1, "x"),
           (408, [0.8, 0.7], 2, "x"), (409, [0.0] * 6, 3, "x"), (410, [-1.0] * 6, 3, "x"), (20, [0.9] * 6, 0, "x"), (301, same[1][1], 1, "x"), (301, same[1][1], 1, "x")]
    return some + same + odd


@pytest.mark.parametrize("small_blocks", [False, True])
def test_equals_a_search_over_all_pairs(spark, rows, small_blocks, monkeypatch):
    if small_blocks:
        for name, value in (("BLOCK_BYTES", 600), ("ROWS_PER_TASK", 90), ("ROWS_AT_ONCE", 16)):
            monkeypatch.setattr(hard_negatives, name, value)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = mine_hard_negatives(frame.where("vec_id % 20 in (0, 1) or vec_id > 400"), frame)
    expected = brute_force([r for r in rows if r[0] is not None and (r[0] % 20 in (0, 1) or r[0] > 400)], rows, 5, 3, 50, 95)
    assert Counter(map(tuple, got.collect())) == expected and len(expected) > 200


def test_without_anchors_or_rows(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    assert mine_hard_negatives(frame.limit(0), frame).count() == 0
    assert mine_hard_negatives(frame, frame.limit(0)).count() == 0
