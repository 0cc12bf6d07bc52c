"""Hard negatives: rows of other labels that are nearly as close to an anchor as its positives.

Each positive of an anchor opens a window of scores, and the windows overlap. Their
upper limits cut the scores into disjoint slots, from the highest down. A task keeps the
best rows per slot, which later tasks can merge, and a window's answer is the best of its
own slot and those below. So one pass over all rows serves every window.

Blocks of anchors are held in tasks while shares of all rows stream past them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.staging import staged

# Bytes of anchor vectors in a block, rows that pass one block in a task, and rows scored at once.
BLOCK_BYTES = 1 << 25
ROWS_PER_TASK = 1 << 18
ROWS_AT_ONCE = 1 << 10

_NONE = np.iinfo(np.int64).min


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null if the vector or a component is null or not finite.

    Components whose result has 27 bits or more also give null, as sums of their products might not be exact.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < 2**26))
    return F.when(fits, scaled)


class _Best:
    """The ``k`` rows of highest score of each group, smaller ids first where scores are equal."""

    def __init__(self, groups: int, k: int):
        self.k = k
        self.least = np.full(groups, _NONE)  # a row below this score is not among the best of its group
        self.group = self.score = self.row = np.empty(0, np.int64)

    def add(self, group: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        group, score, row = (np.concatenate(pair) for pair in ((self.group, group), (self.score, score), (self.row, row)))
        order = np.lexsort((row, -score, group))
        group, score, row = group[order], score[order], row[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        kept = place < self.k
        last = place == self.k - 1
        self.least[group[last]] = score[last]
        self.group, self.score, self.row = group[kept], score[kept], row[kept]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["v"].flatten().to_numpy().astype(np.float64).reshape(batch.num_rows, -1)


def _best_matches(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows per slot of each anchor: columns anchor, slot, score and id.

    ``anchors`` has anchor (its number), id, label, v, and the ascending array ``limits``; a slot holds
    the scores up to one limit and above the one before. The rows are those of the anchor's label, or of all others.
    """
    sizes = anchors.agg(F.count("*"), F.max(F.size("v"))).first()
    blocks = (sizes[0] * (sizes[1] or 0) * 8) // BLOCK_BYTES + 1
    shares = rows.count() // ROWS_PER_TASK + 1

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    first = anchors.select(
        F.pmod("anchor", F.lit(blocks)).alias("block"), each(shares).alias("share"), F.size("v").alias("length"), F.lit(0).alias("passing"),
        "anchor", "id", "label", "v", "limits",
    )
    passing = rows.select(
        each(blocks).alias("block"), F.pmod(F.xxhash64("id", "label"), F.lit(shares)).alias("share"), F.size("v").alias("length"), F.lit(1).alias("passing"),
        F.lit(None).cast("long").alias("anchor"), "id", "label", "v", F.lit(None).cast("array<long>").alias("limits"),
    )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        meeting = None
        for key, passing, batch in _stretches(batches):
            if key != meeting or not passing:
                if key != meeting:
                    yield from _found(meeting and best, held)
                    meeting, held, best = key, [], None
                if not passing:
                    held.append(batch)
                    continue
            if not held:
                continue
            if best is None:
                held = [pa.Table.from_batches(held).combine_chunks().to_batches()[0]]
                ids, labels, vectors = held[0]["id"].to_numpy(), held[0]["label"].to_numpy(), _matrix(held[0])
                limits = held[0]["limits"].flatten().to_numpy().reshape(len(ids), -1)
                best = _Best(limits.size, k)
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                row_ids, row_labels, row_vectors = part["id"].to_numpy(), part["label"].to_numpy(), _matrix(part).T
                for a in range(0, len(ids), ROWS_AT_ONCE):
                    some = slice(a, a + ROWS_AT_ONCE)
                    scores = (vectors[some] @ row_vectors).astype(np.int64)
                    slot = sum((scores > limit[:, None]).astype(np.int64) for limit in limits[some].T)
                    group = np.arange(a, a + len(scores))[:, None] * limits.shape[1] + np.minimum(slot, limits.shape[1] - 1)
                    wanted = (labels[some, None] == row_labels) == same_label
                    wanted &= (slot < limits.shape[1]) & (ids[some, None] != row_ids) & (scores >= best.least[group])
                    anchor, row = np.nonzero(wanted)
                    best.add(group[anchor, row], scores[anchor, row], row_ids[row])
        yield from _found(meeting and best, held)

    together = first.union(passing).repartition("length", "block", "share").sortWithinPartitions("length", "block", "share", "passing")
    found = together.mapInArrow(match, "anchor long, slot int, score long, id long")
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int, pa.RecordBatch]]:
    """Cut sorted batches where the block, the share or the side changes."""
    for batch in batches:
        columns = [batch[name].to_numpy() for name in ("length", "block", "share", "passing")]
        changes = np.flatnonzero(np.any([np.diff(c) != 0 for c in columns], axis=0)) + 1
        for start, stop in zip([0, *changes], [*changes, batch.num_rows]):
            if stop > start:
                length, block, share, passing = (int(c[start]) for c in columns)
                yield (length, block, share), passing, batch.slice(start, stop - start)


def _found(best: _Best | None, held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if best is not None and len(best.group):
        slots = len(best.least) // held[0].num_rows
        anchors = held[0]["anchor"].to_numpy()[best.group // slots]
        columns = [pa.array(anchors), pa.array((best.group % slots).astype(np.int32)), pa.array(best.score), pa.array(best.row)]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "slot", "score", "id"])


def mine_hard_negatives(
    anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 3, share: tuple[int, int] = (50, 95), scale: int = 256,
    vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
) -> DataFrame:
    """Rows anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Scores are inner products of the vectors' :func:`whole_numbers`; higher ones come first, and
    smaller ids where they are equal. An anchor's positives are the first rows of its label, and each
    positive's negatives the first rows of other labels whose score lies within ``share`` percent of the
    positive's score. A positive with a score below zero has none.

    Rows take no part if their id, label or vector is null, or a component is null, not finite or too large. Vectors
    of different lengths never meet. No row with the anchor's id is its positive or negative. A repeated anchor
    gives its rows again, and other repeated rows count each. Other columns are ignored.
    """

    def usable(rows: DataFrame) -> DataFrame:
        own = rows.select(
            F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole_numbers(F.col(embedding), scale).alias("v")
        )
        return own.dropna().where(F.size("v") > 0)

    low, high = share
    rows = usable(vectors)
    asked = staged(usable(anchors).withColumn("anchor", F.monotonically_increasing_id()))
    everything = F.array(F.lit(2**63 - 1))
    close = staged(_best_matches(asked.withColumn("limits", everything), rows, positives, same_label=True))

    # A positive's negatives score at most its limit, so they lie in its limit's slot or one below.
    limited = close.where("score >= 0").select("anchor", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), F.expr(f"(score * {high}) div 100").alias("limit"))
    limits = limited.groupBy("anchor").agg(F.sort_array(F.collect_list("limit")).alias("limits"))
    padding = F.array_repeat(F.element_at("limits", -1), F.lit(positives) - F.size("limits"))
    near = _best_matches(asked.join(limits.withColumn("limits", F.concat("limits", padding)), "anchor"), rows, negatives, same_label=False)
    listed = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "id"))).alias("found"))
    within = F.slice(F.filter("found", lambda f: -f["below"] <= F.col("limit")), 1, negatives)
    return (
        limited.join(listed, "anchor").join(asked.select("anchor", F.col("id").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "positive_score", F.posexplode(within).alias("place", "f"))
        .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("f.id").alias("negative_id"), "positive_score", (-F.col("f.below")).alias("negative_score"))
        .where(F.col("negative_score") * 100 >= F.col("positive_score") * low)
    )
