"""Nearest neighbours by a block matrix join.

Queries and candidates are dealt into blocks, and each pair of blocks is one task.
There a product of 8-bit integers gives every distance with a bound on its error;
only pairs that may still be among the nearest are computed in full.
"""

from __future__ import annotations

from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bytes of vectors in a block, and queries whose distances to a block are held at once.
BLOCK_BYTES = 1 << 24
QUERIES_AT_ONCE = 64


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Integers -127 to 127, the step between them, the length of what rounding lost, and of the rounded vector."""
    step = np.abs(vectors).max(1) / 127
    whole = np.rint(vectors / step[:, None])
    rounded = whole * step[:, None]
    lost = np.sqrt(((vectors - rounded) ** 2).sum(1))
    return whole.astype(np.int8), step, lost, np.sqrt((rounded**2).sum(1))


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int):
    """Yield (place of the query, distance, row id) for the ``k`` nearest rows of each query, exactly."""
    # Products of 8-bit integers are whole numbers, which 32-bit floats add up exactly for up to 1000 components.
    exact = np.float32 if rows.shape[1] <= 1000 else np.float64
    row_whole, row_step, row_lost, row_length = _quantised(rows)
    row_whole = row_whole.astype(exact).T
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        part = slice(first, first + QUERIES_AT_ONCE)
        whole, step, lost, length = _quantised(queries[part])
        product = (whole.astype(exact) @ row_whole) * step[:, None] * row_step
        near = np.sqrt(np.maximum(length[:, None] ** 2 + row_length**2 - 2 * product, 0))
        error = (lost + 1e-6 * length)[:, None] + (row_lost + 1e-6 * row_length)
        for place, (query, query_id, distance, bound) in enumerate(zip(queries[part], query_ids[part], near, error), first):
            others = row_ids != query_id
            most = (distance + bound)[others]
            limit = np.partition(most, k - 1)[k - 1] if len(most) > k else np.inf
            kept = np.flatnonzero(others & (distance - bound <= limit))
            true = np.sqrt(((rows[kept] - query) ** 2).sum(1))
            for score, row_id in nsmallest(k, zip(true.tolist(), row_ids[kept].tolist())):
                yield place, score, row_id


_FOUND = pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("score", pa.float64()), ("vec_id", pa.int64())])


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = 10, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each query: query_id, rank (from 1), vec_id, score.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller
    id. A query is not its own neighbour, nor is any row with its id. Vectors that
    are not :func:`usable`, and rows with a null id, take no part, and vectors of
    different lengths never meet. Repeated rows are neighbours like any other, and a query row given twice has its
    neighbours listed twice.
    Other columns are ignored.
    """

    def dealt(rows: DataFrame) -> tuple[DataFrame, int]:
        own = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("v")).where(F.col("id").isNotNull() & usable(F.col("v")))
        rows, length = own.agg(F.count("*"), F.max(F.size("v"))).first()
        blocks = rows * (length or 0) * 8 // BLOCK_BYTES + 1
        numbered = own.withColumn("row", F.monotonically_increasing_id())
        return numbered.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))), blocks

    def every_pair(rows: DataFrame, other: str, count: int) -> DataFrame:
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))).withColumn("length", F.size("v"))

    asked, asked_blocks = dealt(queries)
    held, held_blocks = dealt(vectors)
    asked = every_pair(asked.withColumnRenamed("block", "a"), "b", held_blocks)
    held = every_pair(held.withColumnRenamed("block", "b"), "a", asked_blocks)

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return flat.astype(np.float64).reshape(table.num_rows, -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return _FOUND.empty_table()
        ids, numbers = left["id"].to_numpy(), left["row"].to_numpy()
        found = [(numbers[i], ids[i], score, row) for i, score, row in nearest_in_block(matrix(left), ids, matrix(right), right["id"].to_numpy(), k)]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found), _FOUND.types)], _FOUND) if found else _FOUND.empty_table()

    pair = ("a", "b", "length")
    found = asked.groupBy(*pair).cogroup(held.groupBy(*pair)).applyInArrow(search, "query long, query_id long, score double, vec_id long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
