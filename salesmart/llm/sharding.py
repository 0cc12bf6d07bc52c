"""Splitting a corpus into shards of equal bytes by a histogram sort.

Rows are ordered by a 64-bit key, the hash of their text, and rows of one text by
their id. Bytes are counted exactly between candidate boundaries over all rows;
only the ranges that hold a wanted boundary are counted again, more finely, until
each boundary is close enough. Then the rows are exchanged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.staging import staged

# Hex digits that one round of counting adds: each range is counted in 4096 parts.
ROUND_DIGITS = 3
KEY_DIGITS = 32
# Each shard is sorted in so many parts, one task each.
PARTS_PER_SHARD = 16


def _order_key(value: Column) -> Column:
    """A signed 64-bit column as text of 16 hex digits whose order is that of the unsigned numbers."""
    return F.lpad(F.hex(value), 16, "0")


def sort_key(text: Column, row_id: Column) -> Column:
    """Place of a row in the order that is cut into shards: equal texts stand together, ordered by id."""
    return F.concat(_order_key(F.xxhash64(text)), _order_key(F.coalesce(row_id.cast("long"), F.lit(0))))


def find_boundaries(keys: DataFrame, parts: int, tolerance: float) -> list[str]:
    """``parts - 1`` keys that cut the rows (key, size) into parts of equal size.

    A boundary is off by ``tolerance`` of a part at most, or by the rows that
    share one key. Each round is one aggregation of at most 4096 sums per boundary.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    wanted = [total * i / parts for i in range(1, parts)]
    open_ranges = {"": (0, wanted)}  # by common prefix of the keys: bytes before it, boundaries inside
    found: dict[float, str] = {}
    while open_ranges:
        length = len(next(iter(open_ranges)))
        prefix = F.substring("key", 1, length)
        inside = keys.where(prefix.isin(list(open_ranges))) if length else keys
        sums = inside.groupBy(F.substring("key", 1, length + ROUND_DIGITS).alias("part")).agg(F.sum("size").alias("size"))
        counts: dict[str, list[tuple[str, int]]] = {}
        for part, size in sorted(map(tuple, sums.collect())):
            counts.setdefault(part[:length], []).append((part, size))
        following = {}
        for start, (below, targets) in open_ranges.items():
            for part, size in counts.get(start, []):
                for target in [t for t in targets if below < t <= below + size]:
                    nearest = min(target - below, below + size - target)
                    if nearest <= tolerance * total / parts or length + ROUND_DIGITS >= KEY_DIGITS:
                        found[target] = part if target - below <= below + size - target else part + "g"
                    else:
                        following.setdefault(part, (below, []))[1].append(target)
                below += size
        open_ranges = following
    return [found.get(target, "") for target in wanted]


def shard_by_bytes(
    docs: DataFrame, shards: int, tolerance: float = 0.05, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``size`` is the text's UTF-8 bytes plus one, and the shards' sums of it are
    nearly equal: each is cut into ``PARTS_PER_SHARD`` parts, and every boundary
    is off by ``tolerance`` of a part at most. Copies of a text share a shard
    unless there are more of them than that. Only rows that repeat both text and
    id cannot be parted. Null texts count as empty; columns called like the new
    ones are replaced.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    key = sort_key(F.col(text), F.col(doc_id))
    keys = staged(docs.select(key.alias("key"), size.alias("size")))
    boundaries = find_boundaries(keys, shards * PARTS_PER_SHARD, tolerance)

    def part(of: Column) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, boundaries)), lambda boundary: boundary <= of))

    rows = dict(map(tuple, keys.groupBy(part(F.col("key")).alias("part")).count().collect()))  # one row per part
    before = []
    for first in range(0, shards * PARTS_PER_SHARD, PARTS_PER_SHARD):
        before += [sum(rows.get(p, 0) for p in range(first, q)) for q in range(first, first + PARTS_PER_SHARD)]
    placed = docs.withColumns({"size": size, "_key": key}).withColumn("_part", part(F.col("_key")))
    place = F.row_number().over(Window.partitionBy("_part").orderBy("_key")) - 1
    return placed.withColumns({
        "shard": F.floor(F.col("_part") / PARTS_PER_SHARD).cast("int"),
        "slot": F.element_at(F.array(*map(F.lit, before)), F.col("_part") + 1).cast("long") + place,
    }).drop("_key", "_part")
