"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.staging import staged


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each node of column ``a`` with ``low``, the smallest of it and its neighbours in ``b``."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (node, component) per node of ``edges`` (a, b); a component is named by its smallest node.

    Every pass links all neighbours of a node to the smallest one, first the
    larger neighbours and then the smaller, which halves paths and never adds
    edges. Passes end when nothing changes: about the logarithm of the longest
    path. Edges with a null end and edges from a node to itself are ignored.
    """
    links = staged(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.union(links.select("b", "a"))
        large = both.join(_to_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = large.join(_to_smallest(large), "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
        )
        links = staged(small.select("col.*").where("a != b").distinct())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
