"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: ``node``, ``component``.

    ``links`` has two columns of one orderable type; nulls and links of a node
    to itself are ignored, and nodes without links are not returned. Large-star
    and small-star steps alternate until nothing changes, which takes few
    rounds even for long chains. Each step finds the smallest neighbour per
    node by aggregation, so a node with very many links is never gathered in
    one task; the join after it is one that Spark splits when it is skewed.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges, before = _settled(edges)
    while before[0]:
        edges, after = _settled(_small_star(_large_star(edges)))
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def _settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The stored edges, and a mark that changes when the set of edges does."""
    table = stored(edges, "components")
    return table, tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
    return both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", "low")).distinct()
