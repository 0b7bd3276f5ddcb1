"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.sources.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (columns ``a``, ``b``) with the smallest node it reaches.

    Returns ``node`` and ``component``. Each round links every node's neighbours to the
    smallest of them, first those above the node, then those below, until only stars are
    left; the number of rounds grows with the logarithm of the longest chain. A node's
    smallest neighbour is a pre-aggregated minimum, so a node with very many links meets
    only joins that Spark can split. Null links are ignored; no links give no rows.
    """

    def to_smallest(edges: DataFrame) -> DataFrame:
        smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        return edges.join(smallest, "a")

    edges, before = stored(links.select("a", "b").where("a <> b").distinct(), "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        above = to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = above.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        below = to_smallest(down)
        edges = stored(below.select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(below.select("a", F.col("least").alias("b"))).where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())
