"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import pinned


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (a, b; both long): node and component, its smallest reachable node.

    Every round links the neighbours of a node to the smallest of them, once those above it and
    once those below, until all nodes of a component point at its smallest one.
    """
    edges = pinned(edges.where(F.col("a") != F.col("b"))
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where(F.col("a") != F.col("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        moved = small.select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .unionByName(small.select("a", F.col("m").alias("b"))).where(F.col("a") != F.col("b")).distinct()
        moved = pinned(moved)
        if edges.exceptAll(moved).isEmpty() and moved.exceptAll(edges).isEmpty():
            break
        edges = moved
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(roots.select("node", F.col("node").alias("component")))
