"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_groups(links: DataFrame) -> DataFrame:
    """Per thing in ``links`` (a, b): node and root, the smallest thing of its group.

    Every thing points to its smallest neighbour, if that is smaller. Pointers are followed to their
    end by doubling, the things that meet there become one, and the rest starts anew with the links
    between them, until none is left. A thing with very many links only takes part in joins and
    partial minima, which Spark splits, so it does not fill a task. Rows with a null are left out; a
    thing linked to itself is a group.
    """
    links = links.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct().checkpoint()
    groups = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("root", F.col("node"))
    links = links.where(F.col("a") != F.col("b"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pointers = both.groupBy(F.col("a").alias("root")).agg(F.min("b").alias("least")) \
            .select("root", F.least("root", "least").alias("top")).checkpoint()
        while True:
            above = pointers.select(F.col("root").alias("top"), F.col("top").alias("higher"))
            followed = pointers.join(above, "top").select("root", "top", "higher").checkpoint()
            if followed.where(F.col("higher") != F.col("top")).isEmpty():
                break
            pointers = followed.select("root", F.col("higher").alias("top"))
        groups = groups.join(pointers, "root", "left").select("node", F.coalesce("top", "root").alias("root")).checkpoint()
        for end in ("a", "b"):
            links = links.join(pointers.withColumnRenamed("root", end), end).drop(end).withColumnRenamed("top", end)
        links = links.select("a", "b").where(F.col("a") != F.col("b")).distinct().checkpoint()
    return groups
