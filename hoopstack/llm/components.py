"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopstack.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is linked to, for all nodes of ``edges``.

    ``edges`` has columns ``a`` and ``b`` of one type. Each round hangs the
    neighbours of every node on the least of them, first the greater, then the
    lesser ones, until only stars remain; rounds grow with the logarithm of the
    longest path. Roots are listed with themselves; an edge from a node to
    itself is ignored.
    """

    def hung(links: DataFrame) -> DataFrame:
        """Neighbours ``b`` of each ``a``, hung on the least of them and ``a``."""
        least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
        return links.join(least, "a")

    links = stored(edges.select("a", "b").where(F.col("a") != F.col("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        greater = hung(both).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        downward = greater.where(F.col("a") != F.col("b")).distinct()
        lesser = hung(downward)
        moved = lesser.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            lesser.select("a", F.col("least").alias("b"))
        )
        links = stored(moved.where(F.col("a") != F.col("b")).distinct(), "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
