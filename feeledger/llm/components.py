"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.llm.common import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Every neighbour of ``a`` that is greater than ``a``, and ``a`` itself
    where it is not the smallest, linked to the smallest among them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    moved = links.join(least.hint("merge"), "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.where("a != least").withColumnRenamed("least", "b")).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node) of each component of the links
    (a, b), without the roots themselves.

    Each round links the greater neighbours of every node to its smallest
    neighbour, then does the same from the greater end of each link.  Paths
    shrink to stars in a logarithmic number of rounds; each round's links are
    stored, so that a lost executor costs one round at most."""
    mark = None
    current = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        current = stored(current, "component-links")
        now = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = _to_smallest(large.distinct())
