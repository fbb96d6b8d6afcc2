"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.session import cut


def _nearest(links: DataFrame) -> DataFrame:
    """`links` (a, b) plus low: the smallest of a and all its b."""
    low = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(low, "a")


def components(links: DataFrame) -> DataFrame:
    """Of links a - b between numbers: every number there (node) with the smallest one it reaches (root).

    Rounds of two steps tie each node's larger and then its smaller neighbours to the
    smallest one, which keeps what is connected and ends in one star per component; the
    number of rounds grows with the logarithm of the longest path.  Links of a node to
    itself are ignored.
    """
    links = cut(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _nearest(both).where("b > a and b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        near = _nearest(larger)
        smaller = near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(near.select("a", F.col("low").alias("b")))
        links = cut(smaller.where("a != b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
