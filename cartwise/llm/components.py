"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) as (node, component): the smallest node that links reach.

    Large-star and small-star steps take turns until nothing changes: every
    node hands its larger, then its smaller neighbours to the smallest one.
    The number of rounds grows with the logarithm of the longest chain, and
    no step gathers the neighbours of a node.
    """
    links = saved(_ordered(links), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both, F.col("b") > F.col("a"))
        links = saved(_ordered(_star(large, F.lit(True))), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def _ordered(links: DataFrame) -> DataFrame:
    return (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def _star(links: DataFrame, moved) -> DataFrame:
    """Tie each node's chosen neighbours, and the node itself, to its smallest neighbour."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    hung = links.where(moved).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return hung.unionByName(least.select("a", F.col("least").alias("b"))).where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
