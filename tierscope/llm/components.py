"""Connected components of a graph of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.llm.tables import stored

MOST_ROUNDS = 50


def _star(links: DataFrame, towards_larger: bool) -> DataFrame:
    """Tie the larger (or the smaller) neighbours of every node to the least node around it."""
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    around = links.select(F.inline(ends)) if towards_larger else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = around.join(least, "a")
    tied = joined.where(F.col("b") > F.col("a")).select("b", "m") if towards_larger else joined.select(
        F.inline(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))))
    return tied.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for links between ``a`` and ``b``.

    Alternates two local steps that each tie nodes to smaller ones, until
    every component is a star around its least node; the number of rounds
    grows with the logarithm of the size, also for long chains.  Nodes are
    integers; links of a node to itself keep it as a component of its own.
    """
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    stars, seen = links.where(F.col("a") != F.col("b")).select("a", "b"), None
    for _ in range(MOST_ROUNDS):
        stars = stored(_star(_star(stars, True), False), "components")
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if now == seen:
            return nodes.join(stars.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").select(
                "node", F.coalesce("root", "node").alias("root"))
        seen = now
    raise RuntimeError(f"components did not settle in {MOST_ROUNDS} rounds")
