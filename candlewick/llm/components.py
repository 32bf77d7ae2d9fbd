"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with its component's smallest node.

    Returns ``node`` and ``root``. Alternates the large-star and small-star
    steps of Kiveris et al. (2014): each step hangs neighbours under the
    smallest node known nearby, so that long chains shrink quickly and no step
    holds a node's neighbours in memory. Edges are checkpointed after each
    round; only their count and checksum reach Spark's driver.
    """

    def hang(links: DataFrame, target: DataFrame) -> DataFrame:
        return links.join(target, "u").select(
            F.greatest("v", "least_").alias("a"), F.least("v", "least_").alias("b")
        )

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before, now = None, state(links)
    while now != before:
        both = links.selectExpr("a AS u", "b AS v").union(links.selectExpr("b AS u", "a AS v"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least_"))
        large = hang(both.where("v > u"), least).where("a <> b").distinct()
        down = large.selectExpr("a AS u", "b AS v")
        least = down.groupBy("u").agg(F.min("v").alias("least_"))
        small = hang(down, least).union(least.selectExpr("u AS a", "least_ AS b"))
        links = small.where("a <> b").distinct().checkpoint()
        before, now = now, state(links)
    roots = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    return roots.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
