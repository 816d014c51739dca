"""Connected components of an edge table, found on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of edges (a, b) with the smallest node it can reach: (node, component).

    Every round links each node's neighbours to the smallest node near it (first its larger neighbours, then the
    smaller ones), which turns any graph into stars in about log(nodes) rounds. A round is two grouped minima and two
    joins, so a node with very many neighbours never meets them in one task. Nodes are 64-bit integers; repeated edges
    and self-links are harmless. An empty table gives an empty table.
    """
    checkpoint_dir(edges.sparkSession)

    def to_smallest(both: DataFrame, keep: str) -> DataFrame:
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.join(least, "a").where(keep)
        return moved.select(F.col("b").alias("a"), F.col("m").alias("b"))

    def measure(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    stars = stars.checkpoint()
    before, now = None, measure(stars)
    while now != before:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = to_smallest(both, "b > a").where("a > b").distinct()
        heads = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(heads, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = small.union(heads.select("a", F.col("m").alias("b"))).where("a > b").distinct().checkpoint()
        before, now = now, measure(stars)
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(stars.select("b", "b").distinct())
