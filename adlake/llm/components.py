"""Connected components of a graph too large for any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.storage import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Each edge a, b with the lowest of a and all neighbours of a.

    The minimum is taken by partial aggregation, so a node with very many
    neighbours is never gathered in one task.
    """
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(lowest, "a").select("a", "b", F.least("a", "low").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """From edges (a, b) to (node, component): the lowest node that each node reaches.

    Nodes are integers.  The lowest node of a component has no row of its own.
    Two steps alternate until nothing changes: every node hangs its higher
    neighbours, then its lower ones, on the lowest node it knows.  The rounds
    grow with the logarithm of the longest path.  Only a row of totals per
    round comes to the driver.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both_ways = edges.union(edges.select("b", "a").toDF("a", "b"))
        higher = _lowest(both_ways).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lower = _lowest(higher.distinct())
        rehung = lower.select("a", "low").union(lower.where("b <> low").select("b", "low")).toDF("a", "b")
        edges = stored(rehung.distinct())
        total = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if total == before:
            return edges.toDF("node", "component")
        before = total
