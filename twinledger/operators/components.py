"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _round(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours, then each node itself, to the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root")).checkpoint()
    large = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("root").alias("other"))
    large = large.where("node <> other").distinct().checkpoint()
    least = large.groupBy("node").agg(F.min("other").alias("root")).checkpoint()
    small = large.join(least, "node").select(F.explode(F.array("node", "other")).alias("a"), F.col("root").alias("b"))
    return small.where("a <> b").distinct().checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the (a, b) edges but the roots, which are each component's smallest node.

    Alternates between linking larger and smaller neighbours to the local minimum, so that
    the number of rounds grows with the logarithm of a component's length. Each round is
    checkpointed; edges never reach the driver.
    """
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.toDF("node", "root")
        edges, seen = _round(edges), state
