"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.sources.storage import ensure_checkpoint_dir


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at the smallest node around each node: the larger neighbours, or itself and the smaller ones."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a > b").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on exactly one other, which hangs on none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    each = ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return each.where("up > 1 or (up = 1 and down > 0)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected `edges` (a, b): the smallest node reachable from it.

    Alternates between two steps that hang nodes on the smallest one around
    them until each component is a star, in a number of rounds that grows with
    the logarithm of the graph. Each round is stored in the checkpoint folder.
    Edges with a null end and from a node to itself are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    current = ordered.distinct().checkpoint()
    while not _settled(current):
        current = _star(_star(current, larger=True), larger=False).checkpoint()
    roots = current.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
