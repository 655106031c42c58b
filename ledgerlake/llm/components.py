"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.staging import staged


def _pointed_at_least(edges: DataFrame) -> DataFrame:
    """Every node's neighbours that are larger than it, linked to its least neighbour instead."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    return (both.where(F.col("b") > F.col("a")).join(least, F.col("a") == F.col("node"))
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _joined_at_least(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, linked to the least of them."""
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    rest = (edges.join(least, F.col("a") == F.col("node")).where(F.col("b") != F.col("low"))
            .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return rest.unionByName(least.select(F.col("node").alias("a"), F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """From undirected ``edges`` (a, b): node and component, the least node that it can reach.

    Only nodes other than the least of their component are returned. Each round
    moves edges towards the least nodes, until all edges point at one; the number of
    rounds grows with the logarithm of the longest path, and every round is written
    to the shared folder.
    """
    edges = staged(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        edges = staged(_joined_at_least(_pointed_at_least(edges)), "links")
