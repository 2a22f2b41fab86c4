"""Connected components of a large graph, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.plans.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each node of ``edges`` (``a, b``) reaches: ``node, component``.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    its smallest neighbour, then its smaller ones. Edges never become more, each step works on
    all of them at once, and each round is written to the shared folder. Nodes without an edge
    to another node aren't in the result.
    """
    def towards_smallest(pairs: DataFrame, larger: bool) -> DataFrame:
        """``pairs`` (node, neighbour): link the chosen neighbours to the node's smallest one."""
        least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        linked = pairs.join(least, "a")
        if larger:
            return linked.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return (linked.select(F.col("b").alias("a"), F.col("m").alias("b"))
                .union(least.select("a", F.col("m").alias("b"))).filter("a <> b"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = materialize(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = state(pairs)
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pairs = towards_smallest(both, larger=True).distinct()
        pairs = materialize(towards_smallest(pairs, larger=False).distinct(), "edges")
        if (now := state(pairs)) == seen:
            break
        seen = now
    return (pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(pairs.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
