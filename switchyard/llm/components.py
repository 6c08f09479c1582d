"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges(a, b)`` the smallest node it can reach.

    Alternates two star steps (each node's larger neighbours move to its
    smallest neighbour, then its smaller neighbours do) until no edge
    changes, which takes about the logarithm of the graph's diameter.  Every
    round is checkpointed, so a lost executor costs one round.  Returns
    ``(node, root)``; nodes without an edge to another node are absent.
    """
    checkpoint_root(edges.sparkSession)
    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    stars = stars.distinct().checkpoint()
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        stars = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stars.where("a != b").distinct()

        lowest = stars.groupBy("a").agg(F.min("b").alias("low"))
        moved = stars.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
