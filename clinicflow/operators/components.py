"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``; the root is its component's least node.

    Alternates two steps until nothing changes: every node ties its larger neighbours to its
    least one, then its smaller neighbours. Edges never outnumber those given, the rounds grow
    with the logarithm of the graph, and each round is checkpointed.
    """
    shared_dir(edges.sparkSession)

    def least(e: DataFrame) -> DataFrame:
        return e.groupBy("u").agg(F.min("v").alias("m"))

    def measure(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    # Each edge points from its larger node u to its smaller node v.
    current = (edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
               .distinct().checkpoint())
    before = measure(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(least(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        small = large.join(least(large), "u")
        current = (small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                   .unionByName(small.select("u", F.col("m").alias("v"))).distinct().checkpoint())
        after = measure(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
