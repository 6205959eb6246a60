"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lavoura.session import checkpointed


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge (a, b); a component is its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, below the smallest
    node it can see, until nothing moves; chains shrink by half or more per round. Edges stay
    distributed, and each round is written to the checkpoint folder.
    """
    directed = lambda rows: rows.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state = checkpointed(directed(edges)), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        larger = directed(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        edges = checkpointed(larger.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("edge")).select("edge.*").where("a != b").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
