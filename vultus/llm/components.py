"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vultus.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``node, root`` for every node of ``edges(a, b)`` but the roots, the smallest nodes of their components.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Edges
    never grow in number, and the smallest neighbour is a partial aggregate,
    so a node with very many edges does no harm.
    """
    now = scratch.save(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = scratch.save(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
        larger = scratch.save(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        scratch.drop(now)
        scratch.drop(least)
        least = scratch.save(larger.groupBy("a").agg(F.min("b").alias("least")))
        tied = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        now = scratch.save(tied.select("e.*").where("a != b").distinct())
        scratch.drop(larger)
        scratch.drop(least)
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
