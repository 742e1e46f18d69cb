"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import saved


def _star(edges: DataFrame, name: str) -> DataFrame:
    """Link every neighbour of a node, and the node, to the smallest of them; edges run from high to low."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    linked = edges.join(least, "a")
    moved = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", F.col("low").alias("b")))
    return saved(moved.where("a > b").distinct(), name)


def components(edges: DataFrame, most_rounds: int = 60) -> DataFrame:
    """For each node of ``edges`` (a, b; long) the smallest node of its component, as (node, component).

    Alternately, all larger neighbours of each node and all smaller ones are hung from the smallest, until
    nothing moves. Each round is written to the shared folder. Loops and nodes without edges are dropped.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = state(now)
    for _ in range(most_rounds):
        # Both directions, and each node beside itself, so that a node smaller than its neighbours attracts them.
        both = now.union(now.select("b", "a")).union(now.select("b", "b").distinct())
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = _star(large.where("a > b").distinct(), "edges")
        after = state(now)
        if after == before:
            nodes = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return nodes.union(now.select("b", "b").distinct())
        before = after
    raise RuntimeError(f"components did not settle within {most_rounds} rounds")
