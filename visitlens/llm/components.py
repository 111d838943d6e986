"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.tables import saved


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Each linked node with the smallest node reachable from it: ``node, component``.

    Each pass points the larger neighbours of every node at its smallest
    neighbour, then does the same for the smaller ones, until the links form
    stars around the smallest nodes. The number of passes grows with the
    logarithm of the longest chain. Nodes without a link (and links of a node
    with itself) give no row; repeated links change nothing.
    """
    u, v = F.greatest(left, right).alias("u"), F.least(left, right).alias("v")
    edges = saved(links.where(F.col(left) != F.col(right)).select(u, v).distinct(), "links")
    state = _state(edges)
    while True:
        edges = saved(_small_star(_large_star(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )


def _state(edges: DataFrame) -> tuple:
    """Count and content hash of the links, to see when a pass changes nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u")).toDF("u", "v")
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    larger = edges.toDF("v", "u")
    return larger.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(lowest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(lowest).distinct()
