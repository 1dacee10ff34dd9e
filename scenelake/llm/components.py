"""Connected components of an undirected graph, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.llm.tables import stored


def _least(edges: DataFrame) -> DataFrame:
    """Smallest neighbour of each node ``u``, or ``u`` itself if it is smaller."""
    return edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node near it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.join(_least(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = _least(down)
    moved = down.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.col("v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node of its component.

    ``links`` has columns ``u`` and ``v``; direction, repeats, self-links and
    nulls don't matter.  Returns ``node, component``, one row for each node
    with a link to another.  Rounds grow with the logarithm of the graph's
    size, and no step gathers a node's neighbours in one row.
    """
    edges = stored(links.where("u <> v").select("u", "v").distinct(), "links")
    state = _state(edges)
    while True:
        edges = stored(_small_star(_large_star(edges)), "stars")
        before, state = state, _state(edges)
        if state == before:
            break
    component = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return component.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
