"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstream.session import kept


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Links neighbours of each node to the smallest node among it and them:
    those larger than the node, or else those smaller and the node itself.
    ``edges`` run from a node to a smaller one."""
    if larger:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges
    smallest = kept(around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to")), "smallest")
    moved = around.join(smallest, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("to").alias("b")).unionByName(smallest.toDF("a", "b"))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, by alternating star
    contraction.  ``edges`` has columns ``a`` and ``b``; returns ``node`` and
    ``root`` for nodes with an edge that aren't their own root."""
    edges = kept(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")

    def state(e: DataFrame):
        return e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    now, before = state(edges), None
    while now != before:
        edges = kept(_to_smallest(_to_smallest(edges, True), False), "edges")
        before, now = now, state(edges)
    return edges.toDF("node", "root")
