"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy("hi").agg(F.least("hi", F.min("lo")).alias("root"))
    return (both.where("lo > hi").join(least, "hi")
            .select(F.col("lo").alias("hi"), F.col("root").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("root"))
    moved = edges.join(least, "hi").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
    return moved.unionByName(least.select("hi", F.col("root").alias("lo"))).where("hi > lo").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of edges (a, b); component is the smallest node reachable.

    Every step is a grouped minimum and a join, so a node with very many
    neighbours is never gathered in one place. The number of steps grows with
    the logarithm of the longest chain. No edges give no rows.
    """
    stars = written(edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                    .where("hi > lo").distinct(), "edges")
    while True:
        chained = stars.join(stars.select(F.col("hi").alias("lo")).distinct(), "lo", "left_semi")
        forked = stars.groupBy("hi").count().where("count > 1")
        if chained.select("hi").unionByName(forked.select("hi")).isEmpty():
            break
        stars = written(_small_star(_large_star(stars)), "edges")
    return (stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .unionByName(stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()))
