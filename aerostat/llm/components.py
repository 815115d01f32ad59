"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostat.llm.common import written


def _lowest_neighbour(pairs: DataFrame) -> DataFrame:
    """``pairs (node, other)`` with ``low``, the smallest of the node and its others."""
    lowest = pairs.groupBy("node").agg(F.min("other").alias("low"))
    return pairs.join(lowest.select("node", F.least("low", "node").alias("low")), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (_lowest_neighbour(both).filter(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    near = _lowest_neighbour(edges)
    moved = near.select(F.col("other").alias("node"), F.col("low").alias("other"))
    return (moved.union(near.select("node", F.col("low").alias("other")))
            .filter(F.col("node") != F.col("other")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node has one link at most, to a node that has none itself."""
    roles = edges.select(F.col("node"), F.lit(1).alias("links")).union(
        edges.select(F.col("other").alias("node"), F.lit(0).alias("links")))
    nodes = roles.groupBy("node").agg(F.sum("links").alias("links"), F.min("links").alias("is_centre"))
    return nodes.filter((F.col("links") > 1) | ((F.col("links") == 1) & (F.col("is_centre") == 0))).isEmpty()


def component_roots(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges (node, other)`` but the roots, which are the smallest nodes.

    Alternates two steps that hang neighbourhoods on their smallest node until
    each component is a star. The steps needed grow with the logarithm of the
    longest path, and the edges never grow in number. Edges are undirected,
    may repeat, and must not hold nulls; no edges give no rows.
    """
    current = written(edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
                      .filter(F.col("node") != F.col("other")).distinct(), "edges")
    while not _is_star_forest(current):
        current = written(_small_star(_large_star(current)), "edges")
    return current.select("node", F.col("other").alias("root"))
