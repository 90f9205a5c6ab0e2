"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

Label propagation needs as many iterations as the graph's diameter. This algorithm shortens all
paths at once, so the iteration count grows only logarithmically with path length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharesift.operators.joins import lookup_join
from sharesift.operators.lineage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "root"
    )
    directed_edges = materialize(
        edges.select(*endpoints).where(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = _small_star(_large_star(directed_edges))
    return directed_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("centre", "neighbour")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(
            F.count("*").alias("links"),
            F.bool_or(F.col("neighbour") < F.col("centre")).alias("has_lesser"),
        )
    )
    return node_stats.where(F.col("has_lesser") & (F.col("links") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return materialize(
        joined.select("node", F.coalesce("least", "root").alias("root")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    new_edges = (
        lookup_join(edges, min_neighbours, ["node"])
        .where(F.col("root") != F.col("least"))
        .select("root", "least")
    )
    return materialize(min_neighbours.union(new_edges).toDF("node", "root").distinct())
