"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.operators.relational.joins import join_lookup
from tablewright.workspace import stage


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest id in its component.

    Root nodes have no row of their own in the result.
    """
    larger_id = F.greatest(*pairs.columns)
    smaller_id = F.least(*pairs.columns)
    edges = stage(
        pairs.select(*named(node=larger_id, root=smaller_id))
        .where("node > root")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = _small_star_step(_large_star_step(edges))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("node", "neighbour")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one neighbour."""
    is_internal = (F.min("neighbour") < F.col("node")) & (F.count("*") > 1)
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_internal.alias("inner"))
        .where("inner")
        .isEmpty()
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("smallest")
    )
    joined_edges = join_lookup(
        edges.withColumnRenamed("root", "via"), stage(min_neighbours), "via", "left"
    )
    return stage(
        joined_edges.select(
            "node", F.coalesce("smallest", "via").alias("root")
        ).distinct()
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    min_neighbours = stage(edges.groupBy("node").agg(F.min("root").alias("smallest")))
    rewired_edges = (
        join_lookup(edges, min_neighbours, "node")
        .where("root > smallest")
        .select("root", "smallest")
    )
    return stage(min_neighbours.union(rewired_edges).toDF("node", "root").distinct())
