"""Connected components by alternating star contractions (Kiveris et al., SoCC 2014).

The number of iterations is logarithmic in a component's size, regardless of its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.execution import materialize
from meterloom.operators.joins import skew_aware_lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component. The minimum node itself has no row.

    Both the input and the result are edges (high, low) with high > low.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("lowest"), F.count("*").alias("degree"))
        .filter((F.col("lowest") < F.col("node")) & (F.col("degree") > 1))
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return (
        skew_aware_lookup_join(
            edges, min_neighbours, "low", spread_by="high", how="left"
        )
        .select("high", F.coalesce("lowest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        skew_aware_lookup_join(edges, min_neighbours, "high", spread_by="low")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )
