"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never
increases the edge count, converges in few iterations even for long chains, and handles high-degree
nodes with a plain ``min`` aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from quietbid.scaling.joins import aggregate_for_skew_join
from quietbid.scaling.scratch import materialize


def connected_components(
    raw_edges: DataFrame, group_col: str, src_col: str, dst_col: str
) -> DataFrame:
    """Return one row per connected node: ``group_col``, ``node`` and ``root``, its component's minimum node.

    Each value of ``group_col`` is a separate graph. Edges are undirected and may contain duplicates.
    """
    edges = raw_edges.select(
        group_col,
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("lower"),
    )
    edges = materialize(edges.filter("node <> lower").distinct(), "component-edges")
    while not _is_star_forest(edges, group_col):
        edges = materialize(
            _small_star(_large_star(edges, group_col), group_col), "component-edges"
        )
    members = edges.select(
        group_col,
        explode(array("node", "lower")).alias("node"),
        col("lower").alias("root"),
    )
    return members.distinct()


def _large_star(edges: DataFrame, group_col: str) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate_for_skew_join(
        edges, [group_col, "node"], F.min("lower").alias("lowest")
    ).withColumnRenamed("node", "lower")
    target = coalesce("lowest", "lower").alias("lower")
    return edges.join(min_neighbours, [group_col, "lower"], "left").select(
        group_col, "node", target
    )


def _small_star(edges: DataFrame, group_col: str) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy(group_col, "node").agg(
        F.min("lower").alias("lowest")
    )
    node_expr = "if(lower = lowest, node, lower) AS node"
    return (
        edges.join(min_neighbours, [group_col, "node"])
        .selectExpr(group_col, node_expr, "lowest AS lower")
        .distinct()
    )


def _is_star_forest(edges: DataFrame, group_col: str) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        group_col, posexplode(array("node", "lower")).alias("end", "node")
    )
    degrees = endpoints.groupBy(group_col, "node").agg(
        count("*").alias("degree"), F.min("end").alias("first_end")
    )
    return degrees.filter("first_end = 0 AND degree > 1").isEmpty()
