"""Connected components of an edge list, each identified by its smallest node ID."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemill.runtime.workspace import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, given edges ``(node, parent)`` with ``parent < node``.

    Alternates small-star and large-star steps (Kiveris et al., 2014) until convergence. The edge count never grows,
    and each iteration halves the length of a chain. Each iteration ends in a reliable checkpoint, and both sides of
    the join are plain shuffles of that checkpoint, so adaptive query execution can split the skewed partition of a
    high-degree node across tasks.
    """
    star_edges_df = _deduplicate_and_materialize(
        edges_df.withColumn("moved", F.lit(True))
    )
    is_min_parent = F.col("parent") == F.col("lowest")
    while not star_edges_df.filter("moved").isEmpty():
        small_star_df = star_edges_df.select(
            F.when(is_min_parent, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("node"),
            F.col("lowest").alias("parent"),
            (~is_min_parent).alias("moved"),
        )
        grandparents_df = star_edges_df.filter(is_min_parent).select(
            F.col("node").alias("parent"), F.col("lowest").alias("grandparent")
        )
        large_star_df = small_star_df.join(grandparents_df, "parent", "left").select(
            "node",
            F.coalesce("grandparent", "parent").alias("parent"),
            (F.col("moved") | F.isnotnull("grandparent")).alias("moved"),
        )
        star_edges_df = _deduplicate_and_materialize(large_star_df)
    return star_edges_df.select("node", F.col("parent").alias("root"))


def build_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce one task's node pairs to at most one edge per node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes[roots] != nodes
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _deduplicate_and_materialize(edges_df: DataFrame) -> DataFrame:
    deduplicated_df = edges_df.groupBy("node", "parent").agg(
        F.max("moved").alias("moved")
    )
    return materialize(
        deduplicated_df.withColumn(
            "lowest", F.min("parent").over(Window.partitionBy("node"))
        )
    )
