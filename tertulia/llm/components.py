"""Connected components, computed in memory within a task or distributed over an edge DataFrame."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when

from tertulia.operators.joins import skew_aware_join
from tertulia.runtime import written


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges in place into ``roots``, which maps each node to its component's minimum node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``edges`` point from a ``node`` to a ``lower`` one. Alternating large-star and small-star steps
    (Kiveris et al., 2014) rewire them until each component is a star. This takes a logarithmic
    number of iterations in practice and never increases the edge count. Each step needs only a
    per-node minimum and a join that AQE can split, so a huge component does not overload one task.
    """
    node = col("node")
    lower = col("lower")
    lowest = col("lowest")
    while True:
        edges = written(edges.distinct())
        endpoints = edges.select(explode(array(node, lower)).alias("node"), lower)
        node_stats = written(
            endpoints.groupBy(node).agg(
                F.min(lower).alias("lowest"), count("*").alias("degree")
            )
        )
        if node_stats.where((lowest < node) & (col("degree") > 1)).isEmpty():
            return edges.withColumnRenamed("lower", "root")

        # Large-star: connect each node's larger neighbors to the minimum of its neighborhood.
        min_neighbors = node_stats.select(node.alias("lower"), lowest)
        edges = skew_aware_join(edges, min_neighbors, "lower").select(
            node, lowest.alias("lower")
        )
        # Small-star: connect each node and its other smaller neighbors to its minimum neighbor.
        edges = skew_aware_join(
            edges, edges.groupBy(node).agg(F.min(lower).alias("lowest")), "node"
        ).select(
            when(lower == lowest, node).otherwise(lower).alias("node"),
            lowest.alias("lower"),
        )
