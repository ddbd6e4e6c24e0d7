"""Connected components, computed across the cluster or locally within one batch."""

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfcast.operators.joins import Lookup
from shelfcast.sources.scratch import Checkpoints, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots themselves have no row. Each iteration makes every node's smallest neighbour its parent,
    shortcuts the node to its grandparent, and rewires its other edges to the parents (Liu and
    Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). The edge count
    never grows, path lengths halve with each iteration, and a high-degree node (a skewed key) is
    only ever aggregated or looked up.
    """
    with Checkpoints() as checkpoints:
        edges, n_moved = _materialize_edges(
            edges, *map(F.col, edges.columns), moved=F.lit(True)
        )
        while n_moved:
            parents = Lookup.of(
                edges.groupBy("high").agg(F.min("low").alias("above_high"))
            )
            low_parents = parents._replace(rows=parents.rows.toDF("low", "above_low"))
            with_parents = low_parents.join_to(
                parents.join_to(edges, ["high"]), ["low"], "left"
            )
            is_parent_edge = F.col("low") == F.col("above_high")
            edges, n_moved = _materialize_edges(
                with_parents,
                F.when(is_parent_edge, F.col("high")).otherwise(F.col("above_high")),
                F.coalesce("above_low", "low"),
                moved=~is_parent_edge | F.col("above_low").isNotNull(),
            )
            checkpoints.retain_only(edges)
        checkpoints.retain_only(edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, for nodes numbered from 0."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _materialize_edges(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> tuple[DataFrame, int]:
    """Materialize distinct high-to-low edges and return them with the number that just changed."""
    observation = Observation()
    distinct_edges = materialize(
        edges.filter(src != dst)
        .groupBy(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .agg(F.max(moved).alias("moved"))
        .observe(observation, F.count_if("moved").alias("n_moved"))
    )
    return distinct_edges, observation.get["n_moved"]
