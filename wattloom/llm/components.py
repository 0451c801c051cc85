"""Connected components of a graph, in one task and across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.scratch import ScratchDir


def min_component_labels(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node id in its connected component."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def connected_components(
    edges: DataFrame, scratch: ScratchDir, step: int = 0
) -> DataFrame:
    """Assign a ``component`` label to each ``node`` in ``edges`` (``node``, ``other``).

    Each step contracts the nodes that select the same neighbour as their representative. Even steps select the
    smallest, which collapses star graphs immediately. Odd steps select pseudo-randomly, which shrinks any graph by a
    constant factor (Boegeholz, Brand and Todor, "In-database Connected Component Analysis", 2020).
    """
    endpoints = F.array("node", "other")
    candidates = edges.select(
        endpoints.alias("ends"), F.explode(endpoints).alias("node")
    ).select("node", F.explode("ends"))
    representative = (
        F.min_by("col", F.xxhash64("col", F.lit(step))) if step % 2 else F.min("col")
    )
    labels = scratch.save(
        candidates.groupBy("node").agg(representative.alias("component"))
    )

    contracted_edges = edges.join(labels.toDF("node", "left"), "node").join(
        labels.toDF("other", "right"), "other"
    )
    contracted_edges = contracted_edges.filter(F.col("left") != F.col("right"))
    contracted_edges = contracted_edges.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("other"),
    )
    contracted_edges = scratch.save(contracted_edges.distinct())
    if contracted_edges.isEmpty():
        return labels
    merged_labels = connected_components(contracted_edges, scratch, step + 1).toDF(
        "component", "merged"
    )
    return labels.join(merged_labels, "component", "left").select(
        "node", F.coalesce("merged", "component").alias("component")
    )
