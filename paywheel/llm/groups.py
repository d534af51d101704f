"""Cluster near-duplicate pairs into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywheel.operators.graphs import connected_components
from paywheel.operators.joins import lookup_join


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets containing ``a[i]`` and ``b[i]`` using vectorized union-find.

    On input and output, ``roots`` maps each element to the smallest member of its set. By emitting only each element's
    root, a task reduces any number of edges to fewer than its number of elements.
    """
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component.

    ``nodes`` must have the columns ``node, first_id``, and ``edges`` the columns ``a, b``.
    """
    assigned = lookup_join(nodes, connected_components(edges), "node").withColumn(
        "component", F.coalesce("component", "node")
    )
    component_ids = assigned.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(assigned, component_ids, "component").drop("component")
