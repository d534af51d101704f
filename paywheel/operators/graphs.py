"""Root finding and connected components in a logarithmic number of iterations.

Each iteration is materialized to shared scratch storage, which truncates the lineage and limits recomputation after
an executor loss to one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywheel.operators.joins import lookup_join
from paywheel.operators.relational import union_all
from paywheel.storage.scratch import materialize_with_metrics

# Pointer jumps per iteration. With three, each iteration quadruples the distance traversed from a node.
_POINTER_JUMPS = 3


def find_roots(links: DataFrame) -> DataFrame:
    """Resolve ``node -> parent`` links (one per node) by pointer jumping and return ``node, root, depth``.

    A root is a parent that has no link of its own. ``root`` and ``depth`` are null if the path leads into a cycle.
    """
    pending = links.selectExpr(
        "node", "parent AS target", "1L AS depth", "false AS arrived"
    )
    resolved: list[DataFrame] = []
    while True:
        pointers = union_all([pending, *resolved]).toDF(
            "target", "next_target", "next_depth", "next_arrived"
        )
        for _ in range(_POINTER_JUMPS):
            pending = lookup_join(pending, pointers, "target").selectExpr(
                "node",
                "coalesce(next_target, target) AS target",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_arrived, true) AS arrived",
            )
        materialized, metrics = materialize_with_metrics(
            pending, nodes=F.count("*"), arrived=F.count_if("arrived")
        )
        resolved.append(materialized.where("arrived"))
        pending = materialized.where("NOT arrived")
        # Depths along a chain are contiguous, so if an iteration resolves no nodes, no later one will.
        if metrics["arrived"] in (0, metrics["nodes"]):
            roots = union_all(resolved).selectExpr("node", "target AS root", "depth")
            return union_all([roots, pending.select("node")])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the undirected ``edges`` between columns ``a`` and ``b``.

    A component's id is its smallest node, which is omitted from the output. Each iteration links every node to its
    smallest lower neighbour and contracts the resulting trees to their roots. Every two iterations at least halve the
    remaining nodes, and high-degree nodes only go through partial aggregates and splittable joins.
    """
    components = None
    edges, n_edges = _materialise_edges(edges)
    while n_edges:
        links = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        roots = find_roots(links).select("node", "root")
        merged = roots.toDF("node", "component")
        components = (
            merged
            if components is None
            else _relabel_nodes(components, "component", roots).union(merged)
        )
        edges, n_edges = _materialise_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", roots), "b", roots)
        )
    return edges.toDF("node", "component") if components is None else components


def _materialise_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the distinct edges, dropping self-loops and orienting each edge so that ``a > b``."""
    oriented = (
        edges.where("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )
    materialized, metrics = materialize_with_metrics(oriented, edges=F.count("*"))
    return materialized, metrics["edges"]


def _relabel_nodes(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup_join(df, roots.toDF(column, "_root"), column)
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")
