"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantry.scaling.scratch import materialize


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of ``undirected_edges`` (``a``, ``b``) to its ``root``, the smallest node in its component.

    Roots have no row of their own. In each iteration, every node takes its smallest neighbour as its parent. The
    parent edge is redirected to the grandparent, and every other edge to the parents of its endpoints (based on Liu
    and Tarjan, 2019), so even long chains converge to stars in a few iterations. Adjacency lists are never collected:
    high-degree nodes are reduced by partial aggregation, and adaptive execution splits their skewed join partitions.
    """
    edges = materialize(_orient_edges(undirected_edges), "edges")
    while True:
        neighbour_stats = _aggregate_neighbours(edges)
        if _is_star_forest(neighbour_stats):
            return neighbour_stats.filter("lowest IS NOT NULL").selectExpr(
                "node", "lowest AS root"
            )
        edges = materialize(_contract_edges(edges, neighbour_stats), "edges")


def spanning_star_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges (``src``, ``dst``) to at most one per node, preserving connectivity. For use inside a task."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Compute the ``lowest`` and ``highest`` of each node's smaller neighbours, and whether it has a larger one."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, root), struct(root AS node, NULL AS root)))"
    )
    neighbour_stats = endpoints.groupBy("node").agg(
        F.min("root").alias("lowest"),
        F.max("root").alias("highest"),
        F.expr("bool_or(root IS NULL) AS has_larger"),
    )
    return materialize(neighbour_stats, "neighbours")


def _is_star_forest(neighbour_stats: DataFrame) -> bool:
    return neighbour_stats.filter(
        "lowest != highest OR (has_larger AND lowest IS NOT NULL)"
    ).isEmpty()


def _contract_edges(edges: DataFrame, neighbour_stats: DataFrame) -> DataFrame:
    parents = neighbour_stats.selectExpr("node", "nvl(lowest, node)")
    edges_with_parents = edges.join(parents.toDF("node", "a"), "node").join(
        parents.toDF("root", "b"), "root"
    )
    return _orient_edges(
        edges_with_parents.withColumn("a", F.expr("IF(a = root, node, a)"))
    ).distinct()


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
