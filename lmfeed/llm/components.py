"""Compute connected components from an edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmfeed.llm.columns import broadcast_if_small
from lmfeed.llm.tasks import materialize_coalesced
from lmfeed.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, component`` for an edge list with two bigint columns.

    A component's id is its smallest node, which is omitted from the output. In each iteration,
    every node takes its smallest neighbour as its parent, jumps to its grandparent, and moves its
    other edges up to the parents. Path lengths halve, and the edge count never increases.
    """
    edges = edge_list.toDF("a", "b").filter("a != b")
    edges = materialize(
        edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS target")
    )
    while not _is_forest_of_stars(edges):
        parents = materialize_coalesced(
            edges, edges.groupBy("node").agg(F.min("target"))
        )
        parents = broadcast_if_small(parents)
        next_edges = (
            edges.join(parents.toDF("node", "parent"), "node")
            .join(parents.toDF("target", "above"), "target", "left")
            .withColumn("above", F.coalesce("above", "target"))
            .selectExpr(
                "if(target = parent, node, greatest(parent, above)) AS node",
                "least(parent, above) AS target",
            )
            .filter("node != target")
            .distinct()
        )
        edges = materialize_coalesced(edges, next_edges)
    return edges.selectExpr("node", "target AS component")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node has at most one outgoing edge and no target has any."""
    endpoints = edges.selectExpr(
        "stack(2, node, false, target, true) AS (id, is_target)"
    )
    role_count = F.count_if(~F.col("is_target")) + F.max("is_target").cast("int")
    return (
        endpoints.groupBy("id")
        .agg(role_count.alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component`` by joining on ``node``. Unmatched nodes use their own id."""
    labelled = nodes.join(broadcast_if_small(components), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def spanning_forest(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to fewer than ``num_nodes`` while preserving connectivity.

    Node ids must be in ``range(num_nodes)``.
    """
    nodes = np.arange(num_nodes)
    root = nodes.copy()
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return nodes[root != nodes], root[root != nodes]
