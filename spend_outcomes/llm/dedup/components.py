"""Connected components: in-memory union-find for small graphs, and distributed for any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spend_outcomes.operators.joins import join_group_aggregates
from spend_outcomes.storage.scratch import materialize, materialize_with_metric


def union_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest; ``root`` maps each element to its component's minimum."""
    root = root.copy()
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each node in the (node, other) edges; root is the component minimum.

    In each iteration, a node takes its smallest neighbour as its parent, connects to its
    grandparent, and moves its other edges to its parent (Liu and Tarjan, 2019). Path lengths halve
    until only star graphs remain. Adjacency lists are never collected, and the centres of large
    stars are salted to avoid skew.
    """
    while True:
        edges = materialize(
            edges.where("node != other")
            .selectExpr("greatest(node, other) AS node", "least(node, other) AS other")
            .distinct()
        )
        endpoints = edges.selectExpr("explode(array(node, other)) AS node", "other")
        nodes, needs_iteration = materialize_with_metric(
            endpoints.groupBy("node").agg(
                F.min("other").alias("parent"),
                F.count("*").alias("degree"),
                F.count_if(F.col("other") < F.col("node")).alias("n_smaller"),
            ),
            F.expr("max(n_smaller > 0 AND degree > 1)"),
        )
        if not needs_iteration:
            return nodes.selectExpr("node", "parent AS root")
        for endpoint in ("node", "other"):
            parents = nodes.selectExpr(
                f"node AS {endpoint}", f"parent AS {endpoint}_parent", "degree"
            )
            edges = join_group_aggregates(edges, parents, [endpoint], "degree").drop(
                "degree"
            )
        edges = edges.selectExpr(
            "IF(other = node_parent, node, node_parent) AS node",
            "other_parent AS other",
        )
