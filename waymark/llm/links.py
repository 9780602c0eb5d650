"""Track connected components of near-duplicates without materializing every pair."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.primitives.components import connected_components
from waymark.runtime import materialize, prepare_for_skew_join


def build_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one (node, root) edge per non-root node, preserving its connected components."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def assign_component_ids(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each ``node`` on an edge (``a``, ``b``) its component's minimum ``first_id`` as ``component_id``."""
    members_df = materialize(
        connected_components(edges)
        .join(nodes, "node")
        .select("node", "component", "first_id")
    )
    component_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return members_df.join(prepare_for_skew_join(component_ids_df), "component").select(
        "node", "component_id"
    )
