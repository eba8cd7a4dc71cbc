"""Distributed union-find over edges between 64-bit node ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.llm.batches import map_groups
from minutebook.llm.frames import checkpoint_to_scratch, keeps_only_result
from minutebook.operators.skew import SaltedGroups

EDGE_SCHEMA = "node long, root long"

_FOREST_BYTES = 1 << 23


@keeps_only_result
def connected_components(links: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, return each node with the minimum node of its component as ``root``.

    The minimum nodes themselves have no row. The input may contain duplicates, self-loops and edges in either direction.

    Iterations alternate the two star operations of Kiveris et al., "Connected Components in MapReduce and Beyond". Each
    task runs union-find on the edges of its assigned nodes, then pointer jumping redirects every edge to the parent of
    its root. The edge count never grows, the iteration count is logarithmic in the longest path, and no component has
    to fit in a single task.
    """
    links = links.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    while True:
        forest_df = checkpoint_to_scratch(
            map_groups(links, "node", _compact_edges, EDGE_SCHEMA, _FOREST_BYTES)
        )
        unconverged_df = checkpoint_to_scratch(_find_unconverged_nodes(forest_df))
        if unconverged_df.isEmpty():
            return forest_df
        with_parents_df = SaltedGroups(forest_df, "root", "node").join(
            unconverged_df, "left"
        )
        links = with_parents_df.select(
            "node", F.coalesce("parent", "root").alias("root")
        )


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to a minimal equivalent set: one from each node to the minimum node of its component.

    Tasks that generate edges emit this set, so a node has one edge per slice regardless of its degree.
    """
    nodes, endpoint_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    roots = union_sets(
        np.arange(len(nodes)),
        endpoint_indices[: len(left)],
        endpoint_indices[len(left) :],
    )
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of ``left`` and ``right`` pairwise and return the minimum member of each element's set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _compact_edges(links: pa.RecordBatch) -> pa.RecordBatch:
    return build_star_edges(links["node"].to_numpy(), links["root"].to_numpy())


def _find_unconverged_nodes(forest_df: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, or both a parent and children, as ``root`` with their minimum ``parent``."""
    parents_df = forest_df.select("root", "node", F.lit(None).alias("parent"))
    children_df = forest_df.select(
        F.col("node").alias("root"), "node", F.col("root").alias("parent")
    )
    endpoint_groups = SaltedGroups(parents_df.union(children_df), "root", "node")
    node_stats_df = endpoint_groups.agg(
        F.min("parent").alias("parent"), F.count("*").alias("links")
    )
    return node_stats_df.filter(
        F.col("parent").isNotNull() & (F.col("links") > 1)
    ).drop("links")
