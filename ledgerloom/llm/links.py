"""Helpers for grouping linked rows into duplicate groups and joining ids back to documents."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.graphs import connected_components
from ledgerloom.operators.joins import lookup

# About 100 MB as a hash table with two or three numeric columns.
MAX_BROADCAST_ROWS = 2_000_000

ROW_KEY = ["doc_id", "text_hash"]


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is small enough.

    Triggers a count. Tables of up to ``MAX_BROADCAST_ROWS`` rows are broadcast, which avoids
    shuffling the document texts in a join; for larger tables both sides are shuffled.
    """
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_ROWS else ids


def text_hash() -> Column:
    """Hash ``text``. Together with ``doc_id``, this identifies rows with duplicate or null ids."""
    return F.xxhash64("text").alias("text_hash")


def filter_by_row_key(docs: DataFrame, row_keys: DataFrame, how: str) -> DataFrame:
    """Filter documents by a ``semi`` or ``anti`` join on ``ROW_KEY`` with a materialized table.

    Each document is nested in a ``row`` struct so that its columns cannot clash with the join key.
    """
    keyed_docs = docs.select(F.struct("*").alias("row"), "doc_id", text_hash())
    return lookup(
        keyed_docs,
        broadcast_if_small(row_keys.select(*ROW_KEY)),
        ROW_KEY,
        how,
        nulls_match=True,
    )


def group_by_shared_keys(keys: DataFrame) -> DataFrame:
    """Assign each ``node`` that shares a ``key`` with another to a connected component, ``group``.

    Nodes are linked only to the minimum node of each key, so even a hot key adds one edge per node.
    """
    key_bounds = keys.groupBy("key").agg(
        F.min("node").alias("dst"), F.max("node").alias("highest")
    )
    edges = lookup(keys, key_bounds.filter("dst < highest"), ["key"], "inner").filter(
        "node <> dst"
    )
    groups = connected_components(edges.selectExpr("node AS src", "dst").distinct())
    return groups.withColumnRenamed("component", "group")


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each ``node`` of the ``src``/``dst`` edges to the minimum id in its component."""
    labels = connected_components(links)
    roots = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    return lookup(labels, roots, ["component"], "inner").select("node", "component_id")


def find_local_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the minimum node of each node's connected component, for nodes numbered from 0.

    This lets a task emit one edge per node, to its root, instead of every pair it has found.
    """
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots
