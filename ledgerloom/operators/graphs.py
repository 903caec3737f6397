"""Graph algorithms over an edge list with columns ``src`` and ``dst``.

Intermediate results are checkpointed to shared storage, so losing an executor recomputes at most
a few iterations.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup
from ledgerloom.storage.scratch import materialize

EDGES_PER_CHUNK = 1_000_000
STEPS_PER_TABLE = 5

_TELEPORT_NODE_ID = -1


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label every ``node`` with a ``component``, identified by one of that component's nodes.

    The graph is contracted level by level. Union-find runs on each bounded chunk of edges and
    picks a root for each local component. A node with different roots in different chunks links
    those roots, and these links form the next, smaller graph. Roots are chosen by a hash salted
    with the level, so even a long chain shrinks by a constant fraction at each level. High-degree
    nodes are split across chunks like any other node.
    """
    levels = []
    for level in count():
        edges = materialize(edges.select("src", "dst"))
        num_chunks = max(math.ceil(edges.count() / edges_per_chunk), 1)
        ranked_edges = edges.coalesce(num_chunks).select(
            "src",
            "dst",
            F.xxhash64("src", F.lit(level)).alias("src_rank"),
            F.xxhash64("dst", F.lit(level)).alias("dst_rank"),
        )
        local_roots = materialize(_find_local_roots(ranked_edges, edges_per_chunk))
        if num_chunks == 1:
            levels.append(local_roots.select("node", "leader"))
            break
        parents = local_roots.groupBy("node").agg(
            F.min(F.struct("rank", "leader"))["leader"].alias("parent")
        )
        levels.append(parents)
        conflicting_roots = lookup(local_roots, parents, ["node"], "inner").filter(
            "leader <> parent"
        )
        edges = conflicting_roots.selectExpr(
            "leader AS src", "parent AS dst"
        ).distinct()

    labels = levels.pop().toDF("node", "component")
    for parents in reversed(levels):
        joined_df = lookup(
            parents, labels.withColumnRenamed("node", "parent"), ["parent"]
        )
        labels = materialize(
            joined_df.selectExpr("node", "coalesce(component, parent) AS component")
        )
    return labels


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node`` with its PageRank ``score`` and ``outgoing``/``incoming`` edge counts.

    Parallel edges are counted separately. A dangling node (one with no outgoing edges)
    distributes its score evenly over all nodes, so scores sum to 1.
    """
    weighted_edges = materialize(
        edges.groupBy("src", "dst").agg(F.count("*").alias("weight"))
    )
    nodes = materialize(
        weighted_edges.selectExpr(
            "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, sent, received)"
        )
        .groupBy("node")
        .agg(F.sum("sent").alias("outgoing"), F.sum("received").alias("incoming"))
        .withColumn("id", F.monotonically_increasing_id())
        .withColumn("pooled", F.when(F.col("outgoing") > 0, 1 - damping).otherwise(1.0))
    )
    uniform_share = F.lit(1 / max(nodes.count(), 1))
    transitions = materialize(
        _build_transition_matrix(weighted_edges, nodes, damping, uniform_share)
    )

    # Initialize the scores with one extra step that starts with all mass on the teleport node.
    scores = transitions.filter(F.col("id") == _TELEPORT_NODE_ID).selectExpr(
        "target AS id", "share AS score"
    )
    for step in range(1, iterations + 1):
        scores = (
            lookup(transitions, scores, ["id"], "inner")
            .groupBy(F.col("target").alias("id"))
            .agg(F.expr("sum(score * share) AS score"))
        )
        if step % STEPS_PER_TABLE == 0:
            scores = materialize(scores)
    return nodes.join(scores, "id").select("node", "score", "outgoing", "incoming")


def _build_transition_matrix(
    weighted_edges: DataFrame, nodes: DataFrame, damping: float, uniform_share: Column
) -> DataFrame:
    """Build the transition matrix: the ``share`` of the score of ``id`` that goes to ``target``.

    Score that doesn't follow an edge is distributed uniformly through a virtual teleport node.
    That node's score is computed one step ahead, from the transitions into the nodes that will
    contribute to it. Each iteration is therefore a single join and sum, with no global aggregate
    in between.
    """
    sources = nodes.selectExpr("node AS src", "id", "outgoing")
    targets = nodes.selectExpr("node AS dst", "id AS target", "pooled")
    indexed_edges = lookup(
        lookup(weighted_edges, sources, ["src"], "inner"), targets, ["dst"], "inner"
    )
    edge_transitions = indexed_edges.select(
        "id",
        "target",
        "pooled",
        (F.col("weight") / F.col("outgoing") * damping).alias("share"),
    )
    from_teleport = targets.select(
        F.lit(_TELEPORT_NODE_ID), "target", "pooled", uniform_share
    )
    transitions = edge_transitions.union(from_teleport)
    to_teleport = transitions.groupBy("id").agg(
        F.lit(_TELEPORT_NODE_ID), F.expr("sum(share * pooled)")
    )
    return transitions.drop("pooled").union(to_teleport)


def _find_local_roots(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Map each ``node`` to its root (``leader``), the lowest-ranked node reachable in its chunk."""

    # Nested functions are pickled by value, so executors don't need this package installed.
    def find_roots(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.chunked_array(
            chunk["src"].chunks + chunk["dst"].chunks
        ).combine_chunks()
        encoded = endpoints.dictionary_encode()
        codes = encoded.indices.to_numpy()
        ranks = np.empty(len(encoded.dictionary), dtype=np.int64)
        ranks[codes] = np.concatenate(
            [chunk["src_rank"].to_numpy(), chunk["dst_rank"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        left, right = np.split(np.argsort(rank_order)[codes], 2)

        parent = np.arange(len(ranks))
        while not np.array_equal(left, right):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            left, right = parent[left], parent[right]

        node_ids = encoded.dictionary.take(rank_order)
        columns = {
            "node": node_ids,
            "leader": node_ids.take(parent),
            "rank": ranks[rank_order][parent],
        }
        return pa.RecordBatch.from_pydict(columns)

    def find_roots_per_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            batch_table = pa.Table.from_batches([batch])
            buffer = (
                batch_table
                if buffer is None
                else pa.concat_tables([buffer, batch_table])
            )
            while len(buffer) >= edges_per_chunk:
                yield find_roots(buffer[:edges_per_chunk])
                buffer = buffer[edges_per_chunk:]
        if buffer:
            yield find_roots(buffer)

    node_type = edges.schema["src"].dataType.simpleString()
    return edges.mapInArrow(
        find_roots_per_chunk, f"node {node_type}, leader {node_type}, rank bigint"
    )
