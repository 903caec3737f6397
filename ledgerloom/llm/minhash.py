"""Detect near-duplicate documents using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each document gets two
small collections of *half keys*, and each pair of a left and a right half forms the key of one
table, so ``m * m`` tables need only ``2 * m`` half keys. Documents that collide in any table become
candidates, which are then verified against their full shingle sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import Segments, splitmix64, sorted_distinct
from ledgerloom.llm.batches import Columns, with_computed_columns
from ledgerloom.llm.links import (
    ROW_KEY,
    broadcast_if_small,
    group_by_shared_keys,
    filter_by_row_key,
    find_component_roots,
    text_hash,
)
from ledgerloom.llm.set_links import BLOCK_MEMBERS, blocks_needed, find_verified_links
from ledgerloom.llm.words import NON_SPACE, TokenisedTexts, build_shingles
from ledgerloom.operators.joins import lookup
from ledgerloom.storage.scratch import materialize

MISS_RATE = 1e-5


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two collections of ``halves`` half keys, each of ``rows`` minhashes."""

    halves: int
    rows: int = 4

    @classmethod
    def for_threshold(cls, similarity: float, miss_rate: float) -> "Banding":
        """Return the smallest banding that meets the target ``miss_rate`` at ``similarity``."""
        if not (0 < similarity <= 1 and miss_rate > 0):
            raise ValueError(
                "the similarity must lie in (0, 1] and the miss rate above 0"
            )
        return next(
            cls(m) for m in count(1) if cls(m).miss_rate(similarity) <= miss_rate
        )

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity collide in no table."""
        side_miss_rate = (1 - similarity**self.rows) ** self.halves
        return 1 - (1 - side_miss_rate) ** 2

    def half_keys(self, sets: Segments, values: np.ndarray) -> np.ndarray:
        """Compute one row of half keys per set: the left halves followed by the right halves."""
        seeds = splitmix64(
            np.arange(1, 2 * self.halves * self.rows + 1, dtype=np.uint64)
        )
        permutations = (seeds.astype(np.uint32) | 1).reshape(self.rows, -1)
        low_bits = values.astype(np.uint32)
        keys = seeds[: 2 * self.halves]
        for row in permutations:
            minhashes = [
                sets.reduce(np.minimum, low_bits * multiplier) for multiplier in row
            ]
            keys = splitmix64(keys ^ np.stack(minhashes, axis=1))
        return keys


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = MISS_RATE,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split into words on ASCII whitespace, with A-Z lower-cased; a text with fewer than
    ``shingle_words`` words forms a single shingle. Shingles are compared by 64-bit hashes.
    ``miss_rate`` is the false negative rate for pairs exactly at the threshold; more similar pairs
    are missed far less often, and identical sets never. ``block_members`` controls the task size.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component) and ``kept`` (whether the row has that id). Other columns are ignored. A null or
    blank text has no shingles and never matches. Rows with a duplicate id are each compared by
    their own text. A row with a null id never matches, has a null component and is kept.
    Texts are never truncated, and empty input returns no rows.
    """
    return _assign_duplicate_groups(
        docs, threshold, shingle_words, miss_rate, block_members
    ).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Keep the lowest-id document of each ``find_near_duplicates`` group, with all its columns.

    Rows with null or blank text or a null id are kept. Rows that share both id and text are
    deduplicated deterministically to a single row.
    """
    assignments = _assign_duplicate_groups(
        docs, threshold, shingle_words, miss_rate, BLOCK_MEMBERS
    )
    affected_keys = materialize(
        assignments.groupBy(*ROW_KEY, "kept").count().filter("NOT kept OR count > 1")
    )
    deduplicated = filter_by_row_key(docs, affected_keys, "anti")
    duplicate_keys = affected_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        canonical_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        deduplicated = deduplicated.unionByName(
            filter_by_row_key(docs, duplicate_keys, "semi")
            .groupBy(*ROW_KEY)
            .agg(canonical_row)
        )
    return deduplicated.select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    miss_rate: float,
    block_members: int,
) -> DataFrame:
    banding = Banding.for_threshold(threshold, miss_rate)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches = materialize(
        _compute_sketches(docs.select("*", text_hash()), shingle_words, banding)
    )
    # Collapse identical sets into one node first, so any number of exact duplicates costs one row.
    nodes = materialize(
        sketches.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "n_shingles", "half_keys")
        .agg(F.min("doc_id").alias("node"))
    )
    candidates = group_by_shared_keys(_build_lsh_keys(nodes, banding))
    members = _with_shingle_sets(
        docs, _mark_large_groups(candidates, nodes, block_members), shingle_words
    )
    links = find_verified_links(
        members, Fraction(threshold).limit_denominator(10**6), block_members
    )

    node_components = lookup(
        nodes.select("fingerprint", "node"), find_component_roots(links), ["node"]
    )
    component_id = F.coalesce("component_id", "node", "doc_id")
    return lookup(sketches, node_components, ["fingerprint"]).select(
        *ROW_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[Segments, np.ndarray]:
    segments, hashes = build_shingles(TokenisedTexts(texts, NON_SPACE), shingle_words)
    sets = [sorted_distinct(doc_hashes) for doc_hashes in segments.split(hashes)]
    return Segments([len(shingles) for shingles in sets]), np.concatenate(sets)


def _compute_sketches(
    docs: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    """Compute each row's set size, half keys and set ``fingerprint`` (null if it cannot match)."""

    def compute(texts: pa.Array) -> Columns:
        sets, values = _build_shingle_sets(texts, shingle_words)
        keys = banding.half_keys(sets, values).view(np.int64)
        return {
            "n_shingles": sets.sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles) for shingles in sets.split(values)
            ],
            "half_keys": Segments(np.full(len(keys), keys.shape[1])).pack(keys.ravel()),
        }

    schema = "n_shingles bigint, fingerprint binary, half_keys array<bigint>"
    fingerprint = F.expr("if(n_shingles > 0 AND doc_id IS NOT NULL, fingerprint, NULL)")
    return (
        with_computed_columns(docs, compute, schema)
        .drop("text")
        .withColumn("fingerprint", fingerprint)
    )


def _build_lsh_keys(nodes: DataFrame, banding: Banding) -> DataFrame:
    """Return each ``node`` with its ``key`` in every hash table where a collision is possible.

    A key can collide only if both its halves do, so counting the halves first filters out most
    documents before the quadratic expansion to all tables.
    """
    halves = nodes.select("node", F.posexplode("half_keys").alias("place", "half"))
    shared_halves = halves.groupBy("half").count().filter("count > 1").select("half")
    halves_with_side = halves.select(
        "node", "half", (F.col("place") < banding.halves).alias("is_left")
    )
    return (
        lookup(halves_with_side, shared_halves, ["half"], "semi")
        .groupBy("node")
        .agg(
            F.expr("collect_list(half) FILTER (WHERE is_left) AS lefts"),
            F.expr("collect_list(half) FILTER (WHERE NOT is_left) AS rights"),
        )
        .select("node", "rights", F.explode("lefts").alias("left"))
        .select("node", "left", F.explode("rights").alias("right"))
        .select("node", F.xxhash64("left", "right").alias("key"))
    )


def _mark_large_groups(
    candidates: DataFrame, nodes: DataFrame, block_members: int
) -> DataFrame:
    is_large = blocks_needed(F.col("n_shingles"), block_members) > 1
    groups = (
        candidates.join(nodes, "node").groupBy("group").agg(is_large.alias("crowded"))
    )
    return lookup(candidates, groups, ["group"], "inner")


def _with_shingle_sets(
    docs: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute the candidates' shingles; storing every set would take more space than the corpus."""

    def compute(texts: pa.Array) -> Columns:
        sets, values = _build_shingle_sets(texts, shingle_words)
        return {"shingles": sets.pack(values.view(np.int64))}

    candidate_ids = broadcast_if_small(materialize(candidates))
    candidate_docs = lookup(
        docs.withColumnRenamed("doc_id", "node"), candidate_ids, ["node"], "inner"
    ).distinct()
    shingled = with_computed_columns(candidate_docs, compute, "shingles array<bigint>")
    return shingled.drop("text").filter(F.size("shingles") > 0)
