import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm.embedding_duplicates import (
    find_embedding_duplicates,
    estimate_link_recall,
)
from ledgerloom.llm.quantisation import Quantiser, quantise_to_int8
from ledgerloom.llm.queries import embedding_near_duplicates
from tests.llm.corpora import with_conflicting_columns


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_near_duplicate_vectors(n_pairs: int, cluster_size: int) -> np.ndarray:
    """Generate random pairs near the similarity threshold, plus one cluster of the same spread."""
    rng = np.random.default_rng(0)
    originals = normalize_vectors(rng.normal(size=(n_pairs, 64)))
    near_duplicates = originals + 0.32 * normalize_vectors(
        rng.normal(size=(n_pairs, 64))
    )
    cluster = originals[0] + 0.24 * normalize_vectors(
        rng.normal(size=(cluster_size, 64))
    )
    return np.vstack([originals, 3 * near_duplicates, cluster, originals[:5]]).astype(
        np.float32
    )


def table(spark, rows: list[tuple], element_type: pa.DataType):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(element_type)),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def brute_force_clusters(vectors: np.ndarray) -> list[tuple]:
    normalized = normalize_vectors(vectors.astype(np.float64))
    adjacency, labels = normalized @ normalized.T >= 0.95, np.arange(len(vectors))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)
    ):
        labels = min_labels
    return [
        (n, adjacency[n].sum() - 1, labels[n], labels[n] == n)
        for n in range(len(vectors))
    ]


def test_high_recall_at_threshold_with_no_false_positives(spark, tmp_path):
    vectors = generate_near_duplicate_vectors(800, 400)
    embeddings = table(spark, list(enumerate(vectors)), pa.float32())
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    result = embedding_near_duplicates(spark, str(tmp_path)).toArrow().sort_by("vec_id")
    links = result["n_links"].to_numpy()
    true_links = np.array(brute_force_clusters(vectors))[:, 1]
    assert (links <= true_links).all()
    assert links.sum() >= 0.99 * true_links.sum()
    assert links[1:800].sum() >= 0.98 * true_links[1:800].sum() > 400
    expected = links[::20].sum() / true_links[::20].sum()
    assert estimate_link_recall(
        embeddings, spark.createDataFrame(result)
    ) == pytest.approx(expected)


def test_exhaustive_search_with_small_blocks_matches_brute_force_and_handles_edge_cases(
    spark,
):
    vectors = generate_near_duplicate_vectors(60, 80)
    huge, short = [1e300] * 64, [1.0, 2.0]
    invalid_vectors = [
        None,
        [],
        [0.0] * 64,
        [None] + huge[1:],
        [math.nan] * 64,
        [-math.inf] + huge[1:],
    ]
    rows = [
        *enumerate(vectors.tolist()),
        *enumerate(invalid_vectors * 2, 1000),
        *[
            (2000, huge),
            (2000, huge),
            (None, [1e-300] * 64),
            (2001, short),
            (2002, short),
        ],
    ]
    embeddings = with_conflicting_columns(
        table(spark, rows, pa.float64()), "node", "vector", "kept", "list"
    )
    result = find_embedding_duplicates(embeddings, safety=math.inf, block_rows=32)
    assert Counter(map(tuple, result.collect())) == Counter(
        [
            *brute_force_clusters(vectors),
            *[(vec_id, 0, vec_id, True) for vec_id in range(1000, 1012)],
            *[(2000, 2, 2000, True), (2000, 2, 2000, True), (None, 2, 2000, False)],
            *[(2001, 1, 2001, True), (2002, 1, 2001, False)],
        ]
    )


def test_finds_near_duplicates_with_mixed_dimensions(spark):
    rng = np.random.default_rng(1)
    rows, expected = [], []
    for dim, n_pairs in [(16, 40), (24, 30), (3, 8), (1, 2)]:
        originals = rng.normal(size=(n_pairs, dim))
        vectors = np.vstack(
            [originals, originals + 0.25 * rng.normal(size=originals.shape)]
        )
        offset = len(rows)
        rows += enumerate(vectors.tolist(), offset)
        expected += [
            (offset + n, n_links, offset + label, is_kept)
            for n, n_links, label, is_kept in brute_force_clusters(vectors)
        ]
    result = find_embedding_duplicates(
        table(spark, rows, pa.float64()), safety=math.inf, block_rows=32
    )
    assert sorted(map(tuple, result.collect())) == expected


def test_approximate_distances_are_within_quantisation_error():
    vectors = normalize_vectors(generate_near_duplicate_vectors(400, 0))
    quantiser = Quantiser.fit(vectors, lists=4, threshold=0.95, safety=4)
    members = vectors[quantiser.assign(vectors)[0] == 2]
    codes, errors = quantiser.encode(members, np.full(len(members), 2))
    exact_distances = np.linalg.norm(members[:, None] - vectors[:50], axis=2)
    assert codes.shape == (len(members), 16) and errors.mean() < 0.4
    assert (
        np.abs(quantiser.distances(vectors[:50], 2, codes) - exact_distances).T
        <= errors + 1e-3
    ).all()


def test_int8_quantisation_reports_actual_error():
    vectors = normalize_vectors(
        np.vstack([generate_near_duplicate_vectors(50, 0), np.eye(64)[:1] + 0.003])
    )
    quantised, errors = quantise_to_int8(vectors)
    expected_errors = np.linalg.norm(
        normalize_vectors(quantised.astype(np.float64)) - vectors, axis=1
    )
    assert quantised.nbytes == vectors.size and errors.max() < 0.03
    assert errors == pytest.approx(expected_errors, abs=1e-6)


def test_builds_index_from_single_vector():
    vector = np.array([[0.6, 0.8]])
    list_ids, probe_segments, probes = Quantiser.fit(vector, 1, 0.95, 4).assign(vector)
    assert (list_ids.tolist(), probe_segments.sizes.tolist(), probes.tolist()) == (
        [0],
        [1],
        [0],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(table(spark, [], pa.float32())).collect() == []
