from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ledgerloom.llm import links, set_links
from ledgerloom.llm.arrays import Segments, splitmix64
from ledgerloom.llm.minhash import Banding, drop_near_duplicates, find_near_duplicates
from ledgerloom.llm.queries import minhash_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def brute_force_similar_pairs(rows: list[tuple], threshold_pct: int) -> Counter:
    """Return the expected connected-component rows from all-pairs Jaccard similarity of shingles."""
    shingle_sets = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 4, 1)) if words else ()
        shingle_sets.append(
            (doc_id, {b" ".join(words[start : start + 5]) for start in starts})
        )
    components = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets, 2
    ):
        min_size, max_size = sorted([len(left_shingles), len(right_shingles)])
        if (
            None in (left_id, right_id)
            or not min_size
            or 100 * min_size < threshold_pct * max_size
        ):
            continue
        overlap = len(left_shingles & right_shingles)
        if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
            low, high = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: low if old == high else old
                for doc_id, old in components.items()
            }
    return Counter(
        (id_, len(shingles), components[id_], components[id_] == id_)
        for id_, shingles in shingle_sets
    )


@pytest.fixture
def tiles(monkeypatch) -> list:
    """Capture the rows of large buckets that each search replicates to tiles for comparison."""
    captured, original_tiles = [], set_links._tiles

    def spy_tiles(*args):
        captured.append(original_tiles(*args))
        return captured[-1]

    monkeypatch.setattr(set_links, "_tiles", spy_tiles)
    return captured


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_rows):
    result_df = minhash_near_duplicates(spark, sample_dir)
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert Counter(map(tuple, result_df.collect())) == brute_force_similar_pairs(
        sample_rows, 85
    )


def test_large_buckets_chains_and_edge_cases_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(links, "MAX_BROADCAST_ROWS", 0)
    original = generate_text(1, 150)
    omitted_original = generate_text(2, 150)
    boilerplate = generate_text(3, 90)
    chain = [generate_text(4, 100)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 500 + step, 1))
    numbered_words = [f"w{i}" for i in range(24)]
    texts = [
        *[original] * 20,
        *[replace_random_words(original, seed, 1 + seed % 4) for seed in range(60)],
        *[
            replace_random_words(omitted_original, seed, 1 + seed % 2)
            for seed in range(100, 140)
        ],
        *[
            f"{boilerplate} {generate_text(seed // 2, 25)} tail{seed}"
            for seed in range(200, 250)
        ],
        *chain,
        # The first two texts share 17 of 20 shingles, exactly 85%; the third matches neither.
        " ".join(numbered_words),
        " ".join(numbered_words[:21]),
        " ".join(numbered_words[4:]),
    ]
    rows = [*enumerate(reversed(texts)), *EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "node", "group", "kept", "fingerprint"
    )
    result_df = find_near_duplicates(docs_df, threshold=0.85, block_members=8)
    assert Counter(map(tuple, result_df.collect())) == brute_force_similar_pairs(
        rows, 85
    )


def test_templated_documents_just_below_threshold_scale_linearly(spark, tiles):
    template = [f"w{i}" for i in range(184)]
    filled_templates = [
        template + [f"own{n}x{k}" for k in range(18 + n % 13)] for n in range(200)
    ]
    # Only some of the truncated blank templates are similar enough to match filled ones.
    texts = [
        *filled_templates,
        template[:150],
        template[:176],
        template[6:] + ["signed"],
        template[6:],
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), threshold=0.85, block_members=8
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_similar_pairs(
        rows, 85
    )
    assert 0 < tiles[0].count() < 3 * len(rows)


def test_long_revision_chain_scales_linearly(spark, tiles):
    # Sliding window over the words: adjacent revisions match, but a missing one breaks the chain.
    words = [f"w{i}" for i in range(3700)]
    texts = [
        " ".join(words[3 * step : 3 * step + 60]) for step in range(1200) if step % 170
    ]
    texts += [
        replace_random_words(texts[500], seed, 1 + seed % 2) for seed in range(30)
    ]
    rows = [(7919 * index % 1259, text) for index, text in enumerate(texts)]
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), threshold=0.85, block_members=16
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_similar_pairs(
        rows, 85
    )
    # An all-pairs comparison would replicate each revision to 75 tiles.
    assert 0 < tiles[0].count() < 20 * len(rows)


def test_deduplication_keeps_one_document_per_component_and_preserves_schema(spark):
    text = generate_text(1, 200)
    rows = [
        (7, text),
        (3, replace_random_words(text, 1, 1)),
        (5, text.upper()),
        (None, text),
        *EDGE_CASE_ROWS,
    ]
    rows += [(7, "another text under the same id"), (3, "and one more")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "kept", "count", "looked_up_doc_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 3, 7, None, None, 900, 901, 902, 903, 904, 906, 907, 908, 909]
    )


def test_tensored_lsh_collision_rate_matches_prediction():
    banding, num_pairs = Banding(halves=3), 2000
    hashes = splitmix64(np.arange(1, num_pairs * 100 + 1, dtype=np.uint64)).reshape(
        num_pairs, 100
    )
    segments = Segments(np.full(num_pairs, 85))
    key_matches = banding.half_keys(
        segments, hashes[:, :85].ravel()
    ) == banding.half_keys(segments, hashes[:, 15:].ravel())
    collided = key_matches[:, :3].any(axis=1) & key_matches[:, 3:].any(axis=1)
    assert 1 - collided.mean() == pytest.approx(banding.miss_rate(0.7), abs=0.04)


def test_for_threshold_selects_smallest_banding_within_miss_rate():
    banding = Banding.for_threshold(0.85, 1e-5)
    assert banding.miss_rate(0.85) <= 1e-5 < Banding(banding.halves - 1).miss_rate(0.85)
    with pytest.raises(ValueError):
        Banding.for_threshold(0, 1e-5)
