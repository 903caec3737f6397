import json
import zlib
from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm.cutting_stock import (
    plan_sequences,
    price_patterns,
    solve_relaxation,
)
from ledgerloom.llm.packing import assemble_sequences, pack_documents
from ledgerloom.llm.queries import (
    PACKING_TOKENIZER,
    packed_pieces,
    resolve_tokenizer_path,
)
from ledgerloom.llm.tokenising import Encoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)

FRAGMENTS = [*" \n\r\t\xa0\x85\u2003\x1cà", "  ", "'s", "<|endoftext|>"]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path) -> Encoder:
    return Encoder(Path(path).read_text())


def check_sequence_lengths(pieces: list, capacity: int) -> list[int]:
    """Assert that sequence IDs and offsets are contiguous and return the sequence lengths."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def test_sample_corpus_is_packed_losslessly_with_high_utilisation(
    spark, sample_dir, sample_rows, ids_of
):
    pieces = packed_pieces(spark, sample_dir).collect()
    ids_by_doc = {
        doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text, _ in sample_rows
    }
    packed_counts = dict.fromkeys(ids_by_doc, 0)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start :][: piece.length].tobytes()
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert np.mean(check_sequence_lengths(pieces, 1024)) > 0.995 * 1024
    assert len(pieces) < 1.05 * sum(
        -(-len(token_ids) // 1024) for token_ids in ids_by_doc.values()
    )


def test_edge_case_rows_round_trip_through_sequences(spark, path, ids_of):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "length", "ids", "rank", "offset"
    )
    packed_df = pack_documents(docs_df, path, sequence_tokens=48, end_id=7)
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 48, 9).collect()
    }
    for sequence_id, length in enumerate(check_sequence_lengths(pieces, 48)):
        padding = [] if length.bit_count() == 1 else [9] * (48 - length)
        assert (
            np.frombuffer(sequences[sequence_id].ids, "<u4")[length:].tolist()
            == padding
        )
    actual = [
        (str(piece.doc_id), piece.start + position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
                : piece.length
            ]
        )
    ]
    expected = [
        (str(doc_id), position, token)
        for doc_id, text, _ in EDGE_CASE_ROWS
        for position, token in enumerate([*ids_of(text), 7])
    ]
    assert sorted(actual) == sorted(expected)


def test_skewed_length_that_packs_poorly_is_split_instead_of_padded(spark, path):
    docs_df = create_documents_df(
        spark, [(doc_id, " a" * 599) for doc_id in range(1000)]
    )
    assert check_sequence_lengths(
        pack_documents(docs_df, path).drop("ids").collect(), 1024
    ) == [1024] * 585 + [960]


@settings(max_examples=150, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_chunked_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    segments, ids = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [token_ids.tolist() for token_ids in segments.split(ids)] == [
        ids_of(text) for text in texts
    ]


def test_long_character_runs_match_reference_tokenizer(encoder, ids_of):
    text = f"a {'x' * 50_000}{' ' * 1_100_000}b"
    assert encoder.encode(pa.array([text]))[1].tolist() == ids_of(text)


def test_other_tokenizers_fall_back_to_unchunked_encoding(path):
    lowercase_config = {"normalizer": {"type": "Lowercase"}}
    tokenizer_json = json.dumps(json.loads(Path(path).read_text()) | lowercase_config)
    _, ids = Encoder(tokenizer_json).encode(pa.array(["Hello THERE"]))
    assert ids.tolist() == Tokenizer.from_str(tokenizer_json).encode("hello there").ids


def test_knapsack_finds_highest_value_pattern_for_each_length():
    lengths = np.array([3, 5, 7, 11])
    prices = np.array([0.11, 0.24, -0.1, 0.52])
    feasible_patterns = np.array(
        [counts for counts in product(range(8), repeat=4) if counts @ lengths <= 23]
    )
    max_values = [
        (feasible_patterns[feasible_patterns[:, i] > 0] @ prices).max()
        for i in range(4)
    ]
    assert price_patterns(lengths, prices, 23) @ prices == pytest.approx(max_values)


def test_column_generation_finds_optimum_missed_by_greedy_packing():
    # First-fit decreasing needs 11,000 sequences; 51+26+23 and 27+27+23+23 fill 9,000 exactly.
    lengths = np.array([23, 26, 27, 51])
    demand = np.array([12_000, 6_000, 6_000, 6_000])
    assert solve_relaxation(lengths, demand, 100).uses.sum() == pytest.approx(9_000)
    assert plan_sequences(lengths, demand, 100).uses.sum() == 9_000


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**11), min_size=1))
def test_plan_meets_demand_exactly_within_capacity(histogram):
    lengths, demand = np.array(sorted(histogram.items())).T
    plan = plan_sequences(lengths, demand, 40)
    assert (plan.uses @ plan.patterns).tolist() == demand.tolist()
    assert (plan.patterns @ lengths).max() <= 40
