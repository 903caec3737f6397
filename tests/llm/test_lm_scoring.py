import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.lattice import Lattice, Vocabulary
from ledgerloom.llm.lm_scoring import fit_subword_model, score_documents
from ledgerloom.llm.queries import (
    SCORING_VOCABULARY,
    lattice_likelihoods,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

SCORES = {"a": -1, " a": -2, "ab": -2, "ba": -3, "aab": -4, " é": -3, "bé": -2}
PIECES = {bytes([byte]): -6.0 for byte in range(256)}
PIECES |= {piece.encode(): score for piece, score in SCORES.items()}
SMALL_VOCABULARY = Vocabulary.of(PIECES)


def enumerate_segmentations(remaining: bytes) -> Iterator[list[int]]:
    if not remaining:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *suffix_ids]
                for suffix_ids in enumerate_segmentations(remaining[len(piece) :])
            )


def tokenize(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().lower().split()] + [""]


def compute_baseline_score(text: str | None, counts: Counter, total: int) -> tuple:
    tokens = tokenize(text)
    smoothed_total = total + 0.1 * (len(counts) + 1)
    score = sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), score


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("abé1", min_size=1, max_size=7), max_size=4))
def test_forward_backward_matches_sum_over_all_segmentations(words):
    log_marginals = []
    expected_counts = np.zeros(len(PIECES))
    for count, word in enumerate(words, 1):
        paths = list(enumerate_segmentations(f" {word}".encode()))
        path_probs = np.exp([SMALL_VOCABULARY.log_priors[path].sum() for path in paths])
        log_marginals.append(math.log(path_probs.sum()))
        for path, prob in zip(paths, path_probs):
            np.add.at(expected_counts, path, count * prob / path_probs.sum())
    lattice = Lattice(pa.array(words, pa.string()), SMALL_VOCABULARY)
    assert lattice.log_marginals(SMALL_VOCABULARY.log_priors) == pytest.approx(
        log_marginals
    )
    word_counts = np.arange(1, len(words) + 1)
    assert lattice.expected_counts(
        SMALL_VOCABULARY.log_priors, word_counts
    ) == pytest.approx(expected_counts)


def test_long_word_does_not_underflow():
    [log_marginal] = Lattice(pa.array(["ab" * 3000]), SMALL_VOCABULARY).log_marginals(
        SMALL_VOCABULARY.log_priors
    )
    assert -20_000 < log_marginal < -1000


def test_sample_corpus_counts_are_exact_and_training_improves_likelihood(
    spark, sample_dir, sample_rows
):
    texts = {doc_id: text for doc_id, text, _ in sample_rows}
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 10 == 0}
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    result = lattice_likelihoods(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        assert (row.held_out, row.train_tokens) == (row.doc_id in held_out_ids, total)
        expected = compute_baseline_score(texts[row.doc_id], counts, total)
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected, rel=1e-10
        )

    vocabulary = Vocabulary.from_sentencepiece(
        resolve_tokenizer_path(SCORING_VOCABULARY)
    )
    words = pa.array(
        [word for doc_id in held_out_ids for word in tokenize(texts[doc_id])[:-1]]
    )
    prior_score = Lattice(words, vocabulary).log_marginals(
        vocabulary.log_priors
    ).sum() / math.log(10)
    assert 0 > sum(row.score for row in result if row.held_out) > 0.9 * prior_score


def test_edge_case_scores_equal_sum_of_word_log_likelihoods(spark):
    train_rows = [(n, generate_text(n, 100)) for n in range(5)] + [(5, None)]
    model = fit_subword_model(
        create_documents_df(spark, train_rows), SMALL_VOCABULARY, rounds=2
    )
    assert np.exp(model.log_weights).sum() + math.exp(model.log_end) == pytest.approx(1)
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "row_id", "count", "score", "rare"
    )
    result = score_documents(docs, model, common_words=20).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    texts = {doc_id: text for doc_id, text, _ in EDGE_CASE_ROWS}
    for doc_id, *metrics in result:
        lattice = Lattice(
            pa.array(tokenize(texts[doc_id])[:-1], pa.string()), SMALL_VOCABULARY
        )
        score = (
            lattice.log_marginals(model.log_weights).sum() + model.log_end
        ) / math.log(10)
        assert metrics == pytest.approx(
            [*compute_baseline_score(texts[doc_id], counts, counts.total()), score]
        )


def test_model_fitted_on_empty_corpus_has_no_known_tokens(spark):
    model = fit_subword_model(create_documents_df(spark, []), SMALL_VOCABULARY)
    assert score_documents(create_documents_df(spark, []), model).collect() == []
    scored = score_documents(create_documents_df(spark, [(1, "a b")]), model).first()
    assert scored[:4] == (1, 3, 0, pytest.approx(0)) and scored.score < 0
