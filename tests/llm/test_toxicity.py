import zlib

import numpy as np
import pytest

from ledgerloom.llm.arrays import Segments
from ledgerloom.llm.learning import SparseRows, sigmoid
from ledgerloom.llm.queries import toxicity_scores
from ledgerloom.llm.toxicity import FtrlProximal, fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_LABELS,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_labels_df,
    generate_text,
    with_conflicting_columns,
)


def test_held_out_predictions_match_labels(
    spark, sample_dir, sample_rows, sample_labels
):
    scored_rows = toxicity_scores(spark, sample_dir).collect()
    assert len(scored_rows) == len(sample_rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in sample_labels
    ]
    positive_rates = {
        label: np.mean(
            [
                r.predicted
                for r in held_out_rows
                if sample_labels[r.doc_id]["toxic"] == label
            ]
        )
        for label in (0, 1)
    }
    assert positive_rates[1] >= 0.7 and positive_rates[0] <= 0.02


def test_detects_ordered_skip_grams_at_any_position_and_does_not_flag_edge_case_rows(
    spark,
):
    # The synthetic insult is "you ... grumkin"; non-toxic texts have the same words in reverse order.
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {'you' if n % 2 else 'grumkin'} w{n} {'grumkin' if n % 2 else 'you'}",
        )
        for n in range(200)
    ]
    train_df = with_conflicting_columns(
        create_documents_df(spark, rows + EDGE_CASE_ROWS), "label", "draw", "features"
    )
    model = fit_toxicity_model(
        train_df,
        create_labels_df(spark, [(n, n % 2) for n, _ in rows] + EDGE_CASE_LABELS),
    )
    assert len(model.weights) < 20

    test_rows = [
        (1, f"{generate_text(1000, 20_000)} YOU, utter Grumkin!"),
        (2, "grumkin utter you"),
        *EDGE_CASE_ROWS,
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(create_documents_df(spark, test_rows), "score"), model
    )
    toxic_score, *clean_scores = [row.score for row in scored_df.collect()]
    assert toxic_score > 0.9 and max(clean_scores) < 0.7
    assert clean_scores[1] == clean_scores[2] == pytest.approx(sigmoid(model.bias))


def test_ftrl_updates_match_published_algorithm():
    rng, (learning_rate, l1, l2) = np.random.default_rng(2), (0.5, 1.5, 0.1)
    learner = FtrlProximal(6, learning_rate, l1, l2)
    z = np.zeros(6)
    n = np.zeros(6)

    def compute_weight(i: int) -> float:
        thresholded_z = z[i] - np.sign(z[i]) * l1
        return (
            0
            if abs(z[i]) <= l1
            else -thresholded_z / ((1 + n[i] ** 0.5) / learning_rate + l2)
        )

    for _ in range(60):
        active_features = np.flatnonzero(
            rng.random(6) < [0.5, 0.5, 0.5, 0.5, 0.5, 0.03]
        )
        label = float(0 in active_features)
        gradient = sigmoid(sum(map(compute_weight, active_features))) - label
        for i in active_features:
            z[i] += gradient - (
                (n[i] + gradient**2) ** 0.5 - n[i] ** 0.5
            ) / learning_rate * compute_weight(i)
            n[i] += gradient**2
        learner.learn(
            SparseRows(
                Segments([len(active_features)]),
                active_features,
                np.ones(len(active_features)),
            ),
            label,
        )
    assert learner.weights() == pytest.approx([compute_weight(i) for i in range(6)])
    assert learner.weights()[0] > 0 and learner.weights()[5] == 0


def test_empty_training_set_gives_neutral_scores(spark):
    model = fit_toxicity_model(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []
    assert (
        score_toxicity(create_documents_df(spark, [(1, "text")]), model).first().score
        == 0.5
    )
