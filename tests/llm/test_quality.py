import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import Segments
from ledgerloom.llm.learning import SampleLimit, SparseRows, sample_labelled_documents
from ledgerloom.llm.quality import (
    FactorisationMachine,
    fit_quality_model,
    score_quality,
)
from ledgerloom.llm.queries import quality_scores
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
    scored_rows = quality_scores(spark, sample_dir).collect()
    assert len(scored_rows) == len(sample_rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in sample_labels
    ]
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in held_out_rows
            if sample_labels[row.doc_id]["quality"] == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions)


def test_sum_of_squares_logits_match_explicit_pairwise_interactions():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(4, 9)))
    features = np.array([0, 2, 3, 7, 8])
    values = rng.normal(size=5)
    interaction_term = sum(
        model.factors[:, i] @ model.factors[:, j] * x * y
        for (i, x), (j, y) in combinations(zip(features, values), 2)
    )
    expected = [0.3, 0.3 + model.linear[features] @ values + interaction_term]
    assert model.logits(
        SparseRows(Segments([0, 5]), features, values)
    ) == pytest.approx(expected)


def test_learns_structure_metadata_interaction_despite_edge_case_rows(spark):
    # Uppercase is high quality in headlines and low quality elsewhere: not linearly separable.
    rows = [
        (n, generate_text(n, 30).upper() if n % 2 else generate_text(n, 30))
        for n in range(200)
    ]
    true_labels = {n: int(n % 2 == n // 2 % 2) for n, _ in rows}
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows + EDGE_CASE_ROWS),
        "score",
        "label",
        "categories",
        "draw",
    )
    docs_df = docs_df.withColumn("is_headline", F.expr("doc_id div 2 % 2 = 1"))
    labels_df = create_labels_df(
        spark, [*list(true_labels.items())[:160], *EDGE_CASE_LABELS]
    )
    scored_rows = score_quality(
        docs_df, fit_quality_model(docs_df, labels_df, ["is_headline", "source"])
    ).collect()
    assert [round(row.score) for row in scored_rows[160:200]] == list(
        true_labels.values()
    )[160:]
    edge_case_scores = [row.score for row in scored_rows[200:]]
    assert len(edge_case_scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in edge_case_scores
    )
    assert (
        edge_case_scores[0] == edge_case_scores[1]
        and edge_case_scores[6] == edge_case_scores[7]
    )


def test_empty_training_set_gives_neutral_scores(spark):
    model = fit_quality_model(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert score_quality(create_documents_df(spark, []), model).collect() == []
    assert (
        score_quality(create_documents_df(spark, [(1, "text")]), model).first().score
        == 0.5
    )


def test_sample_respects_row_and_byte_limits(spark):
    docs_df = create_documents_df(spark, [(n, "ten bytes.") for n in range(100)] * 2)
    labels_df = create_labels_df(spark, [(n, n % 2) for n in range(100)])
    assert (
        sample_labelled_documents(docs_df, labels_df, SampleLimit(rows=12)).count()
        == 12
    )
    assert (
        sample_labelled_documents(
            docs_df, labels_df, SampleLimit(text_bytes=75)
        ).count()
        == 7
    )
