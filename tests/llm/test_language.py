import zlib

import numpy as np
import pytest

from ledgerloom.llm.arrays import Segments
from ledgerloom.llm.language import (
    fit_language_model,
    identify_languages,
    infer_mixtures,
    filter_by_language,
)
from ledgerloom.llm.queries import language_mixtures
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, generate_text(seed, 300, lang), lang)
        for lang in SYLLABLES
        for seed in range(5)
    ]
    return fit_language_model(
        create_documents_df(spark, [*rows, (2, "123", "xx"), (3, None, "yy")])
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample_rows):
    true_langs = {doc_id: lang for doc_id, _, lang in sample_rows}
    result = language_mixtures(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(true_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in result if row.held_out]
        )
        > 0.97
    )


def test_detects_languages_and_proportions_in_multilingual_documents(spark, model):
    mixtures = [{"en": 200}, {"de": 140, "en": 60}, {"es": 100, "de": 60, "en": 40}]
    rows = [
        (
            doc_id,
            " ".join(
                generate_text(77, n_words, lang) for lang, n_words in mixture.items()
            ),
        )
        for doc_id, mixture in enumerate(mixtures)
    ]
    rows.append((3, generate_text(5, 200) + " verschungkeit"))
    result = (
        identify_languages(create_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    for row, mixture in zip(result, [*mixtures, {"en": 200}]):
        assert [component.lang for component in row.languages] == list(mixture)
        expected_shares = [n_words / 200 for n_words in mixture.values()]
        assert [component.share for component in row.languages] == pytest.approx(
            expected_shares, abs=0.03
        )


def test_mixture_proportions_maximise_likelihood():
    likelihoods = (
        np.random.default_rng(0).random((2, 400)).astype(np.float32) ** 8 + 1e-3
    )
    likelihoods[0, :150] += 1
    [shares], _ = infer_mixtures(
        likelihoods, Segments([400]), max_languages=2, penalty=0
    )
    grid = np.linspace(0, 1, 1001)[:, None]
    log_likelihoods = np.log(grid * likelihoods[0] + (1 - grid) * likelihoods[1]).sum(
        axis=1
    )
    assert shares[0] == pytest.approx(grid[log_likelihoods.argmax(), 0], abs=0.005)


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "score", "LANG_PRED"
    )
    result = identify_languages(docs, model).collect()
    assert [row.doc_id for row in result] == [row[0] for row in EDGE_CASE_ROWS]
    assert [(row.lang_pred, row.score, row.languages) for row in result[:4]] == [
        ("und", 0, [])
    ] * 4
    assert all(row.lang_pred in SYLLABLES for row in result[4:])
    assert model.languages == ("de", "en", "es")


def test_filter_drops_ambiguous_texts_and_unwanted_languages(spark, model):
    trilingual_text = " ".join(generate_text(1, 50, lang) for lang in SYLLABLES)
    rows = [
        (1, generate_text(1, 50)),
        (2, generate_text(2, 50, "de")),
        (3, trilingual_text),
        (4, None),
        (5, "42"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "lang_pred"
    )
    assert filter_by_language(docs, model).collect() == docs.collect()[:2]
    assert [
        row.doc_id for row in filter_by_language(docs, model, wanted=["de"]).collect()
    ] == [2]


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = create_documents_df(spark, [(1, "some words"), (2, "12"), (3, None)])
    model = fit_language_model(docs)
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} == {
        "und"
    }
    assert [row.doc_id for row in filter_by_language(docs, model).collect()] == [1]
