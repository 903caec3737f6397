import re
from collections import Counter

from ledgerloom.llm.decontamination import drop_contaminated, find_contamination
from ledgerloom.llm.queries import benchmark_contamination
from ledgerloom.llm.statements import BENCHMARK_CONTAMINATION_SQL
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"
LONG_ITEM_WORDS = generate_text(1, 25).split()
BENCHMARK_ITEMS = [
    (10, " ".join(LONG_ITEM_WORDS)),
    (10, " ".join(LONG_ITEM_WORDS)),
    (9, ", ".join(LONG_ITEM_WORDS[5:16]).upper()),
    (3, "Six words make a short item"),
    (4, "one"),
    (5, "la la la"),
    (6, None),
    (7, "?!"),
    (None, "nameless item"),
]
ROWS = [
    (1, " ".join(LONG_ITEM_WORDS)),
    (
        2,
        f"{generate_text(2, 8)} {'-'.join(LONG_ITEM_WORDS[:10])} gap {' '.join(LONG_ITEM_WORDS[15:])}",
    ),
    (3, " ".join(LONG_ITEM_WORDS[:9])),
    (4, " ".join(LONG_ITEM_WORDS[9:18])),
    (5, "six WORDS make\na short item; six words make a long item"),
    (6, "la la la la, lo la la"),
    (7, "a nameless item"),
    (7, "another text under the same id"),
    *EDGE_CASE_ROWS,
]


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(doc_id: int, text: str | None) -> tuple:
    """Compute the expected result by matching every benchmark n-gram at every text position."""
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = split_words(item_text)
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for start in range(len(words) if item_words else 0):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        tuple(sorted(hit_positions)),
        tuple(sorted(item_ids - {None})),
    )


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    result = benchmark_contamination(spark, sample_dir)
    assert_matches_sql(result, BENCHMARK_CONTAMINATION_SQL, sample_dir)


def test_short_overlapping_and_edge_case_texts_match_brute_force(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, ROWS), "row_id", "n_words", "window", "item_id"
    )
    items = with_conflicting_columns(
        spark.createDataFrame(BENCHMARK_ITEMS, ITEM_SCHEMA), "doc_id", "words"
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            tuple(
                position
                for span in row.hit_spans
                for position in range(span.start, span.end)
            ),
            tuple(row.item_ids),
        )
        for row in find_contamination(docs, items).collect()
    ]
    assert Counter(actual) == Counter(
        brute_force_contamination(*row[:2]) for row in ROWS
    )


def test_drops_rows_by_text_not_doc_id(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, ROWS), "text_hash", "looked_up_doc_id"
    )
    result = drop_contaminated(
        docs, spark.createDataFrame(BENCHMARK_ITEMS, ITEM_SCHEMA)
    )
    expected = [
        row
        for row in docs.collect()
        if not brute_force_contamination(row.doc_id, row.text)[2]
    ]
    assert Counter(result.collect()) == Counter(expected)


def test_lower_containment_threshold_matches_edited_text(spark):
    item_words = [f"w{i}" for i in range(10)]
    rows = [
        (i, " ".join([*item_words[:i], "other", *item_words[i + 1 :]]))
        for i in range(10)
    ]
    items = spark.createDataFrame([(1, " ".join(item_words))], ITEM_SCHEMA)
    # A match needs five of the seven shingles, so only the first or last two words can be edited.
    result = drop_contaminated(create_documents_df(spark, rows), items, containment=0.7)
    assert sorted(row.doc_id for row in result.collect()) == [2, 3, 4, 5, 6, 7]


def test_empty_benchmark_produces_no_matches(spark):
    result = find_contamination(
        create_documents_df(spark, [(1, "a b")]), spark.createDataFrame([], ITEM_SCHEMA)
    )
    assert [tuple(row) for row in result.collect()] == [(1, 2, [], [])]
