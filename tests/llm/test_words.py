import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.llm.batches import with_computed_columns
from ledgerloom.llm.words import NON_SPACE, TokenisedTexts, build_shingles
from tests.llm.corpora import create_documents_df

TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from([*"aAbé \t\n\x00 ", "x" * 7, "x" * 60])).map("".join),
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_tokens_and_shingle_hashes_match_whitespace_splitting(texts):
    expected_words = [
        re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower()) for text in texts
    ]
    tokenised = TokenisedTexts(pa.array(texts, pa.string()), NON_SPACE)
    assert (
        tokenised.texts.pack(tokenised.strings().cast(pa.binary())).to_pylist()
        == expected_words
    )

    shingles = [
        tuple(words[n : n + 3])
        for words in expected_words
        if words
        for n in range(max(len(words) - 2, 1))
    ]
    hashes = build_shingles(tokenised, 3)[1].tolist()
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


def test_batches_are_size_bounded_and_contain_complete_valid_utf8_texts(spark):
    def describe_batch(texts: pa.Array) -> dict:
        return {"seen": texts, "batch_rows": [len(texts)] * len(texts)}

    # The last text is deliberately invalid UTF-8.
    docs_df = create_documents_df(
        spark, [(1, "41" * 9), (2, "42"), (3, None), (4, "43FF")]
    ).coalesce(1)
    docs_df = docs_df.withColumn("text", F.unhex("text").cast("string"))
    result_df = with_computed_columns(
        docs_df, describe_batch, "seen string, batch_rows int", batch_bytes=8
    )
    assert [tuple(row) for row in result_df.select("seen", "batch_rows").collect()] == [
        ("A" * 9, 1),
        ("B", 3),
        ("", 3),
        ("C�", 3),
    ]
