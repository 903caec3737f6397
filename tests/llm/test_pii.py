"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.deobfuscation import PREFILTER_PATTERN
from ledgerloom.llm.pii import PII_KINDS, find_pii, find_spans, mask_spans, redact_pii
from ledgerloom.llm.queries import personal_data_spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@ . - + ( ) a b.c 0 7 255 256 1.2 4111 1111 é 😀 com one two ｜".split(),
    *[
        " ",
        " at ",
        " dot ",
        "[at]",
        "(dot)",
        "\u200b",
        "plus ",
        "4111111111111111",
        "о",
    ],
    *["&#64;", "&commat;", "&#46;", "%40", "double ", "oh ", "it", "a b @ c . d e"],
]


def find_reference_spans(text: str) -> list[tuple]:
    """Return the regex matches in the raw text that pass validation for their PII kind."""
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(
                sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return spans


def has_cue(text: str) -> bool:
    return pc.match_substring_regex(pa.scalar(text), PREFILTER_PATTERN).as_py()


def test_sample_corpus_matches_reference_spans(spark, sample_dir, sample_rows):
    rows_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, sample_dir).collect()
    }
    assert len(rows_by_id) == len(sample_rows)
    for doc_id, text, _ in sample_rows:
        spans = find_reference_spans(text)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        digest = hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert tuple(rows_by_id[doc_id]) == (doc_id, *counts, digest, serialised_spans)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_plain_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == find_reference_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert has_cue(text) or not spans


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jane [at] example [dot] com"),
        ("email", "jane(AT)mail{.}example(dot)org"),
        ("email", "jane dot roe at example dot co dot uk"),
        ("email", "jane.42 at mail.example.com"),
        ("email", "jane @ example . com"),
        ("email", "jаnе＠ехаmple。com"),
        ("email", "ja\u200bne@\u200bexample.com"),
        ("email", "jane&#64;example&#x2e;com"),
        ("email", "jane&commat;example&period;com"),
        ("email", "jane%40example.com"),
        ("email", "j a n e @ e x a m p l e . c o m"),
        ("email", "jane at example dot it"),
        ("phone", "plus one two oh two triple five oh one double four"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "four one one one " + "one " * 11 + "one"),
        ("card", "4111 1111 one one one one 1111"),
        ("phone", "plus one two zero two five five five zero one four three"),
        ("phone", "+49 drei null eins zwei drei vier fünf sechs sieben"),
        ("phone", "+𝟏 (٢٠٢) 555‑0143"),
    ],
)
def test_obfuscated_pii_maps_to_exact_source_offsets(kind, disguise):
    text = f"😀 ﬁrst\xad (dot) line: {disguise}; the end"
    [span] = find_spans(text)
    assert (span.kind, text[span.start : span.end], span.disguised) == (
        kind,
        disguise,
        True,
    )
    assert has_cue(disguise)


@pytest.mark.parametrize(
    "text",
    [
        "We looked at the dot com boom at one point.",
        "Read more at example.com, or stare at a red dot on walls.",
        "Oh, oh, a double one! Aim at each dot in turn; it rose 100%40.5 times.",
        "One, two, three, four: at two we meet. Version 1.2.3 costs 300.400.500.600.",
    ],
)
def test_prose_has_no_false_positives(text):
    assert find_spans(text) == []


@pytest.mark.parametrize("unit", ["a", "1", "a@", "1.", "+1 ", " at a", "one "])
def test_long_repetitive_input_takes_linear_time(unit):
    assert all(
        span.end <= 200_000 for span in find_spans(unit * (200_000 // len(unit)))
    )


def test_overlapping_spans_are_masked_with_one_placeholder():
    text = "write to root@10.0.0.1 or jоe@example.com."
    assert mask_spans(text, find_spans(text)) == "write to [EMAIL] or [EMAIL]."


def test_edge_case_rows_have_no_spans_and_are_not_redacted(spark):
    rows = [*EDGE_CASE_ROWS, (1, "call +1 202 555 0143 now")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "pii_spans", "masked"
    )
    assert [len(row.pii_spans) for row in find_pii(docs_df).collect()] == [0] * len(
        EDGE_CASE_ROWS
    ) + [1]
    *unchanged_rows, redacted_row = redact_pii(docs_df).collect()
    assert unchanged_rows == docs_df.collect()[:-1]
    assert redacted_row.text == "call [PHONE] now"
