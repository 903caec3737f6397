"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on both the original and the deobfuscated text. Matches found only after
deobfuscation are mapped back to offsets in the original text. All offsets are in code points.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import Segments
from ledgerloom.llm.batches import Columns, with_computed_columns
from ledgerloom.llm.deobfuscation import PREFILTER_PATTERN, NormalisedText

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPANS_SCHEMA = (
    "pii_spans array<struct<kind: string, start: int, end: int, disguised: boolean>>"
)


class Span(NamedTuple):
    """A PII match at ``[start, end)``; ``disguised`` if it was found only after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_pii(docs: DataFrame) -> DataFrame:
    """Add a ``pii_spans`` column, sorted by kind in ``PII_KINDS`` order and then by position.

    A null or empty ``text`` has no spans. Spans of different kinds may overlap, and an obfuscated
    match may contain a plain one. Duplicate rows get identical results, and an existing
    ``pii_spans`` column is replaced. Texts are never truncated, and empty input returns no rows.
    """
    return with_computed_columns(
        docs, lambda texts: {"pii_spans": _find_spans_batch(texts)}, _SPANS_SCHEMA
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace the spans ``find_pii`` detects in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans share one placeholder. All rows and other columns are preserved, and texts
    without PII, including nulls, are unchanged.
    """

    def compute(texts: pa.Array) -> Columns:
        text_spans = zip(texts, _find_spans_batch(texts))
        return {
            "masked": [
                mask_spans(text.as_py(), spans) if spans else None
                for text, spans in text_spans
            ]
        }

    masked = with_computed_columns(
        docs.select(F.struct("*").alias("row"), "text"), compute, "masked string"
    )
    row = F.col("row").withField("text", F.coalesce("masked", "row.text"))
    return masked.select(row.alias("row")).select("row.*")


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a single text."""
    normalised = NormalisedText(text)
    spans = []
    for kind, detect in _DETECTORS.items():
        raw_spans = set(detect(text))
        deobfuscated_spans = set()
        if normalised.text != text:
            deobfuscated_spans = {
                normalised.source_span(*span) for span in detect(normalised.text)
            }
        spans += [
            Span(kind, *span, span not in raw_spans)
            for span in sorted(raw_spans | deobfuscated_spans)
        ]
    return spans


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each group of overlapping spans in the text with a single placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _find_spans_batch(texts: pa.Array) -> list[list[Span]]:
    """Apply ``find_spans`` to a batch of texts.

    No pattern matches across a line break, so a fast prefilter can select the candidate lines.
    """
    line_lists = pc.split_pattern(texts, "\n")
    text_segments = Segments(line_lists.value_lengths().to_numpy())
    lines = line_lists.flatten()
    line_bounds = Segments(pc.utf8_length(lines).to_numpy() + 1).bounds
    offsets = line_bounds[:-1] - text_segments.spread(
        line_bounds[text_segments.bounds[:-1]]
    )
    candidates = np.flatnonzero(pc.match_substring_regex(lines, PREFILTER_PATTERN))

    spans_by_text = [[] for _ in range(len(texts))]
    for line, text_idx, offset in zip(
        lines.take(candidates),
        text_segments.owners()[candidates],
        offsets[candidates].tolist(),
    ):
        for span in find_spans(line.as_py()):
            spans_by_text[text_idx].append(
                span._replace(start=offset + span.start, end=offset + span.end)
            )
    return [
        sorted(spans, key=lambda span: PII_KINDS.index(span.kind))
        for spans in spans_by_text
    ]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Find emails starting from the ``@``; trying every local-part start is quadratic in long words."""
    min_start = 0
    for match in _AT_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < match.start():
            yield start, match.end()
            min_start = match.end()
        else:
            min_start = match.start()


def _find_ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP_PATTERN.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD_PATTERN.finditer(text):
        digits = _extract_digits(match)
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _PHONE_PATTERN.finditer(text)
        if 9 <= len(_extract_digits(match)) <= 15
    )


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[-1::-2]) + doubled_sum) % 10 == 0


_DETECTORS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}
PII_KINDS = tuple(_DETECTORS)
