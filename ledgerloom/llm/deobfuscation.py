"""Normalise obfuscated addresses and numbers while tracking offsets into the source text.

Each transducer rewrites the matches of one pattern. Transducers are chained, and a span of the
normalised text is mapped back through each of them to its source offsets. Every pattern has
bounded lookaround, so the running time is linear in the text length.
"""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass

# Cyrillic and Greek letters, dashes and full stops, followed by their ASCII replacements.
_HOMOGLYPHS = "АВЕКМНОРСТХУЅІЈаеорсухѕіјԁһԛԝӏΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυɡı‐‑‒–—−。｡"
_HOMOGLYPH_REPLACEMENTS = (
    "ABEKMHOPCTXYSIJaeopcyxsijdhqwlABEZHIKMNOPTYXaikvopugi------.."
)
# Soft hyphens, combining accents, zero-width and direction marks, variation selectors, ligatures.
_INVISIBLE = r"\u00ad\u0300-\u036f\u180e\u200b-\u200f\u202a-\u202e\u2060-\u2069\u20e3\ufe00-\ufe0f\ufeff"
_LIGATURES = r"\ufb00-\ufb06"

# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# English shorthand for repeated digits, as in "double five".
_REPEAT_COUNTS = {"double": 2, "triple": 3}
# Top-level domains (TLDs) that are not also common words.
_TLDS = (
    "com|org|net|edu|gov|mil|int|info|biz|dev|app|xyz|example|io|co|ai|eu|uk|de|fr|es|nl|ch|se|dk"
    "|fi|pl|cz|pt|ru|ua|ca|mx|br|ar|au|nz|jp|cn|kr"
)
# TLDs that are also common words. They match only after a spelled-out "dot" at the end of a clause.
_AMBIGUOUS_TLDS = "it|us|me|in|be|no|tv|email|online|site|test|invalid"
_AT_NAMES = "at|arroba|arobase"
_DOT_NAMES = "dot|punkt|point|punto"


@dataclass(frozen=True)
class Rewrite:
    """A rewritten ``text`` and its ordered ``edits``: (start, end, source start, source end)."""

    text: str
    edits: list[tuple[int, int, int, int]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span to source offsets, expanding it to cover any partially overlapped edit."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        edit_count = bisect_right(self.edits, position, key=lambda edit: edit[0])
        _, end, source_start, source_end = (
            self.edits[edit_count - 1] if edit_count else (0, 0, 0, 0)
        )
        if position < end:
            return source_start, source_end
        return position - end + source_end, position - end + source_end + 1


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of ``pattern`` with the result of calling ``output`` on it."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def apply(self, text: str) -> Rewrite:
        """Rewrite the text. Equal-length replacements map back character by character."""
        edits, offset = [], 0

        def replace(match: re.Match) -> str:
            nonlocal offset
            replacement, (start, end) = self.output(match), match.span()
            if len(replacement) != end - start:
                edits.append(
                    (start + offset, start + offset + len(replacement), start, end)
                )
                offset += len(replacement) - (end - start)
            return replacement

        return Rewrite(self.pattern.sub(replace, text), edits)


class NormalisedText:
    """The result of applying all transducers to a source text."""

    def __init__(self, source: str):
        self.text = source
        self._rewrites = []
        for transducer in TRANSDUCERS:
            self._rewrites.append(transducer.apply(self.text))
            self.text = self._rewrites[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the normalised ``text`` back to source offsets."""
        for rewrite in reversed(self._rewrites):
            start, end = rewrite.source_span(start, end)
        return start, end


def _build_ascii_translation_table() -> dict[int, str]:
    """Map non-ASCII digits, full-width and styled forms, and homoglyphs to ASCII characters."""
    table = {}
    for code_point in range(0x80, 0x20000):
        digit = unicodedata.decimal(chr(code_point), None)
        normalised = (
            unicodedata.normalize("NFKC", chr(code_point))
            if digit is None
            else str(digit)
        )
        if len(normalised) == 1 and normalised.isascii():
            table[code_point] = normalised
    return table | dict(
        zip(map(ord, _HOMOGLYPHS), _HOMOGLYPH_REPLACEMENTS, strict=True)
    )


def _bracketed_pattern(alternatives: str) -> str:
    return rf" {{0,3}}[\[({{<] {{0,3}}(?:{alternatives}) {{0,3}}[\])}}>] {{0,3}}"


_ASCII_TRANSLATION_TABLE = _build_ascii_translation_table()
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_BY_NAME["oh"] = "0"
_ENGLISH, *_OTHER_LANGUAGES = [
    f"(?:{names.replace(' ', '|')})" for names in _DIGIT_NAMES
]
_DIGIT_WORD_PATTERNS = [
    f"(?:(?:(?:{'|'.join(_REPEAT_COUNTS)}) )?(?:{_ENGLISH}|oh))",
    *_OTHER_LANGUAGES,
]

_DOT_PATTERN = (
    _bracketed_pattern(rf"{_DOT_NAMES}|\.")
    + rf"| {{1,3}}(?:{_DOT_NAMES}|\.) {{1,3}}|_dot_| ?-dot- ?"
)
_TLD_PATTERN = rf"(?:{_TLDS})\b|(?<=dot )(?:{_AMBIGUOUS_TLDS})(?! ?\w)"
_DOMAIN_PATTERN = (
    rf"(?:[a-z0-9-]{{1,63}}?(?:\.|{_DOT_PATTERN})){{1,6}}(?:{_TLD_PATTERN})"
)
_ESCAPE_PATTERN = rf"&(?:#[0-9]{{2,5}}|#x[0-9a-f]{{2,4}}|commat|period|plus);|%40(?={_DOMAIN_PATTERN})"
_SPACED_EMAIL_PATTERN = (
    r"\b(?:[a-z0-9._-] ){2,64}+@(?: [a-z0-9.-](?![a-z0-9])){4,255}\b"
)
_UNBRACKETED_AT_PATTERN = (
    rf" {{1,3}}(?:{_AT_NAMES}) {{1,3}}|_at_| ?-at- ?| {{1,3}}@ {{0,3}}|@ {{1,3}}"
)
_AT_PATTERN = (
    _bracketed_pattern(f"{_AT_NAMES}|@")
    + rf"|(?:{_UNBRACKETED_AT_PATTERN})(?!(?:the|a) )(?=(?P<domain>{_DOMAIN_PATTERN}))"
)
_LOCAL_PART_PATTERN = re.compile(
    r"[a-z][a-z0-9]*[._0-9][a-z0-9._]*(?<![._])$", re.IGNORECASE
)

# A sequence of digit words in one language, or a single English digit word next to a numeral.
_SPELLED_DIGITS_PATTERN = "|".join(
    [
        *[
            rf"{word}(?:(?:[ .,-]| - |, |\) ){word})+\b"
            for word in _DIGIT_WORD_PATTERNS
        ],
        rf"(?<=[0-9][ .-]){_DIGIT_WORD_PATTERNS[0]}\b",
        rf"{_DIGIT_WORD_PATTERNS[0]}(?=[ .-][0-9]| \()",
    ]
)
# Cheap lookahead that rejects most words before the full alternation is tried.
_SPELLED_DIGITS_LOOKAHEAD = rf"(?=[{''.join(sorted({name[0] for name in _DIGIT_BY_NAME | _REPEAT_COUNTS}))}]\w{{1,5}}+\b)"


def _replace_obfuscated_at(match: re.Match) -> str:
    """Replace an obfuscated at sign with "@".

    A bare "at" before an unobfuscated domain is treated as prose and left unchanged, unless the
    preceding text looks like the local part of an email address.
    """
    is_prose = (
        match[0].strip() == "at"
        and re.fullmatch(r"[A-Za-z0-9.-]+", match["domain"])
        and not _LOCAL_PART_PATTERN.search(
            match.string, max(match.start() - 64, 0), match.start()
        )
    )
    return match[0] if is_prose else "@"


def _replace_spelled_digits(match: re.Match) -> str:
    tokens = re.findall(
        rf"(?:({'|'.join(_REPEAT_COUNTS)}) )?(\w+|[.)])", match[0].lower()
    )
    return "".join(
        _DIGIT_BY_NAME.get(token, token) * _REPEAT_COUNTS.get(repeat, 1)
        for repeat, token in tokens
    )


def _unescape_match(match: re.Match) -> str:
    return "@" if match[0] == "%40" else html.unescape(match[0])


TRANSDUCERS = (
    Transducer(re.compile(_ESCAPE_PATTERN, re.IGNORECASE), _unescape_match),
    Transducer(
        re.compile("[^\x00-\x7f\xc0-\xff]+"),
        lambda match: match[0].translate(_ASCII_TRANSLATION_TABLE),
    ),
    Transducer(re.compile(f"[{_INVISIBLE}]+"), lambda _: ""),
    Transducer(
        re.compile(f"[{_LIGATURES}]"),
        lambda match: unicodedata.normalize("NFKC", match[0]),
    ),
    Transducer(
        re.compile(_SPACED_EMAIL_PATTERN, re.IGNORECASE),
        lambda match: match[0].replace(" ", ""),
    ),
    Transducer(
        re.compile(rf"(?=[ \[({{<_@-])(?:{_AT_PATTERN})", re.IGNORECASE),
        _replace_obfuscated_at,
    ),
    Transducer(
        re.compile(rf"(?=[ \[({{<_-])(?:{_DOT_PATTERN})", re.IGNORECASE), lambda _: "."
    ),
    Transducer(
        re.compile(
            rf"\b{_SPELLED_DIGITS_LOOKAHEAD}(?:{_SPELLED_DIGITS_PATTERN})",
            re.IGNORECASE,
        ),
        _replace_spelled_digits,
    ),
    Transducer(re.compile(r"(?:\bplus ?|\+ )(?=[0-9])", re.IGNORECASE), lambda _: "+"),
)

# RE2 prefilter: a text must match this for its normalised form to contain a digit or an at sign.
PREFILTER_PATTERN = "(?i)" + "|".join(
    [
        r"[0-9@]|&commat;|[^\x00-\x7f\x{c0}-\x{ff}]",
        rf"[\[({{<] *(?:{_AT_NAMES}) *[\])}}>]",
        rf"(?:\.|{_DOT_NAMES})[ \])}}>_-]*(?:{_TLDS})\b",
        rf"dot\W(?:{_AMBIGUOUS_TLDS})\b",
        *[
            rf"\b{word}\W+(?:{word}|{_DOT_NAMES})|{word}_dot_"
            for word in _DIGIT_WORD_PATTERNS
        ],
    ]
)
