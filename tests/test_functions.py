"""Tests for column expressions. The malformed numbers and JSON are synthetic test data."""

import base64
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.changes import absolute_percent_change, direction, share
from ledgerloom.functions.documents import (
    is_object,
    parse_document,
    extract_typed_value,
    extract_variant,
)
from ledgerloom.functions.numbers import (
    as_decimal,
    as_double,
    as_integer,
    round_to_drops,
)
from ledgerloom.functions.text import currency_code, strip_white_space, unbroken_base64
from ledgerloom.functions.times import (
    hour_key_to_seconds,
    ledger_time,
    parse_hour,
    seconds_to_hour_key,
    shift_hour,
)
from tests.building import create_df

UNPARSEABLE_VALUES = [
    None,
    "",
    " ",
    "None",
    "NaN",
    "inf",
    "1d",
    "0x10",
    "1_0",
    "1 2",
    "١٢",
    "1\n",
    "e3",
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark, configure):
    """Map each input to a column function's result, with Spark's ANSI mode on and then off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def run(column_fn, inputs, schema="a string"):
        df = create_df(
            spark, schema, [key if isinstance(key, tuple) else (key,) for key in inputs]
        )
        results = df.select(column_fn(*map(F.col, df.columns))).collect()
        return {key: result for key, (result,) in zip(inputs, results, strict=True)}

    return run


def test_as_integer_accepts_only_signed_digits_in_bigint_range(evaluate):
    expected = {" +12 ": 12, "-007": -7, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys([*UNPARSEABLE_VALUES, "1.0", "1e3", str(2**63)])
    assert evaluate(as_integer, expected) == expected


def test_as_decimal_rounds_half_up_and_returns_null_for_invalid_input(evaluate):
    expected = {
        " 12.5 ": Decimal("12.5"),
        "1.": 1,
        "-.0000005": Decimal("-0.000001"),
        "15E-1": Decimal("1.5"),
        "0e99": 0,
        "1e-999999999": 0,
        "9" * 32: 10**32 - 1,
    }
    expected |= dict.fromkeys(
        [*UNPARSEABLE_VALUES, "1e32", "1e99999999999", "9" * 32 + ".9999995"]
    )
    assert evaluate(as_decimal, expected) == expected


def test_as_double_parses_very_large_numbers(evaluate):
    expected = {
        "9999999999999999e80": 9999999999999999e80,
        **dict.fromkeys(UNPARSEABLE_VALUES),
    }
    assert evaluate(as_double, expected) == expected


def test_round_to_drops_rounds_half_away_from_zero(evaluate):
    expected = {"2.5": 3, "-2.5": -3, "2.499999": 2, "1e30": None}
    assert evaluate(lambda text: round_to_drops(as_decimal(text)), expected) == expected


def test_currency_code_decodes_only_valid_hex(evaluate):
    unchanged = ["USD", "FAD", "03FF9C9C", "55 53", "", None]
    expected = {
        "576f62C3A9" + "00" * 15: "Wobé",
        "410042": "AB",
        **{c: c for c in unchanged},
    }
    assert evaluate(currency_code, expected) == expected


def test_strips_only_leading_and_trailing_whitespace(evaluate):
    expected = {
        "\N{NO-BREAK SPACE}\t a \n b\N{IDEOGRAPHIC SPACE}\r\n": "a \n b",
        " ": "",
    }
    assert evaluate(strip_white_space, expected) == expected


def test_base64_has_no_line_breaks(evaluate):
    text = "星" * 200
    assert evaluate(unbroken_base64, [text]) == {
        text: base64.b64encode(text.encode()).decode()
    }


def test_hour_keys_round_trip_in_utc(evaluate):
    seconds = {
        "1969-12-31-23": -3600,
        "2024-02-29-05": 1709182800,
        "2040-01-01-00": 2208988800,
    }
    assert {hour: parse_hour(hour) for hour in seconds} == seconds
    assert evaluate(hour_key_to_seconds, seconds) == seconds
    within_hour = {start + 3599: hour for hour, start in seconds.items()}
    assert evaluate(seconds_to_hour_key, within_hour, "a bigint") == within_hour
    assert shift_hour("2024-03-01-00", -1) == "2024-02-29-23"


@pytest.mark.parametrize(
    "hour", ["2024-1-31-0", "2024-01-31", "2024-02-30-00", "../2024-01-31-00"]
)
def test_parse_hour_rejects_malformed_keys(hour):
    with pytest.raises(ValueError):
        parse_hour(hour)


def test_ledger_time_uses_year_2000_epoch(evaluate):
    expected = {0: 946684800, 2**63 - 1: None, None: None}
    assert evaluate(ledger_time, expected, "a bigint") == expected


def test_percent_change_matches_exact_half_even_rounding(evaluate):
    rng = Random(0)
    bases = [800, 20_000, 4 * 10**13, -1600, 3 * 10**15 + 1]
    pairs = [
        (base + base * rng.randrange(-999, 999) // 20_000 + rng.choice([0, 0, 1]), base)
        for base in bases * 60
    ]
    expected = {
        (float(current), float(base)): float(
            round(abs(Fraction(100 * (current - base), base)), 2)
        )
        for current, base in pairs
    }
    expected |= {
        (0.801, 0.8): 0.12,
        (3e30, 1e30): 200.0,
        (1.0, 0.0): None,
        (1.0, None): None,
    }
    assert evaluate(absolute_percent_change, expected, "a double, b double") == expected


def test_share_rounds_half_even(evaluate):
    expected = {(1, 8): 0.12, (3, 8): 0.38, (57, 200): 0.28, (0, 0): None}
    assert evaluate(share, expected, "a bigint, b bigint") == expected


def test_direction_is_zero_when_previous_value_is_null(evaluate):
    expected = {(2, 1): 1, (1, 2): -1, (1, 1): 0, (1, None): 0}
    assert evaluate(direction, expected, "a bigint, b bigint") == expected


def test_parse_document_accepts_only_complete_valid_json(evaluate):
    valid = ['{"a": 1}', " [1] \n", "null", "5"]
    invalid = [
        None,
        "",
        '{"a": 1',
        '{"a": 1} x',
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        "<p>",
    ]
    parsed = evaluate(parse_document, valid + invalid)
    assert [text for text, document in parsed.items() if document is not None] == valid


def test_typed_values_are_not_coerced(spark):
    document = F.parse_json(F.lit('{"n": 1, "x": 1.5, "s": "1", "z": null, "o": {}}'))
    paths = ["$.n", "$.x", "$.s", "$.z", "$.o", "$.absent"]

    def extract_all(extract_fn):
        return list(spark.range(1).select(*map(extract_fn, paths)).first())

    assert (
        extract_all(lambda path: extract_typed_value(document, path, "bigint"))
        == [1] + [None] * 5
    )
    assert (
        extract_all(lambda path: extract_typed_value(document, path, "double"))
        == [1.0, 1.5] + [None] * 4
    )
    assert (
        extract_all(lambda path: extract_typed_value(document, path, "string"))
        == [None, None, "1"] + [None] * 3
    )
    assert extract_all(lambda path: extract_variant(document, path).isNotNull()) == [
        True
    ] * 5 + [False]
    assert extract_all(lambda path: is_object(extract_variant(document, path))) == [
        False
    ] * 4 + [True, False]
