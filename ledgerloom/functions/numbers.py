"""Parse numeric strings and convert between monetary units."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DROPS_PER_XRP = 1_000_000
MONEY_TYPE = "decimal(38,6)"

_NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_PLAIN_DECIMAL_PATTERN = rf"\A *{_NUMBER_PATTERN} *\z"
_DECIMAL_PATTERN = rf"\A *{_NUMBER_PATTERN}(?:[eE][+-]?[0-9]+)? *\z"


def as_integer(text: Column) -> Column:
    """Parse an optionally signed integer as a bigint; null on invalid input or overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def as_double(text: Column) -> Column:
    """Parse a number of any magnitude as a double; null on invalid input, including ``NaN``."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def as_decimal(text: Column, decimal_type: str = MONEY_TYPE) -> Column:
    """Parse a decimal with an optional exponent, rounding half up; null if invalid or too large.

    Numbers with an exponent are first checked for zero as doubles, because directly casting a
    value like ``1e-999999999`` fails the task even with ``try_cast``.
    """
    decimal_value = text.try_cast(decimal_type)
    double_value = as_double(text)
    return (
        F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), decimal_value)
        .when(double_value == 0, F.lit(0).cast(decimal_type))
        .when(double_value.isNotNull(), decimal_value)
    )


def round_to_drops(amount: Column) -> Column:
    """Round an exact amount half up to whole drops; null on bigint overflow."""
    return F.round(amount).try_cast("bigint")


def to_xrp(drops: Column) -> Column:
    """Convert drops to XRP."""
    return drops / DROPS_PER_XRP


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))
