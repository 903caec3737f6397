"""Column expressions for change direction, percent change and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import null_to_zero

# Precision is capped so that a difference multiplied by 10,000 still fits in 38 digits.
_EXACT_DECIMAL_TYPE = "decimal(29,8)"
_TIE_TOLERANCE = 1e-4


def direction(now: Column, earlier: Column) -> Column:
    """Return 1 for an increase, -1 for a decrease, and 0 if unchanged or either value is null."""
    return null_to_zero(F.signum(now - earlier).try_cast("int"))


def absolute_percent_change(now: Column, earlier: Column) -> Column:
    """Return ``|100 * (now - earlier) / earlier|``, rounded half-even to 2 decimals.

    The result is null if ``earlier`` is 0 or null.
    """
    baseline = earlier.try_cast(_EXACT_DECIMAL_TYPE)
    basis_points = F.abs(F.try_divide((now - earlier) * 10_000, earlier))
    return (
        _round_half_even(
            basis_points,
            F.abs(now.try_cast(_EXACT_DECIMAL_TYPE) - baseline) * 10_000,
            F.abs(baseline),
        )
        / 100
    )


def share(part: Column, whole: Column) -> Column:
    """Return the ratio of two counts, rounded half-even to 2 decimals; null if ``whole`` is 0."""
    return F.rint(F.try_divide(part * 100.0, whole)) / 100


def _round_half_even(
    quotient: Column, numerator: Column, denominator: Column
) -> Column:
    """Round a non-negative quotient half-even, resolving near ties with its exact decimal operands.

    Floating-point error can put a double on the wrong side of .5. Decimal arithmetic is exact but
    slow, so it is evaluated only for the few rows near a tie.
    """
    fraction = quotient % 1
    tie_sign = null_to_zero(
        F.signum(F.try_mod(numerator, denominator) * 2 - denominator)
    )
    near_tie = F.abs(fraction - 0.5) < _TIE_TOLERANCE
    return F.rint(
        F.when(near_tie, quotient - fraction + 0.5 + tie_sign / 4).otherwise(quotient)
    )
