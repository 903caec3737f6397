"""Predicates and derived columns for offers and accept transactions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import as_decimal, as_integer
from ledgerloom.functions.times import ledger_time


def is_open() -> Column:
    """Check whether an offer is neither accepted nor cancelled."""
    return F.expr("accept_offer_hash IS NULL AND cancel_offer_hash IS NULL")


def is_accepted() -> Column:
    """Check whether an offer has an accept hash, even if it also has a cancel hash."""
    return F.isnotnull("accept_offer_hash")


def is_cancelled() -> Column:
    """Check whether an offer has a cancel hash, even if it also has an accept hash."""
    return F.isnotnull("cancel_offer_hash")


def is_issued_currency() -> Column:
    """Check whether an offer is priced in a non-XRP currency; false if the currency is null."""
    return F.expr("currency IS NOT NULL AND currency <> ''")


def exact_drops() -> Column:
    """Return the offer amount in drops as a decimal, for exact sums; null if unparseable."""
    return as_decimal(F.col("xrp_amount"))


def price_drops() -> Column:
    """Return the offer amount in drops as a double, which sorts the same and aggregates faster."""
    return exact_drops().cast("double")


def offer_time() -> Column:
    """Return the offer's creation time in Unix seconds; null if its date is not an integer."""
    return ledger_time(as_integer(F.col("ledger_date")))


def accepted_offer_index() -> Column:
    """Return an accept's buy offer index if present, otherwise its sell offer index."""
    return F.expr("CASE WHEN buy_offer <> '' THEN buy_offer ELSE sell_offer END")
