"""Quotes of issued currencies, in XRP per unit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.documents import has_type, extract_text, extract_variant
from ledgerloom.operators.picks import latest
from ledgerloom.sources.responses import with_document

_MID_PRICE_PATH = "$.pairs[0].price_mid"


def parse_quotes(responses: DataFrame) -> DataFrame:
    """Parse ticker responses, keeping those that contain a quote."""
    return _with_quote(_filter_ticker_responses(responses)).filter(F.isnotnull("quote"))


def get_latest_quotes(responses: DataFrame) -> DataFrame:
    """Return the quote from the latest ticker response for each ``request_key``.

    If that request failed, ``quote`` is null rather than falling back to a stale price.
    """
    return _with_quote(
        latest(_filter_ticker_responses(responses), ["request_key"], by="response_id")
    )


def _filter_ticker_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("endpoint") == "ticker")


def _with_quote(tickers: DataFrame) -> DataFrame:
    price = extract_variant(F.col("document"), _MID_PRICE_PATH)
    quote_text = F.when(has_type(price, "double"), extract_text(price, "$"))
    return (
        with_document(tickers)
        .select(
            "request_key", "response_id", "fetched_at", quote_text.alias("quote_text")
        )
        .withColumn("quote", F.col("quote_text").cast("double"))
    )
