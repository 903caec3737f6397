"""Parsing and validation of raw responses from external APIs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.documents import parse_document
from ledgerloom.storage.scratch import materialize

HTTP_OK = 200
# Spark's JSON parser rejects longer strings, so a larger body may be valid but fail to parse.
MAX_JSON_STRING_LENGTH = 20_000_000

_RESPONSE_METADATA_COLUMNS = ("response_id", "request_key", "http_status")


def parse_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return all of an endpoint's responses with a parsed ``document``, null for invalid ones."""
    return with_document(responses.filter(F.col("endpoint") == endpoint))


def get_valid_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return an endpoint's responses that have status 200 and a valid JSON ``document``."""
    successful_responses = responses.filter(F.col("http_status") == HTTP_OK)
    return parse_responses(successful_responses, endpoint).filter(
        F.isnotnull("document")
    )


def with_document(responses: DataFrame) -> DataFrame:
    """Add ``document``, which is null unless the status is 200 and the body is valid JSON."""
    body = F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    return responses.withColumn("document", parse_document(body))


def materialize_parsed_responses(
    responses: DataFrame, *fields: Column, is_complete: Column | None = None
) -> DataFrame:
    """Materialize response metadata and ``fields`` so that each body is parsed only once.

    Also adds a ``problem`` column, which is null for valid responses and otherwise ``failed``,
    ``unreadable``, ``oversized`` (over the parser's limit) or ``incomplete``.
    """
    parse_error = F.when(
        F.octet_length("body") > MAX_JSON_STRING_LENGTH, "oversized"
    ).otherwise("unreadable")
    error_reason = F.when(F.col("http_status") != HTTP_OK, "failed").when(
        F.isnull("document"), parse_error
    )
    if is_complete is not None:
        error_reason = error_reason.when(~is_complete, "incomplete")
    return materialize(
        responses.select(
            *_RESPONSE_METADATA_COLUMNS, error_reason.alias("problem"), *fields
        )
    )


def get_invalid_responses(responses: DataFrame) -> DataFrame:
    """Return the rows from ``materialize_parsed_responses`` with a non-null ``problem``."""
    return responses.filter(F.isnotnull("problem")).select(
        *_RESPONSE_METADATA_COLUMNS, "problem"
    )
