"""Load each project's book of open offers and the detail document of each offer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.documents import extract_text, extract_typed_value
from ledgerloom.functions.numbers import as_integer
from ledgerloom.operators.joins import matching
from ledgerloom.operators.picks import earliest_per_key
from ledgerloom.session import run_concurrently
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.responses import (
    parse_responses,
    get_valid_responses,
    materialize_parsed_responses,
    get_invalid_responses,
)
from ledgerloom.sources.sheet import filter_by_tracked_issuers
from ledgerloom.storage.keyed import TableSpec
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse

# Amount is either a string of XRP drops or an issued-currency object, so it stays a variant.
_BOOK_SIDE_SCHEMA = "array<struct<OfferID:string,NFTokenID:string,Amount:variant>>"
BOOK_SCHEMA = f"array<struct<buy:{_BOOK_SIDE_SCHEMA},sell:{_BOOK_SIDE_SCHEMA}>>"

OFFER_DOCUMENTS = TableSpec(
    "offer_documents",
    ["offer_id"],
    {"offer_id": "string", "response_id": "bigint", "details": "string"},
)


def parse_book_tokens() -> Column:
    """Parse a book page's ``document`` into ``tokens``, each with its buy and sell offers."""
    return F.try_variant_get("document", "$.data.offers", BOOK_SCHEMA).alias("tokens")


def explode_book_offers(pages: DataFrame) -> DataFrame:
    """Explode ``tokens`` to one row per offer: ``request_key``, ``offer_type`` and its fields."""
    unpivot_expr = (
        "stack(2, 'buy', token.buy, 'sell', token.sell) AS (offer_type, offers)"
    )
    return (
        pages.select("request_key", F.explode_outer("tokens").alias("token"))
        .selectExpr("request_key", unpivot_expr)
        .select("request_key", "offer_type", F.explode("offers").alias("offer"))
        .select("request_key", "offer_type", "offer.*")
    )


def filter_tracked_books(books: DataFrame, sheet: DataFrame) -> DataFrame:
    """Keep the book responses whose request key (``issuer/taxon``) has a tracked issuer."""
    return filter_by_tracked_issuers(
        books.withColumn("issuer", F.substring_index("request_key", "/", 1)), sheet
    )


def flatten_offers(pages: DataFrame, sheet: DataFrame) -> DataFrame:
    """Return tracked projects' distinct offers, flattening XRP and issued-currency amounts."""
    amount = F.col("Amount")
    return (
        explode_book_offers(filter_tracked_books(pages, sheet))
        .select(
            F.col("OfferID").alias("offer_id"),
            F.col("NFTokenID").alias("token_id"),
            F.substring_index("request_key", "/", 1).alias("issuer"),
            as_integer(F.get(F.split("request_key", "/", 2), 1)).alias("taxon"),
            "offer_type",
            extract_typed_value(amount, "$", "string").alias("amount_xrp"),
            extract_text(amount, "$.value").alias("amount_value"),
            extract_text(amount, "$.issuer").alias("amount_issuer"),
            extract_text(amount, "$.currency").alias("amount_currency"),
        )
        .filter(F.isnotnull("taxon"))
        .distinct()
    )


def get_first_offer_documents(responses: DataFrame) -> DataFrame:
    """Return the earliest valid detail document for each ``offer_id`` as raw JSON text."""
    documents = get_valid_responses(responses, "offer_detail").selectExpr(
        "request_key AS offer_id", "response_id", "body AS details"
    )
    return earliest_per_key(documents, ["offer_id"], by="response_id")


def offer_book_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the flattened offer books of tracked projects as JSON, and report invalid pages."""
    read_input = Inputs(spark, data_dir).read
    warehouse = Warehouse(spark, out_dir)
    pages = materialize_parsed_responses(
        parse_responses(read_input("api_responses"), "project_offers"),
        parse_book_tokens(),
    )
    offers = flatten_offers(pages, read_input("issuer_sheet"))
    exported, _ = run_concurrently(
        spark,
        lambda: warehouse.export("book_offers").replace(offers),
        lambda: warehouse.report("unusable_book_pages", get_invalid_responses(pages)),
    )
    return exported


def offer_details_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the detail document of each offer in the tracked books, and flag those still to fetch.

    Stored documents are never overwritten.
    """
    read_input = Inputs(spark, data_dir).read
    warehouse = Warehouse(spark, out_dir)
    responses = read_input("api_responses")
    books = get_valid_responses(
        filter_tracked_books(responses, read_input("issuer_sheet")), "project_offers"
    )
    offers = explode_book_offers(books.select("request_key", parse_book_tokens()))
    offer_ids = materialize(
        offers.select(F.col("OfferID").alias("offer_id")).dropna().distinct()
    )

    table = warehouse.table(OFFER_DOCUMENTS)
    missing_keys = table.missing(offer_ids).toDF("request_key")
    table.put(
        get_first_offer_documents(matching(responses, missing_keys, ["request_key"]))
    )
    stored = table.read()
    parsed_documents = stored.select(
        "offer_id", F.parse_json("details").alias("details")
    )
    warehouse.export("offer_documents").replace(parsed_documents)
    return offer_ids.join(stored, "offer_id", "left").withColumn(
        "to_fetch", F.isnull("response_id")
    )
