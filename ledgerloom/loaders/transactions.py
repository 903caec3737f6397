"""Load the fetched transaction documents for a list of transaction hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.documents import (
    is_object,
    extract_text,
    extract_typed_fields,
    extract_variant,
)
from ledgerloom.operators.joins import lookup, matching
from ledgerloom.operators.picks import earliest_per_key
from ledgerloom.session import run_concurrently
from ledgerloom.sources.delimited import read_id_column
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.responses import (
    parse_responses,
    materialize_parsed_responses,
    get_invalid_responses,
)
from ledgerloom.storage.keyed import TableSpec
from ledgerloom.storage.warehouse import Warehouse

HASH_HEADER = "HASH"
TX_KEY = ["tx_hash"]

_RESULT_FIELDS = {
    "account": ("$.result.Account", "string"),
    "nft_token_id": ("$.result.NFTokenID", "string"),
    "ledger_date": ("$.result.date", "bigint"),
    "error": ("$.result.error", "string"),
}

# One row per attempted hash: 'dumped' with its result, or 'failed' until a retry succeeds.
TX_RESULTS = TableSpec(
    "tx_results",
    TX_KEY,
    {
        "tx_hash": "string",
        "state": "string",
        **{name: spark_type for name, (_, spark_type) in _RESULT_FIELDS.items()},
        "result_json": "string",
    },
)

TX_OFFERS = TableSpec(
    "tx_offers",
    TX_KEY,
    {"tx_hash": "string", "offer_index": "string", "token_id": "string"},
)


def has_offer_fields() -> Column:
    """Check whether a transaction's ``document`` has a token ID and result metadata."""
    document = F.col("document")
    has_token = extract_text(document, "$.result.NFTokenID").isNotNull()
    return has_token & is_object(extract_variant(document, "$.result.meta"))


def parse_tx_results(responses: DataFrame) -> DataFrame:
    """Return one row per requested hash, from its earliest parseable document, even an error."""
    document = F.col("document")
    result = extract_variant(document, "$.result")
    attempts = parse_responses(responses, "tx").select(
        F.col("request_key").alias("tx_hash"),
        F.when(document.isNotNull(), F.col("response_id")).alias("success_id"),
        *extract_typed_fields(document, _RESULT_FIELDS),
        F.when(is_object(result), F.to_json(result)).alias("result_json"),
    )
    state = F.when(F.isnull("success_id"), "failed").otherwise("dumped")
    return (
        earliest_per_key(attempts, TX_KEY, by="success_id")
        .withColumn("state", state)
        .drop("success_id")
    )


def parse_offer_ids(responses: DataFrame) -> DataFrame:
    """Parse each transaction response into ``offer_index`` and ``token_id``, or a ``problem``."""
    document = F.col("document")
    return materialize_parsed_responses(
        parse_responses(responses, "tx"),
        extract_text(document, "$.result.meta.offer_id").alias("offer_index"),
        extract_text(document, "$.result.NFTokenID").alias("token_id"),
        is_complete=has_offer_fields(),
    )


def extract_created_offers(parsed: DataFrame) -> DataFrame:
    """Return the earliest valid offer index and token per transaction from ``parse_offer_ids``.

    A transaction that failed on the ledger created no offer, so its index is null.
    """
    valid = parsed.filter(F.isnull("problem")).selectExpr(
        "request_key AS tx_hash", "response_id", "offer_index", "token_id"
    )
    return earliest_per_key(valid, TX_KEY, by="response_id").drop("response_id")


def combine_transactions(
    spark: SparkSession, data_dir: str, hash_file: str, out_dir: str | None = None
) -> DataFrame:
    """Load the documents for a tab-separated list of hashes, and export them as JSON.

    The output has one row per input line, with a ``state`` of dumped, failed or pending. Hashes
    already in the dumped state are not parsed again.
    """
    warehouse = Warehouse(spark, out_dir)
    hashes = read_id_column(spark, hash_file, HASH_HEADER, "\t").toDF(*TX_KEY)
    table = warehouse.table(TX_RESULTS)

    dumped_hashes = table.read().filter(F.col("state") == "dumped").select(*TX_KEY)
    outstanding_hashes = lookup(hashes, dumped_hashes, TX_KEY, "anti")
    responses = _read_responses_for_hashes(Inputs(spark, data_dir), outstanding_hashes)
    table.put(parse_tx_results(responses))

    combined = lookup(hashes, table.read(), TX_KEY).fillna({"state": "pending"})
    return warehouse.export("transactions").replace(combined)


def index_transactions(
    spark: SparkSession, data_dir: str, hash_file: str, out_dir: str | None = None
) -> DataFrame:
    """Store the offer index and token of each new hash in a CSV list, and return the full table."""
    warehouse = Warehouse(spark, out_dir)
    hashes = read_id_column(spark, hash_file, HASH_HEADER, ",").toDF(*TX_KEY)
    table = warehouse.table(TX_OFFERS)
    parsed = parse_offer_ids(
        _read_responses_for_hashes(Inputs(spark, data_dir), table.missing(hashes))
    )
    run_concurrently(
        spark,
        lambda: table.put(extract_created_offers(parsed)),
        lambda: warehouse.report(
            "unusable_transactions", get_invalid_responses(parsed)
        ),
    )
    return table.read()


def _read_responses_for_hashes(inputs: Inputs, hashes: DataFrame) -> DataFrame:
    responses = inputs.read("api_responses").filter(F.col("endpoint") == "tx")
    return matching(responses, hashes.toDF("request_key"), ["request_key"])
