"""Find the IDs that a restarted fetch still has to request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import null_to_zero
from ledgerloom.loaders.addresses import has_address
from ledgerloom.loaders.transactions import has_offer_fields
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.responses import with_document


def find_outstanding_ids(id_lists: DataFrame, responses: DataFrame) -> DataFrame:
    """Return listed hashes and addresses with no valid response, with attempts and last status."""
    join_keys = ["list_name", "listed_id"]
    is_tx = F.col("endpoint") == "tx"
    attempt_stats = (
        with_document(responses.filter(F.col("endpoint").isin("tx", "address")))
        .groupBy(
            F.when(is_tx, "tx_hashes").otherwise("addresses").alias("list_name"),
            F.col("request_key").alias("listed_id"),
        )
        .agg(
            F.bool_or(F.when(is_tx, has_offer_fields()).otherwise(has_address())).alias(
                "is_done"
            ),
            F.count("*").alias("attempts"),
            F.max_by("http_status", "response_id").alias("last_status"),
        )
    )
    requested = id_lists.filter(
        F.col("list_name").isin("tx_hashes", "addresses")
    ).select(*join_keys)
    return (
        requested.distinct()
        .join(attempt_stats, join_keys, "left")
        .filter("is_done IS NOT TRUE")
        .select(*join_keys, null_to_zero("attempts").alias("attempts"), "last_status")
    )


def ids_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions and addresses that still have to be fetched."""
    read_input = Inputs(spark, data_dir).read
    return find_outstanding_ids(read_input("id_lists"), read_input("api_responses"))
