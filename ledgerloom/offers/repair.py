"""Recover missing offer indexes from the API responses for the offer-creating transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.documents import extract_text
from ledgerloom.offers.store import OfferStore
from ledgerloom.operators.joins import matching
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.responses import parse_responses
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse


def recover_missing_indexes(offers: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per transaction missing an offer index, with the first index fetched for it.

    ``verdict`` is ``repaired``, ``no_index`` if no response contained an index, or ``not_fetched``.
    """
    missing_counts = materialize(
        offers.filter(F.isnull("offer_index")).groupBy("tx_hash").count()
    )
    matched_responses = matching(
        responses, missing_counts.selectExpr("tx_hash AS request_key"), ["request_key"]
    )
    fetched_indexes = (
        parse_responses(matched_responses, "tx")
        .withColumn(
            "offer_id", extract_text(F.col("document"), "$.result.meta.offer_id")
        )
        .groupBy(F.col("request_key").alias("tx_hash"))
        .agg(
            F.expr(
                "min_by(offer_id, IF(offer_id IS NULL, NULL, response_id)) AS offer_index"
            ),
            F.count("*").alias("attempts"),
        )
    )
    repair_status = (
        F.when(F.isnotnull("offer_index"), "repaired")
        .when(F.isnotnull("attempts"), "no_index")
        .otherwise("not_fetched")
    )
    return missing_counts.join(fetched_indexes, "tx_hash", "left").select(
        "tx_hash",
        "offer_index",
        F.col("count").alias("rows_affected"),
        repair_status.alias("verdict"),
    )


def offer_index_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing offer indexes, store the offers, and return each transaction's status."""
    inputs = Inputs(spark, data_dir)
    store = OfferStore(inputs, Warehouse(spark, out_dir))
    repair_results = materialize(
        recover_missing_indexes(store.read(), inputs.read("api_responses"))
    )
    store.repair("offer_index", repair_results)
    return repair_results
