"""Streaming updates of the currency registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.offers import is_issued_currency
from ledgerloom.offers.currencies import CURRENCIES, extract_offer_currencies
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.picks import earliest_per_key
from ledgerloom.streaming.runtime import (
    CATCH_UP_TRIGGER,
    StreamingSummary,
    TriggerConfig,
    Streams,
)


def live_currencies(streams: Streams) -> StreamingSummary:
    """Register each currency, unpriced, with the issuer and timestamp of its first change.

    The state store holds the earliest change seen so far. An entry is overwritten only if an even
    earlier change arrives, which preserves prices that were refreshed in the meantime.
    """
    registry = streams.warehouse.table(CURRENCIES)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        existing = registry.read().selectExpr(
            "currency", "struct(first_change_id) AS known"
        )
        joined = lookup(batch_df, existing, ["currency"])
        registry.put(
            joined.filter("known IS NULL OR first_change_id < known.first_change_id")
        )

    issued_currency_changes = streams.source("offer_changes").filter(
        is_issued_currency()
    )
    entries = issued_currency_changes.select(
        "currency",
        F.col("amount_issuer").alias("issuer"),
        F.lit(0).alias("xrp_amount"),
        F.unix_seconds("changed_at").alias("last_updated"),
        F.col("change_id").alias("first_change_id"),
    )
    first_entries = earliest_per_key(entries, ["currency"], by="first_change_id")
    return StreamingSummary(
        "currencies", first_entries, process_batch, keeps_state=True
    )


def live_exported_currencies(streams: Streams) -> StreamingSummary:
    """Like ``live_currencies``, but seeded with exported currencies, which no change overwrites."""
    registry = streams.warehouse.table(CURRENCIES)
    if not registry.has_marks(streams.export_mark):
        exported = extract_offer_currencies(streams.inputs.read("nft_offers"))
        unpriced = exported.withColumn("xrp_amount", F.lit(0))
        registry.upsert(unpriced, ["issuer", "first_change_id"], streams.export_mark)
    return live_currencies(streams)


def currency_registry_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Register each currency the first time an offer uses it."""
    streams = Streams(spark, data_dir, out_dir, pace)
    streams.run(live_currencies)
    return streams.warehouse.table(CURRENCIES).read().drop("first_change_id")
