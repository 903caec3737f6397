"""Run all streaming summaries as one restartable application."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import null_to_zero
from ledgerloom.offers.changes import get_current_offers
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.streaming.burns import live_burn_flags
from ledgerloom.streaming.currencies import live_exported_currencies
from ledgerloom.streaming.ownership import live_linked_owners
from ledgerloom.streaming.prices import live_token_prices
from ledgerloom.streaming.runtime import CATCH_UP_TRIGGER, TriggerConfig, Streams
from ledgerloom.streaming.sales import live_linked_sales
from ledgerloom.streaming.volumes import live_token_volumes
from ledgerloom.summaries.tables import (
    TOKEN_KEY,
    TOKEN_BURNS,
    TOKEN_PRICES,
    TOKEN_SALES,
    TOKEN_VOLUMES,
)

# Each summary is a query with its own checkpoint, so a skipped one catches up when next started.
SUMMARIES = {
    "prices": live_token_prices,
    "volumes": live_token_volumes,
    "sales": live_linked_sales,
    "burns": live_burn_flags,
    "owners": live_linked_owners,
    "currencies": live_exported_currencies,
}


def read_token_overview(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Read the floor price, volume, sale count and burn status of every token that has offers."""
    offers = get_current_offers(inputs.read("nft_offers"), inputs.read("offer_changes"))
    overview = offers.select(*TOKEN_KEY).distinct()
    for spec, column in (
        (TOKEN_PRICES, "floor_price"),
        (TOKEN_VOLUMES, "volume"),
        (TOKEN_SALES, "sale_count"),
        (TOKEN_BURNS, "burn_offer_hash"),
    ):
        overview = overview.join(
            warehouse.table(spec).read().select(*TOKEN_KEY, column), TOKEN_KEY, "left"
        )
    return overview.select(
        *TOKEN_KEY,
        "floor_price",
        null_to_zero("volume").alias("volume"),
        null_to_zero("sale_count").alias("sale_count"),
        F.isnotnull("burn_offer_hash").alias("is_burned"),
    )


def ledger_summaries_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    summaries: Sequence[str] = tuple(SUMMARIES),
) -> DataFrame:
    """Backfill from the exported offers, then update the selected summaries (all by default)."""
    unknown = sorted(set(summaries) - set(SUMMARIES))
    if unknown:
        raise ValueError(f"unknown summaries {unknown}; choose from {list(SUMMARIES)}")
    streams = Streams(spark, data_dir, out_dir, pace)
    streams.run(
        *[
            build_summary
            for name, build_summary in SUMMARIES.items()
            if name in summaries
        ]
    )
    return read_token_overview(streams.inputs, streams.warehouse)
