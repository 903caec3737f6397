"""Backfill historical floor prices from the ledger, for hours that have no price files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.offers import offer_time, price_drops
from ledgerloom.functions.times import (
    ledger_time,
    parse_hour,
    seconds_to_hour_key,
    shift_hour,
)
from ledgerloom.market.prices import PROJECT_KEY
from ledgerloom.operators.grids import Grid, compute_active_interval_min
from ledgerloom.operators.joins import lookup
from ledgerloom.settings import RUN_HOUR
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.datasets import HourlyDataset
from ledgerloom.storage.formats import PARQUET
from ledgerloom.storage.warehouse import Warehouse


def build_ask_intervals(
    offers: DataFrame, accepts: DataFrame, cancels: DataFrame, burns: DataFrame
) -> DataFrame:
    """Return the ``value`` and active interval of each priced sell offer with a known project.

    An ask is active from ``since`` to ``until``, the earliest of its accept, its cancel and its
    token's first burn. Asks that reference a transaction missing from the ledger are dropped,
    because their end time is unknown.
    """
    asks = (
        offers.filter("is_sell_offer AND issuer IS NOT NULL AND taxon IS NOT NULL")
        .withColumns({"value": price_drops(), "since": offer_time()})
        .filter("value <> 0 AND since IS NOT NULL")
    )
    asks = _join_end_time(_join_end_time(asks, accepts, "accept"), cancels, "cancel")
    first_burns = burns.groupBy("nft_token_id").agg(
        F.min(ledger_time()).alias("burn_time")
    )
    end_time = F.least("accept_time", "cancel_time", "burn_time").alias("until")
    return lookup(asks, first_burns, ["nft_token_id"]).select(
        *PROJECT_KEY, "value", "since", end_time
    )


def compute_hourly_floors(asks: DataFrame, grid: Grid) -> DataFrame:
    """Return each project's floor in drops and open ask count, per hour ``x`` with an open ask."""
    return compute_active_interval_min(asks, PROJECT_KEY, grid).withColumnsRenamed(
        {"lowest": "floor_price", "standing": "standing_offers"}
    )


def project_floor_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hour: str = RUN_HOUR,
    hours: int = 720,
) -> DataFrame:
    """Backfill every project's floor price for the ``hours`` hours ending at ``hour``.

    Other stored hours are left unchanged.
    """
    read = Inputs(spark, data_dir).read
    asks = build_ask_intervals(
        *map(read, ("nft_offers", "nft_accepts", "nft_cancels", "nft_burns"))
    )
    floors = compute_hourly_floors(asks, Grid.hours_ending(parse_hour(hour), hours))
    floors_by_hour = floors.withColumn("hour_key", seconds_to_hour_key(F.col("x")))
    backfill_hours = [shift_hour(hour, -offset) for offset in range(hours)]
    history = get_floor_history_dataset(Warehouse(spark, out_dir))
    return history.replace_hours(floors_by_hour, backfill_hours).drop("hour_key")


def get_floor_history_dataset(warehouse: Warehouse) -> HourlyDataset:
    """Return the hourly dataset that ``project_floor_history`` writes to."""
    return warehouse.history("rebuilt_floors", PARQUET)


def _join_end_time(asks: DataFrame, transactions: DataFrame, tx_type: str) -> DataFrame:
    """Add ``{tx_type}_time`` and drop asks that reference an unknown accept or cancel."""
    tx_hash = F.col(f"{tx_type}_offer_hash")
    time_column = f"{tx_type}_time"
    tx_times = transactions.select(
        F.col(f"{tx_type}_hash").alias("link"), ledger_time().alias(time_column)
    )
    # Most asks have a null hash. Salt the null join keys so they don't all land in one partition.
    salted_asks = asks.withColumn(
        "link", F.coalesce(tx_hash, F.expr("'none since ' || since"))
    )
    return lookup(salted_asks, tx_times.distinct(), ["link"]).filter(
        tx_hash.isNull() | F.isnotnull(time_column)
    )
