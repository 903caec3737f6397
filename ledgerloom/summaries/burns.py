"""Burn flags on the summary tables, used to exclude burned tokens from rollups."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.offers import is_accepted, is_open
from ledgerloom.operators.joins import matching, anti_join
from ledgerloom.session import run_concurrently
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.keyed import KeyedTable, TableSpec
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.summaries.prices import token_prices
from ledgerloom.summaries.tables import (
    TOKEN_KEY,
    TOKEN_BURNS,
    TOKEN_PRICES,
    TOKEN_SALES,
    TOKEN_VOLUMES,
    ensure_backfilled,
)
from ledgerloom.summaries.volumes import token_volumes


def exclude_burned_tokens(df: DataFrame, burns: DataFrame) -> DataFrame:
    """Return the rows whose token does not appear in ``burns``."""
    return anti_join(df, burns, TOKEN_KEY)


def get_latest_burns(burns: DataFrame) -> DataFrame:
    """Return each token's latest burn hash as ``burn_offer_hash``, breaking ties by highest hash."""
    latest_burn = F.max(F.struct("ledger_date", "burn_hash"))
    return burns.groupBy(*TOKEN_KEY).agg(
        latest_burn["burn_hash"].alias("burn_offer_hash")
    )


def with_burn_flags(
    warehouse: Warehouse, summary: DataFrame, tokens: DataFrame | None = None
) -> DataFrame:
    """Set ``burn_offer_hash`` from the stored burns, including any that arrived before the row.

    Pass ``tokens`` to narrow the burn lookup; otherwise all burns are read.

    Call this while holding the summary table's lock. Burns are stored first and then flagged under
    the same lock, so either this call sees a burn or the burn's update sees these rows.
    """
    burns_table = warehouse.table(TOKEN_BURNS)
    if burns_table.is_blank():
        return summary
    burns = burns_table.read() if tokens is None else burns_table.rows_near(tokens)
    latest_burns = burns.withColumnRenamed("burn_offer_hash", "latest_burn")
    stored_flag = (
        F.col("burn_offer_hash")
        if "burn_offer_hash" in summary.columns
        else F.lit(None)
    )
    burn_flag = F.coalesce("latest_burn", stored_flag)
    # Both sides have one row per token, so the join can reuse the summary's upstream shuffle.
    return summary.join(latest_burns, TOKEN_KEY, "left").withColumn(
        "burn_offer_hash", burn_flag
    )


def ensure_summaries(warehouse: Warehouse, inputs: Inputs) -> None:
    """Backfill the price and volume summaries from the export if they are incomplete."""

    def ensure_summary(
        spec: TableSpec, summarise: Callable[[DataFrame], DataFrame]
    ) -> None:
        def build_flagged_summary(offers: DataFrame) -> DataFrame:
            return with_burn_flags(warehouse, summarise(offers), offers)

        ensure_backfilled(warehouse.table(spec), inputs, build_flagged_summary)

    run_concurrently(
        warehouse.spark,
        partial(ensure_summary, TOKEN_PRICES, token_prices),
        partial(ensure_summary, TOKEN_VOLUMES, token_volumes),
    )


def update_burn_flags(warehouse: Warehouse, latest_burns: DataFrame) -> None:
    """Update ``burn_offer_hash`` in every summary table without adding rows or changing metrics."""

    def update_table(table: KeyedTable) -> None:
        with table.lock:
            if not table.is_blank():
                table.update(latest_burns, ["burn_offer_hash"])

    tables = [
        warehouse.table(spec) for spec in (TOKEN_PRICES, TOKEN_VOLUMES, TOKEN_SALES)
    ]
    run_concurrently(
        warehouse.spark, *[partial(update_table, table) for table in tables]
    )


def get_burn_flags(warehouse: Warehouse, offers: DataFrame) -> DataFrame:
    """Return the stored burn flags of the tokens ``offers`` adds to the price or volume summary."""
    price_flags, volume_flags = (
        matching(
            warehouse.table(spec).read(), offers.filter(condition), TOKEN_KEY
        ).select(F.lit(name).alias("summary"), *TOKEN_KEY, "burn_offer_hash")
        for name, spec, condition in (
            ("price", TOKEN_PRICES, is_open()),
            ("volume", TOKEN_VOLUMES, is_accepted()),
        )
    )
    return price_flags.unionByName(volume_flags)


def burn_flag_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag all burned tokens in the summary tables."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    ensure_summaries(warehouse, inputs)
    update_burn_flags(warehouse, get_latest_burns(inputs.read("nft_burns")))
    return get_burn_flags(warehouse, inputs.read("nft_offers"))
