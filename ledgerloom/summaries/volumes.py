"""All-time traded volume per token, in drops."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import round_to_drops
from ledgerloom.functions.offers import exact_drops, is_accepted
from ledgerloom.offers.changes import find_accept_hash_changes
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.summaries.projects import token_project_aggs, store_and_report_conflicts
from ledgerloom.summaries.tables import (
    LAST_ADDED_BATCH,
    TOKEN_KEY,
    TOKEN_VOLUMES,
    VOLUME_ADDITIONS,
    build_backfill_marker,
)


def token_volumes(offers: DataFrame) -> DataFrame:
    """Sum accepted offer amounts per token. Volume is null if no amount can be parsed.

    Rows are not deduplicated, so duplicates and both offers of a brokered sale are counted.
    """
    return (
        offers.filter(is_accepted())
        .withColumn("drops", exact_drops())
        .groupBy(*TOKEN_KEY)
        .agg(*token_project_aggs(), F.try_sum("drops").alias("exact_volume"))
        .withColumn("volume", round_to_drops(F.col("exact_volume")))
    )


def filter_volume_additions(changes: DataFrame) -> DataFrame:
    """Return the updates that add to live volume: those that set a previously null accept hash."""
    accepted = find_accept_hash_changes(changes).filter(F.col("kind") == "set")
    return accepted.withColumn("exact_volume", exact_drops()).select(
        *VOLUME_ADDITIONS.columns
    )


def sum_volumes_by_token(partial_volumes: DataFrame) -> DataFrame:
    """Aggregate partial volumes into one row per token, taking the minimum issuer and taxon."""
    burn_aggs = [
        F.max(name).alias(name)
        for name in partial_volumes.columns
        if name == "burn_offer_hash"
    ]
    totals = partial_volumes.groupBy(*TOKEN_KEY).agg(
        F.min("issuer").alias("issuer"),
        F.min("taxon").alias("taxon"),
        F.try_sum("exact_volume").alias("exact_volume"),
        F.sum("additions").alias("additions"),
        *burn_aggs,
    )
    return totals.withColumn("volume", round_to_drops(F.col("exact_volume")))


def store_volumes(
    warehouse: Warehouse, marks: dict[str, str | int], fresh: DataFrame
) -> None:
    """Upsert the export's volumes, plus any additions streamed from the change feed.

    If ``fresh`` also includes an in-progress batch, ``marks`` must set ``LAST_ADDED_BATCH`` to it.
    """
    additions_table = warehouse.table(VOLUME_ADDITIONS)
    if not additions_table.is_blank():
        additions = additions_table.read().withColumn("additions", F.lit(1))
        fresh = sum_volumes_by_token(
            fresh.unionByName(additions, allowMissingColumns=True)
        )
    marks = {LAST_ADDED_BATCH: additions_table.mark(LAST_ADDED_BATCH), **marks}
    warehouse.table(TOKEN_VOLUMES).upsert(
        fresh, ["volume", "exact_volume", "additions"], marks
    )


def token_volume_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the volume summary from all accepted offers and upsert it into the stored table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    store = partial(store_volumes, warehouse, build_backfill_marker(inputs))
    volumes = token_volumes(inputs.read("nft_offers"))
    stored = store_and_report_conflicts(warehouse, TOKEN_VOLUMES, volumes, store)
    return stored.select(*TOKEN_KEY, "issuer", "taxon", "volume")
