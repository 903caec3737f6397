"""All-time traded volume in drops, summed over all accepted rows except those of burned tokens."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import MONEY_TYPE, null_to_zero
from ledgerloom.functions.offers import exact_drops, is_accepted
from ledgerloom.market.figures import compute_metrics_from_offers
from ledgerloom.market.prices import PROJECT_KEY
from ledgerloom.settings import RUN_HOUR
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.sheet import filter_by_tracked_issuers
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.summaries.burns import exclude_burned_tokens

PROJECT_VOLUMES = "project_volumes"


def aggregate_volumes(
    offers: DataFrame, burns: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum ``volume`` by ``keys``, rounding each token's total to whole drops first."""
    return compute_metrics_from_offers(
        offers.filter(is_accepted()), burns, keys
    ).select(*keys, "volume")


def rollup_volumes(offers: DataFrame, burns: DataFrame) -> DataFrame:
    """Roll up exact volume, distinct accepts and distinct tokens by project, issuer and market.

    ``grain`` distinguishes total rows from groups whose issuer or taxon is null in the data.
    """
    accepted_offers = exclude_burned_tokens(
        offers.filter(is_accepted()), burns
    ).withColumn("drops", exact_drops())
    grain = (
        F.when(F.grouping("taxon") == 0, "project")
        .when(F.grouping("issuer") == 0, "issuer")
        .otherwise("market")
    )
    # A rollup of empty input has no rows. A null row forces a market total without affecting it.
    null_row = offers.sparkSession.sql("SELECT NULL AS drops")
    return (
        accepted_offers.unionByName(null_row, allowMissingColumns=True)
        .rollup(*PROJECT_KEY)
        .agg(
            grain.alias("grain"),
            null_to_zero(F.try_sum("drops")).cast(MONEY_TYPE).alias("volume"),
            F.count_distinct("accept_offer_hash").alias("accepts"),
            F.count_distinct("nft_token_id").alias("tokens"),
        )
        .filter("tokens > 0 OR grain = 'market'")
        .select("grain", *PROJECT_KEY, "volume", "accepts", "tokens")
    )


def project_volume_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, hour: str = RUN_HOUR
) -> DataFrame:
    """Publish the per-project volume of tracked issuers as JSON for the given hour."""
    read = Inputs(spark, data_dir).read
    volumes = aggregate_volumes(read("nft_offers"), read("nft_burns"), PROJECT_KEY)
    history = Warehouse(spark, out_dir).history(PROJECT_VOLUMES)
    return history.replace_hour(
        hour, filter_by_tracked_issuers(volumes, read("issuer_sheet"))
    )


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume by project, by issuer and for the whole market, including untracked issuers."""
    read = Inputs(spark, data_dir).read
    return rollup_volumes(read("nft_offers"), read("nft_burns"))
