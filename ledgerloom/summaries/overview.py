"""Combined market metrics, one row per token."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import null_to_zero, round_to_drops
from ledgerloom.functions.offers import exact_drops, is_accepted, is_open
from ledgerloom.operators.joins import lookup
from ledgerloom.sources.inputs import Inputs
from ledgerloom.summaries.prices import PRICE_COLUMNS, best_price_aggs, with_ask_and_bid
from ledgerloom.summaries.sales import count_accepts_per_offer
from ledgerloom.summaries.tables import TOKEN_KEY


def build_token_overview(
    offers: DataFrame, accepts: DataFrame, burns: DataFrame
) -> DataFrame:
    """Return one row of metrics per token with offers. Burned tokens keep their metrics.

    Offers, sales and burns are each aggregated to one row per token before they are joined.
    """
    offer_metrics = (
        with_ask_and_bid(offers, counts=is_open())
        .withColumn("traded", F.when(is_accepted(), exact_drops()))
        .groupBy(*TOKEN_KEY)
        .agg(
            *best_price_aggs(),
            round_to_drops(null_to_zero(F.try_sum("traded"))).alias("volume"),
        )
    )
    offer_indexes = offers.select(*TOKEN_KEY, "offer_index")
    sales = (
        lookup(
            offer_indexes, count_accepts_per_offer(accepts), ["offer_index"], "inner"
        )
        .distinct()
        .groupBy(*TOKEN_KEY)
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.max("last_sale_at").alias("last_sale_at"),
        )
    )
    burn_counts = burns.groupBy(*TOKEN_KEY).agg(F.count("*").alias("burns"))
    return (
        offer_metrics.join(sales, TOKEN_KEY, "left")
        .join(burn_counts, TOKEN_KEY, "left")
        .select(
            *TOKEN_KEY,
            *PRICE_COLUMNS,
            "volume",
            null_to_zero("sale_count").alias("sale_count"),
            "last_sale_at",
            F.isnotnull("burns").alias("is_burned"),
        )
    )


def token_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's floor price, best bid, volume, sales and burn status."""
    read = Inputs(spark, data_dir).read
    return build_token_overview(
        read("nft_offers"), read("nft_accepts"), read("nft_burns")
    )
