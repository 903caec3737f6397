"""Price and volume metrics per issuer or project, computed in a single pass over the offers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import null_to_zero
from ledgerloom.functions.offers import exact_drops, is_accepted, is_open
from ledgerloom.summaries.burns import exclude_burned_tokens
from ledgerloom.summaries.prices import (
    price_rollup_aggs,
    best_price_aggs,
    with_ask_and_bid,
)
from ledgerloom.summaries.tables import TOKEN_KEY


def compute_metrics_from_offers(
    offers: DataFrame, burns: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the metrics of ``aggregate_token_metrics`` directly from the offers.

    Offers are pre-aggregated per token before the join with burns. Each token's volume is
    rounded to whole drops within each key.
    """
    token_metrics = (
        with_ask_and_bid(offers.filter(is_open() | is_accepted()), counts=is_open())
        .withColumn("traded", F.when(is_accepted(), exact_drops()))
        .groupBy(*keys, *TOKEN_KEY)
        .agg(
            *best_price_aggs(),
            F.round(F.try_sum("traded")).alias("volume"),
            F.bool_or(is_open()).alias("is_offered"),
            F.bool_or(is_accepted()).alias("is_traded"),
        )
    )
    return aggregate_token_metrics(exclude_burned_tokens(token_metrics, burns), keys)


def compute_metrics_from_summaries(
    prices: DataFrame, volumes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the metrics of ``aggregate_token_metrics`` from stored price and volume summaries.

    Tokens flagged as burned are excluded.
    """
    offered = prices.selectExpr("*", "true AS is_offered", "false AS is_traded")
    traded = volumes.selectExpr("*", "false AS is_offered", "true AS is_traded")
    token_metrics = offered.unionByName(traded, allowMissingColumns=True)
    return aggregate_token_metrics(
        token_metrics.filter(F.isnull("burn_offer_hash")), keys
    )


def aggregate_token_metrics(token_metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return floor, best bid, tokens on sale, volume, ``is_offered`` and ``is_traded`` per key."""
    return token_metrics.groupBy(*keys).agg(
        *price_rollup_aggs(),
        F.count("floor_price").alias("tokens_on_sale"),
        null_to_zero(F.try_sum("volume")).try_cast("bigint").alias("volume"),
        F.bool_or("is_offered").alias("is_offered"),
        F.bool_or("is_traded").alias("is_traded"),
    )
