"""Estimate expected offer prices at four grains: market, issuer, project and token.

The statistics are joined as a table rather than stored as a map inside a model, so they scale to
one row per token.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import null_to_zero
from ledgerloom.operators.joins import lookup

GRAINS = {
    "issuer": ["issuer"],
    "project": ["issuer", "taxon"],
    "token": ["nft_token_id"],
}

# Pseudo-count of offers used to shrink a group's mean toward its parent grain's level.
PRIOR_WEIGHT = 2.0

_LOG_ROUNDING_SCALE = 2**14


def log_price(price: Column) -> Column:
    """Return the natural logarithm of a positive price, or null otherwise.

    The result is rounded to a fixed binary precision so that sums are exact in any order.
    """
    return F.when(
        price > 0, F.rint(F.log(price) * _LOG_ROUNDING_SCALE) / _LOG_ROUNDING_SCALE
    )


def compute_price_statistics(offers_df: DataFrame) -> DataFrame:
    """Compute the count and sum of ``log_price`` for each group at every ``grain``."""
    grain = (
        F.when(F.grouping("nft_token_id") == 0, "token")
        .when(F.grouping("taxon") == 0, "project")
        .when(F.grouping("issuer") == 0, "issuer")
        .otherwise("market")
    )
    return (
        offers_df.filter(F.isnotnull("log_price"))
        .groupingSets([[], *GRAINS.values()], "issuer", "taxon", "nft_token_id")
        .agg(
            grain.alias("grain"),
            F.count("*").alias("offers"),
            F.sum("log_price").alias("total"),
        )
    )


def with_price_levels(
    offers_df: DataFrame, stats_df: DataFrame, is_counted: Column
) -> DataFrame:
    """Add the expected log price at each grain, from ``market_level`` to ``token_level``.

    Unseen groups fall back to the parent grain's level. Where ``is_counted`` marks an offer as
    included in the statistics, its own price is excluded (leave-one-out), so that its features
    are comparable to those of an unseen offer.
    """
    grain = F.col("grain")
    market_df = stats_df.filter(grain == "market").agg(
        F.max(F.col("total") / F.col("offers"))
    )
    own_log_price = F.when(is_counted, F.col("log_price"))
    offers_df = offers_df.withColumn("market_level", null_to_zero(market_df.scalar()))
    level_col = "market_level"
    for grain_name, join_keys in GRAINS.items():
        grain_df = stats_df.filter(grain == grain_name).select(
            *join_keys, "offers", "total"
        )
        other_count = null_to_zero(
            F.col("offers") - own_log_price.isNotNull().cast("int")
        )
        other_sum = null_to_zero(F.col("total") - null_to_zero(own_log_price))
        level = (other_sum + F.col(level_col) * PRIOR_WEIGHT) / (
            other_count + PRIOR_WEIGHT
        )
        level_col = f"{grain_name}_level"
        offers_df = (
            lookup(offers_df, grain_df, join_keys)
            .withColumn(level_col, level)
            .drop("offers", "total")
        )
    return offers_df
