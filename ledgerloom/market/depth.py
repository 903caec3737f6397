"""Order book depth for each project's asks and bids. Prices are in drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.offers import exact_drops, is_open
from ledgerloom.market.prices import PROJECT_KEY
from ledgerloom.operators.ordered import (
    OrderedGroups,
    sliceable_row_number,
    running_sum,
)
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.scratch import materialize
from ledgerloom.summaries.burns import exclude_burned_tokens

_BOOK_SIDE_KEY = [*PROJECT_KEY, "side"]


def aggregate_price_levels(offers: DataFrame, burns: DataFrame) -> DataFrame:
    """Return the token count and total value per project, side and price level.

    Each token counts once per side, at its lowest ask or highest bid. Zero-price offers (gifts)
    and burned tokens are excluded.
    """
    best_price = F.expr("IF(side = 'ask', min(drops), max(drops)) AS price")
    token_prices = (
        offers.filter(is_open())
        .withColumns(
            {"drops": exact_drops(), "side": F.expr("IF(is_sell_offer, 'ask', 'bid')")}
        )
        .filter("issuer IS NOT NULL AND taxon IS NOT NULL AND drops > 0")
        .groupBy(*_BOOK_SIDE_KEY, "nft_token_id")
        .agg(best_price)
    )
    return (
        exclude_burned_tokens(token_prices, burns)
        .groupBy(*_BOOK_SIDE_KEY, "price")
        .agg(F.count("*").alias("tokens"), F.try_sum("price").alias("value"))
    )


def with_cumulative_depth(price_levels: DataFrame) -> DataFrame:
    """Rank each side's price levels, best first, and add running totals of tokens and value."""
    ranked = OrderedGroups(price_levels, _BOOK_SIDE_KEY).with_windows(
        price_levels,
        [F.expr("IF(side = 'ask', price, NULL)"), F.desc("price")],
        price_rank=sliceable_row_number(),
        cumulative_tokens=running_sum("tokens"),
        cumulative_value=running_sum("value"),
    )
    return ranked.select(
        *_BOOK_SIDE_KEY,
        "price_rank",
        "price",
        "tokens",
        "cumulative_tokens",
        "cumulative_value"
    )


def project_book_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's token count per price level, with cumulative depth and value."""
    read = Inputs(spark, data_dir).read
    return with_cumulative_depth(
        materialize(aggregate_price_levels(read("nft_offers"), read("nft_burns")))
    )
