"""Deduplicated sales, valued at the price the buyer paid.

The published volume sums every accepted row, so it is inflated by duplicates and by both offers of
a brokered sale. These metrics are computed per accept instead. Amounts are in drops.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.offers import exact_drops, is_accepted
from ledgerloom.functions.times import DAY, floor_to, ledger_time
from ledgerloom.market.prices import PROJECT_KEY
from ledgerloom.sources.inputs import Inputs


def build_trades(accepts: DataFrame, offers: DataFrame) -> DataFrame:
    """Build one row per accept with its ``taker``, ``time``, project, ``bid``, ``ask`` and ``price``.

    ``price`` is what the buyer paid: the bid if there was one, otherwise the ask. It is null if
    that amount is missing or unparseable. ``is_brokered`` is true when the accept references both
    a buy and a sell offer. If rows conflict, the highest amount is used.
    """
    amounts = (
        offers.filter(is_accepted())
        .withColumn("drops", exact_drops())
        .groupBy(F.col("accept_offer_hash").alias("accept_hash"))
        .agg(
            *[F.min(name).alias(name) for name in PROJECT_KEY],
            F.expr("max(IF(is_sell_offer, NULL, drops)) AS bid"),
            F.expr("max(IF(is_sell_offer, drops, NULL)) AS ask"),
            F.expr("bool_or(NOT is_sell_offer) AS has_bid"),
        )
    )
    unique_accepts = accepts.groupBy("accept_hash").agg(
        F.min("account").alias("taker"),
        F.min(ledger_time()).alias("time"),
        F.expr("count_if(buy_offer <> '') > 0 AS names_bid"),
        F.expr("count_if(buy_offer <> '' AND sell_offer <> '') > 0 AS is_brokered"),
    )
    price = F.expr("IF(names_bid OR has_bid, bid, ask)")
    trades = unique_accepts.join(amounts, "accept_hash", "left").withColumn(
        "price", price
    )
    return trades.drop("names_bid", "has_bid")


def compute_daily_candles(trades: DataFrame) -> DataFrame:
    """Compute open, high, low and close (OHLC) prices per project and UTC day.

    Trades with a zero or unknown price are excluded. Ties within a second are broken as in the
    ownership history: the lowest accept hash is treated as the latest.
    """
    newest_first_key = F.struct(-F.col("time"), "accept_hash")
    ohlc_columns = {
        "open_price": F.max_by("price", newest_first_key),
        "high_price": F.max("price"),
        "low_price": F.min("price"),
        "close_price": F.min_by("price", newest_first_key),
    }
    paid_trades = trades.filter("price > 0")
    return paid_trades.groupBy(
        *PROJECT_KEY, floor_to(F.col("time"), DAY).alias("day_start")
    ).agg(
        *[price.cast("double").alias(name) for name, price in ohlc_columns.items()],
        F.count("*").alias("sales"),
        F.try_sum("price").alias("volume"),
    )


def compute_broker_totals(trades: DataFrame) -> DataFrame:
    """Aggregate brokered trades per broker.

    ``sales`` counts all of them, and ``priced_sales`` those with both bid and ask known. Over the
    priced sales, ``volume`` is the sum of bids and ``margin`` is the sum of bid minus ask.
    """
    is_priced = F.expr("bid IS NOT NULL AND ask IS NOT NULL")
    return (
        trades.filter("is_brokered")
        .groupBy(F.col("taker").alias("broker"))
        .agg(
            F.count("*").alias("sales"),
            F.count_if(is_priced).alias("priced_sales"),
            F.try_sum(F.when(is_priced, F.col("bid"))).alias("volume"),
            F.try_sum(F.try_subtract("bid", "ask")).alias("margin"),
        )
    )


def project_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each project's daily OHLC candles from actual sale prices."""
    read = Inputs(spark, data_dir).read
    return compute_daily_candles(build_trades(read("nft_accepts"), read("nft_offers")))


def broker_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each broker's sales counts, volume and margin."""
    read = Inputs(spark, data_dir).read
    return compute_broker_totals(build_trades(read("nft_accepts"), read("nft_offers")))
