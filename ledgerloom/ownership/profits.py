"""Realized profit and loss per account on token resales, in drops. Fees are ignored."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import null_to_zero
from ledgerloom.functions.offers import exact_drops, is_accepted
from ledgerloom.operators.ordered import OrderedGroups, last_non_null_before
from ledgerloom.sources.inputs import Inputs


def build_settled_sales(accepts: DataFrame, offers: DataFrame) -> DataFrame:
    """Return one row per matched accept: token, buyer, seller, ``paid`` and ``received``.

    The two amounts differ in a brokered sale. A direct sale has only one offer, so the accepting
    account is used as the counterparty.
    """

    def first_offer(side_condition: Column) -> Column:
        drops = F.col("drops")
        price_desc_keys = [
            drops.isNull().alias("is_unpriced"),
            (-drops).alias("discount"),
        ]
        offer = F.struct("tx_hash", "nft_token_id", "account", *price_desc_keys, drops)
        return F.min(F.when(side_condition, offer))

    is_sell_offer = F.col("is_sell_offer")
    offers_by_accept = (
        offers.filter(is_accepted())
        .withColumn("drops", exact_drops())
        .groupBy(F.col("accept_offer_hash").alias("accept_hash"))
        .agg(
            first_offer(~is_sell_offer).alias("bid"),
            first_offer(is_sell_offer).alias("ask"),
        )
    )
    takers = accepts.groupBy("accept_hash").agg(
        F.min("account").alias("taker"), F.min("ledger_date").alias("ledger_date")
    )
    return offers_by_accept.join(takers, "accept_hash").selectExpr(
        "accept_hash",
        "ledger_date",
        "coalesce(bid, ask).nft_token_id AS nft_token_id",
        "coalesce(bid.account, taker) AS buyer",
        "coalesce(bid, ask).drops AS paid",
        "coalesce(ask.account, taker) AS seller",
        "coalesce(ask, bid).drops AS received",
    )


def compute_resale_profits(sales: DataFrame, token_groups: OrderedGroups) -> DataFrame:
    """Aggregate resale counts, amounts and profit per account.

    A resale is a sale whose seller was the buyer in the token's previous sale. It counts as priced
    only if both amounts are positive, so gifts contribute neither profit nor loss.
    """
    purchases = sales.withColumn("purchase", F.struct("buyer", "paid"))
    with_previous_purchase = token_groups.with_windows(
        purchases,
        ["ledger_date", F.desc("accept_hash")],
        before=last_non_null_before("purchase"),
    )
    is_priced = F.expr("before.paid > 0 AND received > 0")
    return (
        with_previous_purchase.filter("seller = before.buyer")
        .groupBy(F.col("seller").alias("account"))
        .agg(
            F.count("*").alias("resales"),
            F.count_if(is_priced).alias("priced_resales"),
            null_to_zero(F.try_sum(F.when(is_priced, F.col("before.paid")))).alias(
                "paid"
            ),
            null_to_zero(F.try_sum(F.when(is_priced, F.col("received")))).alias(
                "received"
            ),
        )
        .withColumn("profit", F.try_subtract("received", "paid"))
    )


def trader_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's realized profit on the tokens it bought and resold."""
    accepts, offers = map(Inputs(spark, data_dir).read, ("nft_accepts", "nft_offers"))
    token_groups = OrderedGroups(offers.filter(is_accepted()), ["nft_token_id"])
    return compute_resale_profits(build_settled_sales(accepts, offers), token_groups)
