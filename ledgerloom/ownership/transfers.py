"""Build transfers by matching each accept to a single accepted offer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.offers import is_accepted
from ledgerloom.functions.times import ledger_time
from ledgerloom.sources.inputs import Inputs


def select_accept_sides(accepts: DataFrame) -> DataFrame:
    """Select the accept side of each transfer: ``accept_hash`` and the ``accept`` struct."""
    accept = F.struct("account", ledger_time().alias("time"))
    return accepts.select("accept_hash", accept.alias("accept"))


def select_offer_sides(offers: DataFrame) -> DataFrame:
    """Select the offer side of each transfer: ``accept_hash`` and the ``offer`` struct.

    The struct sorts bids first because a brokered accept consumes both a bid and an ask, and the
    bid identifies the buyer.
    """
    offer = F.struct("is_sell_offer", "tx_hash", "nft_token_id", "account")
    accepted = offers.filter(is_accepted())
    return accepted.select(
        F.col("accept_offer_hash").alias("accept_hash"), offer.alias("offer")
    )


def merge_transfer_sides(sides: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per ``accept_hash`` with its ``accept`` and first ``offer``, null if missing.

    Uses an aggregation instead of a join so that duplicates and hot keys are reduced before the
    shuffle, and so that the output can be merged again with late-arriving sides.
    """
    return sides.groupBy("accept_hash").agg(
        F.min("accept").alias("accept"), F.min("offer").alias("offer"), *extra_aggs
    )


def select_complete_transfers(pairs: DataFrame) -> DataFrame:
    """Keep the pairs that have both an accept and an offer, and flatten them into transfers."""
    return pairs.filter("accept IS NOT NULL AND offer IS NOT NULL").selectExpr(
        "accept_hash",
        "offer.tx_hash",
        "offer.nft_token_id",
        "IF(offer.is_sell_offer, accept.account, offer.account) AS buyer",
        "IF(offer.is_sell_offer, offer.account, accept.account) AS seller",
        "accept.time",
    )


def build_transfers(accepts: DataFrame, offers: DataFrame) -> DataFrame:
    """Return one row per matched accept: its hashes, token, ``buyer``, ``seller`` and ``time``."""
    sides = select_accept_sides(accepts).unionByName(
        select_offer_sides(offers), allowMissingColumns=True
    )
    return select_complete_transfers(merge_transfer_sides(sides))


def read_transfers(inputs: Inputs) -> DataFrame:
    """Read the accepts and offers input tables and build transfers from them."""
    return build_transfers(inputs.read("nft_accepts"), inputs.read("nft_offers"))


def get_latest_transfers(transfers: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each token's latest ``buyer``, ``time`` and ``accept_hash``, and its transfer count.

    For transfers in the same second, the one with the lowest accept hash is treated as the latest.
    """
    latest = F.min(F.struct((-F.col("time")).alias("age"), "accept_hash", "buyer"))
    return (
        transfers.groupBy("nft_token_id", *extra_keys)
        .agg(latest.alias("last"), F.count("*").alias("transfers"))
        .selectExpr(
            "nft_token_id",
            *extra_keys,
            "last.buyer",
            "-last.age AS time",
            "last.accept_hash",
            "transfers",
        )
    )
