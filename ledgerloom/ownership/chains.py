"""Per-token ownership history and buyback detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.offers import is_accepted
from ledgerloom.operators.ordered import (
    OrderedGroups,
    last_non_null_before,
    next_value,
    sliceable_row_number,
)
from ledgerloom.ownership.transfers import build_transfers
from ledgerloom.sources.inputs import Inputs


def build_ownership_intervals(accepts: DataFrame, offers: DataFrame) -> DataFrame:
    """Return one row per transfer with the new owner and the start and end of their ownership.

    ``chain_broken`` flags a seller who isn't the previous buyer, e.g. after a missing or brokered
    sale.
    """
    sequenced = _build_token_groups(offers).with_windows(
        build_transfers(accepts, offers).drop("tx_hash"),
        _oldest_first_order(),
        seq=sliceable_row_number(),
        previous_buyer=last_non_null_before("buyer"),
        released_at=next_value("time"),
    )
    return sequenced.selectExpr(
        "nft_token_id",
        "seq",
        "accept_hash",
        "buyer AS owner_address",
        "time AS acquired_at",
        "released_at",
        "released_at - time AS held_seconds",
        "(seller <> previous_buyer) IS TRUE AS chain_broken",
    )


def find_buybacks(accepts: DataFrame, offers: DataFrame) -> DataFrame:
    """Find transfers in which an account reacquires a token, along with its last sale of it.

    Each transfer is split into a purchase event for the buyer, then a sale event for the seller.
    The last sale is forward-filled per token and account, which avoids a self-join of transfers.
    """
    token_groups = _build_token_groups(offers)
    transfers = build_transfers(accepts, offers).drop("tx_hash")
    sequenced = token_groups.with_windows(
        transfers, _oldest_first_order(), seq=sliceable_row_number()
    )
    events = sequenced.selectExpr(
        "nft_token_id",
        "struct(seq, accept_hash, time) AS step",
        "stack(2, buyer, false, seller, true) AS (account, sells)",
    ).withColumn("sale", F.when(F.col("sells"), F.col("step")))

    token_account_groups = token_groups.subdivided("account")
    with_last_sale = token_account_groups.with_windows(
        events, ["step.seq", "sells"], sold=last_non_null_before("sale")
    )
    return with_last_sale.filter("NOT sells AND sold IS NOT NULL").selectExpr(
        "step.accept_hash",
        "nft_token_id",
        "account",
        "sold.accept_hash AS sold_hash",
        "step.seq - sold.seq + 1 AS hops",
        "step.time - sold.time AS seconds_away",
    )


def ownership_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each token's ownership history from the transfers, including holding durations."""
    read = Inputs(spark, data_dir).read
    return build_ownership_intervals(read("nft_accepts"), read("nft_offers"))


def round_trip_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens reacquired by an account that previously sold them, a sign of wash trading."""
    read = Inputs(spark, data_dir).read
    return find_buybacks(read("nft_accepts"), read("nft_offers"))


def _build_token_groups(offers: DataFrame) -> OrderedGroups:
    return OrderedGroups(offers.filter(is_accepted()), ["nft_token_id"])


def _oldest_first_order() -> list[Column]:
    # Break timestamp ties by descending hash so that the last buyer matches the current owner.
    return [F.asc("time"), F.desc("accept_hash")]
