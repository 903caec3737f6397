"""Referential integrity checks for accepts, cancels and offers. Broken links skew the summaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.offers import is_open
from ledgerloom.functions.times import LEDGER_EPOCH, parse_hour
from ledgerloom.operators.joins import lookup, matching
from ledgerloom.settings import RUN_HOUR
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.scratch import materialize


def find_broken_links(
    offers: DataFrame,
    accepts: DataFrame,
    cancels: DataFrame,
    burns: DataFrame,
    exported_at: int,
) -> DataFrame:
    """Return the distinct ``problem`` and ``tx_hash`` pairs for all broken links.

    ``*_unlinked`` is a transaction that no offer references, ``*_missing`` an offer that references
    an unknown transaction, and ``open_but_*`` an open offer that is closed on the ledger.
    Transactions after the offers export cannot appear in it, so they are not reported.
    """
    before_export = F.col("ledger_date") < exported_at - LEDGER_EPOCH
    offer_links = offers.selectExpr(
        "tx_hash",
        "stack(2, 'accept', accept_offer_hash, 'cancel', cancel_offer_hash) AS (kind, link)",
    ).filter(F.isnotnull("link"))
    unmatched = materialize(
        _find_unmatched_links(offer_links, accepts, cancels, before_export)
    )
    unlinked = unmatched.filter("is_due").withColumnRenamed("link", "tx_hash")
    missing = lookup(
        offer_links, unmatched.filter("is_due IS NULL"), ["link", "kind"], "semi"
    )

    open_offers = offers.filter(is_open())
    indexes = F.explode(F.array("buy_offer", "sell_offer")).alias("offer_index")
    accepted_indexes = (
        accepts.filter(before_export).select(indexes).filter(F.col("offer_index") != "")
    )
    accepted = matching(open_offers, accepted_indexes, ["offer_index"])
    burned = matching(open_offers, burns.filter(before_export), ["nft_token_id"])
    return (
        unlinked.selectExpr("kind || '_unlinked' AS problem", "tx_hash")
        .union(missing.selectExpr("kind || '_missing'", "tx_hash"))
        .union(accepted.selectExpr("'open_but_accepted'", "tx_hash"))
        .union(burned.selectExpr("'open_but_burned'", "tx_hash"))
        .distinct()
    )


def ledger_link_audit(
    spark: SparkSession, data_dir: str, hour: str = RUN_HOUR
) -> DataFrame:
    """Audit the links between the ledger and the offers exported at ``hour``."""
    read = Inputs(spark, data_dir).read
    tables = map(read, ("nft_offers", "nft_accepts", "nft_cancels", "nft_burns"))
    return find_broken_links(*tables, exported_at=parse_hour(hour))


def _find_unmatched_links(
    offer_links: DataFrame,
    accepts: DataFrame,
    cancels: DataFrame,
    before_export: Column,
) -> DataFrame:
    """Return the hashes that appear only in the offers or only in the ledger.

    ``is_due`` is null for offer-only hashes. For ledger-only hashes it indicates whether the
    export should include them.
    """
    is_due = before_export.alias("is_due")
    ledger_links = accepts.select(F.lit("accept"), "accept_hash", is_due).union(
        cancels.select(F.lit("cancel"), "cancel_hash", is_due)
    )
    return (
        offer_links.selectExpr("kind", "link", "NULL AS is_due")
        .union(ledger_links)
        .groupBy("kind", "link")
        .agg(
            F.bool_or("is_due").alias("is_due"),
            F.bool_or(F.isnull("is_due")).alias("is_named"),
        )
        .filter("is_due IS NULL OR NOT is_named")
    )
