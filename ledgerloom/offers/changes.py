"""The offers change data capture (CDC) feed. Each insert or update holds the full new row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.hashes import pack_hashes, unpack_hashes
from ledgerloom.operators.joins import lookup, split_by_bloom_filter, anti_join
from ledgerloom.operators.picks import latest
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.schemas import OFFER_DETAIL_COLUMNS, OFFER_STATE_COLUMNS

OFFER_KEY = ["tx_hash"]


def get_current_offers(offers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the offers after upserting the latest change for each offer.

    Only the columns present in the change feed are returned; use ``merge_changes`` to keep all.
    """
    candidates, unmatched = split_by_bloom_filter(
        offers.select(*OFFER_STATE_COLUMNS), changes, OFFER_KEY
    )
    unchanged = unmatched.unionByName(anti_join(candidates, changes, OFFER_KEY))
    return unchanged.unionByName(
        latest(changes, OFFER_KEY, by="change_id").select(*OFFER_STATE_COLUMNS)
    )


def merge_changes(offers: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Upsert changes, keeping all columns and adding an ``outcome`` of kept, updated or inserted.

    ``latest_changes`` must have one row per offer. Columns missing from the feed are all copied
    from a single replaced row. Offers ruled out by the Bloom filter are not shuffled.
    """
    candidates, unmatched = split_by_bloom_filter(offers, latest_changes, OFFER_KEY)
    details = (
        lookup(candidates, latest_changes.select(*OFFER_KEY), OFFER_KEY, "semi")
        .groupBy(*OFFER_KEY)
        .agg(
            F.max(F.struct(*OFFER_DETAIL_COLUMNS)).alias("details"),
            F.lit("updated").alias("outcome"),
        )
    )
    upserts = latest_changes.join(details, OFFER_KEY, "left")
    outcome = F.coalesce("outcome", F.lit("inserted")).alias("outcome")
    unchanged = unmatched.unionByName(
        lookup(candidates, latest_changes.select(*OFFER_KEY), OFFER_KEY, "anti")
    )
    retained = unchanged.withColumn("outcome", F.lit("kept"))
    return retained.unionByName(
        upserts.select(*OFFER_STATE_COLUMNS, "details.*", outcome)
    )


def get_unapplied_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each offer's latest change, unless ``applied`` has an equal or newer ``change_id``."""
    applied_ids = applied.filter(F.isnotnull("change_id")).selectExpr(
        *OFFER_KEY, "change_id AS applied_id"
    )
    # Both sides have one row per offer, so the join can reuse the deduplication shuffle.
    latest_changes = latest(pack_hashes(changes), OFFER_KEY, by="change_id")
    joined = latest_changes.join(pack_hashes(applied_ids), OFFER_KEY, "left")
    return unpack_hashes(joined.filter("applied_id IS NULL OR change_id > applied_id"))


def find_accept_hash_changes(changes: DataFrame) -> DataFrame:
    """Return updates that change the accept hash, with their ``kind``: set, removed or swapped."""
    change_type = (
        F.when(F.isnull("old_accept_offer_hash"), "set")
        .when(F.isnull("accept_offer_hash"), "removed")
        .otherwise("swapped")
    )
    is_hash_changed = (
        "op = 'UPDATE' AND old_accept_offer_hash IS DISTINCT FROM accept_offer_hash"
    )
    return changes.filter(is_hash_changed).withColumn("kind", change_type)


def accept_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct updates that set, remove or swap an offer's accept hash."""
    transitions = find_accept_hash_changes(
        Inputs(spark, data_dir).read("offer_changes")
    )
    return transitions.select(
        "change_id",
        "tx_hash",
        "nft_token_id",
        "old_accept_offer_hash",
        "accept_offer_hash",
        "kind",
    ).distinct()
