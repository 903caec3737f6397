"""Reconcile ledger-derived data with data fetched from external services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import null_to_zero, round_to_drops
from ledgerloom.functions.offers import exact_drops, is_accepted, is_open
from ledgerloom.loaders.offer_books import explode_book_offers, parse_book_tokens
from ledgerloom.market.token_lists import explode_entries, read_pages_for_hour
from ledgerloom.offers.changes import OFFER_KEY
from ledgerloom.operators.joins import flag_matches, matching
from ledgerloom.operators.picks import latest
from ledgerloom.ownership.transfers import get_latest_transfers, read_transfers
from ledgerloom.settings import RUN_HOUR
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.responses import get_valid_responses
from ledgerloom.storage.scratch import materialize
from ledgerloom.summaries.tables import TOKEN_KEY
from ledgerloom.summaries.volumes import filter_volume_additions


def reconcile_owners(transfers: DataFrame, pages: DataFrame) -> DataFrame:
    """Compare each listed token's ledger owner with its listed owner and add a ``verdict``."""
    listed_owners = (
        explode_entries(pages, "nft_token_id", "token_owner")
        .groupBy("nft_token_id")
        .agg(F.min("token_owner").alias("listed_owner"))
    )
    ledger_owners = get_latest_transfers(transfers).select(
        "nft_token_id", F.col("buyer").alias("ledger_owner")
    )
    verdict = (
        F.when(F.isnull("ledger_owner"), "never_traded")
        .when(F.isnull("listed_owner"), "owner_unknown")
        .when(F.lower("ledger_owner") == F.lower("listed_owner"), "same")
        .otherwise("different")
    )
    return listed_owners.join(ledger_owners, "nft_token_id", "left").select(
        "nft_token_id", "ledger_owner", "listed_owner", verdict.alias("verdict")
    )


def reconcile_order_books(offers: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the mismatches between each project's fetched order book and its stored offers.

    ``stale`` offers are stored as open but absent from the book, ``closed_here`` offers are in the
    book but stored as closed, and ``missing`` offers are only in the book. Projects without an
    order book are skipped.
    """
    books = get_valid_responses(responses, "project_offers")
    pages = materialize(books.select("request_key", parse_book_tokens()))
    fetched_projects = pages.selectExpr("request_key AS project_key")
    stored_offers = offers.filter(F.isnotnull("offer_index")).select(
        F.expr("issuer || '/' || taxon AS project_key"),
        F.col("offer_index").alias("offer_id"),
        is_open().alias("is_open"),
    )
    book_offers = (
        explode_book_offers(pages)
        .filter(F.isnotnull("OfferID"))
        .selectExpr(
            "request_key AS project_key", "OfferID AS offer_id", "true AS in_book"
        )
    )
    verdict = F.expr("""CASE
            WHEN is_open IS NULL THEN 'missing'
            WHEN in_book AND NOT is_open THEN 'closed_here'
            WHEN in_book IS NULL AND is_open THEN 'stale'
        END""")
    return (
        matching(stored_offers, fetched_projects, ["project_key"])
        .unionByName(book_offers, allowMissingColumns=True)
        .groupBy("project_key", "offer_id")
        .agg(
            F.bool_and("is_open").alias("is_open"),
            F.bool_or("in_book").alias("in_book"),
        )
        .select("project_key", "offer_id", verdict.alias("verdict"))
        .filter(F.isnotnull("verdict"))
    )


def reconcile_volumes(offers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return tokens whose live volume differs from their current offers' total, with the ``drift``.

    Live volume is only ever incremented, so it misses reverted accepts and amounts converted
    after a sale.
    """
    drops = exact_drops()
    exported = flag_matches(
        offers.filter(is_accepted()), changes, OFFER_KEY, "is_replaced"
    ).select(
        *TOKEN_KEY,
        drops.alias("live"),
        F.when(~F.col("is_replaced"), drops).alias("rebuilt"),
    )
    increments = (
        filter_volume_additions(changes)
        .distinct()
        .select(*TOKEN_KEY, "exact_volume", F.lit(None))
    )
    latest_accepted = latest(changes, OFFER_KEY, by="change_id").filter(is_accepted())
    totals = [
        round_to_drops(null_to_zero(F.try_sum(name))).alias(f"{name}_volume")
        for name in ("live", "rebuilt")
    ]
    return (
        exported.union(increments)
        .union(latest_accepted.select(*TOKEN_KEY, F.lit(None), drops))
        .groupBy(*TOKEN_KEY)
        .agg(*totals)
        .filter("live_volume IS DISTINCT FROM rebuilt_volume")
        .withColumn("drift", F.try_subtract("live_volume", "rebuilt_volume"))
    )


def volume_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens whose live volume has drifted from a full recomputation."""
    read = Inputs(spark, data_dir).read
    return reconcile_volumes(read("nft_offers"), read("offer_changes"))


def owner_reconciliation(
    spark: SparkSession, data_dir: str, hour: str = RUN_HOUR
) -> DataFrame:
    """Reconcile the owners derived from accepts with the token lists for ``hour``."""
    inputs = Inputs(spark, data_dir)
    return reconcile_owners(read_transfers(inputs), read_pages_for_hour(inputs, hour))


def offer_book_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale offers to exclude and missing offers to load."""
    read = Inputs(spark, data_dir).read
    return reconcile_order_books(read("nft_offers"), read("api_responses"))
