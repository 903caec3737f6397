"""The hourly snapshot, with one row per tracked collection. Amounts are in drops."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import null_to_zero
from ledgerloom.functions.text import last_url_segment
from ledgerloom.market.archive import SnapshotArchive, to_csv_headers
from ledgerloom.market.figures import compute_metrics_from_offers
from ledgerloom.market.prices import with_issuer_mid_price
from ledgerloom.market.token_lists import compute_issuer_holdings, read_pages_for_hour
from ledgerloom.session import run_concurrently
from ledgerloom.settings import RUN_HOUR
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.sheet import get_tracked_issuers
from ledgerloom.storage.formats import CSV
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse

_PRICE_COLUMNS = (
    "issuer",
    "floor_price_xrp",
    "max_buy_offer_xrp",
    "mid_price_xrp",
    "pricexrp",
)


def build_collection_snapshot(
    metrics: DataFrame, holdings: DataFrame, sheet: DataFrame
) -> DataFrame:
    """Join per-issuer price and volume ``metrics`` with holdings and the sheet's tracked issuers."""
    return (
        metrics.join(get_tracked_issuers(sheet), "issuer")
        .join(holdings, "issuer")
        .select(
            "issuer",
            "project_name",
            F.col("website_url").alias("website"),
            last_url_segment("twitter_url").alias("twitter"),
            F.col("mid_price").alias("pricexrp"),
            F.col("floor_price").alias("floor_price_xrp"),
            F.col("mid_price").alias("mid_price_xrp"),
            F.col("max_buy_offer").alias("max_buy_offer_xrp"),
            null_to_zero("volume").alias("volume"),
            "supply",
            "circulation",
            F.col("holders").alias("holder_count"),
            "tokens_held",
            (F.col("supply") * F.col("mid_price")).alias("market_cap"),
            F.col("tokens_held").alias("held_0"),
        )
    )


def assert_unique_issuers(snapshot: DataFrame) -> DataFrame:
    """Return the snapshot with a lazy assertion that fails if an issuer has multiple rows."""
    row_count = F.count("*").over(Window.partitionBy("issuer"))
    error_message = F.concat(
        F.lit("the snapshot has several lines for issuer "), "issuer"
    )
    uniqueness_check = F.isnull(F.assert_true(F.col("lines") == 1, error_message))
    return (
        snapshot.withColumn("lines", row_count).filter(uniqueness_check).drop("lines")
    )


def publish_snapshot(
    inputs: Inputs, warehouse: Warehouse, hour: str, snapshot: DataFrame
) -> DataFrame:
    """Validate and archive a snapshot, write its price CSV, and return the snapshot."""
    snapshot = materialize(assert_unique_issuers(snapshot))
    prices = to_csv_headers(snapshot.select(*_PRICE_COLUMNS))
    run_concurrently(
        warehouse.spark,
        lambda: SnapshotArchive(inputs, warehouse).add(hour, snapshot),
        lambda: warehouse.history("snapshot_prices", CSV).replace_hour(hour, prices),
    )
    return snapshot


def collection_snapshot_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, hour: str = RUN_HOUR
) -> DataFrame:
    """Build and publish the hour's snapshot directly from the ledger and the token lists."""
    inputs = Inputs(spark, data_dir)
    offers, burns, sheet = map(inputs.read, ("nft_offers", "nft_burns", "issuer_sheet"))
    metrics = with_issuer_mid_price(
        compute_metrics_from_offers(offers, burns, ["issuer"]).filter("is_offered"),
        "volume",
    )
    holdings = compute_issuer_holdings(read_pages_for_hour(inputs, hour), sheet)
    snapshot = build_collection_snapshot(metrics, holdings, sheet)
    return publish_snapshot(inputs, Warehouse(spark, out_dir), hour, snapshot)
