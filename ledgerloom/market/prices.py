"""Prices of tracked issuers and their projects, in drops. Burned tokens are always excluded.

Offers are aggregated before joining the issuer sheet, so a large issuer cannot skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import null_to_zero
from ledgerloom.functions.offers import is_open
from ledgerloom.market.figures import compute_metrics_from_offers
from ledgerloom.settings import RUN_HOUR
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.sheet import filter_by_tracked_issuers
from ledgerloom.storage.warehouse import Warehouse

PROJECT_KEY = ["issuer", "taxon"]

ISSUER_PRICES = "issuer_prices"
PROJECT_PRICES = "project_prices"


def aggregate_prices(
    offers: DataFrame, burns: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the floor and best bid per key with an open offer; a side with no offers is null."""
    metrics = compute_metrics_from_offers(offers.filter(is_open()), burns, keys)
    return metrics.select(*keys, "floor_price", "max_buy_offer")


def issuer_prices(
    offers: DataFrame, burns: DataFrame, issuer_sheet: DataFrame
) -> DataFrame:
    """Compute the floor, best bid and mid price of each tracked issuer with an open offer."""
    return with_issuer_mid_price(
        filter_by_tracked_issuers(
            aggregate_prices(offers, burns, ["issuer"]), issuer_sheet
        )
    )


def with_issuer_mid_price(prices: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the mid price, which requires both a floor and a bid. Missing prices default to 0."""
    return prices.select(
        "issuer",
        null_to_zero("floor_price").alias("floor_price"),
        null_to_zero("max_buy_offer").alias("max_buy_offer"),
        null_to_zero((F.col("floor_price") + F.col("max_buy_offer")) / 2).alias(
            "mid_price"
        ),
        *extra_columns,
    )


def compute_project_prices(
    offers: DataFrame, burns: DataFrame, issuer_sheet: DataFrame
) -> DataFrame:
    """Compute the floor and mid price of each tracked project with an open offer."""
    return with_project_mid_price(
        filter_by_tracked_issuers(
            aggregate_prices(offers, burns, PROJECT_KEY), issuer_sheet
        )
    )


def with_project_mid_price(prices: DataFrame) -> DataFrame:
    """Return the floor and mid price. Unlike for issuers, a missing side is averaged in as 0."""
    floor_price = null_to_zero("floor_price")
    best_bid = null_to_zero("max_buy_offer")
    mid_price = (floor_price + best_bid) / 2
    return prices.select(
        *PROJECT_KEY, floor_price.alias("floor_price"), mid_price.alias("mid_price")
    )


def issuer_price_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, hour: str = RUN_HOUR
) -> DataFrame:
    """Publish the hour's issuer prices, one JSON line per issuer."""
    read = Inputs(spark, data_dir).read
    prices = issuer_prices(read("nft_offers"), read("nft_burns"), read("issuer_sheet"))
    history = Warehouse(spark, out_dir).history(ISSUER_PRICES)
    return history.replace_hour_by_key(hour, prices, "issuer")


def project_price_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, hour: str = RUN_HOUR
) -> DataFrame:
    """Publish the hour's project prices, one JSON line per project."""
    read = Inputs(spark, data_dir).read
    prices = compute_project_prices(
        read("nft_offers"), read("nft_burns"), read("issuer_sheet")
    )
    history = Warehouse(spark, out_dir).history(PROJECT_PRICES)
    return history.replace_hour_by_key(hour, prices, "issuer")


def find_issuer_price(
    spark: SparkSession, out_dir: str, issuer: str, hour: str
) -> DataFrame:
    """Return an issuer's published prices for the given hour."""
    return Warehouse(spark, out_dir).history(ISSUER_PRICES).find(hour, "issuer", issuer)


def find_project_price(
    spark: SparkSession, out_dir: str, issuer: str, taxon: int, hour: str
) -> DataFrame:
    """Return a project's published prices for the given hour."""
    project_prices = (
        Warehouse(spark, out_dir).history(PROJECT_PRICES).find(hour, "issuer", issuer)
    )
    return project_prices.filter(F.col("taxon") == taxon)
