"""Stages that publish hourly prices and volumes from a small, shared project metrics table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.market.figures import compute_metrics_from_offers
from ledgerloom.market.prices import (
    ISSUER_PRICES,
    PROJECT_KEY,
    PROJECT_PRICES,
    with_issuer_mid_price,
    with_project_mid_price,
)
from ledgerloom.market.volumes import PROJECT_VOLUMES
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.sheet import filter_by_tracked_issuers
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.summaries.prices import price_rollup_aggs

PROJECT_METRICS = "project_figures"


def exported_figures_stage(
    spark: SparkSession, data_dir: str, out_dir: str, hour: str
) -> None:
    """Compute and write the hour's project metrics in a single pass over the exported offers."""
    read = Inputs(spark, data_dir).read
    metrics = compute_metrics_from_offers(
        read("nft_offers"), read("nft_burns"), PROJECT_KEY
    )
    Warehouse(spark, out_dir).history(PROJECT_METRICS).replace_hour(hour, metrics)


def issuer_prices_stage(
    spark: SparkSession, data_dir: str, out_dir: str, hour: str
) -> None:
    """Publish issuer-level prices for the tracked issuers."""
    offered = _read_tracked_metrics(spark, data_dir, out_dir, hour).filter("is_offered")
    prices = with_issuer_mid_price(offered.groupBy("issuer").agg(*price_rollup_aggs()))
    Warehouse(spark, out_dir).history(ISSUER_PRICES).replace_hour_by_key(
        hour, prices, "issuer"
    )


def project_prices_stage(
    spark: SparkSession, data_dir: str, out_dir: str, hour: str
) -> None:
    """Publish project-level prices for the tracked issuers."""
    prices = with_project_mid_price(
        _read_tracked_metrics(spark, data_dir, out_dir, hour).filter("is_offered")
    )
    Warehouse(spark, out_dir).history(PROJECT_PRICES).replace_hour_by_key(
        hour, prices, "issuer"
    )


def project_volumes_stage(
    spark: SparkSession, data_dir: str, out_dir: str, hour: str
) -> None:
    """Publish project-level volumes for the tracked issuers."""
    traded = _read_tracked_metrics(spark, data_dir, out_dir, hour).filter("is_traded")
    volumes = traded.select(*PROJECT_KEY, "volume")
    Warehouse(spark, out_dir).history(PROJECT_VOLUMES).replace_hour(hour, volumes)


def _read_tracked_metrics(
    spark: SparkSession, data_dir: str, out_dir: str, hour: str
) -> DataFrame:
    metrics = Warehouse(spark, out_dir).history(PROJECT_METRICS).read_hours(hour, hour)
    return filter_by_tracked_issuers(
        metrics, Inputs(spark, data_dir).read("issuer_sheet")
    )
