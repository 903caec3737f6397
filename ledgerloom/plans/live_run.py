"""Hourly market outputs and account pages, built from the live tables the streams maintain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import null_to_zero
from ledgerloom.lookups.accounts import write_activity_pages, write_holdings_pages
from ledgerloom.market.figures import compute_metrics_from_summaries
from ledgerloom.market.prices import ISSUER_PRICES, PROJECT_KEY
from ledgerloom.market.sales import publish_sales_total
from ledgerloom.market.token_lists import token_holdings_dump
from ledgerloom.operators.ordered import OrderedGroups
from ledgerloom.ownership.activity import ACQUIRED, CURRENT_OWNERS, OWNER_ACTIVITY
from ledgerloom.plans.figure_stages import (
    PROJECT_METRICS,
    issuer_prices_stage,
    project_prices_stage,
    project_volumes_stage,
)
from ledgerloom.plans.market_run import SNAPSHOT_STAGES, read_published_issuer_volumes
from ledgerloom.plans.stages import HourlyRun, Stage
from ledgerloom.session import run_concurrently
from ledgerloom.settings import RUN_HOUR
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.streaming.application import SUMMARIES
from ledgerloom.streaming.runtime import CATCH_UP_TRIGGER, Streams
from ledgerloom.summaries.tables import TOKEN_PRICES, TOKEN_SALES, TOKEN_VOLUMES


def catch_up_stage(
    spark: SparkSession, data_dir: str, out_dir: str, _hour: str
) -> None:
    """Ingest all available data into the live price, volume, sales and burn tables."""
    required_summaries = [
        SUMMARIES[name] for name in ("prices", "volumes", "sales", "burns")
    ]
    Streams(spark, data_dir, out_dir, CATCH_UP_TRIGGER).run(*required_summaries)


def live_figures_stage(
    spark: SparkSession, _data_dir: str, out_dir: str, hour: str
) -> None:
    """Compute and write the hour's project metrics from the live tables."""
    warehouse = Warehouse(spark, out_dir)
    prices, volumes = (
        warehouse.table(spec).read() for spec in (TOKEN_PRICES, TOKEN_VOLUMES)
    )
    metrics = compute_metrics_from_summaries(prices, volumes, PROJECT_KEY)
    warehouse.history(PROJECT_METRICS).replace_hour(hour, metrics)


def live_sales_stage(
    spark: SparkSession, _data_dir: str, out_dir: str, hour: str
) -> None:
    """Publish the sales total from the live counts."""
    warehouse = Warehouse(spark, out_dir)
    sales_counts = (
        warehouse.table(TOKEN_SALES).read().select(F.col("sale_count").alias("y"))
    )
    publish_sales_total(warehouse, hour, sales_counts)


STAGES = (
    Stage("summaries", catch_up_stage),
    Stage("token_lists", token_holdings_dump),
    Stage("figures", live_figures_stage, after=("summaries",)),
    Stage("sales_total", live_sales_stage, after=("summaries",)),
    Stage("issuer_prices", issuer_prices_stage, after=("figures",)),
    Stage("project_prices", project_prices_stage, after=("figures",)),
    Stage("project_volumes", project_volumes_stage, after=("figures",)),
    *SNAPSHOT_STAGES,
)


def live_market_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, hour: str = RUN_HOUR
) -> DataFrame:
    """Update the live summaries, publish the hour's outputs and return each issuer's metrics.

    Shares checkpoints with ``ledger_summaries_stream``, so the two must not run concurrently.
    Every call overwrites all outputs for this hour and leaves other hours unchanged.
    """
    warehouse = Warehouse(spark, out_dir)
    HourlyRun("live_market", STAGES, spark, data_dir, warehouse.root, hour).run(
        rerun=True
    )
    prices = warehouse.history(ISSUER_PRICES).read_hours(hour, hour)
    return prices.join(
        read_published_issuer_volumes(warehouse, hour), "issuer", "left"
    ).select(
        "issuer",
        "floor_price",
        "max_buy_offer",
        "mid_price",
        null_to_zero("volume").alias("volume"),
    )


def live_account_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the live ownership tables and write every account's activity and holdings pages.

    Unlike pages built from the export, these include sales that are linked to an offer only in
    the feed. They are served by ``find_activity_page`` and ``find_holdings_page``.
    """
    streams = Streams(spark, data_dir, out_dir, CATCH_UP_TRIGGER)
    streams.run(SUMMARIES["owners"])
    warehouse = streams.warehouse
    activity_log, owners = (
        warehouse.table(spec).read() for spec in (OWNER_ACTIVITY, CURRENT_OWNERS)
    )
    account_groups = OrderedGroups(
        activity_log.select(F.col("owner_address").alias("account")), ["account"]
    )
    activity, holdings = run_concurrently(
        spark,
        lambda: write_activity_pages(warehouse, activity_log, account_groups),
        lambda: write_holdings_pages(warehouse, owners, account_groups),
    )
    common_columns = ("account", "seq", "page", "nft_token_id")
    activity_rows = activity.select(
        F.lit("activity"), *common_columns, "action", "activity_time"
    )
    holdings_rows = holdings.select(
        F.lit("holdings"), *common_columns, F.lit(ACQUIRED), "acquired_at"
    )
    return activity_rows.union(holdings_rows).toDF(
        "listing", *common_columns, "action", "event_time"
    )
