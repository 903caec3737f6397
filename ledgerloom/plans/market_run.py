"""Hourly market pipeline: build the collection table and graphs from the ledger and token lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.market.collection_table import COLLECTION_TABLE, collection_table_dump
from ledgerloom.market.graphs import (
    read_market_series,
    publish_market_change,
    publish_market_graphs,
)
from ledgerloom.market.prices import ISSUER_PRICES
from ledgerloom.market.sales import (
    publish_sales_change,
    publish_sales_graph,
    publish_sales_total,
    read_sales_counts,
)
from ledgerloom.market.snapshots import build_collection_snapshot, publish_snapshot
from ledgerloom.market.token_lists import SUPPLY, issuer_taxon_dump, token_holdings_dump
from ledgerloom.market.volumes import PROJECT_VOLUMES
from ledgerloom.plans.figure_stages import (
    exported_figures_stage,
    issuer_prices_stage,
    project_volumes_stage,
)
from ledgerloom.plans.stages import HourlyRun, Stage
from ledgerloom.session import run_concurrently
from ledgerloom.settings import RUN_HOUR
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.datasets import create_empty_df
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse

SALES_COUNTS = "sales_steps"

# Maps each output column to its data type and its source field path in the collection table.
_RANKING_FIELDS = {
    "issuer": ("string", "project.issuer"),
    "supply": ("bigint", "total_supply"),
    "market_cap": ("double", "market_cap.value"),
    "cap_rank": ("bigint", "rank"),
    "cap_direction": ("int", "market_cap.direction_of_change"),
}


def sales_total_stage(
    spark: SparkSession, data_dir: str, out_dir: str, hour: str
) -> None:
    """Publish the sales total and store the counts so the graphs don't rescan the ledger."""
    warehouse = Warehouse(spark, out_dir)
    sales_counts = read_sales_counts(Inputs(spark, data_dir), hour)
    publish_sales_total(
        warehouse,
        hour,
        warehouse.history(SALES_COUNTS).replace_hour(hour, sales_counts),
    )


def read_published_issuer_volumes(warehouse: Warehouse, hour: str) -> DataFrame:
    """Sum the hour's published project volumes into one ``volume`` per issuer."""
    volumes = warehouse.history(PROJECT_VOLUMES).read_hours(hour, hour)
    return volumes.groupBy("issuer").agg(F.try_sum("volume").alias("volume"))


def snapshot_stage(spark: SparkSession, data_dir: str, out_dir: str, hour: str) -> None:
    """Build and archive a snapshot of the hour's published prices, volumes and supply."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    prices, supply = (
        warehouse.history(name).read_hours(hour, hour).drop("hour_key")
        for name in (ISSUER_PRICES, SUPPLY)
    )
    metrics = prices.join(
        read_published_issuer_volumes(warehouse, hour), "issuer", "left"
    )
    snapshot = build_collection_snapshot(metrics, supply, inputs.read("issuer_sheet"))
    publish_snapshot(inputs, warehouse, hour, snapshot)


def sales_graph_stage(
    spark: SparkSession, data_dir: str, out_dir: str, hour: str
) -> None:
    """Publish the sales graphs and their period changes from the stored counts."""
    warehouse = Warehouse(spark, out_dir)
    sales_counts = warehouse.history(SALES_COUNTS).read_hours(hour, hour)
    run_concurrently(
        spark,
        lambda: publish_sales_graph(warehouse, hour, sales_counts),
        lambda: publish_sales_change(warehouse, hour, sales_counts),
    )


def market_graphs_stage(
    spark: SparkSession, data_dir: str, out_dir: str, hour: str
) -> None:
    """Publish the market graphs and their period changes from a single pass over the archive."""
    warehouse = Warehouse(spark, out_dir)
    series = materialize(read_market_series(Inputs(spark, data_dir), warehouse, hour))
    run_concurrently(
        spark,
        lambda: publish_market_graphs(warehouse, hour, series),
        lambda: publish_market_change(warehouse, hour, series),
    )


SNAPSHOT_STAGES = (
    Stage(
        "snapshot",
        snapshot_stage,
        after=("token_lists", "issuer_prices", "project_volumes"),
    ),
    Stage("collection_table", collection_table_dump, after=("snapshot",)),
    Stage("market_graphs", market_graphs_stage, after=("snapshot",)),
)
_INITIAL_STAGE_NAMES = ("token_lists", "taxons", "sales_total", "figures")
STAGES = (
    Stage("token_lists", token_holdings_dump),
    Stage("taxons", issuer_taxon_dump),
    Stage("sales_total", sales_total_stage),
    Stage("figures", exported_figures_stage),
    Stage("issuer_prices", issuer_prices_stage, after=_INITIAL_STAGE_NAMES),
    Stage("project_volumes", project_volumes_stage, after=_INITIAL_STAGE_NAMES),
    Stage("sales_graph", sales_graph_stage, after=("sales_total", "issuer_prices")),
    *SNAPSHOT_STAGES,
)


def hourly_market_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hour: str = RUN_HOUR,
    stage: str | None = None,
    rerun: bool = False,
) -> DataFrame:
    """Run the hour's unfinished stages, or only ``stage``, and return the hour's ranking.

    ``rerun`` also re-executes finished stages, overwriting only this hour's outputs. The ranking
    is empty until the collection table has been written.
    """
    warehouse = Warehouse(spark, out_dir)
    pipeline = HourlyRun("market", STAGES, spark, data_dir, warehouse.root, hour)
    pipeline.run(stage, rerun)
    if "collection_table" not in pipeline.finished():
        return create_empty_df(
            spark, {name: dtype for name, (dtype, _) in _RANKING_FIELDS.items()}
        )
    table = warehouse.history(COLLECTION_TABLE).read_hours(hour, hour)
    return table.select(
        *[F.col(path).alias(name) for name, (_, path) in _RANKING_FIELDS.items()]
    )
