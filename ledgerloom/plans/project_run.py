"""Hourly project pipeline: compute each project's prices, then publish its graph and daily change."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.market.project_graphs import (
    PROJECT_CHANGES,
    get_graph_hours,
    publish_floor_changes,
    publish_floor_graphs,
    load_floor_graphs,
)
from ledgerloom.plans.figure_stages import (
    exported_figures_stage,
    project_prices_stage,
    project_volumes_stage,
)
from ledgerloom.plans.stages import HourlyRun, Stage
from ledgerloom.settings import RUN_HOUR
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.datasets import create_empty_df
from ledgerloom.storage.warehouse import Warehouse

_DAY_CHANGE_COLUMNS = {
    "issuer": "string",
    "taxon": "bigint",
    "current_value": "double",
    "base_value": "double",
    "difference": "double",
    "direction": "int",
    "pct_change_ref": "double",
}


def prices_stage(spark: SparkSession, data_dir: str, out_dir: str, hour: str) -> None:
    """Publish the project prices. The same pass over the offers also computes the volumes."""
    exported_figures_stage(spark, data_dir, out_dir, hour)
    project_prices_stage(spark, data_dir, out_dir, hour)


def graphs_stage(spark: SparkSession, data_dir: str, out_dir: str, hour: str) -> None:
    """Publish each project's 24-point floor price graph from stored history, then its change."""
    warehouse = Warehouse(spark, out_dir)
    graphs = load_floor_graphs(
        Inputs(spark, data_dir), warehouse, get_graph_hours(hour)
    )
    publish_floor_changes(
        warehouse, hour, publish_floor_graphs(warehouse, hour, graphs)
    )


STAGES = (
    Stage("prices", prices_stage),
    Stage("volumes", project_volumes_stage, after=("prices",)),
    Stage("graphs", graphs_stage, after=("prices", "volumes")),
)


def project_price_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hour: str = RUN_HOUR,
    stage: str | None = None,
    rerun: bool = False,
) -> DataFrame:
    """Run the hour's unfinished stages, or only ``stage``, and return each project's daily change.

    ``rerun`` also re-executes finished stages, overwriting only this hour's outputs. The result
    is empty until the graphs have been written.
    """
    warehouse = Warehouse(spark, out_dir)
    pipeline = HourlyRun("projects", STAGES, spark, data_dir, warehouse.root, hour)
    pipeline.run(stage, rerun)
    if "graphs" not in pipeline.finished():
        return create_empty_df(spark, _DAY_CHANGE_COLUMNS)
    return (
        warehouse.history(PROJECT_CHANGES)
        .read_hours(hour, hour)
        .select(*_DAY_CHANGE_COLUMNS)
    )
