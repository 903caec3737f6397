"""Floor price graph and daily change documents for project pages, stored for lookup by project."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.market.prices import PROJECT_KEY
from ledgerloom.market.project_graphs import (
    compute_floor_changes,
    get_graph_hours,
    format_published_points,
    load_floor_graphs,
)
from ledgerloom.operators.series import build_change_struct
from ledgerloom.settings import LAST_ARCHIVED_HOUR
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.datasets import LookupDataset
from ledgerloom.storage.warehouse import Warehouse

_GRAPH_BODY_COLUMN = "graph_body"
_CHANGE_BODY_COLUMN = "change_body"


def build_project_pages(graphs: DataFrame) -> DataFrame:
    """Serialise each project's floor price graph and daily change as JSON response bodies."""
    change_struct = F.struct(
        F.col("current_value").alias("currentValue"),
        F.struct(build_change_struct().alias("day")).alias("percentageChanges"),
    )
    body_columns = F.to_json(format_published_points()).alias(
        _GRAPH_BODY_COLUMN
    ), F.to_json(change_struct).alias(_CHANGE_BODY_COLUMN)
    changes = compute_floor_changes(graphs, F.col("points"))
    return changes.select(*PROJECT_KEY, "current_value", "difference", *body_columns)


def write_project_pages(warehouse: Warehouse, hour: str, pages: DataFrame) -> DataFrame:
    """Overwrite the stored pages unless they are newer than ``hour``; return this hour's pages."""
    dataset = _get_pages_dataset(warehouse)
    if dataset.manifest().marks.get("hour", hour) > hour:
        return pages
    keyed_pages = pages.withColumn("project", F.concat_ws("/", *PROJECT_KEY))
    return dataset.store(keyed_pages, F.lit(0), {"hour": hour}).drop("project")


def project_page_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hour: str = LAST_ARCHIVED_HOUR,
    fill_gaps: bool = False,
) -> DataFrame:
    """Store every project's floor price graph and daily change for lookup by issuer and taxon.

    ``fill_gaps`` backfills prices that were never written, using ``project_floor_history``.
    """
    warehouse = Warehouse(spark, out_dir)
    graphs = load_floor_graphs(
        Inputs(spark, data_dir), warehouse, get_graph_hours(hour), fill_gaps
    )
    return write_project_pages(warehouse, hour, build_project_pages(graphs))


def find_project_page(
    spark: SparkSession, out_dir: str, issuer: str, taxon: int
) -> DataFrame:
    """Return a project's stored graph and change documents, or no rows for an unknown project."""
    project_page = _get_pages_dataset(Warehouse(spark, out_dir)).find(
        f"{issuer}/{taxon}"
    )
    return project_page.select(_GRAPH_BODY_COLUMN, _CHANGE_BODY_COLUMN)


def _get_pages_dataset(warehouse: Warehouse) -> LookupDataset:
    return warehouse.lookup("project_pages", "project")
