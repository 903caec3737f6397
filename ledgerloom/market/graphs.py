"""Market-wide and per-collection graphs built from the snapshot archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import null_to_zero, to_xrp
from ledgerloom.functions.times import (
    HOUR,
    hour_key_to_seconds,
    parse_hour,
    seconds_to_hour_key,
    shift_hour,
)
from ledgerloom.market.archive import SnapshotArchive, deduplicate_snapshot_rows
from ledgerloom.operators.grids import Grid
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.series import (
    build_change_documents,
    split_into_spans,
    build_graph_documents,
    x_to_milliseconds,
    compute_period_changes,
)
from ledgerloom.session import run_concurrently
from ledgerloom.settings import LAST_ARCHIVED_HOUR
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse

GRAPH_HOURS = 720

# The time spans for which each measure has a published graph.
MARKET_GRAPHS = {
    "market_cap": ("day", "week", "month", "all"),
    "holder_count": ("day", "week"),
    "supply": ("week",),
}


def build_market_series(snapshots: DataFrame, hour: str) -> DataFrame:
    """Return market totals per archived hour and ``measure``, summing rows with a Twitter handle.

    Market cap is in XRP and values each hour's circulating supply at the prices as of ``hour``.
    """
    current_snapshot = deduplicate_snapshot_rows(
        snapshots.filter(F.col("hour_key") == hour)
    )
    with_prices = lookup(
        snapshots,
        current_snapshot.select("issuer", F.col("pricexrp").alias("price")),
        ["issuer"],
    )
    measures = {
        "market_cap": F.col("circulation") * F.col("price"),
        "holder_count": F.col("holder_count").cast("double"),
        "supply": F.col("supply").cast("double"),
    }
    has_handle = F.isnotnull("twitter")
    totals = with_prices.groupBy("hour_key").agg(
        *[
            null_to_zero(F.sum(F.when(has_handle, value))).alias(name)
            for name, value in measures.items()
        ]
    )
    hourly_totals = totals.withColumns(
        {"x": hour_key_to_seconds(), "market_cap": to_xrp(F.col("market_cap"))}
    )
    return hourly_totals.unpivot("x", list(measures), "measure", "y")


def build_market_graph_points(series: DataFrame) -> DataFrame:
    """Return the data points of every published market graph."""
    published_graphs = [
        f"{measure}/{span}"
        for measure, spans in MARKET_GRAPHS.items()
        for span in spans
    ]
    points = split_into_spans(series, ["measure"], MARKET_GRAPHS["market_cap"])
    return points.filter(F.concat_ws("/", "measure", "span").isin(published_graphs))


def find_missing_hours(points: DataFrame, grid: Grid) -> DataFrame:
    """Return the hour keys in the grid that have no data point."""
    expected_hours = points.sparkSession.range(grid.first, grid.last + 1, HOUR, 1).toDF(
        "x"
    )
    missing_hours = expected_hours.join(points, "x", "anti")
    return missing_hours.select(seconds_to_hour_key(F.col("x")).alias("hour_key"))


def compute_collection_changes(snapshots: DataFrame) -> DataFrame:
    """Compute the day, week and all-time change of each collection's measures, in snapshot units.

    Periods are relative to the archive's last hour, even for a collection whose data ends earlier.
    """
    last_hour = snapshots.agg(hour_key_to_seconds(F.max("hour_key"))).scalar()
    measures = [F.col(name).cast("double").alias(name) for name in MARKET_GRAPHS]
    series = deduplicate_snapshot_rows(snapshots).unpivot(
        ["issuer", "x"], measures, "measure", "y"
    )
    return compute_period_changes(
        series, ["issuer", "measure"], last_hour, ("day", "week", "all")
    )


def build_collection_graph_points(snapshots: DataFrame) -> DataFrame:
    """Return the day, week and month graph points of each collection's market cap, in XRP."""
    series = deduplicate_snapshot_rows(snapshots).select(
        "issuer", "x", to_xrp(F.col("market_cap")).alias("y")
    )
    return split_into_spans(series, ["issuer"], ("day", "week", "month"))


def publish_market_graphs(
    warehouse: Warehouse, hour: str, series: DataFrame
) -> DataFrame:
    """Write the latest graphs, full market cap history and gap report, and return the points."""
    points = materialize(build_market_graph_points(series))
    graph_key = ["measure", "span"]
    is_market_cap = F.col("measure") == "market_cap"
    latest_graphs = build_graph_documents(
        points,
        graph_key,
        F.when(is_market_cap, x_to_milliseconds()).otherwise(F.col("x")),
    )
    market_cap_history = build_graph_documents(
        points.filter(is_market_cap & (F.col("span") == "all")), graph_key, F.col("x")
    )
    missing_hours = find_missing_hours(
        points, Grid.hours_ending(parse_hour(hour), GRAPH_HOURS)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.latest("market_graphs").publish(
            hour, latest_graphs, graph_key
        ),
        lambda: warehouse.history("market_cap_graph").replace_hour(
            hour, market_cap_history
        ),
        lambda: warehouse.report("missing_snapshot_hours", missing_hours),
    )
    return points


def publish_market_change(
    warehouse: Warehouse, hour: str, series: DataFrame
) -> DataFrame:
    """Write one nested change document per measure, and return the changes as rows."""
    changes = materialize(
        compute_period_changes(series, ["measure"], F.lit(parse_hour(hour)))
    )
    documents = build_change_documents(changes, ["measure"])
    warehouse.publish_with_history("market_change", hour, documents, ["measure"])
    return changes


def read_market_series(inputs: Inputs, warehouse: Warehouse, hour: str) -> DataFrame:
    """Read the archive's 720 hours ending at ``hour`` and apply ``build_market_series``."""
    snapshots = SnapshotArchive(inputs, warehouse).read(
        shift_hour(hour, 1 - GRAPH_HOURS), hour
    )
    return build_market_series(snapshots, hour)


def market_graphs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hour: str = LAST_ARCHIVED_HOUR,
) -> DataFrame:
    """Publish hourly graphs of market cap, holders and supply. Missing hours are never filled."""
    warehouse = Warehouse(spark, out_dir)
    series = read_market_series(Inputs(spark, data_dir), warehouse, hour)
    return publish_market_graphs(warehouse, hour, series)


def market_change(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hour: str = LAST_ARCHIVED_HOUR,
) -> DataFrame:
    """Publish the day, week, month and all-time change of market cap, holders and supply."""
    warehouse = Warehouse(spark, out_dir)
    series = read_market_series(Inputs(spark, data_dir), warehouse, hour)
    return publish_market_change(warehouse, hour, series)


def issuer_series_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the change in each collection's market cap, holders and supply."""
    return compute_collection_changes(
        Inputs(spark, data_dir).read("collection_snapshots")
    )


def issuer_series_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each collection's market cap series into day, week and month graphs."""
    return build_collection_graph_points(
        Inputs(spark, data_dir).read("collection_snapshots")
    )
