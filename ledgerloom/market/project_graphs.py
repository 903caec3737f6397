"""Each project's floor price over the last 24 hours, in XRP."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import null_to_zero, to_xrp
from ledgerloom.functions.times import hour_key_to_seconds, parse_hour, shift_hour
from ledgerloom.market.floor_history import get_floor_history_dataset
from ledgerloom.market.price_files import parse_project_price_files
from ledgerloom.market.prices import PROJECT_KEY, PROJECT_PRICES
from ledgerloom.operators.series import (
    DAY_POINTS,
    build_change_documents,
    x_to_seconds,
    with_change,
)
from ledgerloom.settings import LAST_ARCHIVED_HOUR
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.warehouse import Warehouse

PROJECT_CHANGES = "project_changes"


def get_distinct_projects(offers: DataFrame) -> DataFrame:
    """Return the distinct non-null issuer and taxon pairs in the offers, tracked or not."""
    return (
        offers.select(*PROJECT_KEY)
        .filter("issuer IS NOT NULL AND taxon IS NOT NULL")
        .distinct()
    )


def get_graph_hours(hour: str) -> list[str]:
    """Return the 24 hour keys ending at ``hour``, oldest first."""
    return [shift_hour(hour, offset) for offset in range(1 - DAY_POINTS, 1)]


def read_price_history(
    inputs: Inputs, warehouse: Warehouse, hours: Sequence[str]
) -> DataFrame:
    """Read project prices for ``hours`` from the warehouse, falling back to legacy price files."""
    history = warehouse.history(PROJECT_PRICES)
    stored_hours = sorted(set(hours) & set(history.hours()))
    hour_key = F.col("hour_key")
    is_missing_hour = hour_key.isin(
        [hour for hour in hours if hour not in stored_hours]
    )
    file_prices = parse_project_price_files(
        inputs.read("price_objects"), is_missing_hour
    )
    if not stored_hours:
        return file_prices
    stored_prices = history.read_hours(stored_hours[0], stored_hours[-1]).filter(
        hour_key.isin(stored_hours)
    )
    return file_prices.unionByName(stored_prices.select(*file_prices.columns))


def build_floor_graphs(
    projects: DataFrame, prices: DataFrame, hours: Sequence[str]
) -> DataFrame:
    """Build one row per project with hourly ``points``; ``y`` is 0 where the price is missing."""
    price_entry = F.struct(hour_key_to_seconds(), to_xrp(F.col("floor_price")))
    floor_maps = prices.groupBy(*PROJECT_KEY).agg(
        F.map_from_entries(F.collect_list(price_entry)).alias("floors")
    )
    timestamps = F.lit([parse_hour(hour) for hour in hours]).cast("array<bigint>")
    points = F.transform(
        timestamps,
        lambda x: F.struct(
            x.alias("x"), null_to_zero(F.try_element_at("floors", x)).alias("y")
        ),
    )
    return projects.join(floor_maps, PROJECT_KEY, "left").select(
        *PROJECT_KEY, points.alias("points")
    )


def compute_floor_changes(graphs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Compute the change between the first and last point of each graph."""
    endpoints = graphs.select(
        *PROJECT_KEY,
        *extra_columns,
        F.element_at("points.y", -1).alias("current_value"),
        F.element_at("points.y", 1).alias("base_value"),
    )
    return with_change(endpoints, on_zero_base=0.0)


def load_floor_graphs(
    inputs: Inputs, warehouse: Warehouse, hours: Sequence[str], fill_gaps: bool = False
) -> DataFrame:
    """Build all floor graphs from the price history, optionally filling gaps from rebuilt floors."""
    prices = read_price_history(inputs, warehouse, hours)
    if fill_gaps:
        rebuilt_floors = get_floor_history_dataset(warehouse).read_hours(
            hours[0], hours[-1]
        )
        fallback = rebuilt_floors.selectExpr(
            *PROJECT_KEY, "hour_key", "floor_price AS rebuilt_floor"
        )
        joined = prices.join(fallback, [*PROJECT_KEY, "hour_key"], "full")
        prices = joined.withColumn(
            "floor_price", F.coalesce("floor_price", "rebuilt_floor")
        )
    return build_floor_graphs(
        get_distinct_projects(inputs.read("nft_offers")), prices, hours
    )


def format_published_points() -> Column:
    """Return a graph's ``points`` with ``x`` converted to milliseconds."""
    return F.expr(
        "transform(points, point -> struct(point.x * 1000 AS x, point.y AS y))"
    )


def publish_floor_graphs(
    warehouse: Warehouse, hour: str, graphs: DataFrame
) -> DataFrame:
    """Write one document per project, with ``x`` in milliseconds, and return them as written."""
    documents = graphs.select(*PROJECT_KEY, format_published_points().alias("points"))
    return warehouse.latest("project_graphs").publish(hour, documents)


def publish_floor_changes(
    warehouse: Warehouse, hour: str, graphs: DataFrame
) -> DataFrame:
    """Store and return the hour's floor changes, and publish a nested document per project."""
    changes = warehouse.history(PROJECT_CHANGES).replace_hour(
        hour, compute_floor_changes(graphs)
    )
    documents = build_change_documents(
        changes.withColumn("period", F.lit("day")), PROJECT_KEY
    )
    warehouse.latest(PROJECT_CHANGES).publish(hour, documents)
    return changes.drop("hour_key")


def project_floor_graph(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hour: str = LAST_ARCHIVED_HOUR,
    fill_gaps: bool = False,
) -> DataFrame:
    """Publish every project's 24-hour floor graph, and return its points.

    With ``fill_gaps``, missing prices are filled from the stored ``project_floor_history``.
    """
    warehouse = Warehouse(spark, out_dir)
    graphs = load_floor_graphs(
        Inputs(spark, data_dir), warehouse, get_graph_hours(hour), fill_gaps
    )
    points = publish_floor_graphs(warehouse, hour, graphs).select(
        *PROJECT_KEY, F.inline("points")
    )
    return points.withColumn("x", x_to_seconds())


def project_day_change(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hour: str = LAST_ARCHIVED_HOUR,
) -> DataFrame:
    """Publish each project's floor price change between the first and last hour of its graph."""
    warehouse = Warehouse(spark, out_dir)
    endpoints = load_floor_graphs(
        Inputs(spark, data_dir), warehouse, [get_graph_hours(hour)[0], hour]
    )
    return publish_floor_changes(warehouse, hour, endpoints)
