"""Market-wide sales counts: all-time total, hourly series and period changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import null_to_zero
from ledgerloom.functions.times import ledger_time, parse_hour
from ledgerloom.operators.grids import Grid, compute_running_totals
from ledgerloom.operators.series import (
    WEEK_POINTS,
    build_change_documents,
    split_into_spans,
    build_graph_documents,
    x_to_milliseconds,
    x_to_seconds,
    compute_period_changes,
)
from ledgerloom.settings import RUN_HOUR
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.summaries.sales import count_accepts_per_offer, filter_known_offers


def count_sales_by_bucket(
    accepts: DataFrame, offers: DataFrame, hour: str
) -> DataFrame:
    """Count all sales, bucketed by the ``time`` of the first week-graph point that includes them.

    Sales before the graph's range go in its first bucket; later ones go just past its last.
    """
    counts = count_accepts_per_offer(
        accepts, _build_week_grid(hour).next_point(ledger_time()).alias("time")
    )
    return (
        filter_known_offers(counts, offers)
        .groupBy("time")
        .agg(F.sum("sale_count").alias("y"))
    )


def build_sales_series(sales_counts: DataFrame, hour: str) -> DataFrame:
    """Build the cumulative sales count ``y`` at each of the 168 hours ``x`` ending at ``hour``.

    Counts are derived from the ledger, so a missed hourly run leaves no gap in the series.
    """
    grid = _build_week_grid(hour)
    seed_row = sales_counts.sparkSession.sql("SELECT ? AS time, 0 AS y", [grid.first])
    return compute_running_totals(
        sales_counts.select(*seed_row.columns).union(seed_row), [], ["y"], grid
    )


def read_sales_counts(inputs: Inputs, hour: str) -> DataFrame:
    """Read the input tables and apply ``count_sales_by_bucket``."""
    return count_sales_by_bucket(
        inputs.read("nft_accepts"), inputs.read("nft_offers"), hour
    )


def publish_sales_total(
    warehouse: Warehouse, hour: str, sales_counts: DataFrame
) -> DataFrame:
    """Write and return a single row for the hour with the all-time ``sale_count``."""
    total = sales_counts.agg(null_to_zero(F.sum("y")).alias("sale_count"))
    return warehouse.history("sales_total").replace_hour(hour, total)


def publish_sales_graph(
    warehouse: Warehouse, hour: str, sales_counts: DataFrame
) -> DataFrame:
    """Write the day and week graphs, and return their points."""
    points = split_into_spans(
        build_sales_series(sales_counts, hour), [], ("day", "week")
    )
    documents = build_graph_documents(points, ["span"], x_to_milliseconds())
    published = warehouse.latest("sales_graphs").publish(hour, documents, ["span"])
    return published.select("span", F.inline("points")).withColumn("x", x_to_seconds())


def publish_sales_change(
    warehouse: Warehouse, hour: str, sales_counts: DataFrame
) -> DataFrame:
    """Write the nested change document, and return the changes as rows.

    The series starts 167 hours back, one hour short of a week, so the weekly base value is 0.
    """
    changes = materialize(
        compute_period_changes(
            build_sales_series(sales_counts, hour), [], F.lit(parse_hour(hour))
        )
    )
    warehouse.latest("sales_change").publish(hour, build_change_documents(changes, []))
    return changes


def sales_total_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, hour: str = RUN_HOUR
) -> DataFrame:
    """Publish the all-time sales count as JSON for the given hour."""
    sales_counts = read_sales_counts(Inputs(spark, data_dir), hour)
    return publish_sales_total(Warehouse(spark, out_dir), hour, sales_counts)


def sales_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, hour: str = RUN_HOUR
) -> DataFrame:
    """Publish the running total of sales at each hour of the last day and week."""
    sales_counts = read_sales_counts(Inputs(spark, data_dir), hour)
    return publish_sales_graph(Warehouse(spark, out_dir), hour, sales_counts)


def sales_change(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, hour: str = RUN_HOUR
) -> DataFrame:
    """Publish the period changes in the running total of sales, based on the week graph."""
    sales_counts = read_sales_counts(Inputs(spark, data_dir), hour)
    return publish_sales_change(Warehouse(spark, out_dir), hour, sales_counts)


def _build_week_grid(hour: str) -> Grid:
    return Grid.hours_ending(parse_hour(hour), WEEK_POINTS)
