"""Rolling seven-day sums of social activity for each hour of the last week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.times import WEEK, parse_hour
from ledgerloom.operators.grids import Grid, compute_rolling_sums
from ledgerloom.operators.series import (
    build_change_documents,
    build_graph_documents,
    compute_period_changes,
)
from ledgerloom.settings import LAST_ARCHIVED_HOUR
from ledgerloom.social.posts import MEASURES, deduplicate_posts, read_posts_for_hour
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse


def compute_weekly_sums(posts: DataFrame, keys: list[str], hour: str) -> DataFrame:
    """Compute rolling seven-day sums per key at the 169 hourly points ``x`` ending at ``hour``."""
    as_of = parse_hour(hour)
    events = posts.select(*keys, F.ceil("time").alias("time"), *MEASURES)
    return compute_rolling_sums(events, keys, MEASURES, Grid(as_of - WEEK, as_of), WEEK)


def build_social_series(posts: DataFrame, hour: str) -> DataFrame:
    """Build one series of rolling seven-day sums per ``measure``; all zeros if there are no posts."""
    zero_row = posts.sparkSession.range(0, 1, 1, 1).select(
        *[F.lit(0).alias(name) for name in ("time", *MEASURES)]
    )
    sums = compute_weekly_sums(
        posts.select(*zero_row.columns).unionByName(zero_row), [], hour
    )
    return sums.unpivot("x", MEASURES, "measure", "y").select("measure", "x", "y")


def social_graphs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hour: str = LAST_ARCHIVED_HOUR,
) -> DataFrame:
    """Publish one graph per measure across all tracked collections and return the data points."""
    warehouse = Warehouse(spark, out_dir)
    series = build_social_series(
        read_posts_for_hour(Inputs(spark, data_dir), warehouse, hour), hour
    )
    documents = build_graph_documents(series, ["measure"], F.col("x"))
    published = warehouse.publish_with_history(
        "social_graphs", hour, documents, ["measure"]
    )
    return published.select("measure", F.inline("points"))


def social_change(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hour: str = LAST_ARCHIVED_HOUR,
) -> DataFrame:
    """Publish the change in seven-day sums over the last day and since the graph's first point."""
    warehouse = Warehouse(spark, out_dir)
    series = build_social_series(
        read_posts_for_hour(Inputs(spark, data_dir), warehouse, hour), hour
    )
    changes = materialize(
        compute_period_changes(series, ["measure"], F.lit(parse_hour(hour)))
    )
    documents = build_change_documents(changes, ["measure"])
    warehouse.publish_with_history("social_change", hour, documents, ["measure"])
    return changes


def handle_social_rolling(
    spark: SparkSession, data_dir: str, hour: str = LAST_ARCHIVED_HOUR
) -> DataFrame:
    """Compute rolling seven-day sums for every handle, including untracked ones."""
    posts = deduplicate_posts(Inputs(spark, data_dir).read("social_posts"))
    return compute_weekly_sums(posts, ["handle"], hour)
