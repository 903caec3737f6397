"""The ranked collection table shown on the front page. Monetary values are in XRP."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import to_xrp
from ledgerloom.functions.text import (
    BANNER_SIZE,
    LOGO_SIZE,
    resized_image_url,
    strip_white_space,
)
from ledgerloom.functions.times import shift_hour
from ledgerloom.market.archive import SnapshotArchive
from ledgerloom.market.ranking import PRICE_METRICS, rank_collections, with_day_changes
from ledgerloom.session import run_concurrently
from ledgerloom.settings import LAST_ARCHIVED_HOUR
from ledgerloom.social.attention import compute_collection_activity
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse

COLLECTION_TABLE = "collection_table"


def collection_table(
    snapshots: DataFrame, issuer_sheet: DataFrame, posts: DataFrame, hour: str
) -> DataFrame:
    """Build one nested document per named, tracked collection at ``hour``, with 24-hour changes."""
    # Ranks and 24-hour changes scan these two hours four times, so materialize them once.
    snapshots = materialize(
        snapshots.filter(F.col("hour_key").isin(hour, shift_hour(hour, -24)))
    )
    is_current_hour = F.col("hour_key") == hour
    ranks, collections = run_concurrently(
        snapshots.sparkSession,
        lambda: rank_collections(snapshots, issuer_sheet)
        .filter(is_current_hour)
        .drop("market_cap"),
        lambda: compute_collection_activity(
            with_day_changes(snapshots).filter(is_current_hour),
            issuer_sheet,
            posts,
            hour,
        ),
    )

    project = F.struct(
        "issuer",
        resized_image_url("profile_image_url", LOGO_SIZE).alias("logo_url"),
        resized_image_url("profile_image_url", BANNER_SIZE).alias("banner_url"),
        strip_white_space("project_name").alias("name"),
        F.lit(False).alias("promoted"),
    )
    social_trend = _build_trend_struct(
        F.col("social_activity"), "direction", percentage="share_of_max"
    )
    return collections.join(ranks, "issuer").select(
        F.col("collection_id").alias("id"),
        F.col("cap_rank").alias("rank"),
        project.alias("project"),
        _build_trend_struct(F.col("holder_count"), "holder_direction").alias(
            "holder_count"
        ),
        "tokens_held",
        social_trend.alias("social_activity"),
        _build_price_struct("price").alias("price_xrp"),
        *[
            _build_price_struct(prefix).alias(name)
            for prefix, name in PRICE_METRICS.items()
        ],
        _build_trend_struct(to_xrp(F.col("market_cap")), "cap_direction").alias(
            "market_cap"
        ),
        to_xrp(F.col("volume")).alias("volume"),
        "tweets",
        F.col("retweets").alias("re_tweets"),
        "likes",
        F.col("supply").alias("total_supply"),
        F.col("circulation").alias("circulating_supply"),
    )


def flatten_key_metrics(table: DataFrame) -> DataFrame:
    """Select the key metrics of the nested table as flat columns."""
    return table.selectExpr(
        "project.issuer AS issuer",
        "id AS collection_id",
        "rank AS cap_rank",
        "price_xrp.value AS price_xrp",
        "price_xrp.percentage_change AS price_change",
        "price_xrp.direction_of_change AS price_direction",
        "market_cap.value AS market_cap",
        "market_cap.direction_of_change AS cap_direction",
        "volume",
        "holder_count.value AS holder_count",
        "holder_count.direction_of_change AS holder_direction",
        "social_activity.value AS social_activity",
    )


def collection_table_dump(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hour: str = LAST_ARCHIVED_HOUR,
) -> DataFrame:
    """Publish the collection table in rank order, and the issuer sheet as collection profiles."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    issuer_sheet = inputs.read("issuer_sheet")
    snapshots = SnapshotArchive(inputs, warehouse).read(shift_hour(hour, -24), hour)

    def publish_table() -> DataFrame:
        table = collection_table(
            snapshots, issuer_sheet, inputs.read("social_posts"), hour
        )
        return warehouse.publish_with_history(
            COLLECTION_TABLE, hour, table, order_by=["rank"]
        )

    published, _ = run_concurrently(
        spark,
        publish_table,
        lambda: warehouse.latest("collection_profiles").publish(hour, issuer_sheet),
    )
    return flatten_key_metrics(published)


def _build_trend_struct(
    value: Column, direction_column: str, **extra_fields: str
) -> Column:
    return F.struct(
        value.alias("value"),
        *[F.col(column).alias(name) for name, column in extra_fields.items()],
        F.col(direction_column).alias("direction_of_change"),
    )


def _build_price_struct(prefix: str) -> Column:
    value = F.col(f"{prefix}_value")
    return _build_trend_struct(
        value, f"{prefix}_direction", percentage_change=f"{prefix}_change"
    )
