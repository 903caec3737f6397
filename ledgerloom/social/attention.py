"""Social engagement metrics for each tracked collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.changes import direction, share
from ledgerloom.functions.numbers import null_to_zero
from ledgerloom.functions.times import DAY, WEEK, parse_hour
from ledgerloom.market.archive import deduplicate_snapshot_rows
from ledgerloom.operators.joins import lookup
from ledgerloom.settings import LAST_ARCHIVED_HOUR
from ledgerloom.social.posts import MEASURES, deduplicate_posts
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.sheet import filter_by_tracked_issuers
from ledgerloom.storage.scratch import materialize


def aggregate_handle_activity(posts: DataFrame, as_of: int) -> DataFrame:
    """Return each handle's totals for the week ending at ``as_of`` and its latest profile image.

    Both window bounds are inclusive. ``previous_activity`` is the social activity for the week
    ending one day earlier.
    """
    time = F.col("time")
    in_current_window = time.between(as_of - WEEK, as_of)
    in_previous_window = time.between(as_of - DAY - WEEK, as_of - DAY)
    image = F.when(
        F.isnotnull("profile_image_url"), F.struct("fetched_at", "profile_image_url")
    )
    return (
        deduplicate_posts(posts)
        .groupBy("handle")
        .agg(
            *[
                F.sum(F.when(in_current_window, F.col(name))).alias(name)
                for name in MEASURES
            ],
            F.sum(F.when(in_previous_window, F.col("social_activity"))).alias(
                "previous_activity"
            ),
            F.max(image)["profile_image_url"].alias("profile_image_url"),
        )
    )


def compute_collection_activity(
    snapshot: DataFrame, issuer_sheet: DataFrame, posts: DataFrame, hour: str
) -> DataFrame:
    """Join the ``snapshot`` row of each named, tracked collection to its handle's activity.

    Collections that share a handle each get the handle's full totals. ``share_of_max`` is a
    collection's activity relative to the most active collection.
    """
    tracked = filter_by_tracked_issuers(
        snapshot.filter(F.isnotnull("project_name")), issuer_sheet
    )
    activity = aggregate_handle_activity(posts, parse_hour(hour))
    joined = lookup(
        tracked.withColumn("handle", F.lower("twitter")), activity, ["handle"]
    )
    totals = {
        name: null_to_zero(name) for name in ("social_activity", "previous_activity")
    }
    collections = materialize(joined.withColumns(totals))

    max_activity = collections.agg(F.max("social_activity")).scalar()
    return collections.withColumns(
        {
            "direction": direction(
                F.col("social_activity"), F.col("previous_activity")
            ),
            "share_of_max": share(F.col("social_activity"), max_activity),
        }
    )


def collection_social(
    spark: SparkSession, data_dir: str, hour: str = LAST_ARCHIVED_HOUR
) -> DataFrame:
    """Return each tracked collection's seven-day totals, share of the maximum activity and trend."""
    read = Inputs(spark, data_dir).read
    snapshot = deduplicate_snapshot_rows(
        read("collection_snapshots").filter(F.col("hour_key") == hour)
    )
    return compute_collection_activity(
        snapshot, read("issuer_sheet"), read("social_posts"), hour
    ).select("issuer", *MEASURES, "previous_activity", "direction", "share_of_max")
