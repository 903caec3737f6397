"""Social media posts. Fetches overlap, so a post can reappear with updated engagement counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import null_to_zero
from ledgerloom.functions.text import BANNER_SIZE, LOGO_SIZE, resized_image_url
from ledgerloom.functions.times import DAY, parse_hour, shift_hour
from ledgerloom.market.archive import SnapshotArchive
from ledgerloom.operators.joins import matching
from ledgerloom.operators.picks import latest, top_per_key
from ledgerloom.settings import LAST_ARCHIVED_HOUR
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.formats import CSV_PRESERVE_EMPTY_STRINGS
from ledgerloom.storage.warehouse import Warehouse

MEASURES = ["tweets", "retweets", "likes", "social_activity"]
RECENT_DAYS = 8


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Keep the latest fetch of each post and add ``handle``, timestamps and flattened metrics.

    ``posted_at`` is in whole Unix seconds; ``time`` keeps fractional seconds for comparisons at
    period boundaries. Null counts default to 0.
    """
    posts_with_counts = posts.withColumns(
        {
            "retweets": null_to_zero("public_metrics.retweet_count"),
            "likes": null_to_zero("public_metrics.like_count"),
        }
    )
    return latest(posts_with_counts, ["post_id"], by="fetched_at").selectExpr(
        "*",
        "lower(user_name) AS handle",
        "unix_millis(try_to_timestamp(created_at)) / 1000 AS time",
        "unix_seconds(try_to_timestamp(created_at)) AS posted_at",
        "1L AS tweets",
        "1 + retweets + likes AS social_activity",
    )


def filter_tracked_posts(posts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return deduplicated posts whose handle appears in ``snapshots``, ignoring case."""
    handles = snapshots.select(F.lower("twitter").alias("handle"))
    return matching(deduplicate_posts(posts), handles, ["handle"])


def read_posts_for_hour(inputs: Inputs, warehouse: Warehouse, hour: str) -> DataFrame:
    """Read tracked posts using the previous hour's snapshot, as ``hour``'s may not exist yet."""
    previous_hour = shift_hour(hour, -1)
    snapshots = SnapshotArchive(inputs, warehouse).read(previous_hour, previous_hour)
    return filter_tracked_posts(inputs.read("social_posts"), snapshots)


def extract_image_urls(posts: DataFrame) -> DataFrame:
    """Return the distinct profile images for each handle, with their logo and banner URLs."""
    images = posts.select(
        F.lower("user_name").alias("handle"), "profile_image_url"
    ).distinct()
    return images.withColumns(
        {
            "logo_url": resized_image_url("profile_image_url", LOGO_SIZE),
            "banner_url": resized_image_url("profile_image_url", BANNER_SIZE),
        }
    )


def get_latest_posts(posts: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` posts for each handle, with their row number in ``seq``."""
    order_by = [F.desc("created_at"), F.desc("post_id")]
    latest_posts = top_per_key(
        deduplicate_posts(posts), ["handle"], order_by, count, "seq"
    )
    return latest_posts.select("handle", "seq", "post_id", "posted_at", "post_text")


def social_posts_dump(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hour: str = LAST_ARCHIVED_HOUR,
) -> DataFrame:
    """Publish the tracked collections' posts from the eight days up to ``hour`` as CSV."""
    warehouse = Warehouse(spark, out_dir)
    end_time = parse_hour(hour)
    recent_posts = (
        read_posts_for_hour(Inputs(spark, data_dir), warehouse, hour)
        .filter(F.col("time").between(end_time - RECENT_DAYS * DAY, end_time))
        .select("post_id", "posted_at", "user_name", *MEASURES, "profile_image_url")
    )
    return warehouse.latest("posts", CSV_PRESERVE_EMPTY_STRINGS).publish(
        hour, recent_posts
    )


def profile_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive logo and banner URLs from the profile images seen for each handle."""
    return extract_image_urls(Inputs(spark, data_dir).read("social_posts"))


def last_posts(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the latest posts for each user."""
    return get_latest_posts(Inputs(spark, data_dir).read("social_posts"), count)
