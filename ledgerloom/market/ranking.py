"""Collection rankings by market cap, and day-over-day changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.changes import absolute_percent_change, direction
from ledgerloom.functions.numbers import to_xrp
from ledgerloom.functions.times import DAY, hour_key_to_seconds, seconds_to_hour_key
from ledgerloom.market.archive import get_archived_hours, deduplicate_snapshot_rows
from ledgerloom.operators.joins import flag_matches
from ledgerloom.operators.ordered import OrderedGroups, sliceable_row_number
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.sheet import get_tracked_issuers

# Maps each price metric's output column prefix to its source column in the snapshot.
PRICE_METRICS = {
    "price": "pricexrp",
    "floor": "floor_price_xrp",
    "mid": "mid_price_xrp",
    "bid": "max_buy_offer_xrp",
}
_TREND_METRICS = {"cap": "market_cap", "holder": "holder_count"}


def rank_collections(snapshots: DataFrame, sheet: DataFrame) -> DataFrame:
    """Rank each hour's named, tracked collections by market cap, which is returned in XRP.

    ``collection_id`` is assigned before filtering, over all issuers in the hour and in the same
    hour a day earlier, so it has gaps. To include the earlier issuers, each row is also emitted a
    day later as a placeholder whose metrics are ignored.
    """
    x = hour_key_to_seconds()
    row_and_placeholder = F.stack(
        F.lit(2), x, F.col("line_id"), x + DAY, F.lit(None).cast("bigint")
    )
    stacked = snapshots.select(
        "issuer",
        "market_cap",
        "project_name",
        row_and_placeholder.alias("x", "own_line"),
    )
    hourly_issuers = stacked.groupBy("x", "issuer").agg(
        F.min_by("market_cap", "own_line").alias("market_cap"),
        F.min_by(F.isnotnull("project_name"), "own_line").alias("is_named"),
    )
    hourly_issuers = flag_matches(
        hourly_issuers, get_tracked_issuers(sheet), ["issuer"], "is_tracked"
    )
    hourly_issuers = hourly_issuers.withColumn(
        "is_ranked", F.expr("is_tracked AND is_named IS TRUE")
    )

    hour_groups = OrderedGroups(stacked, ["x"])
    numbered = hour_groups.with_windows(
        hourly_issuers, ["issuer"], collection_id=sliceable_row_number()
    )
    cap_order = [F.desc("market_cap"), "issuer"]
    ranked = hour_groups.with_windows(
        numbered.filter("is_ranked"), cap_order, cap_rank=sliceable_row_number()
    )
    return ranked.select(
        seconds_to_hour_key(F.col("x")).alias("hour_key"),
        "issuer",
        "collection_id",
        "cap_rank",
        to_xrp(F.col("market_cap")).alias("market_cap"),
    )


def with_day_changes(snapshots: DataFrame) -> DataFrame:
    """Compare each collection's first row per hour with its row exactly 24 hours earlier.

    If the earlier hour is missing from the archive, the row is compared with itself, so an outage
    shows as no change. If the hour exists but has no row for the issuer, the percentages are null.
    """
    metrics = F.struct(*PRICE_METRICS.values(), *_TREND_METRICS.values())
    prior_day_window = (
        Window.partitionBy("issuer").orderBy("x").rangeBetween(-DAY, -DAY)
    )
    comparable_hours = get_archived_hours(snapshots).selectExpr(
        f"x + {DAY} AS x", "true AS is_comparable"
    )
    baseline = F.when(
        F.col("is_comparable"), F.first(metrics).over(prior_day_window)
    ).otherwise(metrics)
    joined = deduplicate_snapshot_rows(snapshots).join(
        F.broadcast(comparable_hours), "x", "left"
    )

    change_columns = []
    for prefix, name in {**PRICE_METRICS, **_TREND_METRICS}.items():
        current = F.col(name)
        previous = F.col(f"earlier.{name}")
        if prefix in PRICE_METRICS:
            change_columns.append(to_xrp(current).alias(f"{prefix}_value"))
            change_columns.append(
                absolute_percent_change(current, previous).alias(f"{prefix}_change")
            )
        change_columns.append(direction(current, previous).alias(f"{prefix}_direction"))
    return joined.withColumn("earlier", baseline).select(
        *snapshots.columns, *change_columns
    )


def collection_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tracked collections by market cap in every archived hour."""
    read = Inputs(spark, data_dir).read
    return rank_collections(read("collection_snapshots"), read("issuer_sheet"))


def collection_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day changes in prices, market cap and holders per collection and hour."""
    snapshots = Inputs(spark, data_dir).read("collection_snapshots")
    return with_day_changes(snapshots).drop(
        *snapshots.drop("hour_key", "issuer").columns
    )
