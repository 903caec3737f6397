"""Cluster traders into segments, such as bots, dealers and collectors, with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.offers import is_accepted, is_cancelled
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse

ACTIVITY_COLUMNS = ["asks", "bids", "accepted", "cancelled", "issuers"]
SEED = 7


def aggregate_trading_activity(offers_df: DataFrame) -> DataFrame:
    """Count each account's distinct asks, bids, accepted and cancelled offers, and issuers."""
    conditions = {
        "asks": F.col("is_sell_offer"),
        "bids": ~F.col("is_sell_offer"),
        "accepted": is_accepted(),
        "cancelled": is_cancelled(),
    }
    offer_counts_df = (
        offers_df.groupBy("account", "tx_hash")
        .agg(
            *[
                F.bool_or(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .groupBy("account")
        .agg(*[F.count_if(name).alias(name) for name in conditions])
    )
    issuer_counts_df = offers_df.groupBy("account").agg(
        F.count_distinct("issuer").alias("issuers")
    )
    return offer_counts_df.join(issuer_counts_df, "account")


def with_segments(activity_df: DataFrame, segments: int) -> DataFrame:
    """Add each account's ``segment`` by clustering its log-transformed activity counts.

    Many accounts have identical counts, so k-means runs on the distinct points, weighted by their
    number of accounts. This optimises the same objective on far fewer rows.
    """
    features = array_to_vector(F.array(*[F.log1p(name) for name in ACTIVITY_COLUMNS]))
    points_df = materialize(
        activity_df.groupBy(*ACTIVITY_COLUMNS)
        .count()
        .sortWithinPartitions(*ACTIVITY_COLUMNS)
    )
    if points_df.count() < 2:
        return activity_df.withColumn("segment", F.lit(0))
    kmeans = KMeans(k=segments, seed=SEED, maxIter=50, tol=1e-2, weightCol="count")
    model = kmeans.fit(points_df.withColumn("features", features))
    predictions_df = model.transform(activity_df.withColumn("features", features))
    return predictions_df.select(
        *activity_df.columns, F.col("prediction").alias("segment")
    )


def summarise_segments(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's number of ``accounts`` and its centroid (``centre``) in log1p space."""
    centroid = F.struct(
        *[F.avg(F.log1p(name)).alias(name) for name in ACTIVITY_COLUMNS]
    )
    return segmented_df.groupBy("segment").agg(
        F.count("*").alias("accounts"), centroid.alias("centre")
    )


def trader_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, segments: int = 5
) -> DataFrame:
    """Segment accounts by trading activity and write each segment's size and centroid."""
    activity_df = materialize(
        aggregate_trading_activity(Inputs(spark, data_dir).read("nft_offers"))
    )
    segmented_df = with_segments(activity_df, segments)
    Warehouse(spark, out_dir).export("trader_segments").replace(
        summarise_segments(segmented_df)
    )
    return segmented_df
