"""Graph analytics on the network of trades between accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.graphs import connected_components, page_rank
from ledgerloom.operators.joins import lookup
from ledgerloom.ownership.transfers import read_transfers
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.scratch import materialize

DAMPING = 0.85


def find_trading_clusters(transfers_df: DataFrame) -> DataFrame:
    """Assign each account to its connected component, identified by its smallest account id."""
    edges_df = materialize(
        transfers_df.groupBy("buyer", "seller").count().toDF("src", "dst", "trades")
    )
    components_df = connected_components(edges_df)
    purchases_df = edges_df.groupBy(F.col("src").alias("node")).agg(
        F.sum("trades").alias("trades")
    )
    clusters_df = (
        components_df.join(purchases_df, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("cluster_id"),
            F.count("*").alias("cluster_accounts"),
            F.sum("trades").alias("cluster_transfers"),
        )
    )
    account_clusters_df = lookup(components_df, clusters_df, ["component"], "inner")
    return account_clusters_df.drop("component").withColumnRenamed("node", "account")


def compute_trader_pagerank(transfers_df: DataFrame, iterations: int) -> DataFrame:
    """Compute PageRank over buyer-to-seller edges, excluding self-trades."""
    edges_df = transfers_df.filter("buyer <> seller").selectExpr(
        "buyer AS src", "seller AS dst"
    )
    return page_rank(edges_df, iterations, DAMPING).selectExpr(
        "node AS account", "score", "outgoing AS bought", "incoming AS sold"
    )


def trader_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts connected by trades to detect groups that trade only among themselves."""
    return find_trading_clusters(read_transfers(Inputs(spark, data_dir)))


def trader_rank(spark: SparkSession, data_dir: str, iterations: int = 20) -> DataFrame:
    """Score each account's centrality in the trade graph with PageRank."""
    return compute_trader_pagerank(read_transfers(Inputs(spark, data_dir)), iterations)
