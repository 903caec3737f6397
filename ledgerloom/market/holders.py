"""Top holders, holder overlap and portfolio values, computed from the token lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import null_to_zero, to_xrp
from ledgerloom.market.prices import PROJECT_KEY, aggregate_prices
from ledgerloom.market.token_lists import explode_entries, read_pages_for_hour
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.overlaps import find_most_similar_sets
from ledgerloom.operators.picks import top_per_key
from ledgerloom.settings import RUN_HOUR
from ledgerloom.sources.inputs import Inputs


def find_top_holders(pages: DataFrame, count: int) -> DataFrame:
    """Return each issuer's top ``count`` owners by distinct tokens, with their share of supply."""
    holdings = explode_entries(
        pages.select("issuer", "nfts"), "nft_token_id", "token_owner"
    )
    token_count = F.count_distinct("nft_token_id")
    supply = holdings.groupBy("issuer").agg(token_count.alias("supply"))
    owner_counts = (
        holdings.filter(F.isnotnull("token_owner"))
        .groupBy("issuer", "token_owner")
        .agg(token_count.alias("tokens"))
    )
    order_by = [F.desc("tokens"), "token_owner"]
    supply_share = (F.col("tokens") / F.col("supply")).alias("supply_share")
    return (
        top_per_key(owner_counts, ["issuer"], order_by, count, "holder_rank")
        .join(supply, "issuer")
        .select("issuer", "holder_rank", "token_owner", "tokens", supply_share)
    )


def compute_portfolio_values(
    pages: DataFrame, offers: DataFrame, burns: DataFrame
) -> DataFrame:
    """Value each owner's holdings at their project's floor price, where one exists."""
    floors = aggregate_prices(offers.filter("is_sell_offer"), burns, PROJECT_KEY).drop(
        "max_buy_offer"
    )
    holdings = (
        explode_entries(
            pages.select("nfts"), "nft_token_id", "token_owner", *PROJECT_KEY
        )
        .filter(F.isnotnull("token_owner"))
        .distinct()
    )
    return (
        lookup(holdings, floors, PROJECT_KEY)
        .groupBy(F.col("token_owner").alias("account"))
        .agg(
            F.count("*").alias("holdings"),
            F.count("floor_price").alias("priced_holdings"),
            to_xrp(null_to_zero(F.sum("floor_price"))).alias("value_xrp"),
        )
    )


def find_similar_issuers(pages: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` most similar issuers for each issuer, by holder overlap.

    ``similarity`` is the Jaccard index of the two holder sets. All holders are counted, including
    the issuer itself and dealers active in thousands of collections. Ties are broken by issuer,
    in ascending byte order.
    """
    issuer_holders = explode_entries(
        pages.select("issuer", "nfts"), "token_owner"
    ).toDF("name", "member")
    return find_most_similar_sets(issuer_holders, count).toDF(
        "issuer", "related_rank", "related_issuer", "shared_holders", "similarity"
    )


def top_holders(
    spark: SparkSession, data_dir: str, hour: str = RUN_HOUR, count: int = 10
) -> DataFrame:
    """List each issuer's largest holders, to show how concentrated its ownership is."""
    return find_top_holders(read_pages_for_hour(Inputs(spark, data_dir), hour), count)


def related_collections(
    spark: SparkSession, data_dir: str, hour: str = RUN_HOUR, count: int = 10
) -> DataFrame:
    """List the collections that share holders with each issuer, for recommendations on its page."""
    return find_similar_issuers(
        read_pages_for_hour(Inputs(spark, data_dir), hour), count
    )


def account_portfolio_value(
    spark: SparkSession, data_dir: str, hour: str = RUN_HOUR
) -> DataFrame:
    """Compute every account's portfolio value, in XRP."""
    inputs = Inputs(spark, data_dir)
    pages = read_pages_for_hour(inputs, hour)
    return compute_portfolio_values(
        pages, inputs.read("nft_offers"), inputs.read("nft_burns")
    )
