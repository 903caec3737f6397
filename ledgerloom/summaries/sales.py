"""Sale counts. A sale is an accept that references a known offer; accepts are not deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.offers import accepted_offer_index
from ledgerloom.functions.times import ledger_time
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.picks import nulls_last_sort_key
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.summaries.tables import TOKEN_KEY, TOKEN_SALES, check_table_ownership

SALES_SUMMARY_COLUMNS = [*TOKEN_KEY, "issuer", "taxon", "sale_count"]


def count_accepts_per_offer(accepts: DataFrame, *extra_keys: Column) -> DataFrame:
    """Count accepts per ``offer_index``. Pre-aggregating avoids join skew on hot keys."""
    return (
        accepts.withColumn("offer_index", accepted_offer_index())
        .filter(F.isnotnull("offer_index"))
        .groupBy("offer_index", *extra_keys)
        .agg(
            F.count("*").alias("sale_count"), F.max(ledger_time()).alias("last_sale_at")
        )
    )


def filter_known_offers(accept_counts: DataFrame, offers: DataFrame) -> DataFrame:
    """Filter the output of ``count_accepts_per_offer`` to indexes present in ``offers``."""
    return accept_counts.join(
        offers.select("offer_index").distinct(), "offer_index", "semi"
    )


def count_token_sales(accepts: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the project and sale count of each token with sales.

    If several offers share an index, its sales are attributed to the lowest (token, issuer, taxon).
    """
    offer_attrs = offers.select("offer_index", *TOKEN_KEY, "issuer", "taxon")
    offer_sales = (
        lookup(offer_attrs, count_accepts_per_offer(accepts), ["offer_index"], "inner")
        .groupBy("offer_index", "sale_count")
        .agg(F.min(nulls_last_sort_key(*TOKEN_KEY, "issuer", "taxon")).alias("sold"))
    )
    return sum_sales_by_token(offer_sales.select("sold.*", "sale_count"))


def sum_sales_by_token(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum partial counts into one row per token, keeping the minimum issuer and taxon."""
    return counts.groupBy(*TOKEN_KEY).agg(
        F.min("issuer").alias("issuer"),
        F.min("taxon").alias("taxon"),
        F.sum("sale_count").alias("sale_count"),
        *extra_aggs,
    )


def token_sales_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the per-token sale counts from all accepts, preserving burn flags.

    Fails if a stream owns the table, because the stream would then double count some accepts.
    """
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, out_dir).table(TOKEN_SALES)
    check_table_ownership(table)
    sales = count_token_sales(inputs.read("nft_accepts"), inputs.read("nft_offers"))
    flagged_sales = sales.join(
        table.read().select(*TOKEN_KEY, "burn_offer_hash"), TOKEN_KEY, "left"
    )
    return table.reset(flagged_sales).select(*SALES_SUMMARY_COLUMNS)
