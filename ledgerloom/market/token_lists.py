"""Fetched token lists: the tokens minted by each issuer, and their owners.

Lists arrive in pages of bounded size. Pages are never merged into a single row per issuer.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import null_to_zero
from ledgerloom.operators.joins import lookup
from ledgerloom.session import run_concurrently
from ledgerloom.settings import RUN_HOUR
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.sheet import get_tracked_issuers
from ledgerloom.storage.warehouse import Warehouse

TOKEN_LISTS = "token_lists"
SUPPLY = "supply"

_ENTRY_FIELDS = (
    "nft_token_id",
    "token_owner",
    "taxon",
    "token_sequence",
    "transfer_fee",
    "flags",
    "uri",
)


def read_pages_for_hour(inputs: Inputs, hour: str) -> DataFrame:
    """Read all token list pages fetched for the given hour."""
    return inputs.read("token_dumps").filter(F.col("hour_key") == hour)


def explode_entries(pages: DataFrame, *fields: str) -> DataFrame:
    """Explode pages to one row per entry, with the page columns followed by ``fields``.

    A field replaces any page column of the same name. Fields are selected before exploding so
    that the Parquet scan can prune the other nested columns.
    """
    page_columns = [name for name in pages.columns if name not in ("nfts", *fields)]
    projected = pages.select(
        *page_columns, *[F.col(f"nfts.{name}").alias(name) for name in fields]
    )
    return projected.select(*page_columns, F.inline(F.arrays_zip(*fields)))


def filter_tracked_pages(pages: DataFrame, sheet: DataFrame) -> DataFrame:
    """Filter pages to tracked issuers and add each issuer's ``tracked_taxon``."""
    tracked_issuers = get_tracked_issuers(sheet).select("issuer", "tracked_taxon")
    return lookup(pages, tracked_issuers, ["issuer"], "inner")


def explode_tracked_entries(
    pages: DataFrame, sheet: DataFrame, *fields: str
) -> DataFrame:
    """Explode the entries of tracked issuers, filtered to the sheet's taxon where one is set."""
    entries = explode_entries(
        filter_tracked_pages(pages, sheet), *dict.fromkeys((*fields, "taxon"))
    )
    tracked_entries = entries.filter("tracked_taxon IS NULL OR taxon = tracked_taxon")
    return tracked_entries.select("hour_key", "issuer", *fields)


def filter_tracked_lists(pages: DataFrame, sheet: DataFrame) -> DataFrame:
    """Apply the same filter as ``explode_tracked_entries``, keeping entries nested in their pages."""
    filter_expr = (
        "filter(nfts, entry -> tracked_taxon IS NULL OR entry.taxon = tracked_taxon)"
    )
    return filter_tracked_pages(pages, sheet).selectExpr(
        "issuer", "page_id", f"coalesce({filter_expr}, array()) AS nfts"
    )


def compute_issuer_holdings(pages: DataFrame, sheet: DataFrame) -> DataFrame:
    """Compute supply, circulation, holders and tokens held for every tracked issuer.

    Issuers without a token list get zeros. A token is in circulation if it has an owner other than
    its issuer (case-insensitive). The distinct holder count is case-sensitive and includes the
    issuer.
    """
    owner_counts = (
        explode_tracked_entries(pages, sheet, "token_owner")
        .groupBy("issuer", "token_owner")
        .count()
    )
    is_circulating = F.lower("token_owner") != F.lower("issuer")
    totals = owner_counts.groupBy("issuer").agg(
        F.sum("count").alias("supply"),
        F.sum(F.when(is_circulating, F.col("count"))).alias("circulation"),
        F.count("token_owner").alias("holders"),
    )
    metrics = [
        null_to_zero(name).alias(name) for name in ("supply", "circulation", "holders")
    ]
    return (
        get_tracked_issuers(sheet)
        .join(totals, "issuer", "left")
        .select("issuer", *metrics)
        .withColumn("tokens_held", F.col("supply") - F.col("circulation"))
    )


def collect_issuer_taxons(pages: DataFrame, sheet: DataFrame) -> DataFrame:
    """Collect each tracked issuer's distinct taxons in ascending order, including untracked ones."""
    distinct_taxons = (
        explode_entries(pages, "taxon").select("issuer", "taxon").distinct()
    )
    taxon_lists = distinct_taxons.groupBy("issuer").agg(
        F.sort_array(F.collect_list("taxon")).alias("taxons")
    )
    return (
        get_tracked_issuers(sheet)
        .join(taxon_lists, "issuer", "left")
        .select("issuer", F.coalesce("taxons", F.array()).alias("taxons"))
    )


def diff_token_lists(pages: DataFrame) -> DataFrame:
    """Find tokens that were added, removed or transferred between an issuer's consecutive lists.

    Every page is used in up to two comparisons, once as the new list and once as the old, so a
    single aggregation by token replaces a full outer self-join.
    """
    valid_pages = pages.filter(F.isnotnull("nfts.nft_token_id"))
    issuer_window = Window.partitionBy("issuer").orderBy("hour_key")
    adjacent_hours = (
        valid_pages.select("issuer", "hour_key")
        .distinct()
        .withColumn("before", F.lag("hour_key").over(issuer_window))
        .withColumn("after", F.lead("hour_key").over(issuer_window))
    )
    hour_pairs = adjacent_hours.selectExpr(
        "issuer",
        "hour_key",
        "stack(2, before, hour_key, true, hour_key, after, false) AS (old_hour, new_hour, is_new)",
    ).filter("old_hour IS NOT NULL AND new_hour IS NOT NULL")

    paired_pages = lookup(valid_pages, hour_pairs, ["issuer", "hour_key"], "inner")
    tokens = (
        explode_entries(paired_pages, "nft_token_id", "token_owner")
        .groupBy("issuer", "new_hour", "old_hour", "nft_token_id")
        .agg(
            F.expr("bool_and(is_new) AS only_new"),
            F.expr("bool_and(NOT is_new) AS only_old"),
            F.expr("min(IF(is_new, NULL, token_owner)) AS old_owner"),
            F.expr("min(IF(is_new, token_owner, NULL)) AS new_owner"),
        )
    )
    change_type = (
        F.when(F.col("only_new"), "appeared")
        .when(F.col("only_old"), "vanished")
        .when(F.lower("old_owner") != F.lower("new_owner"), "moved")
    )
    return tokens.select(
        "issuer",
        F.col("new_hour").alias("hour_key"),
        F.col("old_hour").alias("previous_hour_key"),
        "nft_token_id",
        change_type.alias("kind"),
        "old_owner",
        "new_owner",
    ).filter(F.isnotnull("kind"))


def token_holdings_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, hour: str = RUN_HOUR
) -> DataFrame:
    """Store the hour's tracked token lists, and publish each issuer's supply and holders."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    pages = read_pages_for_hour(inputs, hour)
    sheet = inputs.read("issuer_sheet")
    list_history = warehouse.history(TOKEN_LISTS)
    holdings, _ = run_concurrently(
        spark,
        lambda: warehouse.publish_with_history(
            SUPPLY, hour, compute_issuer_holdings(pages, sheet)
        ),
        lambda: list_history.replace_hour_by_key(
            hour, filter_tracked_lists(pages, sheet), "issuer"
        ),
    )
    return holdings


def issuer_taxon_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, hour: str = RUN_HOUR
) -> DataFrame:
    """Publish the taxons that each tracked issuer uses."""
    inputs = Inputs(spark, data_dir)
    taxons = collect_issuer_taxons(
        read_pages_for_hour(inputs, hour), inputs.read("issuer_sheet")
    )
    return Warehouse(spark, out_dir).latest("taxons").publish(hour, taxons)


def issuer_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the token lists of all tracked issuers and hours."""
    read = Inputs(spark, data_dir).read
    return explode_tracked_entries(
        read("token_dumps"), read("issuer_sheet"), *_ENTRY_FIELDS
    )


def find_issuer_tokens(
    spark: SparkSession, data_dir: str, issuer: str, hour: str
) -> DataFrame:
    """Return a tracked issuer's tokens for one hour. Both filters push down to the Parquet scan."""
    predicate = (F.col("issuer") == issuer) & (F.col("hour_key") == hour)
    return issuer_tokens(spark, data_dir).filter(predicate)


def find_token_list(
    spark: SparkSession, out_dir: str, issuer: str, hour: str
) -> DataFrame:
    """Return the stored pages of an issuer's token list for one hour."""
    return Warehouse(spark, out_dir).history(TOKEN_LISTS).find(hour, "issuer", issuer)


def project_token_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every fetched token with a non-null taxon, along with its entry-level issuer and URI."""
    pages = Inputs(spark, data_dir).read("token_dumps").select("nfts")
    entries = explode_entries(pages, "nft_token_id", "issuer", "uri", "taxon")
    return entries.filter(F.isnotnull("taxon")).distinct()


def token_dump_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the consecutive token lists of every issuer."""
    return diff_token_lists(Inputs(spark, data_dir).read("token_dumps"))
