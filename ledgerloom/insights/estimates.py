"""Approximate distinct counts and quantiles using compact sketches that merge across groupings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import null_to_zero
from ledgerloom.functions.offers import is_accepted, offer_time, price_drops
from ledgerloom.functions.times import DAY, WEEK, floor_to, ledger_time, parse_hour
from ledgerloom.market.prices import PROJECT_KEY
from ledgerloom.market.token_lists import explode_entries
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.warehouse import Warehouse

# 2^14 registers give a standard error of 0.8% and use at most 16 KB per sketch.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

DAILY_SKETCHES_TABLE = "daily_account_sketches"


def estimate_holders(pages: DataFrame) -> DataFrame:
    """Count owned entries and estimate distinct holders per hour and issuer, with hourly totals.

    Market-wide totals have a null issuer. They use the union of the issuer sketches, so an owner
    of multiple collections is counted once.
    """
    per_issuer = (
        explode_entries(pages, "token_owner")
        .filter(F.isnotnull("token_owner"))
        .groupBy("hour_key", "issuer")
        .agg(
            F.count("*").alias("entries"),
            F.hll_sketch_agg("token_owner", HLL_PRECISION).alias("owners"),
        )
    )
    grouping_sets = [["hour_key", "issuer"], ["hour_key"]]
    return per_issuer.groupingSets(grouping_sets, "hour_key", "issuer").agg(
        F.sum("entries").alias("entries"),
        F.hll_sketch_estimate(F.hll_union_agg("owners")).alias("holders"),
    )


def build_daily_sketches(offers: DataFrame, *transactions: DataFrame) -> DataFrame:
    """Aggregate events per UTC day into a count (``acts``) and an HLL sketch of ``accounts``."""
    events = offers.select("account", offer_time().alias("time"))
    for table in transactions:
        events = events.unionByName(
            table.select("account", ledger_time().alias("time"))
        )
    daily_sketches = events.groupBy(
        floor_to(F.col("time"), DAY).alias("day_start")
    ).agg(
        F.count("time").alias("acts"),
        F.hll_sketch_agg("account", HLL_PRECISION).alias("accounts"),
    )
    return daily_sketches.filter(F.col("acts") > 0)


def estimate_active_accounts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day active accounts from ``build_daily_sketches`` output."""
    day = F.col("day_start")
    exploded = daily_sketches.withColumn(
        "week_end", F.explode(F.sequence(day, day + WEEK - DAY, F.lit(DAY)))
    )
    is_last_day = day == F.col("week_end")
    weekly = exploded.groupBy("week_end").agg(
        F.max(F.when(is_last_day, F.col("acts"))).alias("acts"),
        F.max(F.when(is_last_day, F.hll_sketch_estimate("accounts"))).alias(
            "day_accounts"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("week_accounts"),
    )
    return weekly.filter(F.isnotnull("acts")).withColumnRenamed("week_end", "day_start")


def compute_sale_quantiles(offers: DataFrame) -> DataFrame:
    """Return the count and p10, p50 and p90 price of each project's accepted offers above 0."""
    sales = (
        offers.filter(is_accepted())
        .withColumn("price", price_drops())
        .filter("price > 0")
    )
    quantiles = F.percentile_approx(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = [
        F.col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)
    ]
    return (
        sales.groupBy(*PROJECT_KEY)
        .agg(F.count("*").alias("offers"), quantiles.alias("quantiles"))
        .select(*PROJECT_KEY, "offers", *quantile_columns)
    )


def approx_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly distinct holders for each issuer and for the whole market."""
    return estimate_holders(Inputs(spark, data_dir).read("token_dumps"))


def approx_active_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily account sketches and estimate daily and weekly active accounts."""
    read = Inputs(spark, data_dir).read
    daily_sketches = build_daily_sketches(
        *map(read, ("nft_offers", "nft_accepts", "nft_cancels", "nft_burns"))
    )
    return estimate_active_accounts(
        Warehouse(spark, out_dir).dataset(DAILY_SKETCHES_TABLE).replace(daily_sketches)
    )


def find_active_accounts(
    spark: SparkSession, out_dir: str, first_day: str, last_day: str
) -> DataFrame:
    """Estimate active accounts for an inclusive ``YYYY-MM-DD`` date range from stored sketches."""
    daily_sketches = Warehouse(spark, out_dir).dataset(DAILY_SKETCHES_TABLE).read()
    start = parse_hour(f"{first_day}-00")
    end = parse_hour(f"{last_day}-00")
    return daily_sketches.filter(F.col("day_start").between(start, end)).agg(
        null_to_zero(F.sum("acts")).alias("acts"),
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("accounts"),
    )


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each project's p10, p50 and p90 sale price, in drops."""
    return compute_sale_quantiles(Inputs(spark, data_dir).read("nft_offers"))
