"""Populate ``xrp_amount``, the amount in drops that every price and volume is computed from."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import (
    DROPS_PER_XRP,
    MONEY_TYPE,
    as_decimal,
    as_double,
)
from ledgerloom.functions.offers import is_issued_currency, is_accepted
from ledgerloom.functions.text import currency_code, ticker_key
from ledgerloom.functions.times import ledger_time
from ledgerloom.offers.quotes import parse_quotes, get_latest_quotes
from ledgerloom.offers.store import OfferStore
from ledgerloom.operators.asof import asof_join
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ordered import OrderedGroups
from ledgerloom.session import run_concurrently
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse

TICKER_KEY = ["request_key"]


def fill_native_amounts(offers: DataFrame) -> DataFrame:
    """Fill null ``xrp_amount`` from ``amount`` for XRP offers, flagging them in ``was_updated``."""
    return offers.withColumn(
        "was_updated", F.expr("xrp_amount IS NULL AND currency <=> ''")
    ).withColumn("xrp_amount", F.expr("IF(was_updated, amount, xrp_amount)"))


def get_pairs_to_quote(offers: DataFrame) -> DataFrame:
    """Count unconverted offers per currency and issuer, with the decoded code and ticker key."""
    return (
        offers.filter(_needs_conversion())
        .groupBy("currency", "amount_issuer")
        .agg(
            currency_code(F.col("currency")).alias("code"),
            _ticker_key().alias("request_key"),
            F.count("*").alias("offers"),
        )
    )


def convert_amounts(offers: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return unconverted offers in issued currencies, with their ``quote`` and value in ``drops``.

    Quotes are keyed by both currency and issuer, since anyone can issue a currency with any name.
    """
    pending_offers = offers.filter(_needs_conversion()).withColumn(
        "request_key", _ticker_key()
    )
    quoted_offers = lookup(
        pending_offers, quotes.select(*TICKER_KEY, "quote"), TICKER_KEY
    )
    return quoted_offers.withColumn(
        "drops", as_double(F.col("amount")) * F.col("quote") * DROPS_PER_XRP
    )


def convert_sale_amounts(
    offers: DataFrame, accepts: DataFrame, responses: DataFrame
) -> DataFrame:
    """Value each accepted offer in an issued currency at the latest quote as of its sale."""
    accepted_offers = offers.filter(is_issued_currency() & is_accepted()).select(
        "tx_hash",
        "currency",
        "amount",
        F.col("accept_offer_hash").alias("accept_hash"),
        _ticker_key().alias("request_key"),
    )
    sale_times = accepts.groupBy("accept_hash").agg(
        F.min(ledger_time()).alias("sold_at")
    )
    sales = lookup(accepted_offers, sale_times, ["accept_hash"], "inner").drop(
        "accept_hash"
    )
    quotes = parse_quotes(responses).select(
        *TICKER_KEY, F.unix_micros("fetched_at").alias("micros"), "response_id", "quote"
    )

    tickers = responses.filter(F.col("endpoint") == "ticker")
    ticker_groups = OrderedGroups(
        accepted_offers.select(*TICKER_KEY).union(tickers.select(*TICKER_KEY)),
        TICKER_KEY,
    )
    timestamped_sales = sales.withColumn(
        "micros", F.try_multiply("sold_at", F.lit(1_000_000))
    )
    amount = as_decimal(F.col("amount")).cast("double")
    return asof_join(
        timestamped_sales, quotes, ticker_groups, "micros", tie_breaker="response_id"
    ).select(
        "tx_hash",
        "currency",
        "sold_at",
        "response_id",
        "quote",
        (amount * F.col("quote") * DROPS_PER_XRP).alias("value_drops"),
    )


def native_amount_fill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill ``xrp_amount`` for offers priced in XRP, and store the offers."""
    store = OfferStore(Inputs(spark, data_dir), Warehouse(spark, out_dir))
    filled = fill_native_amounts(store.read())
    store.repair("xrp_amount", filled.filter("was_updated"))
    return filled.select(
        "offer_index", "tx_hash", "currency", "xrp_amount", "was_updated"
    )


def offer_amount_conversion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert offers in issued currencies at the latest quote, and store the offers.

    Offers without a quote stay unconverted for a later run, and their currency and issuer pairs
    are reported.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    store = OfferStore(inputs, warehouse)
    offers = store.read()
    quotes = materialize(
        get_latest_quotes(inputs.read("api_responses")).filter(F.isnotnull("quote"))
    )
    converted = convert_amounts(offers, quotes)

    drops = F.col("drops")
    drops_text = F.coalesce(
        drops.try_cast(MONEY_TYPE).cast("string"), drops.cast("string")
    )
    unquoted_pairs = lookup(
        get_pairs_to_quote(offers), quotes.select(*TICKER_KEY), TICKER_KEY, "anti"
    )
    run_concurrently(
        spark,
        lambda: store.repair(
            "xrp_amount", converted.withColumn("xrp_amount", drops_text)
        ),
        lambda: warehouse.report("pairs_without_quote", unquoted_pairs),
    )
    return converted.select(
        "offer_index",
        "tx_hash",
        "currency",
        "amount_issuer",
        "quote",
        drops.alias("xrp_amount"),
    )


def unpriced_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the currency and issuer pairs for which a quote has to be fetched."""
    return get_pairs_to_quote(Inputs(spark, data_dir).read("nft_offers"))


def sale_value_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value sales in issued currencies at the quote in effect at the time of sale."""
    read = Inputs(spark, data_dir).read
    return convert_sale_amounts(
        read("nft_offers"), read("nft_accepts"), read("api_responses")
    )


def _needs_conversion() -> Column:
    return is_issued_currency() & F.isnull("xrp_amount")


def _ticker_key() -> Column:
    return ticker_key(F.col("currency"), F.col("amount_issuer"))
