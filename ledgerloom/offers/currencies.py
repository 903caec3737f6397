"""The registry of currencies used in offers. Each currency maps to its first-seen issuer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import as_decimal, as_integer
from ledgerloom.functions.offers import is_issued_currency
from ledgerloom.functions.text import currency_code, ticker_key
from ledgerloom.functions.times import parse_hour
from ledgerloom.offers.quotes import get_latest_quotes
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.picks import nulls_last_sort_key
from ledgerloom.session import run_concurrently
from ledgerloom.settings import RUN_HOUR
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.keyed import TableSpec
from ledgerloom.storage.warehouse import Warehouse

RATE_TYPE = "decimal(12,4)"

# first_change_id is set only for currencies that came from the change feed rather than the export.
CURRENCIES = TableSpec(
    "currencies",
    ["currency"],
    {
        "currency": "string",
        "issuer": "string",
        "xrp_amount": RATE_TYPE,
        "last_updated": "bigint",
        "first_change_id": "bigint",
    },
)


def extract_offer_currencies(offers: DataFrame) -> DataFrame:
    """Return each issued currency with the ``issuer`` from its earliest offer."""
    issued_offers = offers.filter(is_issued_currency()).withColumn(
        "date", as_integer(F.col("ledger_date"))
    )
    earliest_offer = F.min(nulls_last_sort_key("date", "offer_index", "amount_issuer"))
    return issued_offers.groupBy("currency").agg(
        earliest_offer["amount_issuer"].alias("issuer")
    )


def get_currency_rates(registry: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each registered currency's latest ``rate`` in XRP; null if missing or out of range."""
    join_key = ticker_key(F.col("currency"), F.col("issuer")).alias("request_key")
    quotes = get_latest_quotes(responses).select(
        "request_key", as_decimal(F.col("quote_text"), RATE_TYPE).alias("rate")
    )
    return lookup(
        registry.select("currency", "issuer", join_key), quotes, ["request_key"]
    )


def currency_price_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, hour: str = RUN_HOUR
) -> DataFrame:
    """Register new currencies, then update every price from the latest quote, defaulting to 0."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    registry = warehouse.table(CURRENCIES)
    default_price = F.lit(0).cast(RATE_TYPE)
    run_time = F.lit(parse_hour(hour))

    currencies = extract_offer_currencies(inputs.read("nft_offers"))
    registry.insert_missing(
        currencies.withColumns({"xrp_amount": default_price, "last_updated": run_time})
    )

    rates = get_currency_rates(registry.read(), inputs.read("api_responses"))
    prices = rates.withColumns(
        {"xrp_amount": F.coalesce("rate", default_price), "last_updated": run_time}
    )
    run_concurrently(
        spark,
        lambda: registry.update(prices, ["xrp_amount", "last_updated"]),
        lambda: warehouse.report(
            "failed_quotes", rates.filter(F.isnull("rate")).drop("rate")
        ),
    )
    code = currency_code(F.col("currency")).alias("code")
    return registry.read().select(
        "currency", "issuer", code, "xrp_amount", "last_updated"
    )
