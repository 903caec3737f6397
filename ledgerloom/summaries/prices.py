"""Floor price and best bid per token, in drops."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.offers import is_open, price_drops
from ledgerloom.offers.changes import get_current_offers
from ledgerloom.operators.joins import flag_matches
from ledgerloom.session import run_concurrently
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.summaries.projects import token_project_aggs, store_and_report_conflicts
from ledgerloom.summaries.tables import (
    PRICED_FROM_BOOK,
    TOKEN_KEY,
    TOKEN_PRICES,
    build_backfill_marker,
    ensure_backfilled,
)

PRICE_COLUMNS = ["floor_price", "max_buy_offer"]
PRICE_SUMMARY_COLUMNS = [*TOKEN_KEY, "issuer", "taxon", *PRICE_COLUMNS]


def with_ask_and_bid(offers: DataFrame, counts: Column | None = None) -> DataFrame:
    """Add each offer's amount as ``ask`` or ``bid``. Both are null where ``counts`` is false.

    A zero-amount sell offer is a gift, so it has no ask. A zero-amount bid is still valid.
    """
    price = price_drops() if counts is None else F.when(counts, price_drops())
    side_columns = {
        "ask": F.expr("IF(is_sell_offer AND price <> 0, price, NULL)"),
        "bid": F.expr("IF(is_sell_offer, NULL, price)"),
    }
    return offers.withColumn("price", price).withColumns(side_columns).drop("price")


def best_price_aggs() -> list[Column]:
    """Return aggregates for ``floor_price`` (lowest ask) and ``max_buy_offer`` (highest bid)."""
    return [F.min("ask").alias("floor_price"), F.max("bid").alias("max_buy_offer")]


def price_rollup_aggs() -> list[Column]:
    """Return aggregates that roll ``floor_price`` and ``max_buy_offer`` up to a coarser grain."""
    floor_col, bid_col = PRICE_COLUMNS
    return [F.min(floor_col).alias(floor_col), F.max(bid_col).alias(bid_col)]


def token_prices(offers: DataFrame) -> DataFrame:
    """Return the project, floor price and best bid of each token with an open offer."""
    quotes = with_ask_and_bid(offers.filter(is_open()))
    return quotes.groupBy(*TOKEN_KEY).agg(*token_project_aggs(), *best_price_aggs())


def with_exclusion_flag(offers: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Add ``is_barred``: true if ``offer_index`` is in ``exclusions``, or null and so uncheckable."""
    flagged_offers = flag_matches(offers, exclusions, ["offer_index"], "is_barred")
    return flagged_offers.withColumn(
        "is_barred", F.expr("is_barred OR offer_index IS NULL")
    )


def compute_prices_with_exclusions(
    offers: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Price each token from its eligible open offers, and count the eligible and excluded ones."""
    is_eligible = ~F.col("is_barred")
    return (
        with_ask_and_bid(
            with_exclusion_flag(offers.filter(is_open()), exclusions), is_eligible
        )
        .groupBy(*TOKEN_KEY)
        .agg(
            *best_price_aggs(),
            F.count_if(is_eligible).alias("open_offers"),
            F.count_if("is_barred").alias("barred_offers"),
        )
    )


def store_prices(warehouse: Warehouse, marks: dict[str, str], fresh: DataFrame) -> None:
    """Upsert all token prices. Stored tokens with no open offers left get null prices."""
    table = warehouse.table(TOKEN_PRICES)
    stale_tokens = table.read().select(*TOKEN_KEY).join(fresh, TOKEN_KEY, "anti")
    all_tokens = fresh.unionByName(stale_tokens, allowMissingColumns=True)
    table.upsert(all_tokens, PRICE_COLUMNS, {**marks, PRICED_FROM_BOOK: None})


def token_price_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the price summary from all open offers and upsert it into the stored table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    write_fn = partial(store_prices, warehouse, build_backfill_marker(inputs))
    prices = store_and_report_conflicts(
        warehouse, TOKEN_PRICES, token_prices(inputs.read("nft_offers")), write_fn
    )
    return prices.select(*PRICE_SUMMARY_COLUMNS)


def token_price_excluding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token prices ignoring offers on the exclusion list, and count the excluded offers."""
    inputs = Inputs(spark, data_dir)
    exclusions = inputs.listed("excluded_offers", "offer_index")
    return compute_prices_with_exclusions(inputs.read("nft_offers"), exclusions)


def price_summary_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert current offer prices into the summary table and return each token's merge outcome.

    Existing tokens are ``updated``: their prices are overwritten, even with nulls, and their
    project is preserved. New tokens are ``inserted``. Tokens with no open offers left are ``kept``
    unchanged. If the table was never backfilled, it is first backfilled from the exported offers.
    """
    inputs = Inputs(spark, data_dir)
    offers = inputs.read("nft_offers")
    table = Warehouse(spark, out_dir).table(TOKEN_PRICES)
    previous_prices, new_prices = run_concurrently(
        spark,
        lambda: ensure_backfilled(table, inputs, token_prices),
        lambda: materialize(
            token_prices(
                get_current_offers(offers, inputs.read("offer_changes"))
            ).select(PRICE_SUMMARY_COLUMNS)
        ),
    )
    table.upsert(new_prices, PRICE_COLUMNS, {PRICED_FROM_BOOK: None})

    outcome = F.expr(
        "CASE WHEN is_fresh IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END"
    )
    return (
        table.read()
        .join(
            previous_prices.select(*TOKEN_KEY, F.lit(True).alias("was_stored")),
            TOKEN_KEY,
            "left",
        )
        .join(
            new_prices.select(*TOKEN_KEY, F.lit(True).alias("is_fresh")),
            TOKEN_KEY,
            "left",
        )
        .select(*PRICE_SUMMARY_COLUMNS, outcome.alias("outcome"))
    )
