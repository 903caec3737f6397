"""Streaming floor prices and best bids.

A minimum can't be updated incrementally, because closing the cheapest offer raises it. Prices for
the keys affected by a micro-batch are therefore recomputed from a stored order book of open offers.
Offers on the exclusion list, or with a null ``offer_index``, are ignored.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.offers import is_open
from ledgerloom.market.prices import with_issuer_mid_price
from ledgerloom.sources.sheet import filter_by_tracked_issuers
from ledgerloom.storage.keyed import TableSpec, with_tombstones
from ledgerloom.storage.scratch import materialized
from ledgerloom.streaming.mirror import OfferMirror, build_mirror_spec
from ledgerloom.streaming.runtime import (
    CATCH_UP_TRIGGER,
    StreamingSummary,
    TriggerConfig,
    Streams,
)
from ledgerloom.summaries.burns import exclude_burned_tokens, with_burn_flags
from ledgerloom.summaries.prices import (
    PRICE_COLUMNS,
    price_rollup_aggs,
    best_price_aggs,
    with_ask_and_bid,
)
from ledgerloom.summaries.tables import (
    PRICED_FROM_BOOK,
    TOKEN_KEY,
    TOKEN_PRICES,
    build_backfill_marker,
)

_BEST_PRICE_COLUMNS = dict.fromkeys(PRICE_COLUMNS, "double")
LIVE_ISSUER_PRICES = TableSpec(
    "issuer_prices",
    ["issuer"],
    {"issuer": "string", **_BEST_PRICE_COLUMNS, "mid_price": "double"},
)

# Each issuer's offers are salted into buckets with partial price aggregates. A change recomputes
# one bucket and rolls the buckets up, so even the largest issuer's book is never fully scanned.
ISSUER_SALT_BUCKETS = 1024
_SALTED_ISSUER_KEY = ["issuer", "part"]
PARTIAL_ISSUER_PRICES = TableSpec(
    "issuer_part_prices",
    _SALTED_ISSUER_KEY,
    {"issuer": "string", "part": "int", **_BEST_PRICE_COLUMNS},
    [["issuer"]],
)

_BOOK_SIDE_COLUMNS = {"is_open": "boolean", "ask": "double", "bid": "double"}
TOKEN_BOOK = build_mirror_spec("token_price_book", TOKEN_KEY, **_BOOK_SIDE_COLUMNS)
ISSUER_BOOK = build_mirror_spec(
    "issuer_price_book", _SALTED_ISSUER_KEY, part="int", **_BOOK_SIDE_COLUMNS
)

EXCLUDED_OFFERS = TableSpec(
    "excluded_offers", ["offer_index"], {"offer_index": "string"}
)
BURNED_TOKENS = TableSpec("burned_tokens", TOKEN_KEY, {"nft_token_id": "string"})

_ALL_TOKENS = {PRICED_FROM_BOOK: "all tokens"}
_NAMED_TOKENS = {PRICED_FROM_BOOK: "tokens named by changes"}


def live_token_prices(streams: Streams, backfill: bool = True) -> StreamingSummary:
    """Build the stream that reprices changed tokens. ``backfill`` prices the rest once, at startup.

    Stored prices are recomputed first after a new export, or after a batch job has written them.
    When all tokens are in scope, a micro-batch that changes much of the order book triggers a
    single-pass full recompute. If changes are pending on the first run, the backfill and the first
    micro-batch share that pass.
    """
    warehouse = streams.warehouse
    exported_offers = _to_order_book_rows(
        streams.inputs.read("nft_offers").filter(is_open())
    )
    order_book = OfferMirror(
        warehouse.table(TOKEN_BOOK), exported_offers, streams.export_mark
    )
    prices_table = warehouse.table(TOKEN_PRICES)
    # A new order book holds just the export's open offers, so reading it skips the closed ones.
    exported_attrs = _get_exported_token_attributes(
        order_book.read() if order_book.is_only_export() else exported_offers
    )

    with prices_table.lock:
        price_all_tokens = backfill or prices_table.has_marks(_ALL_TOKENS)
        scope_markers = (
            _ALL_TOKENS | build_backfill_marker(streams.inputs)
            if price_all_tokens
            else _NAMED_TOKENS
        )
        markers = scope_markers | streams.export_mark
        if prices_table.is_blank():
            needs_refresh = price_all_tokens and not (
                order_book.is_only_export() and streams.has_rows("offer_changes")
            )
        else:
            needs_refresh = not prices_table.has_marks(markers)
        if needs_refresh:
            token_attrs = _get_stored_token_attributes(prices_table.read())
            if price_all_tokens:
                token_attrs = token_attrs.unionByName(
                    exported_attrs, allowMissingColumns=True
                )
            else:
                token_attrs = token_attrs.filter(F.isnotnull("first_change"))
            initial_prices = _recompute_prices(
                token_attrs, _filter_eligible_offers(order_book.read(), streams)
            )
            prices_table.put(
                with_burn_flags(warehouse, initial_prices, token_attrs), markers
            )

    def process_batch(changes: DataFrame, _batch_id: int) -> None:
        change_attrs = changes.selectExpr(
            *TOKEN_KEY, "(change_id, issuer, taxon) AS first_change"
        )

        def reprice_tokens(stored_prices: DataFrame, offers: DataFrame) -> DataFrame:
            token_attrs = _get_stored_token_attributes(stored_prices).unionByName(
                change_attrs, allowMissingColumns=True
            )
            if price_all_tokens and prices_table.is_blank():
                token_attrs = token_attrs.unionByName(
                    exported_attrs, allowMissingColumns=True
                )
            return _recompute_prices(
                token_attrs, _filter_eligible_offers(offers, streams)
            )

        with order_book.applying(changes) as change:
            if price_all_tokens and (prices_table.is_blank() or change.is_sweeping()):
                with prices_table.lock:
                    new_prices = reprice_tokens(prices_table.read(), change.read())
                    prices_table.reset(with_burn_flags(warehouse, new_prices), markers)
            else:
                affected_keys = changes.select(*TOKEN_KEY).union(
                    change.touched().select(*TOKEN_KEY)
                )
                with (
                    materialized(affected_keys.distinct()) as tokens,
                    prices_table.lock,
                ):
                    new_prices = reprice_tokens(
                        prices_table.rows_for(tokens),
                        change.rows_near(tokens, TOKEN_KEY),
                    )
                    prices_table.put(
                        with_burn_flags(warehouse, new_prices, tokens), markers
                    )

    return StreamingSummary(
        "token_prices", _read_order_book_changes(streams, TOKEN_BOOK), process_batch
    )


def live_issuer_prices(streams: Streams) -> StreamingSummary:
    """Price all tracked issuers, then build the stream that reprices those affected by changes.

    Issuers with no eligible offers left are deleted.
    """
    inputs = streams.inputs
    warehouse = streams.warehouse

    def compute_partial_prices(offers: DataFrame, burns: DataFrame) -> DataFrame:
        return (
            exclude_burned_tokens(_filter_eligible_offers(offers, streams), burns)
            .groupBy(*_SALTED_ISSUER_KEY)
            .agg(*best_price_aggs())
        )

    def roll_up_to_issuers(partial_prices: DataFrame) -> DataFrame:
        best_prices = partial_prices.groupBy("issuer").agg(*price_rollup_aggs())
        return with_issuer_mid_price(
            filter_by_tracked_issuers(best_prices, inputs.read("issuer_sheet"))
        )

    exported_offers = _to_order_book_rows(inputs.read("nft_offers").filter(is_open()))
    order_book = OfferMirror(
        warehouse.table(ISSUER_BOOK), exported_offers, streams.export_mark
    )
    partials_table = warehouse.table(PARTIAL_ISSUER_PRICES)
    prices_table = warehouse.table(LIVE_ISSUER_PRICES)
    if not prices_table.has_marks(streams.export_mark):
        all_partials = partials_table.reset(
            compute_partial_prices(order_book.read(), inputs.read("nft_burns"))
        )
        prices_table.reset(roll_up_to_issuers(all_partials), streams.export_mark)

    def process_batch(changes: DataFrame, _batch_id: int) -> None:
        burns_index = streams.indexed(
            "nft_burns", BURNED_TOKENS, _select_distinct_tokens
        )
        with (
            order_book.applying(changes) as change,
            materialized(
                change.touched().select(*_SALTED_ISSUER_KEY).dropna().distinct()
            ) as affected_keys,
            materialized(change.rows_for(affected_keys, _SALTED_ISSUER_KEY)) as offers,
        ):
            partials_table.put(
                with_tombstones(
                    compute_partial_prices(offers, burns_index.rows_for(offers)),
                    affected_keys,
                )
            )
            issuers = affected_keys.select("issuer").distinct()
            prices_table.put(
                with_tombstones(
                    roll_up_to_issuers(partials_table.rows_for(issuers, ["issuer"])),
                    issuers,
                )
            )

    return StreamingSummary(
        "issuer_prices", _read_order_book_changes(streams, ISSUER_BOOK), process_batch
    )


def price_summary_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Run the token price stream and return the prices of tokens seen in the change feed."""
    streams = Streams(spark, data_dir, out_dir, pace)
    streams.run(partial(live_token_prices, backfill=False))
    stored_prices = streams.warehouse.table(TOKEN_PRICES).read()
    changed_tokens = stored_prices.filter(F.isnotnull("first_change"))
    return changed_tokens.select(
        *TOKEN_KEY, "first_change.issuer", "first_change.taxon", *PRICE_COLUMNS
    )


def issuer_price_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Update each tracked issuer's floor, best bid and mid price per micro-batch, not hourly."""
    streams = Streams(spark, data_dir, out_dir, pace)
    streams.run(live_issuer_prices)
    return streams.warehouse.table(LIVE_ISSUER_PRICES).read()


def _to_order_book_rows(offers: DataFrame) -> DataFrame:
    salt = F.pmod(F.hash("tx_hash"), ISSUER_SALT_BUCKETS)
    return with_ask_and_bid(offers).withColumns({"is_open": is_open(), "part": salt})


def _read_order_book_changes(streams: Streams, book_spec: TableSpec) -> DataFrame:
    return _to_order_book_rows(streams.source("offer_changes")).select(
        *book_spec.columns
    )


def _select_distinct_tokens(rows: DataFrame) -> DataFrame:
    return rows.select(*TOKEN_KEY).distinct()


def _filter_eligible_offers(order_book: DataFrame, streams: Streams) -> DataFrame:
    def read_exclusion_list(_id_lists: DataFrame) -> DataFrame:
        return streams.inputs.listed("excluded_offers", "offer_index").distinct()

    exclusion_index = streams.indexed("id_lists", EXCLUDED_OFFERS, read_exclusion_list)
    return exclusion_index.unlisted(
        order_book.filter("is_open AND offer_index IS NOT NULL")
    )


def _get_exported_token_attributes(offers: DataFrame) -> DataFrame:
    project = F.expr(
        "struct(0 AS priority, min(issuer) AS issuer, min(taxon) AS taxon) AS project"
    )
    return offers.groupBy(*TOKEN_KEY).agg(project)


def _get_stored_token_attributes(stored_prices: DataFrame) -> DataFrame:
    project = (
        "IF(project_from_feed, NULL, struct(1 AS priority, issuer, taxon)) AS project"
    )
    return stored_prices.selectExpr(
        *TOKEN_KEY, "burn_offer_hash", "first_change", project
    )


def _recompute_prices(token_attrs: DataFrame, offers: DataFrame) -> DataFrame:
    """Return one summary row per token in ``token_attrs``, priced from ``offers``.

    Issuer and taxon come from the backfilled ``project``, falling back to ``first_change``.
    """
    project_columns = {
        name: F.expr(f"IF(project IS NULL, first_change.{name}, project.{name})")
        for name in ("issuer", "taxon")
    }
    return (
        token_attrs.unionByName(
            offers.select(*TOKEN_KEY, "ask", "bid"), allowMissingColumns=True
        )
        .groupBy(*TOKEN_KEY)
        .agg(
            F.min("project").alias("project"),
            F.min("first_change").alias("first_change"),
            F.max("burn_offer_hash").alias("burn_offer_hash"),
            *best_price_aggs(),
        )
        .filter("project IS NOT NULL OR first_change IS NOT NULL")
        .withColumns({**project_columns, "project_from_feed": F.isnull("project")})
    )
