"""Streaming sale counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.offers import accepted_offer_index
from ledgerloom.functions.times import HOUR, floor_to, ledger_time
from ledgerloom.operators.hashes import pack_hashes, unpack_hashes
from ledgerloom.operators.joins import lookup, matching, split_by_bloom_filter
from ledgerloom.operators.picks import nulls_last_sort_key
from ledgerloom.storage.keyed import TOMBSTONE_COLUMN, TableSpec
from ledgerloom.storage.scratch import materialized
from ledgerloom.streaming.mirror import MIRROR_COLUMNS, OfferMirror, build_mirror_spec
from ledgerloom.streaming.runtime import (
    CATCH_UP_TRIGGER,
    IdempotentBatchWriter,
    StreamingSummary,
    TriggerConfig,
    Streams,
)
from ledgerloom.summaries.burns import with_burn_flags
from ledgerloom.summaries.sales import (
    SALES_SUMMARY_COLUMNS,
    count_accepts_per_offer,
    sum_sales_by_token,
    count_token_sales,
)
from ledgerloom.summaries.tables import (
    COUNTED_BY,
    TOKEN_KEY,
    TOKEN_SALES,
    check_table_ownership,
)

HOURLY_SALES = TableSpec(
    "hourly_sales",
    ["issuer", "hour_start"],
    {
        "issuer": "string",
        "hour_start": "bigint",
        "sale_count": "bigint",
        "running_total": "bigint",
    },
    lookups=[["issuer"]],
)

# Accept counts per offer index, including offers that haven't arrived yet.
OFFER_ACCEPTS = TableSpec(
    "offer_accepts", ["offer_index"], {"offer_index": "string", "sale_count": "bigint"}
)
CURRENT_OFFERS = build_mirror_spec("current_offers", TOKEN_KEY, ["offer_index"])

# Exported offers deduplicated by index, keeping the lowest (token, issuer, taxon) and lowest issuer.
EXPORTED_OFFERS = TableSpec(
    "exported_offers",
    ["offer_index"],
    {
        "offer_index": "string",
        "nft_token_id": "string",
        "issuer": "string",
        "taxon": "bigint",
        "lowest_issuer": "string",
    },
)

_TOKEN_SALES_STREAM = "token_sales_stream"
_LEDGER_SUMMARIES_STREAM = "ledger_summaries_stream"


def live_token_sales(streams: Streams) -> StreamingSummary:
    """Build the stream that adds each accept of an exported offer to its token's sale count."""
    warehouse = streams.warehouse
    sales_table = warehouse.table(TOKEN_SALES)
    batch_writer = IdempotentBatchWriter(sales_table, "token_sales")
    check_table_ownership(sales_table, _TOKEN_SALES_STREAM)
    if not batch_writer.has_begun():
        # The stream reads the feed from the start, so clear backfilled rows to avoid double counting.
        sales_table.reset(
            None, {**batch_writer.marks(), COUNTED_BY: _TOKEN_SALES_STREAM}
        )

    def process_batch(accepts: DataFrame, batch_id: int) -> None:
        if not batch_writer.is_new(batch_id):
            return
        offers = _lookup_exported_offers(streams, accepts)
        with (
            materialized(count_token_sales(accepts, offers)) as new_sales,
            sales_table.lock,
        ):
            totals = sum_sales_by_token(
                sales_table.beside_stored(new_sales), _burn_flag_agg()
            )
            sales_table.put(
                with_burn_flags(warehouse, totals, new_sales),
                batch_writer.marks(batch_id),
            )

    return StreamingSummary("token_sales", _read_accepts(streams), process_batch)


def live_linked_sales(streams: Streams) -> StreamingSummary:
    """Build the stream that counts token sales from offer changes and accepts, in any arrival order.

    An update can change an offer's index and so reduce a token's sales. Tokens affected by a
    micro-batch are therefore recomputed from the accept counts per index. The initial load has no
    stored counts to reuse, so it processes all tokens in one pass instead of using key lookups.
    """
    warehouse = streams.warehouse
    accepts_table = warehouse.table(OFFER_ACCEPTS)
    exported_offers = streams.inputs.read("nft_offers")
    offer_mirror = OfferMirror(
        warehouse.table(CURRENT_OFFERS), exported_offers, streams.export_mark
    )
    batch_writer = IdempotentBatchWriter(accepts_table, "linked_sales")
    sales_table = warehouse.table(TOKEN_SALES)
    if not accepts_table.is_blank() and not sales_table.has_marks(streams.export_mark):
        all_tokens = (
            offer_mirror.read()
            .select(*TOKEN_KEY)
            .union(sales_table.read().select(*TOKEN_KEY))
        )
        _recompute_token_sales(streams, all_tokens, offer_mirror.read())

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_writer.is_new(batch_id):
            grouped_counts = accepts_table.beside_stored(
                count_accepts_per_offer(batch)
            ).groupBy("offer_index")
            accepts_table.put(
                grouped_counts.agg(F.sum("sale_count").alias("sale_count")),
                batch_writer.marks(batch_id),
            )

        with offer_mirror.applying(batch.filter(F.isnotnull("change_id"))) as change:
            if sales_table.is_blank():
                _initialize_token_sales(streams, change.read())
                return
            # False positives are harmless: recomputing an unaffected token gives the same count.
            accepted_indexes = batch.select(
                accepted_offer_index().alias("offer_index")
            ).dropna()
            candidate_offers = change.table.rows_near(
                accepted_indexes, ["offer_index"], change.before
            )
            affected_offers = change.touched().unionByName(candidate_offers)
            with (
                materialized(affected_offers.select(*TOKEN_KEY).distinct()) as tokens,
                materialized(
                    change.rows_near(tokens, TOKEN_KEY).drop("tx_hash")
                ) as token_offers,
            ):
                _recompute_token_sales(streams, tokens, token_offers)

    changes = streams.source("offer_changes").select(*MIRROR_COLUMNS)
    events = changes.unionByName(_read_accepts(streams), allowMissingColumns=True)
    return StreamingSummary("linked_sales", events, process_batch)


def count_hourly_sales(accepts: DataFrame, offers: DataFrame) -> DataFrame:
    """Return ``sale_count`` per issuer and ``hour_start``. Null issuers form a single group."""
    hour_start = floor_to(ledger_time(), HOUR).alias("hour_start")
    accept_counts = count_accepts_per_offer(accepts, hour_start)
    offer_issuers = (
        matching(offers, accept_counts, ["offer_index"])
        .groupBy("offer_index")
        .agg(F.min("issuer").alias("issuer"))
    )
    return _sum_sales_by_hour(
        lookup(accept_counts, offer_issuers, ["offer_index"], "inner")
    )


def live_hourly_sales(streams: Streams) -> StreamingSummary:
    """Build the stream that counts sales per issuer and event-time hour.

    Each sale also updates its issuer's running totals from that hour onward.
    """
    hourly_table = streams.warehouse.table(HOURLY_SALES)
    batch_writer = IdempotentBatchWriter(hourly_table, "hourly_sales")
    cumulative_window = Window.partitionBy("issuer").orderBy("hour_start")

    def process_batch(accepts: DataFrame, batch_id: int) -> None:
        if not batch_writer.is_new(batch_id):
            return
        offers = _lookup_exported_offers(streams, accepts).withColumn(
            "issuer", F.col("lowest_issuer")
        )
        with materialized(count_hourly_sales(accepts, offers)) as new_sales:
            hourly_counts = _sum_sales_by_hour(
                hourly_table.rows_for(new_sales, ["issuer"]).unionByName(
                    new_sales, allowMissingColumns=True
                ),
                F.max("running_total").alias("stored_total"),
            )
            totals = hourly_counts.withColumn(
                "running_total", F.sum("sale_count").over(cumulative_window)
            )
            changed_totals = totals.filter(
                "running_total IS DISTINCT FROM stored_total"
            )
            hourly_table.put(changed_totals, batch_writer.marks(batch_id))

    return StreamingSummary("hourly_sales", _read_accepts(streams), process_batch)


def token_sales_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Count sales per token as accepts arrive."""
    streams = Streams(spark, data_dir, out_dir, pace)
    streams.run(live_token_sales)
    return streams.warehouse.table(TOKEN_SALES).read().select(*SALES_SUMMARY_COLUMNS)


def hourly_sales_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Update each issuer's hourly sale counts and running total as accepts arrive."""
    streams = Streams(spark, data_dir, out_dir, pace)
    streams.run(live_hourly_sales)
    return streams.warehouse.table(HOURLY_SALES).read()


def _read_accepts(streams: Streams) -> DataFrame:
    return streams.source("nft_accepts").select(
        "buy_offer", "sell_offer", "ledger_date"
    )


def _lookup_exported_offers(streams: Streams, accepts: DataFrame) -> DataFrame:
    """Return the exported offers referenced by ``accepts``, one row per offer index."""

    def deduplicate_by_index(offers: DataFrame) -> DataFrame:
        lowest_token = F.min(nulls_last_sort_key(*TOKEN_KEY, "issuer", "taxon")).alias(
            "sold"
        )
        grouped_offers = offers.filter(F.isnotnull("offer_index")).groupBy(
            "offer_index"
        )
        return grouped_offers.agg(
            lowest_token, F.min("issuer").alias("lowest_issuer")
        ).select("*", "sold.*")

    accepted_indexes = accepts.select(accepted_offer_index().alias("offer_index"))
    return streams.indexed(
        "nft_offers", EXPORTED_OFFERS, deduplicate_by_index
    ).rows_for(accepted_indexes)


def _initialize_token_sales(streams: Streams, offers: DataFrame) -> None:
    """Run the initial load of the sales table from the accept counts of all offers."""
    warehouse = streams.warehouse
    markers = {COUNTED_BY: _LEDGER_SUMMARIES_STREAM, **streams.export_mark}
    totals = sum_sales_by_token(
        _get_accepted_offer_sales(offers, warehouse.table(OFFER_ACCEPTS).read())
    )
    sales_table = warehouse.table(TOKEN_SALES)
    with sales_table.lock:
        sales_table.put(with_burn_flags(warehouse, totals), markers)


def _recompute_token_sales(
    streams: Streams, tokens: DataFrame, offers: DataFrame
) -> None:
    """Recompute and upsert sale counts for ``tokens``, deleting tokens with no sales left."""
    warehouse = streams.warehouse
    markers = {COUNTED_BY: _LEDGER_SUMMARIES_STREAM, **streams.export_mark}
    offer_sales = _get_accepted_offer_sales(
        offers, warehouse.table(OFFER_ACCEPTS).rows_near(offers)
    )
    sales_table = warehouse.table(TOKEN_SALES)
    with sales_table.lock:
        burn_flags = sales_table.rows_near(tokens).select(*TOKEN_KEY, "burn_offer_hash")
        totals = sum_sales_by_token(
            offer_sales.unionByName(burn_flags, allowMissingColumns=True),
            _burn_flag_agg(),
        )
        affected_totals = matching(totals, tokens, TOKEN_KEY, nulls_match=True)
        flagged_totals = with_burn_flags(warehouse, affected_totals, tokens)
        sales_table.put(
            flagged_totals.withColumn(TOMBSTONE_COLUMN, F.isnull("sale_count")), markers
        )


def _get_accepted_offer_sales(offers: DataFrame, accept_counts: DataFrame) -> DataFrame:
    """Return ``sale_count`` and the minimum issuer and taxon per token and accepted offer index."""
    candidate_offers, _ = split_by_bloom_filter(
        offers.filter(F.isnotnull("offer_index")), accept_counts, ["offer_index"]
    )
    # Use a regular join so that the aggregation can reuse its shuffle.
    return unpack_hashes(
        pack_hashes(candidate_offers)
        .join(pack_hashes(accept_counts), "offer_index")
        .groupBy(*TOKEN_KEY, "offer_index", "sale_count")
        .agg(F.min("issuer").alias("issuer"), F.min("taxon").alias("taxon"))
    )


def _burn_flag_agg() -> Column:
    return F.max("burn_offer_hash").alias("burn_offer_hash")


def _sum_sales_by_hour(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    return counts.groupBy(*HOURLY_SALES.keys).agg(
        F.sum("sale_count").alias("sale_count"), *extra_aggs
    )
