"""Streaming updates of the ownership activity log and current owners."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.ownership.activity import (
    CURRENT_OWNERS,
    OWNER_ACTIVITY,
    build_activity_rows,
    compute_current_owners,
)
from ledgerloom.ownership.transfers import (
    select_accept_sides,
    select_complete_transfers,
    select_offer_sides,
    merge_transfer_sides,
)
from ledgerloom.storage.keyed import TableSpec, with_tombstones
from ledgerloom.storage.scratch import materialized
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.streaming.runtime import (
    CATCH_UP_TRIGGER,
    StreamingSummary,
    TriggerConfig,
    Streams,
)
from ledgerloom.summaries.tables import TOKEN_KEY

# Join state for the accept and offer sides of each transfer. Unmatched sides never expire, and
# matched ones are retained because a late-arriving bid supersedes an ask.
TRANSFER_SIDES = TableSpec(
    "transfer_sides",
    ["accept_hash"],
    {
        "accept_hash": "string",
        "accept": "struct<account:string,time:bigint>",
        "offer": "struct<is_sell_offer:boolean,tx_hash:string,nft_token_id:string,account:string>",
    },
)
EXPORTED_SIDES = replace(TRANSFER_SIDES, name="exported_sides")


def record_activity(warehouse: Warehouse, rows: DataFrame) -> None:
    """Upsert rows into the activity log and recompute the owners of the affected tokens.

    On the initial load the rows are the entire log, so the lookup by token is skipped.
    """
    activity_table = warehouse.table(OWNER_ACTIVITY)
    owners_table = warehouse.table(CURRENT_OWNERS)
    with activity_table.putting(rows) as change:
        if activity_table.is_blank():
            owners_table.put(
                compute_current_owners(change.written.dropna(subset=TOKEN_KEY))
            )
            return
        with materialized(change.touched().select(*TOKEN_KEY).distinct()) as tokens:
            owners_table.put(
                with_tombstones(
                    compute_current_owners(change.rows_near(tokens, TOKEN_KEY)), tokens
                )
            )


def live_owners(streams: Streams) -> StreamingSummary:
    """Log each accept of a stored offer and update the current owners.

    The log is keyed by accept, so redelivered accepts and those logged by a backfill count once.
    """

    def deduplicate_offer_sides(offers: DataFrame) -> DataFrame:
        return (
            select_offer_sides(offers)
            .groupBy("accept_hash")
            .agg(F.min("offer").alias("offer"))
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        exported_sides = streams.indexed(
            "nft_offers", EXPORTED_SIDES, deduplicate_offer_sides
        )
        transfers = select_complete_transfers(
            merge_transfer_sides(
                exported_sides.beside_stored(select_accept_sides(batch_df))
            )
        )
        record_activity(streams.warehouse, build_activity_rows(transfers))

    accepts = streams.source("nft_accepts").select(
        "accept_hash", "account", "ledger_date"
    )
    return StreamingSummary("owners", accepts, process_batch)


def live_linked_activity(streams: Streams) -> StreamingSummary:
    """Log a transfer once both its accept and an offer change that references it have arrived."""
    warehouse = streams.warehouse

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.table(OWNER_ACTIVITY).put(
            build_activity_rows(_upsert_and_match_sides(warehouse, batch_df, batch_id))
        )

    return StreamingSummary(
        "linked_activity", _union_transfer_sides(streams), process_batch
    )


def live_linked_owners(streams: Streams) -> StreamingSummary:
    """Like ``live_linked_activity``, but also match exported offers and update current owners."""
    warehouse = streams.warehouse
    sides_table = warehouse.table(TRANSFER_SIDES)
    if not sides_table.has_marks(streams.export_mark):
        exported_sides = select_offer_sides(streams.inputs.read("nft_offers"))
        if sides_table.is_blank():
            # Sides with the same accept hash are deduplicated when a batch first references it.
            sides_table.reset(exported_sides, streams.export_mark)
        else:
            merged_sides = merge_transfer_sides(
                sides_table.beside_stored(exported_sides)
            )
            with sides_table.putting(merged_sides, streams.export_mark) as change:
                record_activity(
                    warehouse,
                    build_activity_rows(select_complete_transfers(change.written)),
                )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        record_activity(
            warehouse,
            build_activity_rows(_upsert_and_match_sides(warehouse, batch_df, batch_id)),
        )

    return StreamingSummary(
        "linked_owners", _union_transfer_sides(streams), process_batch
    )


def current_owner_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Update token owners as accepts arrive. A late accept is logged but replaces no newer owner."""
    streams = Streams(spark, data_dir, out_dir, pace)
    streams.run(live_owners)
    return streams.warehouse.table(CURRENT_OWNERS).read().drop("activity_id")


def late_link_activity_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Log ownership changes by joining the accept and change streams, so no backfill is needed."""
    streams = Streams(spark, data_dir, out_dir, pace)
    streams.run(live_linked_activity)
    return streams.warehouse.table(OWNER_ACTIVITY).read().drop("activity_id")


def _union_transfer_sides(streams: Streams) -> DataFrame:
    accept_sides = select_accept_sides(streams.source("nft_accepts"))
    offer_sides = select_offer_sides(streams.source("offer_changes"))
    return accept_sides.unionByName(offer_sides, allowMissingColumns=True)


def _upsert_and_match_sides(
    warehouse: Warehouse, sides: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert the incoming sides and return those of their transfers that are now complete.

    The first batch contains the ledger's backlog of accepts. It is merged with a full scan of the
    stored sides, which avoids reading the batch a second time for a key lookup.
    """
    sides_table = warehouse.table(TRANSFER_SIDES)
    stored_sides = sides_table.read() if batch_id == 0 else sides_table.rows_near(sides)
    incoming_sides = sides.withColumn("has_arrived", F.lit(True))
    all_sides = stored_sides.unionByName(incoming_sides, allowMissingColumns=True)
    merged_sides = merge_transfer_sides(
        all_sides, F.bool_or("has_arrived").alias("has_arrived")
    )
    return select_complete_transfers(
        sides_table.put(merged_sides.filter("has_arrived"))
    )
