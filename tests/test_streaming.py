"""Tests that stream results do not depend on arrival order, batch boundaries, stops or restarts."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.catalog import JOBS
from ledgerloom.offers.currencies import CURRENCIES
from ledgerloom.ownership.activity import CURRENT_OWNERS, OWNER_ACTIVITY
from ledgerloom.settings import SHUFFLE_PARTITIONS
from ledgerloom.streaming.application import ledger_summaries_stream
from ledgerloom.streaming.currencies import currency_registry_stream
from ledgerloom.streaming.ownership import current_owner_stream
from ledgerloom.streaming.prices import issuer_price_stream, price_summary_stream
from ledgerloom.streaming.runtime import StreamingSummary, TriggerConfig, Streams
from ledgerloom.summaries.tables import TOKEN_PRICES, TOKEN_SALES, TOKEN_VOLUMES
from tests.building import (
    LEDGER_NOW,
    NOW,
    accept,
    bid,
    burn,
    change,
    create_df,
    offer,
    sheet_row,
)
from tests.comparing import assert_same_rows

# Streaming source tables for each job.
SOURCES_BY_JOB = {
    "price_summary_stream": ["offer_changes"],
    "issuer_price_stream": ["offer_changes"],
    "token_volume_stream": ["offer_changes"],
    "currency_registry_stream": ["offer_changes"],
    "token_sales_stream": ["nft_accepts"],
    "hourly_sales_stream": ["nft_accepts"],
    "current_owner_stream": ["nft_accepts"],
    "burn_flag_stream": ["nft_burns"],
    "late_link_activity_stream": ["nft_accepts", "offer_changes"],
    "ledger_summaries_stream": ["nft_accepts", "offer_changes", "nft_burns"],
}


def test_files_per_batch_limits_micro_batch_size(spark, land, out_dir):
    for i in range(3):
        data_dir = land(nft_accepts=[accept(f"A{i}", sell_offer="I")])
    land(nft_offers=[offer(offer_index="I")])
    sales_df = JOBS["token_sales_stream"](
        spark, data_dir, out_dir, TriggerConfig(files_per_batch=1)
    )
    assert sales_df.collect() == [("T", "rA", 1, 3)]
    assert (
        len(list(Path(out_dir, "checkpoints/token_sales/commits").glob("[0-9]"))) == 3
    )


def test_processing_time_trigger_picks_up_files_landed_while_running(
    spark, land, out_dir
):
    streams = Streams(
        spark,
        land(nft_burns=[burn("first")]),
        out_dir,
        TriggerConfig("100 milliseconds"),
    )
    seen_token_ids = []

    def process_batch(batch_df, batch_id):
        seen_token_ids.extend(row.nft_token_id for row in batch_df.collect())
        if batch_id:
            raise OSError("enough")
        land(nft_burns=[burn("second")])

    with pytest.raises(StreamingQueryException, match="enough"):
        streams.run(
            lambda context: StreamingSummary(
                "burns", context.source("nft_burns"), process_batch
            )
        )
    assert seen_token_ids == ["first", "second"]


@pytest.mark.parametrize("setting", [None, "11"])
def test_one_state_store_per_core_unless_shuffle_partitions_is_set(
    spark, configure, land, out_dir, setting
):
    configure({SHUFFLE_PARTITIONS: 11})
    if setting is None:
        spark.conf.unset(SHUFFLE_PARTITIONS)
    currency_registry_stream(
        spark, land(offer_changes=[change(1, offer(currency="USD"))]), out_dir
    )
    state_stores = Path(out_dir, "checkpoints/currencies/state/0").glob("[0-9]*")
    assert len(list(state_stores)) == int(
        setting or spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get(SHUFFLE_PARTITIONS, None) == setting


def test_cancelling_cheapest_offer_raises_floor_despite_late_changes(
    spark, land, out_dir
):
    floor_offer = offer(drops=5)
    cancellation = change(9, floor_offer, cancel_offer_hash="C")
    data_dir = land(
        nft_offers=[floor_offer, floor_offer, offer(drops=70)],
        offer_changes=[cancellation],
    )
    assert price_summary_stream(spark, data_dir, out_dir).collect() == [
        ("T", "rA", 1, 70, None)
    ]

    land(
        offer_changes=[
            change(3, floor_offer, xrp_amount="1", issuer=None),
            cancellation,
        ]
    )
    assert price_summary_stream(spark, data_dir, out_dir).collect() == [
        ("T", None, 1, 70, None)
    ]


def test_issuer_is_removed_when_its_last_offer_closes(spark, land, out_dir):
    last_offer = offer(issuer="rB")
    data_dir = land(
        nft_offers=[offer(drops=10), bid(drops=4), last_offer],
        issuer_sheet=[sheet_row(1, "rA"), sheet_row(2, "rB")],
        offer_changes=[change(1, last_offer, accept_offer_hash="A")],
    )
    assert issuer_price_stream(spark, data_dir, out_dir).collect() == [("rA", 10, 4, 7)]


def test_late_accept_is_logged_once_and_does_not_change_owner(spark, land, warehouse):
    offers = [offer(accept_offer_hash="new"), offer(accept_offer_hash="old")]
    data_dir = land(nft_offers=offers, nft_accepts=[accept("new", "ann")])
    current_owner_stream(spark, data_dir, warehouse.root)
    land(nft_accepts=[accept("old", "bo", LEDGER_NOW - 1), accept("new", "ann")])

    owners_df = current_owner_stream(spark, data_dir, warehouse.root)
    assert owners_df.collect() == [("T", "ann", NOW, "new", 2)]
    assert_same_rows(
        warehouse.table(OWNER_ACTIVITY)
        .read()
        .select("owner_address", "action")
        .collect(),
        [("ann", "Acquired"), ("bo", "Acquired"), ("maker", "Sold"), ("maker", "Sold")],
    )


def test_accepts_already_logged_by_catchup_still_set_owner(spark, land, out_dir):
    data_dir = land(
        nft_offers=[offer(accept_offer_hash="A")], nft_accepts=[accept("A", "ann")]
    )
    JOBS["owner_activity_catchup"](spark, data_dir, out_dir)
    assert current_owner_stream(spark, data_dir, out_dir).collect() == [
        ("T", "ann", NOW, "A", 1)
    ]


def test_later_offers_do_not_overwrite_refreshed_currency_price(spark, land, warehouse):
    data_dir = land(
        offer_changes=[change(5, offer(currency="USD", amount_issuer="rX"))]
    )
    currency_registry_stream(spark, data_dir, warehouse.root)
    price_df = create_df(spark, "currency string, xrp_amount int", [("USD", 2)])
    warehouse.table(CURRENCIES).update(price_df, ["xrp_amount"])

    land(offer_changes=[change(6, offer(currency="USD", amount_issuer="rY"))])
    registry_df = currency_registry_stream(spark, data_dir, warehouse.root)
    assert registry_df.collect() == [("USD", "rX", 2, NOW)]


def test_burn_before_first_offer_is_flagged_in_summaries_started_later(
    spark, land, warehouse
):
    data_dir = land(nft_burns=[burn("T")])
    assert ledger_summaries_stream(
        spark, data_dir, warehouse.root, summaries=["burns"]
    ).isEmpty()
    assert not warehouse.table(TOKEN_PRICES).exists()

    sale = change(2, offer(drops=30, offer_index="I"), accept_offer_hash="A")
    land(
        offer_changes=[change(1, offer(drops=8)), sale],
        nft_accepts=[accept("A", sell_offer="I")],
    )
    summary_names = ["prices", "volumes", "sales"]
    overview_df = ledger_summaries_stream(
        spark, data_dir, warehouse.root, summaries=summary_names
    )
    assert overview_df.collect() == [("T", 8, 30, 1, True)]
    for spec in (TOKEN_PRICES, TOKEN_VOLUMES, TOKEN_SALES):
        assert warehouse.table(spec).read().select("burn_offer_hash").collect() == [
            ("B",)
        ]


def test_late_bid_replaces_transfer_derived_from_exported_ask(spark, land, warehouse):
    def run_and_get_owners():
        ledger_summaries_stream(spark, data_dir, warehouse.root, summaries=["owners"])
        return [row[:2] for row in warehouse.table(CURRENT_OWNERS).read().collect()]

    data_dir = land(
        nft_offers=[offer(accept_offer_hash="A")], nft_accepts=[accept("A", "broker")]
    )
    assert run_and_get_owners() == [("T", "broker")]
    land(offer_changes=[change(1, bid("U", account="bidder", accept_offer_hash="A"))])
    assert run_and_get_owners() == [("U", "bidder")]
    assert warehouse.table(OWNER_ACTIVITY).read().count() == 2


def test_unknown_summary_name_raises_value_error(spark, empty_dir):
    with pytest.raises(ValueError, match="floors"):
        ledger_summaries_stream(spark, empty_dir, summaries=["floors"])
