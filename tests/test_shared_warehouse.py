"""Tests for jobs that rerun after new data lands or that share tables with other jobs."""

import base64
import json
import os
import time
from pathlib import Path

import pytest

from ledgerloom.catalog import JOBS, LOOKUPS
from ledgerloom.market.floor_history import get_floor_history_dataset
from ledgerloom.offers.currencies import CURRENCIES
from ledgerloom.ownership.activity import CURRENT_OWNERS
from ledgerloom.settings import LAST_ARCHIVED_HOUR, RUN_HOUR
from ledgerloom.sources.responses import MAX_JSON_STRING_LENGTH
from ledgerloom.summaries.tables import TOKEN_SALES, TableInUseError
from tests.building import (
    LEDGER_NOW,
    NOW,
    accept,
    bid,
    burn,
    change,
    read_csv_records,
    read_json_records,
    line,
    offer,
    page,
    response,
    sheet_row,
    write_tables,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def run(spark, land, out_dir):
    """Return a function that runs a job against the test's warehouse and collects its rows."""
    return lambda name, **options: JOBS[name](
        spark, land(), out_dir, **options
    ).collect()


def test_maintenance_jobs_pick_up_offers_landed_between_runs(run, land, warehouse):
    land(nft_offers=[offer("first", 1, xrp_amount=None)])
    run("native_amount_fill")
    issued_offer = offer("issued", 2, xrp_amount=None, currency="USD")
    unindexed_offer = offer("lost", 4, offer_index=None)
    land(
        nft_offers=[offer("native", 3, xrp_amount=None), issued_offer, unindexed_offer]
    )

    jobs = ("offers_merge_changes", "offer_amount_conversion", "offer_index_repair")
    assert [len(run(name)) for name in (*jobs, "native_amount_fill")] == [4, 1, 1, 4]
    stored_df = warehouse.dataset("offers").read().select("nft_token_id", "xrp_amount")
    assert dict(stored_df.collect()) == {
        "first": "1",
        "issued": None,
        "native": "3",
        "lost": "4",
    }


def test_merge_preserves_filled_xrp_amount_until_amount_changes(run, land):
    row = offer(drops=5, xrp_amount=None)
    land(offer_changes=[change(2, row)])
    run("offers_merge_changes")
    run("native_amount_fill")
    land(offer_changes=[change(1, row, xrp_amount="stale")])
    assert [merged.xrp_amount for merged in run("offers_merge_changes")] == ["5"]
    land(offer_changes=[change(3, row, amount="6")])
    assert [merged.xrp_amount for merged in run("offers_merge_changes")] == [None]


def test_stream_ingests_month_old_file_and_newly_exported_offers(run, land):
    data_dir = land(
        nft_offers=[offer(offer_index="I")], nft_accepts=[accept("A", sell_offer="I")]
    )
    run("token_sales_stream")
    seen_files = set(Path(data_dir, "nft_accepts.parquet").iterdir())
    land(nft_offers=[offer(offer_index="J")], nft_accepts=[accept("B", sell_offer="J")])
    [late_file] = set(Path(data_dir, "nft_accepts.parquet").iterdir()) - seen_files
    os.utime(late_file, (time.time() - 30 * 86400,) * 2)
    assert run("token_sales_stream") == [("T", "rA", 1, 2)]


def test_restarted_stream_ingests_rows_appended_to_export(run, land, warehouse):
    land(nft_offers=[offer(drops=9)], nft_accepts=[accept("A", "ann", sell_offer="I")])
    land(nft_burns=[burn("U")])
    assert run("ledger_summaries_stream") == [("T", 9, 0, 0, False)]
    accepted_offer = offer(drops=20, offer_index="I", accept_offer_hash="A")
    land(nft_offers=[offer(drops=4), accepted_offer, offer("U", 1)])
    expected_flags = [("price", "T", None), ("price", "U", "B"), ("volume", "T", None)]
    assert_same_rows(run("burn_flag_stream"), expected_flags)
    assert_same_rows(
        run("ledger_summaries_stream"), [("T", 4, 20, 1, False), ("U", 1, 0, 0, True)]
    )
    assert warehouse.table(CURRENT_OWNERS).read().first().owner_address == "ann"


def test_burn_flag_jobs_add_missing_tokens_to_streamed_price_table(run, land):
    changed_offer = offer("changed")
    land(
        nft_offers=[changed_offer, offer("still")],
        offer_changes=[change(1, changed_offer)],
    )
    land(nft_burns=[burn("still")])
    assert len(run("price_summary_stream")) == 1
    for name in ("burn_flag_stream", "burn_flag_backfill"):
        assert_same_rows(
            run(name), [("price", "changed", None), ("price", "still", "B")]
        )


def test_backfill_does_not_restore_cancelled_floor_price_in_stream(run, land):
    floor_offer = offer(drops=5)
    land(nft_offers=[floor_offer, offer(drops=70)])
    land(
        offer_changes=[
            change(1, floor_offer, cancel_offer_hash="C"),
            change(2, offer("new", 9)),
        ]
    )
    run("price_summary_stream")
    overview = run("ledger_summaries_stream", summaries=["prices"])
    assert {row.nft_token_id: row.floor_price for row in overview} == {
        "T": 70,
        "new": 9,
    }
    run("token_price_backfill")
    assert {row[0]: row.floor_price for row in run("price_summary_stream")} == {
        "T": 70,
        "new": 9,
    }


def test_volume_backfill_preserves_streamed_volume(run, land):
    land(nft_offers=[offer(drops=10, accept_offer_hash="A")])
    land(offer_changes=[change(1, offer(drops=5), accept_offer_hash="B")])
    run("token_volume_stream")
    assert run("token_volume_backfill") == [("T", "rA", 1, 10)]
    assert run("token_volume_stream") == [("T", "rA", 1, 15, 1)]


def test_sales_backfill_preserves_burn_flags_and_rejects_stream_owned_table(
    run, land, warehouse
):
    land(nft_offers=[offer(offer_index="I")], nft_accepts=[accept("A", sell_offer="I")])
    land(nft_burns=[burn("T")])
    for name in ("token_sales_backfill", "burn_flag_backfill", "token_sales_backfill"):
        run(name)
    assert warehouse.table(TOKEN_SALES).read().first().burn_offer_hash == "B"

    run("token_sales_stream")
    land(nft_accepts=[accept("B", sell_offer="I")])
    with pytest.raises(TableInUseError, match="token_sales_stream keeps"):
        run("token_sales_backfill")
    assert run("token_sales_stream") == [("T", "rA", 1, 2)]


def test_summaries_stream_bootstraps_currencies_from_export(run, land, warehouse):
    export_issuers = {"USD": "rFirst", "EUR": "rE"}
    feed_issuers = {"USD": "rLater", "GBP": "rG"}
    land(
        nft_offers=[
            offer(currency=code, amount_issuer=issuer)
            for code, issuer in export_issuers.items()
        ]
    )
    changed_offers = [
        offer(currency=code, amount_issuer=issuer)
        for code, issuer in feed_issuers.items()
    ]
    land(offer_changes=[change(n, row) for n, row in enumerate(changed_offers)])
    run("ledger_summaries_stream", summaries=["currencies"])
    registry_df = warehouse.table(CURRENCIES).read().select("currency", "issuer")
    assert dict(registry_df.collect()) == feed_issuers | export_issuers


def test_rollup_drops_token_floor_after_its_last_offer_closes(spark, tmp_path, out_dir):
    for name, cancel_hash in (("before", None), ("after", "C")):
        offers = [offer("cheap", 5, cancel_offer_hash=cancel_hash), offer("dear", 70)]
        sheet = [sheet_row(1, "rA")]
        data_dir = write_tables(tmp_path / name, nft_offers=offers, issuer_sheet=sheet)
        JOBS["token_price_backfill"](spark, data_dir, out_dir)
    projects_df = JOBS["project_summary_rollup"](spark, data_dir, out_dir)
    assert projects_df.collect() == [("rA", 1, 70, None, 1, 0)]


def test_body_exceeding_parser_limit_is_reported_as_oversized(run, land, warehouse):
    # The first body is deliberately too long and the second is deliberately truncated.
    bodies = {"rA/1": {"padding": "x" * (MAX_JSON_STRING_LENGTH + 1)}, "rA/2": "{"}
    land(
        api_responses=[
            response("project_offers", key, body) for key, body in bodies.items()
        ]
    )
    run("offer_book_load")
    findings = read_json_records(warehouse.findings("unusable_book_pages"))
    problems = {row["request_key"]: row["problem"] for row in findings}
    assert problems == {"rA/1": "oversized", "rA/2": "unreadable"}


def test_republishing_an_hour_updates_only_that_hour_in_graphs(
    spark, tmp_path, out_dir
):
    full_dir = write_tables(
        tmp_path / "all",
        collection_snapshots=[line(hours_ago) for hours_ago in (3, 2, 1)],
    )
    corrections = [line(2, supply=9), line(3, supply=7)]
    corrected_dir = write_tables(tmp_path / "one", collection_snapshots=corrections)
    JOBS["snapshot_archive_publish"](spark, full_dir, out_dir)
    JOBS["snapshot_archive_publish"](
        spark, corrected_dir, out_dir, hour="2024-01-30-22"
    )
    points_df = JOBS["market_graphs"](spark, corrected_dir, out_dir).filter(
        "measure = 'supply'"
    )
    assert [point.y for point in points_df.orderBy("x").collect()] == [1, 9, 1]


def test_floor_rebuild_overwrites_only_its_hours_and_graph_fills_gaps(
    run, land, warehouse
):
    land(nft_offers=[offer(drops=3_000_000, ledger_date=str(LEDGER_NOW - 4 * 3600))])
    assert len(run("project_floor_history", hours=24)) == 5
    land(nft_burns=[burn("T")])
    assert len(run("project_floor_history", hours=2)) == 1
    assert get_floor_history_dataset(warehouse).read().count() == 4
    graph = run("project_floor_graph", hour=RUN_HOUR, fill_gaps=True)
    assert [point.y for point in graph] == [0] * 19 + [3] * 4 + [0]


def test_project_page_lookup_reads_one_file_and_serves_latest_hour(
    spark, run, land, out_dir
):
    floors_by_hour = {"2024-01-30-00": 2e6, LAST_ARCHIVED_HOUR: 3e6}
    land(
        nft_offers=[offer(taxon=taxon) for taxon in (*range(40), None)],
        price_objects=[
            {
                "object_key": f"rA/1/{hour}.json",
                "body": json.dumps({"floor_price": floor}),
            }
            for hour, floor in floors_by_hour.items()
        ],
    )
    pages = {row.taxon: row for row in run("project_page_lookup")}
    assert (len(pages), pages[1][:4], pages[2][:4]) == (
        40,
        ("rA", 1, 3, 1),
        ("rA", 2, 0, 0),
    )
    page_df = LOOKUPS["find_project_page"](spark, out_dir, "rA", 1)
    graph, day_change = map(json.loads, page_df.first())
    assert len(page_df.inputFiles()) == 1
    assert [point["y"] for point in graph] == [2, *[0] * 22, 3]
    assert graph[-1]["x"] == (NOW - 3600) * 1000
    expected_change = {
        "valueDifference": 1,
        "percentageChange": 0.005,
        "directionOfChange": 1,
    }
    assert day_change == {
        "currentValue": 3,
        "percentageChanges": {"day": expected_change},
    }
    assert LOOKUPS["find_project_page"](spark, out_dir, "rB", 1).isEmpty()

    for hour in (RUN_HOUR, LAST_ARCHIVED_HOUR):
        run("project_page_lookup", hour=hour)
    latest_page = LOOKUPS["find_project_page"](spark, out_dir, "rA", 1).first()
    assert json.loads(latest_page.change_body)["currentValue"] == 0


def test_streamed_sale_appears_in_next_snapshot(run, land, warehouse):
    floor_offer = offer(drops=10, offer_index="I")
    land(
        nft_offers=[floor_offer, offer(drops=30), bid(drops=2)],
        issuer_sheet=[sheet_row(1, "rA", twitter_url="social.example/a/")],
        token_dumps=[page(RUN_HOUR, [("T", "ann")])],
    )
    assert run("live_market_run") == [("rA", 10, 2, 6, 0)]
    land(offer_changes=[change(1, floor_offer, accept_offer_hash="A")])
    land(nft_accepts=[accept("A", sell_offer="I")])
    assert run("live_market_run") == [("rA", 30, 2, 16, 10)]

    [snapshot] = read_csv_records(warehouse.history("snapshots"))
    assert (snapshot["VOLUME"], snapshot["MARKET_CAP"], snapshot["TWITTER"]) == (
        "10",
        "16.0",
        "",
    )
    assert [
        row["sale_count"] for row in read_json_records(warehouse.history("sales_total"))
    ] == [1]
    # The Twitter handle is empty, so the collection is excluded from the market totals.
    graphs = read_json_records(warehouse.latest("market_graphs"))
    assert {point["y"] for graph in graphs for point in graph["points"]} == {0}


def test_sale_linked_only_by_change_feed_transfers_token_to_buyer(
    spark, run, land, out_dir
):
    def fetch_page(lookup_name: str, account: str) -> list[dict]:
        return json.loads(
            base64.b64decode(LOOKUPS[lookup_name](spark, out_dir, account))
        )

    land(nft_offers=[offer(accept_offer_hash="A")])
    land(nft_accepts=[accept("A", "ann"), accept("B", "bo", LEDGER_NOW + 5)])
    assert ("holdings", "ann", 1, 1, "T", "Acquired", NOW) in run("live_account_pages")
    land(offer_changes=[change(1, offer(account="ann", accept_offer_hash="B"))])
    run("live_account_pages")
    assert fetch_page("find_holdings_page", "ann") == []
    assert fetch_page("find_holdings_page", "bo") == [
        {"token_id": "T", "acquired_at": NOW + 5}
    ]
    assert [item["action"] for item in fetch_page("find_activity_page", "ann")] == [
        "Sold",
        "Acquired",
    ]
