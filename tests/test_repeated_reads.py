"""Test how often the live jobs scan their inputs and tables, and how they handle edge-case rows.

All accounts and hashes are synthetic.
"""

import pytest

from ledgerloom.market.collection_table import collection_table_dump
from ledgerloom.ownership.activity import CURRENT_OWNERS, OWNER_ACTIVITY
from ledgerloom.settings import MAX_SCAN_BYTES
from ledgerloom.streaming.application import SUMMARIES
from ledgerloom.streaming.mirror import MIRROR_COLUMNS, OfferMirror, build_mirror_spec
from ledgerloom.streaming.runtime import CATCH_UP_TRIGGER, Streams
from ledgerloom.summaries.tables import TOKEN_KEY, TOKEN_PRICES, TOKEN_VOLUMES
from tests.building import accept, burn, change, create_df, line, offer, sheet_row
from tests.comparing import assert_same_rows
from tests.messy_market import generate_messy_tables
from tests.test_scaling import count_scanned_rows

SIZE = 2000


@pytest.fixture(autouse=True)
def all_tables_large(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, MAX_SCAN_BYTES: 0})
    # count_scanned_rows uses the session's latest stage as its baseline, so one must exist.
    spark.range(1).count()


@pytest.fixture
def streams(spark, land, out_dir):
    """Return a factory that writes input rows and opens the streams over all input so far."""
    return lambda **tables: Streams(spark, land(**tables), out_dir, CATCH_UP_TRIGGER)


def test_mirror_scans_first_batch_once_and_ignores_stale_changes(streams):
    offers = [offer(f"T{n}") for n in range(SIZE)]
    changes = [change(n, row, taxon=2) for n, row in enumerate(offers, start=1)]
    runtime = streams(nft_offers=offers * 2, offer_changes=changes * 2)
    table = runtime.warehouse.table(build_mirror_spec("offers", TOKEN_KEY))
    read_input = runtime.inputs.read
    mirror = OfferMirror(table, read_input("nft_offers"), runtime.export_mark)
    changes_df = read_input("offer_changes").select(*MIRROR_COLUMNS)

    def apply_batch(batch_df):
        with mirror.applying(batch_df):
            pass

    assert (
        count_scanned_rows(runtime.spark, lambda: apply_batch(changes_df)) == 2 * SIZE
    )
    apply_batch(
        changes_df.withColumns(
            {"change_id": changes_df.change_id - 1, "taxon": changes_df.taxon + 1}
        )
    )
    assert mirror.read().groupBy("taxon").count().collect() == [(2, SIZE)]


def test_initial_price_load_scans_export_once(streams):
    closed_offers = [offer(issuer="r0", cancel_offer_hash="C") for _ in range(SIZE)]
    edge_cases = [
        offer(drops=1, offer_index=None),
        offer(drops=5, issuer="rB"),
        offer("U", issuer=None),
    ]
    runtime = streams(nft_offers=closed_offers + edge_cases * 2)
    assert (
        count_scanned_rows(runtime.spark, lambda: SUMMARIES["prices"](runtime))
        < 1.1 * SIZE
    )
    prices_df = (
        runtime.warehouse.table(TOKEN_PRICES)
        .read()
        .select(*TOKEN_KEY, "issuer", "floor_price")
    )
    assert_same_rows(prices_df.collect(), [("T", "rA", 5.0), ("U", None, 100.0)])


def test_changed_offer_keeps_exported_issuer_after_new_export(streams, warehouse):
    row = offer(issuer="rB")
    streams(nft_offers=[row], offer_changes=[change(1, row, issuer="rA")]).run(
        SUMMARIES["prices"]
    )
    streams(nft_offers=[offer(issuer="rC")]).run(SUMMARIES["prices"])
    assert warehouse.table(TOKEN_PRICES).read().select("issuer").collect() == [("rB",)]


def test_initial_owner_load_scans_feeds_and_log_once(streams):
    runtime = streams(
        offer_changes=[
            change(n, offer(f"T{n}"), accept_offer_hash=f"A{n}") for n in range(SIZE)
        ],
        nft_accepts=[accept(f"A{n}") for n in range(SIZE)],
    )
    # Five rows per transfer (both sides, the joined pair, two log rows), plus the rest of a page.
    assert (
        count_scanned_rows(runtime.spark, lambda: runtime.run(SUMMARIES["owners"]))
        < 5 * SIZE + 256
    )
    assert runtime.warehouse.table(CURRENT_OWNERS).read().count() == SIZE


@pytest.mark.parametrize("after_an_empty_batch", [False, True])
def test_transfer_with_null_token_is_logged_but_has_no_owner(
    streams, warehouse, after_an_empty_batch
):
    if after_an_empty_batch:
        streams().run(SUMMARIES["owners"])
    accepted_offers = [offer(accept_offer_hash="A"), offer(None, accept_offer_hash="B")]
    changes = [change(n, row) for n, row in enumerate(accepted_offers)]
    accepts = [accept("A", "ann"), accept("B"), accept(None)]
    streams(offer_changes=changes * 2, nft_accepts=accepts * 2).run(SUMMARIES["owners"])
    owners_df = (
        warehouse.table(CURRENT_OWNERS)
        .read()
        .select(*TOKEN_KEY, "owner_address", "transfers")
    )
    assert owners_df.collect() == [("T", "ann", 1)]
    assert warehouse.table(OWNER_ACTIVITY).read().count() == 4


def test_backlog_is_aggregated_in_one_commit_and_matches_incremental_run(
    spark, land, tmp_path
):
    def run_catch_up(name, *summaries):
        runtime = Streams(spark, land(), str(tmp_path / name), CATCH_UP_TRIGGER)
        runtime.run(*[SUMMARIES[summary] for summary in summaries])
        return [runtime.warehouse.table(spec) for spec in (TOKEN_PRICES, TOKEN_VOLUMES)]

    tables = generate_messy_tables(seed=3)
    changes = tables.pop("offer_changes")
    edge_cases = [
        offer(None),
        offer(None, accept_offer_hash="A"),
        offer("fed", accept_offer_hash="B"),
    ]
    land(**tables)
    land(nft_offers=edge_cases[:2], nft_burns=[burn("fed")])
    run_catch_up("apart", "prices", "volumes", "burns")
    run_catch_up("together", "burns")
    land(
        offer_changes=changes
        + [change(-n, row) for n, row in enumerate(edge_cases, start=1)] * 2
    )
    incremental_tables, backlog_tables = (
        run_catch_up(name, "prices", "volumes") for name in ("apart", "together")
    )
    for incremental_table, backlog_table in zip(incremental_tables, backlog_tables):
        assert set(backlog_table.read().collect()) == set(
            incremental_table.read().collect()
        )
        assert backlog_table.read().count() == incremental_table.read().count()
        assert backlog_table.manifest().number == 1


def test_backlog_is_counted_exactly_once_when_initial_load_is_interrupted(
    streams, warehouse, despite_stops
):
    cheapest_offer = offer(drops=5)
    streams(
        nft_offers=[
            cheapest_offer,
            offer(drops=70),
            offer(drops=10, accept_offer_hash="A"),
        ],
        offer_changes=[change(1, cheapest_offer, accept_offer_hash="B")] * 2,
    )
    despite_stops(lambda: streams().run(SUMMARIES["prices"], SUMMARIES["volumes"]))
    assert warehouse.table(TOKEN_PRICES).read().select("floor_price").collect() == [
        (70,)
    ]
    assert warehouse.table(TOKEN_VOLUMES).read().select("volume").collect() == [(15,)]


def test_collection_table_scans_archive_once(spark, land):
    filler_rows = [line(2, f"r{n}") for n in range(SIZE)]
    edge_cases = [
        line(1, holder_count=9),
        line(1, None),
        line(1, "rB", project_name=None),
    ]
    data_dir = land(
        collection_snapshots=[
            line(25),
            *filler_rows,
            line(1, holder_count=3, line_id=0),
            *edge_cases,
        ],
        issuer_sheet=[sheet_row(1, "rA"), sheet_row(2, "rB"), sheet_row(3, None)],
    )
    rows = []
    scanned_count = count_scanned_rows(
        spark, lambda: rows.extend(collection_table_dump(spark, data_dir).collect())
    )
    actual = [(row.issuer, row.collection_id, row.holder_count) for row in rows]
    assert actual == [("rA", 2, 3)]
    assert scanned_count < 1.1 * SIZE
