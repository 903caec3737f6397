"""Test the published files as a non-Spark consumer would read them."""

from collections import Counter

import pytest

from ledgerloom.catalog import JOBS
from ledgerloom.market.archive import snapshot_archive_publish
from ledgerloom.market.collection_table import collection_table_dump
from ledgerloom.market.graphs import market_graphs
from ledgerloom.market.prices import issuer_price_dump
from ledgerloom.market.snapshots import collection_snapshot_dump, assert_unique_issuers
from ledgerloom.market.token_lists import find_token_list, token_holdings_dump
from ledgerloom.settings import LAST_ARCHIVED_HOUR, RUN_HOUR
from ledgerloom.storage.formats import CSV
from tests.building import (
    NOW,
    read_csv_records,
    list_data_files,
    create_df,
    read_json_records,
    offer,
    sheet_row,
)
from tests.comparing import assert_same_rows


def test_rerun_overwrites_only_its_hour_partition(spark, land, warehouse):
    data_dir = land(nft_offers=[offer(drops=9)], issuer_sheet=[sheet_row(1, "rA")])
    for hour in (LAST_ARCHIVED_HOUR, RUN_HOUR):
        issuer_price_dump(spark, data_dir, warehouse.root, hour)
    land(nft_offers=[offer(drops=4)])
    issuer_price_dump(spark, data_dir, warehouse.root, RUN_HOUR)

    records = read_json_records(warehouse.history("issuer_prices"))
    floor_prices = [
        (record["hour_key"], record["issuer"], record["floor_price"])
        for record in records
    ]
    assert floor_prices == [(LAST_ARCHIVED_HOUR, "rA", 9.0), (RUN_HOUR, "rA", 4.0)]


def test_stored_token_counts_match_published_supply(spark, messy_dir, warehouse):
    holdings_df = token_holdings_dump(spark, messy_dir, warehouse.root)
    supply = dict(holdings_df.select("issuer", "supply").collect())
    token_counts = Counter()
    for page in read_json_records(warehouse.history("token_lists")):
        token_counts[page["issuer"]] += len(page["nfts"])
    assert token_counts.total() > 0
    assert token_counts == Counter(supply)
    published = read_json_records(warehouse.latest("supply"))
    assert {record["issuer"]: record["supply"] for record in published} == supply

    [(largest_issuer, token_count)] = token_counts.most_common(1)
    pages = find_token_list(spark, warehouse.root, largest_issuer, RUN_HOUR).collect()
    assert sum(len(page.nfts) for page in pages) == token_count


def test_snapshot_is_standard_csv_with_uppercase_headers(spark, messy_dir, warehouse):
    snapshot = collection_snapshot_dump(spark, messy_dir, warehouse.root).collect()
    records = read_csv_records(warehouse.history("snapshots"))
    assert ",".join(records[0]) == (
        "ISSUER,NAME,WEBSITE,TWITTER,PRICEXRP,FLOOR_PRICE_XRP,MID_PRICE_XRP,MAX_BUY_OFFER_XRP,"
        "VOLUME,SUPPLY,CIRCULATION,HOLDER_COUNT,TOKENS_HELD,MARKET_CAP,HELD_0"
    )
    assert_same_rows(
        [(record["ISSUER"], record["NAME"]) for record in records],
        [(row.issuer, row.project_name or "") for row in snapshot],
    )
    prices = read_csv_records(warehouse.history("snapshot_prices"))
    assert (
        ",".join(prices[0])
        == "ISSUER,FLOOR_PRICE_XRP,MAX_BUY_OFFER_XRP,MID_PRICE_XRP,PRICEXRP"
    )
    assert len(prices) == len(snapshot)


def test_snapshot_with_duplicate_issuer_is_rejected(spark):
    duplicates_df = create_df(spark, "issuer string", [("rA",), ("rB",), ("rB",)])
    with pytest.raises(Exception, match="several lines for issuer rB"):
        assert_unique_issuers(duplicates_df).collect()


def test_collection_table_is_nested_and_sorted_by_rank(spark, sample_dir, warehouse):
    row_count = collection_table_dump(spark, sample_dir, warehouse.root).count()
    rows = read_json_records(warehouse.latest("collection_table"))
    assert [row["rank"] for row in rows] == list(range(1, row_count + 1))
    for row in rows:
        assert list(row["project"]) == [
            "issuer",
            "logo_url",
            "banner_url",
            "name",
            "promoted",
        ]
        assert row["project"]["name"] == row["project"]["name"].strip()
        assert row["project"]["promoted"] is False
        assert row["total_supply"] == row["circulating_supply"] + row["tokens_held"]
        for price_field in (
            "price_xrp",
            "floor_price_xrp",
            "mid_price_xrp",
            "max_buy_offer_xrp",
        ):
            assert list(row[price_field]) == [
                "value",
                "percentage_change",
                "direction_of_change",
            ]

    most_active = max(rows, key=lambda row: row["social_activity"]["value"])
    activity = most_active["tweets"] + most_active["re_tweets"] + most_active["likes"]
    assert most_active["social_activity"]["value"] == activity
    assert most_active["social_activity"]["percentage"] == 1.0
    assert any("400x400" in row["project"]["logo_url"] for row in rows)


def test_market_graphs_report_missing_snapshot_hours(
    spark, messy_dir, warehouse, caplog
):
    points = market_graphs(spark, messy_dir, warehouse.root).orderBy("x").collect()
    graphs = read_json_records(warehouse.latest("market_graphs"))
    assert len(graphs) == 7
    for graph in graphs:
        time_scale = 1000 if graph["measure"] == "market_cap" else 1
        graph_points = [
            row for row in points if row[:2] == (graph["measure"], graph["span"])
        ]
        assert graph["points"] == [
            {"x": row.x * time_scale, "y": row.y} for row in graph_points
        ]

    [archived_graph] = read_json_records(warehouse.history("market_cap_graph"))
    assert archived_graph["hour_key"] == LAST_ARCHIVED_HOUR
    missing_hours = read_json_records(warehouse.findings("missing_snapshot_hours"))
    assert len(archived_graph["points"]) + len(missing_hours) == 720
    assert "missing snapshot hours" in caplog.text


@pytest.mark.parametrize("name", ["market_change", "social_change", "sales_change"])
def test_changes_are_published_as_nested_documents(spark, messy_dir, warehouse, name):
    changes = JOBS[name](spark, messy_dir, warehouse.root).collect()
    documents = {
        doc.get("measure"): doc for doc in read_json_records(warehouse.latest(name))
    }
    assert len(changes) == 4 * len(documents)
    for row in changes:
        document = documents[row.asDict().get("measure")]
        assert document["currentValue"] == row.current_value
        assert document["percentageChanges"][row.period] == {
            "valueDifference": row.difference,
            "percentageChange": row.pct_change_ref,
            "directionOfChange": row.direction,
        }


def test_sales_graphs_use_epoch_millis_and_end_at_run_hour(spark, messy_dir, warehouse):
    JOBS["sales_graph"](spark, messy_dir, warehouse.root)
    graphs = {
        doc["span"]: doc["points"]
        for doc in read_json_records(warehouse.latest("sales_graphs"))
    }
    timestamps_ms = [
        (NOW - hours_ago * 3600) * 1000 for hours_ago in reversed(range(168))
    ]
    assert [point["x"] for point in graphs["week"]] == timestamps_ms
    assert graphs["day"] == graphs["week"][-24:]


def test_social_graphs_are_written_to_latest_and_history(spark, messy_dir, warehouse):
    JOBS["social_graphs"](spark, messy_dir, warehouse.root)
    latest = read_json_records(warehouse.latest("social_graphs"))
    history = read_json_records(warehouse.history("social_graphs"))
    assert [len(graph["points"]) for graph in latest] == [169] * 4
    assert history == [{**graph, "hour_key": LAST_ARCHIVED_HOUR} for graph in latest]


def test_posts_are_published_as_csv_with_header(spark, messy_dir, warehouse):
    posts_df = JOBS["social_posts_dump"](spark, messy_dir, warehouse.root)
    records = read_csv_records(warehouse.latest("posts"))
    assert list(records[0]) == posts_df.columns
    assert len(records) == posts_df.count()


def test_csv_archive_has_latest_copy_and_case_insensitive_headers(
    spark, land, warehouse
):
    snapshot_rows = [
        {"line_id": 1, "hour_key": LAST_ARCHIVED_HOUR, "issuer": "old", "twitter": "a"},
        {"line_id": 2, "hour_key": RUN_HOUR, "issuer": "new"},
    ]
    cleaned_df = snapshot_archive_publish(
        spark, land(collection_snapshots=snapshot_rows), warehouse.root
    )
    assert cleaned_df.select("issuer", "is_latest").collect() == [("old", False)]
    assert [
        record["ISSUER"]
        for record in read_csv_records(warehouse.latest("snapshot_lines"))
    ] == ["new"]

    history = warehouse.history("snapshot_lines", CSV)
    oldest_file = list_data_files(history, "csv")[0]
    oldest_file.with_name("retyped.csv").write_text(oldest_file.read_text().title())
    assert sorted(row.ISSUER for row in history.read().collect()) == [
        "Old",
        "new",
        "old",
    ]
