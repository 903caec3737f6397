"""Tests for point lookups against stored job outputs."""

import base64
import json
from collections import defaultdict

import pytest

from ledgerloom.lookups.accounts import (
    account_activity_pages,
    account_holdings_pages,
    find_activity_page,
    find_holdings_page,
)
from ledgerloom.lookups.token_history import (
    encode_body_parts,
    find_token_history,
    find_token_payload,
    concat_body_parts,
    token_history,
    token_history_payload,
)
from ledgerloom.market.price_files import find_price_files
from ledgerloom.market.prices import (
    find_issuer_price,
    find_project_price,
    issuer_price_dump,
    project_price_dump,
)
from ledgerloom.market.token_lists import find_issuer_tokens
from ledgerloom.settings import LAST_ARCHIVED_HOUR, LOOKUP_SHARDS, RUN_HOUR
from ledgerloom.statements import build_statement
from tests.building import LEDGER_NOW, NOW, accept, burn, offer, sheet_row
from tests.comparing import connect


def decode_body(body):
    return json.loads(base64.b64decode(body, validate=True))


@pytest.fixture(scope="module")
def expected_events(messy_dir):
    events = defaultdict(list)
    with connect(messy_dir) as connection:
        rows = connection.sql(build_statement("token_history")).order("seq").fetchall()
    for token, _, action, account, is_sell_offer, date in rows:
        offer_fields = (
            {"is_sell_offer": is_sell_offer} if action == "CREATE_OFFER" else {}
        )
        events[token].append(
            {"account": account, "action": action, "date": date, **offer_fields}
        )
    return events


def test_payloads_decode_to_full_histories(spark, messy_dir, out_dir, expected_events):
    payloads = token_history_payload(spark, messy_dir, out_dir).collect()
    assert {
        row.nft_token_id: decode_body(row.body) for row in payloads
    } == expected_events
    for token, *stats, _ in payloads:
        events = expected_events[token]
        dates = [event["date"] for event in events if event["date"] is not None]
        assert stats == [
            len(events),
            max(dates, default=None),
            min(dates, default=None),
        ]

    assert (
        decode_body(find_token_payload(spark, out_dir, "T0").first().body)
        == expected_events["T0"]
    )
    assert find_token_payload(spark, out_dir, "absent").isEmpty()


def test_histories_support_token_lookup_and_multipart_encoding(
    spark, configure, messy_dir, out_dir, expected_events
):
    histories_df = token_history(spark, messy_dir, out_dir)
    payloads = concat_body_parts(
        encode_body_parts(histories_df, events_per_part=3)
    ).collect()
    assert {
        row.nft_token_id: decode_body(row.body) for row in payloads
    } == expected_events

    configure({LOOKUP_SHARDS: 101})
    rows = find_token_history(spark, out_dir, "T0").collect()
    assert [row.account for row in rows] == [
        event["account"] for event in expected_events["T0"]
    ]
    assert find_token_history(spark, out_dir, "absent").isEmpty()


@pytest.mark.parametrize(
    ("burns_once", "offers", "burns"), [(False, 6, 6), (True, 3, 2)]
)
def test_burns_are_duplicated_per_offer_unless_burns_once_is_set(
    spark, land, burns_once, offers, burns
):
    data_dir = land(
        nft_offers=[offer(account=name) for name in ("ann", "bo", "cy")],
        nft_burns=[
            burn("T", "B1", date=1),
            burn("T", "B2", date=2),
            burn("never offered", "B3"),
        ],
    )
    history = token_history(spark, data_dir, burns_once=burns_once).collect()
    assert [row.action for row in sorted(history)] == [
        *["CREATE_OFFER"] * offers,
        *["TOKEN_BURN"] * burns,
    ]


def test_account_pages_contain_ten_items_newest_first(spark, land, out_dir):
    data_dir = land(
        nft_offers=[offer(f"T{n}", accept_offer_hash=f"A{n}") for n in range(11)],
        nft_accepts=[accept(f"A{n}", "ann", LEDGER_NOW - n) for n in range(11)],
    )
    account_activity_pages(spark, data_dir, out_dir)
    account_holdings_pages(spark, data_dir, out_dir)

    assert decode_body(find_holdings_page(spark, out_dir, "ann")) == [
        {"token_id": f"T{n}", "acquired_at": NOW - n} for n in range(10)
    ]
    assert decode_body(find_activity_page(spark, out_dir, "maker", 2)) == [
        {"account": "maker", "token_id": "T10", "action": "Sold", "timestamp": NOW - 10}
    ]
    assert decode_body(find_holdings_page(spark, out_dir, "ann", 3)) == []
    assert decode_body(find_activity_page(spark, out_dir, "Ann")) == []


@pytest.mark.parametrize("find", [find_activity_page, find_holdings_page])
def test_page_numbers_are_one_based(spark, out_dir, find):
    with pytest.raises(ValueError, match="no page 0"):
        find(spark, out_dir, "ann", 0)


def test_finds_prices_by_issuer_taxon_and_hour(spark, land, out_dir):
    data_dir = land(
        nft_offers=[
            offer(drops=8),
            offer(drops=6, taxon=2),
            offer(drops=2, issuer="rB"),
        ],
        issuer_sheet=[sheet_row(1, "rA"), sheet_row(2, "rB")],
    )
    issuer_price_dump(spark, data_dir, out_dir)
    project_price_dump(spark, data_dir, out_dir)
    issuer_price_df = find_issuer_price(spark, out_dir, "rA", RUN_HOUR)
    assert issuer_price_df.collect() == [(RUN_HOUR, "rA", 6, 0, 0)]
    project_price_df = find_project_price(spark, out_dir, "rA", 1, RUN_HOUR)
    assert project_price_df.collect() == [(RUN_HOUR, "rA", 1, 8, 4)]
    assert find_issuer_price(spark, out_dir, "rA", LAST_ARCHIVED_HOUR).isEmpty()


def test_finds_tokens_by_issuer_and_hour(spark, land):
    issuer_hours = [("rA", RUN_HOUR), ("rA", LAST_ARCHIVED_HOUR), ("rB", RUN_HOUR)]
    pages = [
        {
            "page_id": n,
            "issuer": issuer,
            "hour_key": hour,
            "nfts": [{"nft_token_id": f"T{n}"}],
        }
        for n, (issuer, hour) in enumerate(issuer_hours)
    ]
    data_dir = land(
        token_dumps=pages, issuer_sheet=[sheet_row(1, "rA"), sheet_row(2, "rB")]
    )
    tokens_df = find_issuer_tokens(spark, data_dir, "rA", RUN_HOUR)
    assert [row.nft_token_id for row in tokens_df.collect()] == ["T0"]


def test_finds_price_files_by_issuer_hour_and_kind(spark, land):
    paths = ["rA/tokens/T.json", "rA/taxons/1.json", "rAB/tokens/U.json"]
    data_dir = land(
        price_objects=[{"object_key": f"{RUN_HOUR}/{p}", "body": ""} for p in paths]
    )
    files_df = find_price_files(spark, data_dir, "rA", RUN_HOUR, "tokens")
    assert [row.file_name for row in files_df.collect()] == ["T.json"]
    with pytest.raises(ValueError, match="kind must be"):
        find_price_files(spark, data_dir, "rA", RUN_HOUR, "prices")
