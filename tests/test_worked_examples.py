"""Hand-computed expected results for ties, nulls, duplicates and time boundaries.

A job and its SQL equivalent can misinterpret a rule in the same way, so these expected rows are
derived independently of both.
"""

import pytest

from ledgerloom.catalog import JOBS
from ledgerloom.functions.times import DAY, HOUR, WEEK
from ledgerloom.settings import RUN_HOUR
from tests.building import (
    LEDGER_NOW,
    NOW,
    accept,
    bid,
    burn,
    change,
    line,
    listed,
    to_utc_datetime,
    offer,
    page,
    post,
    response,
    sheet_row,
)
from tests.comparing import assert_same_rows

PREVIOUS_HOUR = NOW - HOUR


@pytest.fixture
def result(spark, land):
    return lambda job_name, **tables: JOBS[job_name](spark, land(**tables))


@pytest.fixture
def check(result):
    return lambda job_name, expected, **tables: assert_same_rows(
        result(job_name, **tables).collect(), expected
    )


def build_sales_tables(*sales: tuple) -> dict[str, list[dict]]:
    """Build sell offers and their accepts.

    Each sale is a tuple of (accept hash, token, seller, buyer, seconds after the run hour).
    """
    return {
        "nft_offers": [
            offer(token, account=seller, accept_offer_hash=accept_hash)
            for accept_hash, token, seller, *_ in sales
        ],
        "nft_accepts": [
            accept(accept_hash, buyer, LEDGER_NOW + offset)
            for accept_hash, _, _, buyer, offset in sales
        ],
    }


def cancel(cancel_hash: str, date: int) -> dict:
    return {"cancel_hash": cancel_hash, "account": "maker", "ledger_date": date}


def test_ids_to_fetch(check):
    id_lists = listed("tx_hashes", "done", "cut", "cut", "new") + listed(
        "addresses", "done"
    )
    responses = [
        response("tx", "done", {"result": {"NFTokenID": "T", "meta": {}}}),
        response("tx", "done", None, status=500),
        response("tx", "cut", {"result": {"NFTokenID": "T", "meta": "text"}}),
        response("tx", "cut", None, status=429),
        response("address", "done", {"address": None}),
    ]
    expected = [
        ("tx_hashes", "cut", 2, 429),
        ("tx_hashes", "new", 0, None),
        ("addresses", "done", 1, 200),
    ]
    check(
        "ids_to_fetch",
        expected,
        id_lists=id_lists + listed("other", "x"),
        api_responses=responses,
    )


def test_project_token_listing(check):
    pages = [
        page(RUN_HOUR, [("T", "ann"), ("T", "bo")], taxon=0),
        page("2024-01-01-00", [("T", "ann")], taxon=0, uri="AB"),
        page(RUN_HOUR, [("U", "ann")], taxon=None),
        page(RUN_HOUR, None),
    ]
    check(
        "project_token_listing",
        [("T", "rA", None, 0), ("T", "rA", "AB", 0)],
        token_dumps=pages,
    )


def test_token_price_excluding(check):
    excluded_offer = offer(drops=1, offer_index="X")
    offers = [
        excluded_offer,
        excluded_offer,
        offer(drops=0),
        offer(drops=9),
        offer(drops=10),
        bid(drops=0),
    ]
    offers += [offer("U", offer_index=None), offer("closed", cancel_offer_hash="")]
    expected = [("T", 9, 0, 4, 2), ("U", None, None, 0, 1)]
    excluded_ids = listed("excluded_offers", "X", "X", "unknown")
    check("token_price_excluding", expected, nft_offers=offers, id_lists=excluded_ids)


def test_token_sales_backfill(check):
    offers = [
        offer("U", offer_index="S"),
        offer("T", offer_index="S", issuer=None, taxon=None),
    ]
    offers += [bid("V", offer_index="B")]
    accepts = [accept("1", sell_offer="S", buy_offer="")] * 2
    accepts += [
        accept("2", sell_offer="S", buy_offer="B"),
        accept("3", sell_offer="S", buy_offer="?"),
    ]
    expected = [("T", None, None, 2), ("V", "rA", 1, 1)]
    check("token_sales_backfill", expected, nft_offers=offers, nft_accepts=accepts)


def test_unpriced_pairs(check):
    pairs = [
        ("4f4B0000", "rX"),
        ("4f4B0000", "rX"),
        ("FAD", None),
        ("FF00", "rX"),
        ("", "rX"),
    ]
    offers = [
        offer(currency=code, amount_issuer=issuer, xrp_amount=None)
        for code, issuer in pairs
    ]
    expected = [
        ("4f4B0000", "rX", "OK", "OK.rX", 2),
        ("FAD", None, "FAD", None, 1),
        ("FF00", "rX", "FF00", "FF00.rX", 1),
    ]
    check(
        "unpriced_pairs",
        expected,
        nft_offers=[*offers, offer(currency="USD", xrp_amount="None")],
    )


def test_accept_transitions(check):
    transitions = [(None, "A"), ("A", None), ("A", "B"), ("A", "A"), (None, None)]
    base_offer = offer(tx_hash="H")
    changes = [
        change(n, base_offer, old_accept_offer_hash=old, accept_offer_hash=new)
        for n, (old, new) in enumerate(transitions)
    ]
    changes += [changes[0], change(9, base_offer, op="INSERT", accept_offer_hash="A")]
    expected = [
        (0, "H", "T", None, "A", "set"),
        (1, "H", "T", "A", None, "removed"),
        (2, "H", "T", "A", "B", "swapped"),
    ]
    check("accept_transitions", expected, offer_changes=changes)


def test_collection_rank(check):
    snapshots = [
        line(25, "rA", project_name=None),
        line(1, "ra", market_cap=2e6),
        line(1, "rB", market_cap=2e6),
        line(1, "rB", market_cap=9e9),
        line(1, "rC", market_cap=9e9, project_name=None),
        line(1, "rD", market_cap=9e9),
        line(1, "rz", market_cap=3e6),
    ]
    issuer_sheet = [
        sheet_row(n, issuer) for n, issuer in enumerate(["rA", "ra", "rB", "rC", "rz"])
    ]
    hour_key = "2024-01-30-23"
    expected = [
        (hour_key, "rz", 6, 1, 3.0),
        (hour_key, "rB", 2, 2, 2.0),
        (hour_key, "ra", 5, 3, 2.0),
    ]
    check(
        "collection_rank",
        expected,
        collection_snapshots=snapshots,
        issuer_sheet=issuer_sheet,
    )


def test_collection_day_change(result):
    snapshots = [
        line(25, pricexrp=800, floor_price_xrp=0, holder_count=5),
        line(24, "rB", pricexrp=5),
        line(1, pricexrp=799, floor_price_xrp=2e6),
        line(1, pricexrp=1),
        line(1, "rB", pricexrp=7),
    ]
    changes_df = result("collection_day_change", collection_snapshots=snapshots).select(
        "hour_key",
        "issuer",
        "price_change",
        "floor_change",
        "floor_direction",
        "holder_direction",
    )
    expected = [
        ("2024-01-29-23", "rA", 0.0, None, 0, 0),
        ("2024-01-30-00", "rB", 0.0, 0.0, 0, 0),
        ("2024-01-30-23", "rA", 0.12, None, 1, -1),
        ("2024-01-30-23", "rB", None, None, 0, 0),
    ]
    assert_same_rows(changes_df.collect(), expected)


def test_collection_social(check):
    handles = {"rA": "Ann", "rB": "aNN", "rC": "bo", "rD": None}
    posts = [
        post(
            1,
            "ANN",
            PREVIOUS_HOUR - WEEK,
            likes=99,
            fetched_at=to_utc_datetime(NOW - 1),
        ),
        post(1, "ann", PREVIOUS_HOUR - WEEK, likes=5),
        post(2, "ann", PREVIOUS_HOUR, likes=None),
        post(3, "ann", PREVIOUS_HOUR + 1, likes=50),
        post(4, "bo", PREVIOUS_HOUR - DAY, likes=None),
        post(5, "bo", PREVIOUS_HOUR - WEEK - DAY, likes=0),
    ]
    expected = [
        ("rA", 2, 1, 5, 8, 7, 1, 1.0),
        ("rB", 2, 1, 5, 8, 7, 1, 1.0),
        ("rC", 1, 0, 0, 1, 3, -1, 0.12),
        ("rD", None, None, None, 0, 0, 0, 0.0),
    ]
    snapshots = [line(1, issuer, twitter=handle) for issuer, handle in handles.items()]
    issuer_sheet = [sheet_row(n, issuer) for n, issuer in enumerate(handles)]
    tables = {
        "collection_snapshots": snapshots,
        "issuer_sheet": issuer_sheet,
        "social_posts": posts,
    }
    check("collection_social", expected, **tables)


def test_issuer_series_change(result):
    snapshots = [
        line(168, supply=8),
        line(25, supply=4),
        line(2, supply=6),
        line(2, supply=99),
    ]
    changes_df = result(
        "issuer_series_change", collection_snapshots=[*snapshots, line(1, "rB")]
    )
    expected = [
        ("rA", "supply", "day", 6.0, 4.0, 2.0, 1, 0.005, 50.0),
        ("rA", "supply", "week", 6.0, 0.0, 6.0, 1, 0.01, None),
        ("rA", "supply", "all", 6.0, 8.0, -2.0, -1, -0.0025, -25.0),
    ]
    assert_same_rows(
        changes_df.filter("issuer = 'rA' AND measure = 'supply'").collect(), expected
    )


def test_issuer_series_cuts(check):
    ages = [*range(10, 33), 681, 682]
    snapshots = [line(age, market_cap=age * 1e6) for age in ages] + [
        line(10, market_cap=0)
    ]
    ages_by_period = {"day": ages[:24], "week": ages, "month": ages[:-1]}
    expected = [
        ("rA", period, NOW - age * HOUR, float(age))
        for period in ages_by_period
        for age in ages_by_period[period]
    ]
    check("issuer_series_cuts", expected, collection_snapshots=snapshots)


def test_handle_social_rolling(check):
    posts = [post(1, "Ann", PREVIOUS_HOUR - HOUR, likes=3)] * 2
    posts += [post(2, "ANN", PREVIOUS_HOUR - 2 * WEEK + HOUR + 1, likes=None)]
    totals_by_age = {
        0: (1, 1, 3, 5),
        1: (1, 1, 3, 5),
        167: (1, 0, 0, 1),
        168: (1, 0, 0, 1),
    }
    expected = [
        ("ann", PREVIOUS_HOUR - age * HOUR, *totals_by_age.get(age, (0, 0, 0, 0)))
        for age in range(169)
    ]
    check("handle_social_rolling", expected, social_posts=posts)


def test_profile_images(check):
    url = "abnormal/Normal_normal.png"
    posts = [
        post(n, user, NOW, profile_image_url=url)
        for n, user in enumerate(["Ann", "ann"])
    ]
    expected = [
        ("ann", url, "ab400x400/Normal_400x400.png", "ab1500x500/Normal_1500x500.png"),
        ("ann", None, "", ""),
    ]
    check(
        "profile_images",
        expected,
        social_posts=[*posts, post(0, "ann", NOW, fetched_at=to_utc_datetime(0))],
    )


def test_last_posts(check):
    posts = [post(n, "Ann", NOW) for n in range(1, 101)] + [
        post(0, "ann", NOW + 1, post_text="b")
    ]
    posts += [post(0, "bo", NOW + 1, post_text="a", fetched_at=to_utc_datetime(0))]
    expected = [
        ("ann", 1, 0, NOW + 1, "b"),
        *[("ann", 102 - n, n, NOW, None) for n in range(2, 101)],
    ]
    check("last_posts", expected, social_posts=posts)


def test_project_floor_history(check):
    def get_ledger_date(hours_ago: int) -> str:
        return str(LEDGER_NOW - hours_ago * HOUR)

    offers = [offer(drops=9, ledger_date=get_ledger_date(2))] * 2 + [
        offer("U", 5, ledger_date=get_ledger_date(3), cancel_offer_hash="C"),
        offer("V", 7, ledger_date=get_ledger_date(1)),
        offer("W", 1, ledger_date=get_ledger_date(9), accept_offer_hash="lost"),
        offer("W", 0, ledger_date=get_ledger_date(9)),
        bid("W", 1, ledger_date=get_ledger_date(9)),
    ]
    floors_by_age = {3: (5.0, 1), 2: (5.0, 3), 1: (7.0, 3), 0: (9.0, 2)}
    expected = [
        ("rA", 1, NOW - age * HOUR, *floor) for age, floor in floors_by_age.items()
    ]
    closing_events = {
        "nft_cancels": [cancel("C", LEDGER_NOW - HOUR)],
        "nft_burns": [burn("V")],
    }
    check("project_floor_history", expected, nft_offers=offers, **closing_events)


def test_holder_count_history(check):
    sales_tables = build_sales_tables(
        ("1", "T", "x", "ann", -2 * DAY),
        ("2", "U", "x", "Ann", -2 * DAY + 1),
        ("4", "U", "Ann", "bo", 0),
        ("3", "U", "bo", "ann", 0),
        ("5", "U", "ann", "cy", 1),
    )
    expected = [("rA", NOW - 2 * DAY, 1, 1), ("rA", NOW - DAY, 2, 2), ("rA", NOW, 2, 1)]
    check("holder_count_history", expected, **sales_tables)


def test_ownership_spans(check):
    sales_tables = build_sales_tables(
        ("Z", "T", "x", "ann", 0), ("B", "T", "ann", "bo", 9), ("A", "T", "Bo", "cy", 9)
    )
    expected = [
        ("T", 1, "Z", "ann", NOW, NOW + 9, 9, False),
        ("T", 2, "B", "bo", NOW + 9, NOW + 9, 0, False),
        ("T", 3, "A", "cy", NOW + 9, None, None, True),
    ]
    check(
        "ownership_spans",
        expected,
        **{table: rows * 2 for table, rows in sales_tables.items()},
    )


def test_round_trip_trades(check):
    sales_tables = build_sales_tables(
        ("1", "T", "ann", "bo", 0),
        ("2", "T", "bo", "cy", 5),
        ("3", "T", "cy", "ann", 7),
        ("4", "T", "ann", "ann", 8),
        ("5", "T", "dee", "ann", 9),
        ("6", "U", "x", "bo", 9),
    )
    expected = [
        ("3", "T", "ann", "1", 3, 7),
        ("4", "T", "ann", "1", 4, 8),
        ("5", "T", "ann", "4", 2, 1),
    ]
    check("round_trip_trades", expected, **sales_tables)


def test_sale_value_asof(check):
    def build_quote(price, fetched_at, status=200):
        return response(
            "ticker", "USD.rX", {"pairs": [{"price_mid": price}]}, status, fetched_at
        )

    quotes = [
        build_quote(1, NOW),
        build_quote(2, NOW),
        build_quote(3, NOW, 500),
        build_quote("4", NOW),
        build_quote(5, NOW + 0.5),
    ]
    offers = [
        offer(
            drops=amount,
            tx_hash=tx_hash,
            accept_offer_hash=accept_hash,
            currency="USD",
            amount_issuer="rX",
        )
        for tx_hash, amount, accept_hash in [
            ("on time", 1.5, "A"),
            ("junk", "NaN", "A"),
            ("early", 1, "B"),
        ]
    ]
    accepts = [accept("A"), accept("A"), accept("B", date=LEDGER_NOW - 1)]
    expected = [
        ("on time", "USD", NOW, quotes[1]["response_id"], 2.0, 3e6),
        ("junk", "USD", NOW, quotes[1]["response_id"], 2.0, None),
        ("early", "USD", NOW - 1, None, None, None),
    ]
    check(
        "sale_value_asof",
        expected,
        nft_offers=offers,
        nft_accepts=accepts,
        api_responses=quotes,
    )


def test_token_market_summary(check):
    accepted_offer = offer(drops=1.25, offer_index="S", accept_offer_hash="A")
    offers = [
        accepted_offer,
        accepted_offer,
        offer(drops=0),
        offer(drops=8),
        bid(drops=0),
        offer("U", "NaN"),
    ]
    accepts = [accept("A", sell_offer="S")] * 2 + [
        accept("B", date=LEDGER_NOW + 4, buy_offer="S")
    ]
    expected = [("T", 8, 0, 3, 3, NOW + 4, True), ("U", None, None, 0, 0, None, False)]
    tables = {"nft_offers": offers, "nft_accepts": accepts, "nft_burns": [burn("T")]}
    check("token_market_summary", expected, **tables)


def test_account_portfolio_value(check):
    pages = [
        page(RUN_HOUR, [("T", "ann"), ("T", "ann"), ("U", "ann"), ("V", None)]),
        page(RUN_HOUR, [("W", "ann"), ("X", "Ann")], taxon=None),
        page("2024-01-30-23", [("Y", "ann")]),
    ]
    offers = [
        offer("Z", 2e6),
        offer("burned", 1),
        offer("Z", 0),
        offer("W", 5, taxon=None),
        bid(),
    ]
    expected = [("ann", 3, 2, 4.0), ("Ann", 1, 0, 0.0)]
    tables = {"token_dumps": pages, "nft_offers": offers, "nft_burns": [burn("burned")]}
    check("account_portfolio_value", expected, **tables)


def test_token_dump_diff(check):
    hour_0, hour_1, hour_2, hour_3 = (f"2024-01-01-0{hour}" for hour in range(4))
    pages = [
        page(
            hour_0,
            [("moves", "bo"), ("moves", "ann"), ("cased", "Cy"), ("leaves", None)],
        ),
        page(hour_1, None),
        page(hour_2, [("moves", "bo"), ("cased", "cy")]),
        page(hour_2, [("new", "dee")]),
        page(hour_3, []),
    ]
    expected = [
        ("rA", hour_2, hour_0, "moves", "moved", "ann", "bo"),
        ("rA", hour_2, hour_0, "leaves", "vanished", None, None),
        ("rA", hour_2, hour_0, "new", "appeared", None, "dee"),
        ("rA", hour_3, hour_2, "moves", "vanished", "bo", None),
        ("rA", hour_3, hour_2, "cased", "vanished", "cy", None),
        ("rA", hour_3, hour_2, "new", "vanished", "dee", None),
    ]
    check("token_dump_diff", expected, token_dumps=pages)


def test_owner_reconciliation(check):
    sales_tables = build_sales_tables(
        ("2", "T", "x", "bo", 0),
        ("1", "T", "bo", "ann", 0),
        *[(t, t, "x", "cy", 0) for t in "UVX"],
    )
    owners = [("T", "ANN"), ("U", None), ("V", "cy"), ("V", "bo"), ("W", None)]
    expected = [
        ("T", "ann", "ANN", "same"),
        ("U", "cy", None, "owner_unknown"),
        ("V", "cy", "bo", "different"),
        ("W", None, None, "never_traded"),
    ]
    check(
        "owner_reconciliation",
        expected,
        token_dumps=[page(RUN_HOUR, owners)],
        **sales_tables,
    )


def test_offer_book_reconciliation(check):
    book_offers = [
        {"OfferID": index} for index in ("agreed", "ended", "absent", "absent", None)
    ]
    responses = [
        response(
            "project_offers",
            "rA/1",
            {"data": {"offers": [{"buy": None, "sell": book_offers}]}},
        ),
        response("project_offers", "rA/2", {}),
        response("project_offers", "rA/3", {}, status=500),
    ]
    stored_offer_keys = [("agreed", 1), ("ended", 1), ("absent", 2), ("unfetched", 3)]
    offers = [
        offer(offer_index=index, taxon=taxon) for index, taxon in stored_offer_keys
    ]
    offers += [offer(offer_index="ended", cancel_offer_hash="C")]
    expected = [
        ("rA/1", "ended", "closed_here"),
        ("rA/1", "absent", "missing"),
        ("rA/2", "absent", "stale"),
    ]
    check(
        "offer_book_reconciliation",
        expected,
        nft_offers=offers,
        api_responses=responses,
    )


def test_ledger_link_audit(check):
    before_cutoff = LEDGER_NOW - 1
    tables = {
        "nft_offers": [
            offer(tx_hash="ended", accept_offer_hash="?", cancel_offer_hash="?"),
            *[offer("gone", tx_hash="open", offer_index="I")] * 2,
            offer("later", tx_hash="fine", offer_index=""),
        ],
        "nft_accepts": [
            accept("old", date=before_cutoff, buy_offer="", sell_offer="I"),
            accept("new"),
        ],
        "nft_cancels": [cancel("old", before_cutoff), cancel("new", LEDGER_NOW)],
        "nft_burns": [burn("gone", "B1", before_cutoff), burn("later", "B2")],
    }
    expected = [
        *[(f"{kind}_unlinked", "old") for kind in ("accept", "cancel")],
        *[(f"{kind}_missing", "ended") for kind in ("accept", "cancel")],
        *[(f"open_but_{state}", "open") for state in ("accepted", "burned")],
    ]
    check("ledger_link_audit", expected, **tables)


def test_snapshot_gaps(check):
    snapshots = [line(7), line(7), line(3), line(5, "rB"), line(1, "rC")]
    expected = [
        ("rA", "2024-01-30-18", "2024-01-30-20", 3, 2),
        ("rA", "2024-01-30-22", "2024-01-30-23", 2, 1),
        ("rB", "2024-01-30-20", "2024-01-30-23", 4, 2),
    ]
    check("snapshot_gaps", expected, collection_snapshots=snapshots)


def test_trader_clusters(check):
    pairs = [("cy", "bo"), ("bo", "cy"), ("Zed", "cy"), ("ann", "ann")]
    sales_tables = build_sales_tables(
        *[(str(n), "T", *pair, 0) for n, pair in enumerate(pairs)]
    )
    expected = [
        *[(account, "Zed", 3, 3) for account in ("bo", "cy", "Zed")],
        ("ann", "ann", 1, 1),
    ]
    check("trader_clusters", expected, **sales_tables)


def test_project_summary_rollup(check):
    offers = [
        offer("T", 9),
        offer("T", 7),
        bid("U", 3),
        offer("burned", 1),
        offer("V", issuer="rB"),
    ]
    offers += [
        offer(token, 2.5, accept_offer_hash="A") for token in ("T", "U", "burned")
    ]
    offers += [offer("W", "NaN", taxon=2, accept_offer_hash="A")]
    expected = [("rA", 1, 7, 3, 1, 6), ("rA", 2, None, None, 0, 0)]
    other_tables = {"issuer_sheet": [sheet_row(1, "rA")], "nft_burns": [burn("burned")]}
    check("project_summary_rollup", expected, nft_offers=offers, **other_tables)


BROKERED_SALE_TABLES = {
    "nft_offers": [
        *[bid(drops=12, accept_offer_hash="priced")] * 2,
        offer(drops=10, accept_offer_hash="priced"),
        bid(drops="NaN", accept_offer_hash="unreadable"),
        offer(drops=1, accept_offer_hash="unreadable"),
        offer(drops=2, accept_offer_hash="bid lost"),
    ],
    "nft_accepts": [
        accept(accept_hash, "broker", LEDGER_NOW - 1, buy_offer="B", sell_offer="S")
        for accept_hash in ("priced", "priced", "unreadable", "bid lost", "both lost")
    ],
}


def test_project_daily_candles(land, check):
    land(**BROKERED_SALE_TABLES)
    prices = {"A": 10, "B": 50, "C": 99, "0": 0}
    offers = [
        offer(drops=drops, accept_offer_hash=accept_hash)
        for accept_hash, drops in prices.items()
    ]
    accepts = [
        accept(accept_hash, buy_offer="", sell_offer="S") for accept_hash in prices
    ]
    expected = [
        ("rA", 1, NOW - DAY, *[12.0] * 4, 1, 12),
        ("rA", 1, NOW, 99.0, 99.0, 10.0, 10.0, 3, 159),
    ]
    check("project_daily_candles", expected, nft_offers=offers, nft_accepts=accepts)


def test_broker_margins(land, check):
    land(nft_accepts=[accept("direct", "buyer", buy_offer="", sell_offer="S")])
    check("broker_margins", [("broker", 4, 1, 12, 2)], **BROKERED_SALE_TABLES)


def test_project_book_depth(check):
    offers = [
        offer("T", 5),
        offer("T", 6),
        offer("U", 5),
        offer("V", 10),
        offer("V", 0),
    ]
    offers += [
        bid("T", 1),
        bid("T", 3),
        bid("U", 2),
        offer("burned", 1),
        offer("W", 1, taxon=None),
    ]
    expected = [
        ("rA", 1, "ask", 1, 5, 2, 2, 10),
        ("rA", 1, "ask", 2, 10, 1, 3, 20),
        ("rA", 1, "bid", 1, 3, 1, 1, 3),
        ("rA", 1, "bid", 2, 2, 1, 2, 5),
    ]
    check("project_book_depth", expected, nft_offers=offers, nft_burns=[burn("burned")])


def test_trader_profit(check):
    offers = [
        offer(drops=10, account="minter", accept_offer_hash="4"),
        offer(drops=14, account="ann", accept_offer_hash="3"),
        bid(drops=15, account="bo", accept_offer_hash="3"),
        bid(drops=11, account="cy", accept_offer_hash="2"),
        offer(drops=0, account="cy", accept_offer_hash="1"),
    ]
    takers = {"4": "ann", "3": "broker", "2": "bo", "1": "dee"}
    accepts = [accept(accept_hash, taker) for accept_hash, taker in takers.items()] * 2
    expected = [
        ("ann", 1, 1, 10, 14, 4),
        ("bo", 1, 1, 15, 11, -4),
        ("cy", 1, 0, 0, 0, 0),
    ]
    check("trader_profit", expected, nft_offers=offers, nft_accepts=accepts)


def test_volume_reconciliation(check):
    reverted_offer = offer("undone", 2.25, accept_offer_hash="A")
    late_priced_offer = offer("late", None)
    changes = [
        change(1, reverted_offer, old_accept_offer_hash="A", accept_offer_hash=None),
        change(2, late_priced_offer, accept_offer_hash="B"),
        change(
            3,
            late_priced_offer,
            old_accept_offer_hash="B",
            accept_offer_hash="B",
            xrp_amount="7",
        ),
        *[change(4, offer("agreed"), accept_offer_hash="C")] * 2,
    ]
    expected = [("undone", 5, 0, 5), ("late", 0, 7, -7)]
    check(
        "volume_reconciliation",
        expected,
        nft_offers=[reverted_offer, reverted_offer, late_priced_offer],
        offer_changes=changes,
    )
