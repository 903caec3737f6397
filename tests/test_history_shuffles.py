"""Tests for token history shuffle counts and handling of duplicate, null and skewed join keys.

All accounts and hashes are synthetic test data.
"""

import re
from collections import Counter

import pytest

from ledgerloom.functions.times import LEDGER_EPOCH
from ledgerloom.lookups.token_history import build_token_histories
from ledgerloom.settings import MAX_GROUP_ROWS
from ledgerloom.sources.inputs import Inputs
from tests.building import accept, burn, offer
from tests.test_large_batches import sha256_hex
from tests.test_scaling import LEDGER_TABLES


@pytest.fixture
def histories_of(spark, configure, land, capsys):
    """Build histories with auto-broadcast disabled and return the rows and the executed plan."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    def run(**tables):
        histories_df = build_token_histories(
            *map(Inputs(spark, land(**tables)).read, LEDGER_TABLES)
        )
        rows = histories_df.collect()
        histories_df.explain()
        return rows, capsys.readouterr().out.partition("Initial Plan")[0]

    return run


def test_offers_outcomes_and_events_are_each_shuffled_once(histories_of):
    rows, plan = histories_of(
        nft_offers=[offer(accept_offer_hash="A")],
        nft_accepts=[accept("A")],
        nft_burns=[burn("T")],
    )
    assert len(rows) == 3
    # The two additional exchanges come from processing the burns.
    assert len(re.findall(r"- (Reused)?Exchange", plan)) == 3 + 2


@pytest.mark.parametrize("max_group_rows", [100_000, 5], ids=["ordinary", "hot"])
def test_emits_each_event_once_despite_duplicates_nulls_and_shared_hashes(
    configure, histories_of, max_group_rows
):
    def make_offer(token, accept_hash=None, cancel_hash=None, **overrides):
        hashes = {"accept_offer_hash": accept_hash, "cancel_offer_hash": cancel_hash}
        return offer(token, **{"ledger_date": "1", **hashes, **overrides})

    configure({MAX_GROUP_ROWS: max_group_rows})
    offers = [
        make_offer("open"),
        make_offer("open", ledger_date="01"),
        make_offer("open", ledger_date=None),
        make_offer("both", "A", "A"),
        make_offer("both", "A", "lost"),
        make_offer("both", "lost", "A"),
        make_offer("unlinked", ""),
        make_offer("unlinked", None, ""),
        make_offer("disputed", "D"),
        make_offer("nameless", "A", account=None),
        make_offer(None, None, "A"),
    ]
    accepts = [
        accept("A", "ann", 2),
        accept("D", "bo", 3),
        accept("D", "cy", None),
        accept(None),
    ]
    rows, _ = histories_of(
        nft_offers=offers * 2,
        nft_accepts=accepts * 2,
        nft_cancels=[{"cancel_hash": "A", "account": "di", "ledger_date": 4}] * 2,
        nft_burns=[burn(None)],
    )
    event_counts = Counter(
        (token, action, account, timestamp and timestamp - LEDGER_EPOCH)
        for token, _, action, account, _, timestamp in rows
    )
    assert event_counts == {
        ("open", "CREATE_OFFER", "maker", 1): 2,
        ("open", "CREATE_OFFER", "maker", None): 1,
        ("both", "CREATE_OFFER", "maker", 1): 3,
        ("both", "ACCEPT_OFFER", "ann", 2): 2,
        ("both", "CANCEL_OFFER", "di", 4): 2,
        ("unlinked", "CREATE_OFFER", "maker", 1): 2,
        ("disputed", "CREATE_OFFER", "maker", 1): 1,
        ("disputed", "ACCEPT_OFFER", "bo", 3): 1,
        ("disputed", "ACCEPT_OFFER", "cy", None): 1,
        ("nameless", "ACCEPT_OFFER", "ann", 2): 1,
        (None, "CREATE_OFFER", "maker", 1): 1,
        (None, "CANCEL_OFFER", "di", 4): 1,
    }


def test_skew_join_splits_hash_skewed_on_both_sides(configure, histories_of):
    configure(
        {
            MAX_GROUP_ROWS: 1000,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            # AQE splits a skewed partition by map task, so several map tasks are required.
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rows, plan = histories_of(
        nft_offers=[offer(sha256_hex(n), accept_offer_hash="A") for n in range(5000)],
        nft_accepts=[accept("A")] * 5000,
    )
    assert Counter(row.action for row in rows) == {
        "CREATE_OFFER": 5000,
        "ACCEPT_OFFER": 5000,
    }
    assert "skew=true" in plan
