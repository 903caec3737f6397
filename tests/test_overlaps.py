"""Test top-k Jaccard similarity against brute force and a hand-computed market example."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from ledgerloom.market.holders import related_collections
from ledgerloom.operators.overlaps import find_most_similar_sets
from ledgerloom.settings import RUN_HOUR
from tests.building import create_df, page
from tests.comparing import assert_same_rows


def brute_force_overlaps(rows: list[tuple], top_k: int) -> list[tuple]:
    sets = defaultdict(set)
    for name, member in rows:
        if None not in (name, member):
            sets[name].add(member)
    expected = []
    for name, members in sets.items():
        neighbors = sorted(
            (
                -Fraction(len(members & other_members), len(members | other_members)),
                neighbor,
                len(members & other_members),
            )
            for neighbor, other_members in sets.items()
            if neighbor != name and members & other_members
        )
        expected += [
            (name, rank, neighbor, shared_count, float(-negated_jaccard))
            for rank, (negated_jaccard, neighbor, shared_count) in enumerate(
                neighbors[:top_k], 1
            )
        ]
    return expected


@pytest.mark.parametrize("block_sets", [7, 1000])
def test_similar_sets_match_brute_force_with_hot_member_and_large_set(
    spark, configure, block_sets
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 5})
    rng = random.Random(3)
    rows = [(f"s{rng.randrange(60)}", rng.randrange(80)) for _ in range(200)]
    rows += [(f"s{n}", -1) for n in range(20, 90)] + [
        ("large", n) for n in range(40, 300)
    ]
    rows += [*rows[:10], ("alone", 999), (None, 1), ("s1", None), ("s2", None)]
    result_df = find_most_similar_sets(
        create_df(spark, "name string, member int", rows), 4, block_sets
    )
    assert_same_rows(result_df.collect(), brute_force_overlaps(rows, 4))


def test_related_collections_use_shared_holders_in_run_hour(spark, land):
    pages = [
        page(RUN_HOUR, [("A1", "ann"), ("A2", "ann"), ("A3", None)]),
        page(RUN_HOUR, [("A4", "bo"), ("A5", "rA")]),
        page(RUN_HOUR, [("B1", "ann"), ("B2", "bo"), ("B3", None)], "rB"),
        page(RUN_HOUR, [("C1", "rA")], "rc"),
        page(RUN_HOUR, [("D1", "bo")], "rD"),
        page(RUN_HOUR, [("E1", "ANN")], "rE"),
        page(RUN_HOUR, None, "rF"),
        page("2024-01-30-23", [("E1", "ann")], "rE"),
    ]
    assert_same_rows(
        related_collections(spark, land(token_dumps=pages), count=2).collect(),
        [
            ("rA", 1, "rB", 2, 2 / 3),
            ("rA", 2, "rD", 1, 1 / 3),
            ("rB", 1, "rA", 2, 2 / 3),
            ("rB", 2, "rD", 1, 1 / 2),
            ("rD", 1, "rB", 1, 1 / 2),
            ("rD", 2, "rA", 1, 1 / 3),
            ("rc", 1, "rA", 1, 1 / 3),
        ],
    )
