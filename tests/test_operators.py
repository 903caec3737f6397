"""Test operators against brute-force implementations on skewed inputs."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators.asof import asof_join
from ledgerloom.operators.graphs import connected_components, page_rank
from ledgerloom.operators.grids import (
    Grid,
    compute_active_interval_min,
    compute_running_totals,
    compute_rolling_sums,
)
from ledgerloom.operators.joins import flag_matches, lookup, matching, anti_join
from ledgerloom.operators.ordered import (
    OrderedGroups,
    last_non_null_before,
    next_value,
    sliceable_row_number,
)
from ledgerloom.operators.picks import earliest_per_key, latest, nulls_last_sort_key
from ledgerloom.settings import MAX_GROUP_ROWS
from tests.building import create_df
from tests.comparing import assert_same_rows

SKEWED_KEYS = ["hot", "hot", "hot", None, "a", "b"]


def test_null_join_keys_match_only_when_enabled(spark):
    df = create_df(spark, "k string", [("a",), ("a",), ("b",), (None,)])
    lookup_df = create_df(spark, "k string, v int", [("a", 1), (None, 2)])
    duplicated_df = lookup_df.union(lookup_df)
    non_null_key_rows = [("a", 1), ("a", 1), ("b", None)]
    assert_same_rows(
        lookup(df, lookup_df, ["k"]).collect(), [*non_null_key_rows, (None, None)]
    )
    assert_same_rows(
        lookup(df, lookup_df, ["k"], nulls_match=True).collect(),
        [*non_null_key_rows, (None, 2)],
    )
    assert_same_rows(matching(df, duplicated_df, ["k"]).collect(), [("a",), ("a",)])
    assert_same_rows(anti_join(df, duplicated_df, ["k"]).collect(), [("b",), (None,)])
    assert Counter(
        row.f for row in flag_matches(df, duplicated_df, ["k"], "f").collect()
    ) == {
        True: 2,
        False: 2,
    }


def test_earliest_and_latest_preserve_nulls_in_selected_row(spark):
    df = create_df(
        spark, "k int, n int, v string", [(1, 1, None), (1, 2, "x"), (1, 3, None)]
    )
    assert earliest_per_key(df, ["k"], by="n").collect() == [(1, 1, None)]
    assert latest(df, ["k"], by="n").collect() == [(1, 3, None)]
    assert df.agg(F.min(nulls_last_sort_key("v", "n"))["n"]).collect() == [(2,)]


@pytest.mark.parametrize(
    "limit", [7, 100, 10_000], ids=["all split", "one split", "none split"]
)
def test_sliced_windows_match_native_windows(spark, configure, limit):
    configure({MAX_GROUP_ROWS: limit})
    rng = Random(limit)
    df = create_df(
        spark,
        "k string, t int, n int, rare int",
        [
            (
                rng.choice(SKEWED_KEYS),
                rng.choice([None, 1, 2, 3]),
                n,
                None if n % 45 else n,
            )
            for n in range(400)
        ],
    )
    order_by = [F.desc_nulls_last("t"), "n"]
    sliced_df = OrderedGroups(df, ["k"]).with_windows(
        df,
        order_by,
        seq=sliceable_row_number(),
        before=last_non_null_before("rare"),
        after=next_value("n"),
    )
    window = Window.partitionBy("k").orderBy(*order_by)
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.last("rare", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lead("n").over(window),
    )
    assert_same_rows(sliced_df.collect(), expected_df.collect())


def test_duplicate_rows_get_consecutive_row_numbers(spark, configure):
    configure({MAX_GROUP_ROWS: 10})
    duplicates_df = create_df(spark, "k string, t int", [("hot", 1)] * 200)
    numbered_df = OrderedGroups(duplicates_df, ["k"]).with_windows(
        duplicates_df, ["t"], seq=sliceable_row_number()
    )
    assert sorted(row.seq for row in numbered_df.collect()) == list(range(1, 201))


def test_asof_join_uses_latest_state_at_or_before_event(spark, configure):
    configure({MAX_GROUP_ROWS: 30})
    rng = Random(1)
    events = [(rng.choice(SKEWED_KEYS), rng.randrange(40)) for _ in range(200)]
    states = [(rng.choice(["hot", "a"]), rng.randrange(5, 30), n) for n in range(25)]
    events_df = create_df(spark, "k string, t int", events)
    states_df = create_df(spark, "k string, t int, n int", states)
    joined_df = asof_join(
        events_df, states_df, OrderedGroups(events_df, ["k"]), "t", "n"
    )

    def get_state_as_of(key, time):
        return max(
            ((t, n) for k, t, n in states if k == key and t <= time), default=(0, None)
        )[1]

    assert_same_rows(
        joined_df.collect(), [(*event, get_state_as_of(*event)) for event in events]
    )


def test_running_totals_and_rolling_sums_match_brute_force(spark):
    rng = Random(2)
    events = [(rng.choice(SKEWED_KEYS), rng.randrange(-60, 160), n) for n in range(80)]
    events += [("late", 55, 1), ("too late", 500, 1)]
    df = create_df(spark, "k string, time bigint, v bigint", events)
    grid = Grid(0, 100, 10)
    points = [
        (key, x) for key in {event[0] for event in events} for x in range(0, 101, 10)
    ]

    def get_values_in_range(key, start, end):
        return [v for k, time, v in events if k == key and start < time <= end]

    assert_same_rows(
        compute_running_totals(df, ["k"], ["v"], grid).collect(),
        [
            (k, x, sum(get_values_in_range(k, -999, x)))
            for k, x in points
            if get_values_in_range(k, -999, x)
        ],
    )
    assert_same_rows(
        compute_rolling_sums(df, ["k"], ["v"], grid, width=30).collect(),
        [(k, x, sum(get_values_in_range(k, x - 30, x))) for k, x in points],
    )


@pytest.mark.parametrize("points", [1, 32, 45])
def test_active_interval_min_matches_brute_force(spark, points):
    rng = Random(points)
    intervals = [
        (
            rng.choice(SKEWED_KEYS),
            rng.random(),
            since,
            rng.choice([None, since + length]),
        )
        for since in range(-50, 500, 5)
        for length in rng.sample(range(-10, 400, 5), 2)
    ]
    df = create_df(
        spark, "k string, value double, since bigint, until bigint", intervals
    )
    active_values = defaultdict(list)
    for key, value, since, until in intervals:
        for x in range(0, points * 10, 10):
            if since <= x and (until is None or x < until):
                active_values[key, x].append(value)
    assert_same_rows(
        compute_active_interval_min(
            df, ["k"], Grid(0, (points - 1) * 10, 10)
        ).collect(),
        [(*point, min(values), len(values)) for point, values in active_values.items()],
    )


@pytest.mark.parametrize("ends", [(10, 0), (0, 15)])
def test_grid_rejects_reversed_or_misaligned_bounds(ends):
    with pytest.raises(ValueError):
        Grid(*ends, step=10)


@pytest.mark.parametrize("edges_per_chunk", [150, 10_000])
def test_connected_components_of_chain_star_self_loop_and_pair(spark, edges_per_chunk):
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(1000)]
    edges += [("star0", f"star{n}") for n in range(500)]
    edges += [("loner0", "loner0"), ("pair0", "pair1"), ("pair1", "pair0")]
    Random(3).shuffle(edges)
    components_df = connected_components(
        create_df(spark, "src string, dst string", edges), edges_per_chunk
    )

    rows = components_df.collect()
    assert sorted(row.node for row in rows) == sorted(
        {node for edge in edges for node in edge}
    )
    prefix_components = {(row.node.rstrip("0123456789"), row.component) for row in rows}
    assert len(prefix_components) == 4
    assert all(component.startswith(prefix) for prefix, component in prefix_components)


@pytest.mark.parametrize("iterations", [0, 1, 20])
def test_page_rank_matches_power_iteration(spark, iterations):
    rng = Random(4)
    edges = [(rng.choice("hhhhabcdes"), rng.choice("habcdexyz")) for _ in range(60)]
    nodes = {node for edge in edges for node in edge}
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    assert_same_rows(
        page_rank(
            create_df(spark, "src string, dst string", edges), iterations, 0.85
        ).collect(),
        [(node, scores[node], out_degree[node], in_degree[node]) for node in nodes],
    )
