"""Test the physical plan properties that jobs need to scale to large, skewed inputs."""

import re
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from ledgerloom.catalog import JOBS
from ledgerloom.lookups.token_history import build_token_histories
from ledgerloom.market.price_files import find_price_files
from ledgerloom.market.prices import issuer_prices
from ledgerloom.market.token_lists import (
    find_issuer_tokens,
    compute_issuer_holdings,
    read_pages_for_hour,
)
from ledgerloom.operators.joins import lookup, matching
from ledgerloom.operators.ordered import OrderedGroups
from ledgerloom.session import apply_defaults
from ledgerloom.settings import LOOKUP_SHARDS, MAX_GROUP_ROWS, RUN_HOUR
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.responses import get_valid_responses
from ledgerloom.streaming.application import SUMMARIES
from ledgerloom.streaming.ownership import live_owners
from ledgerloom.streaming.prices import live_issuer_prices
from ledgerloom.streaming.runtime import CATCH_UP_TRIGGER, Streams
from ledgerloom.streaming.sales import live_hourly_sales, live_token_sales
from tests.building import accept, burn, change, create_df, offer, sheet_row

LEDGER_TABLES = ("nft_offers", "nft_accepts", "nft_cancels", "nft_burns")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def inputs(spark, sample_dir):
    return Inputs(spark, sample_dir)


@pytest.fixture
def without_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


def test_prices_push_down_open_offer_filter_and_prune_columns(inputs, plan_of):
    plan = plan_of(
        issuer_prices(*map(inputs.read, ("nft_offers", "nft_burns", "issuer_sheet")))
    )
    assert re.search(
        r"PushedFilters: .*IsNull\(accept_offer_hash\), IsNull\(cancel_offer", plan
    )
    assert "memos" not in plan and "tx_hash" not in plan


def test_holdings_push_down_hour_filter_and_prune_nested_fields(inputs, plan_of):
    plan = plan_of(
        compute_issuer_holdings(
            read_pages_for_hour(inputs, RUN_HOUR), inputs.read("issuer_sheet")
        )
    )
    assert f"EqualTo(hour_key,{RUN_HOUR})" in plan
    assert "nfts:array<struct<token_owner:string,taxon:bigint>>" in plan


def test_social_rolling_sums_prune_post_text(spark, sample_dir, plan_of):
    assert "post_text" not in plan_of(JOBS["handle_social_rolling"](spark, sample_dir))


def test_point_lookups_are_pushed_down_to_scan(
    spark, configure, sample_dir, warehouse, plan_of
):
    assert "EqualTo(issuer,rA)" in plan_of(
        find_issuer_tokens(spark, sample_dir, "rA", RUN_HOUR)
    )
    files_df = find_price_files(spark, sample_dir, "rA", RUN_HOUR, "tokens")
    assert "StringStartsWith(object_key" in plan_of(files_df)

    lookup_table = warehouse.lookup("things", "k")
    configure({LOOKUP_SHARDS: 5})
    stored_df = lookup_table.store(
        create_df(spark, "k string", [(f"é{n}",) for n in range(50)]), F.lit(1)
    )
    matched_df = lookup_table.find("é7")
    assert matched_df.collect() == [("é7",)]
    assert (len(matched_df.inputFiles()), len(stored_df.inputFiles())) == (1, 5)


def test_response_body_is_parsed_once_when_reused(inputs, plan_of):
    documents_df = get_valid_responses(inputs.read("api_responses"), "tx")
    result_df = documents_df.filter("variant_get(document, '$.a') IS NULL").select(
        F.to_json("document")
    )
    assert plan_of(result_df).count("parseJson") == 1


@pytest.mark.parametrize("name", ["last_posts", "top_holders"])
def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(JOBS[name](spark, sample_dir))
    )


def test_token_skewed_by_burn_fanout_is_sorted_in_slices(
    spark, configure, land, plan_of
):
    configure({MAX_GROUP_ROWS: 100})
    data_dir = land(
        nft_offers=[offer(ledger_date=str(n)) for n in range(20)],
        nft_burns=[burn("T", f"B{n}", date=n) for n in range(20)],
    )
    history_df = build_token_histories(
        *map(Inputs(spark, data_dir).read, LEDGER_TABLES)
    )
    assert "slice_id" in plan_of(history_df)
    assert sorted(row.seq for row in history_df.collect()) == list(range(1, 801))


def test_unskewed_keys_are_numbered_and_stored_with_one_shuffle_and_one_sort(
    spark, warehouse, plan_of, monkeypatch
):
    df = spark.range(100).selectExpr("string(id % 7) AS k", "id")
    lookup_table = warehouse.lookup("things", "k")
    monkeypatch.setattr(lookup_table, "replace", lambda output_df, *_: output_df)
    plan = plan_of(lookup_table.store_numbered(df, OrderedGroups(df, ["k"]), ["id"]))
    assert re.findall(r"\(\d+\) (Exchange|Sort)\b", plan) == ["Exchange", "Sort"]


def test_hot_key_is_stored_in_order_alongside_unskewed_keys(
    spark, configure, warehouse
):
    configure({MAX_GROUP_ROWS: 20, LOOKUP_SHARDS: 3})
    df = spark.range(150).selectExpr("string(IF(id < 100, 0, id DIV 5)) AS k", "id")
    lookup_table = warehouse.lookup("things", "k")
    doubled_seq = F.expr("2 * seq AS twice")
    stored_df = lookup_table.store_numbered(
        df, OrderedGroups(df, ["k"]), ["id"], doubled_seq
    )
    hot_key_rows = [("0", n + 1, 2 * n + 2, n) for n in range(100)]
    unskewed_rows = [
        (str(n // 5), n % 5 + 1, 2 * (n % 5 + 1), n) for n in range(100, 150)
    ]
    assert sorted(stored_df.collect()) == hot_key_rows + unskewed_rows
    assert sorted(lookup_table.find("0").collect()) == hot_key_rows
    assert sorted(lookup_table.find("20").collect()) == unskewed_rows[:5]


def test_token_history_needs_no_broadcast_cartesian_join_or_python_udf(
    inputs, plan_of, without_broadcasts
):
    plan = plan_of(build_token_histories(*map(inputs.read, LEDGER_TABLES)))
    assert not re.search("Broadcast|Cartesian|EvalPython", plan)


@pytest.mark.parametrize("first_join", [lookup, matching])
def test_aqe_splits_skewed_joins_between_aggregations_on_join_key(
    spark, configure, plan_of, without_broadcasts, first_join
):
    apply_defaults(spark)
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    key_expr = "string(IF(id % 3 = 0, id, 0)) AS k"
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        key_expr, "sha1(string(id)) AS v"
    )
    counts_df = spark.range(9000).selectExpr(key_expr).groupBy("k").count()
    joined_df = lookup(
        first_join(skewed_df, counts_df, ["k"]), counts_df.toDF("k", "again"), ["k"]
    )
    result_df = joined_df.groupBy("k").agg(F.max(F.struct("*")))
    result_df.collect()
    final_plan = plan_of(result_df).partition("Initial Plan")[0]
    assert final_plan.count("skew=true") == 2


def count_scanned_rows(spark, job) -> int:
    """Run the job and return the total rows read by its scans, from Spark's task metrics."""
    context = spark.sparkContext._jsc.sc()

    def get_stage_metrics():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_list = context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        newest_first = (stage_list.apply(index) for index in range(stage_list.size()))
        return ((stage.stageId(), stage.inputRecords()) for stage in newest_first)

    baseline_stage_id, _ = next(get_stage_metrics())
    job()
    return sum(
        row_count
        for _, row_count in takewhile(
            lambda stage: stage[0] > baseline_stage_id, get_stage_metrics()
        )
    )


@pytest.mark.parametrize(
    "summaries",
    [
        tuple(SUMMARIES.values()),
        (live_token_sales, live_hourly_sales, live_owners, live_issuer_prices),
    ],
    ids=["application", "single streams"],
)
def test_small_batch_scans_small_fraction_of_tables(spark, land, out_dir, summaries):
    def run_catch_up() -> None:
        Streams(spark, land(), out_dir, CATCH_UP_TRIGGER).run(*summaries)

    size = 60_000
    accepted_offers = [
        offer(f"T{n}", offer_index=f"S{n}", accept_offer_hash=f"A{n}")
        for n in range(size)
    ]
    open_offers = [offer(f"T{n}") for n in range(size)]
    land(nft_offers=accepted_offers + open_offers, issuer_sheet=[sheet_row(1, "rA")])
    land(nft_accepts=[accept(f"A{n}", sell_offer=f"S{n}") for n in range(1, size // 2)])
    land(
        offer_changes=[
            change(n, open_offers[n], xrp_amount="7") for n in range(1, size // 2)
        ]
    )
    run_catch_up()
    land(nft_accepts=[accept("A0", sell_offer="S0")], nft_burns=[burn("T2")])
    land(offer_changes=[change(size, open_offers[1], accept_offer_hash="B")])
    # Combined, these streams must read far fewer rows than one full scan of the offers.
    assert 0 < count_scanned_rows(spark, run_catch_up) < 2 * size / 3
