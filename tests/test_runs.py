"""Test stage ordering and the failure, resume and rerun behavior of hourly runs."""

import pytest

from ledgerloom.market.prices import PROJECT_PRICES
from ledgerloom.plans.market_run import hourly_market_run
from ledgerloom.plans.project_run import project_price_run
from ledgerloom.plans.stages import HourlyRun, Stage, StageError
from ledgerloom.settings import RUN_HOUR
from tests.building import (
    NOW,
    bid,
    read_csv_records,
    read_json_records,
    offer,
    sheet_row,
)


class DiamondDag:
    """A DAG of four stub stages that record their execution: first -> (left, right) -> last."""

    def __init__(self, spark, out_dir):
        self.ran, self.broken = [], set()
        dependencies = {
            "first": [],
            "left": ["first"],
            "right": ["first"],
            "last": ["left", "right"],
        }
        stages = [
            Stage(name, self._job(name), upstream)
            for name, upstream in dependencies.items()
        ]
        self._open = lambda hour: HourlyRun("diamond", stages, spark, "", out_dir, hour)

    def run(self, hour=RUN_HOUR, **options):
        self.ran = []
        self._open(hour).run(**options)
        return self.ran

    def _job(self, name):
        def job(*_):
            if name in self.broken:
                raise OSError("disk full")
            self.ran.append(name)

        return job


@pytest.fixture
def diamond(spark, out_dir):
    return DiamondDag(spark, out_dir)


def test_failure_blocks_only_downstream_stages_until_resume(diamond):
    diamond.broken = {"left"}
    with pytest.raises(
        StageError, match=r"failed: \['left'\]; not started: \['last'\]"
    ):
        diamond.run()
    assert diamond.ran == ["first", "right"]

    diamond.broken = set()
    assert diamond.run() == ["left", "last"]
    assert diamond.run() == []


def test_rerunning_stage_invalidates_downstream_stages(diamond):
    diamond.run()
    assert diamond.run(only="right") == ["right"]
    assert diamond.run() == ["last"]
    assert len(diamond.run(rerun=True)) == 4


def test_progress_is_tracked_per_hour(diamond):
    diamond.run()
    assert len(diamond.run("2024-01-31-01")) == 4


def test_selected_stage_must_exist_and_have_completed_dependencies(diamond):
    with pytest.raises(ValueError, match="unknown stage"):
        diamond.run(only="middle")
    with pytest.raises(StageError, match="not started"):
        diamond.run(only="last")


def test_market_run_uses_output_of_previous_runs(spark, land, warehouse):
    next_day = "2024-02-01-00"
    circulating_token = {"nft_token_id": "T", "token_owner": "ann"}
    pages = [
        {
            "page_id": size,
            "hour_key": hour,
            "issuer": "rA",
            "nfts": [circulating_token] * size,
        }
        for hour, size in ((RUN_HOUR, 3), (next_day, 2))
    ]
    data_dir = land(
        nft_offers=[
            offer(drops=3_000_000),
            bid(drops=1_000_000),
            offer(accept_offer_hash="A"),
        ],
        issuer_sheet=[
            sheet_row(1, "rA", project_name="", twitter_url="social.example/a")
        ],
        token_dumps=pages,
    )
    assert hourly_market_run(spark, data_dir, warehouse.root, stage="taxons").isEmpty()
    assert hourly_market_run(spark, data_dir, warehouse.root).collect() == [
        ("rA", 3, 6.0, 1, 0)
    ]
    assert warehouse.latest("taxons").manifest().number == 1

    expected_next_day = [("rA", 2, 4.0, 1, -1)]
    assert (
        hourly_market_run(spark, data_dir, warehouse.root, next_day).collect()
        == expected_next_day
    )
    rerun_df = hourly_market_run(spark, data_dir, warehouse.root, rerun=True)
    assert rerun_df.collect() == [("rA", 3, 6.0, 1, 0)]

    records = read_csv_records(warehouse.history("snapshots"))
    metrics = sorted((record["SUPPLY"], record["VOLUME"]) for record in records)
    assert metrics == [("2", "100"), ("3", "100")]
    [row] = read_json_records(warehouse.latest("collection_table"))
    assert row["market_cap"] == {"value": 4.0, "direction_of_change": -1}
    [all_time_graph] = [
        doc
        for doc in read_json_records(warehouse.latest("market_graphs"))
        if doc["span"] == "all"
    ]
    assert [point["y"] for point in all_time_graph["points"]] == [6.0, 4.0]
    for name in (
        "supply",
        "sales_graphs",
        "sales_change",
        "market_change",
        "collection_profiles",
    ):
        assert read_json_records(warehouse.latest(name))


def test_project_run_resumes_from_stored_prices(spark, land, warehouse):
    data_dir = land(
        nft_offers=[offer(drops=3_000_000)],
        issuer_sheet=[sheet_row(1, "rA")],
        price_objects=[
            {"object_key": "rA/1/2024-01-30-01.json", "body": '{"floor_price": 2e6}'}
        ],
    )
    project_price_run(spark, data_dir, warehouse.root, stage="prices")
    assert not warehouse.latest("project_graphs").exists()

    land(nft_offers=[offer(drops=1)])
    changes_df = project_price_run(spark, data_dir, warehouse.root)
    assert changes_df.collect() == [("rA", 1, 3.0, 2.0, 1.0, 1, 0.005)]
    assert warehouse.history(PROJECT_PRICES).manifest().number == 1
    [graph] = read_json_records(warehouse.latest("project_graphs"))
    assert [point["y"] for point in graph["points"]] == [2.0, *[0.0] * 22, 3.0]
    assert graph["points"][-1]["x"] == NOW * 1000
    [change] = read_json_records(warehouse.latest("project_changes"))
    assert change["percentageChanges"] == {
        "day": {
            "valueDifference": 1.0,
            "percentageChange": 0.005,
            "directionOfChange": 1,
        }
    }
