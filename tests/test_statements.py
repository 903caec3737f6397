"""Tests that every job with an equivalent SQL statement returns the same rows as that statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from ledgerloom.catalog import JOBS
from ledgerloom.settings import MAX_GROUP_ROWS
from ledgerloom.statements import build_statement, list_statement_names
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL = [name for name in JOBS if name in list_statement_names()]

# Jobs that must return rows for empty input, or that handle it in a separate code path.
JOBS_WITH_AN_EMPTY_CASE = [
    "hourly_market_run",
    "project_price_run",
    "ledger_summaries_stream",
    "sales_total_dump",
    "sales_change",
    "social_graphs",
    "volume_rollup",
    "snapshot_archive_publish",
    "project_floor_history",
    "token_history",
    "trader_clusters",
    "related_collections",
]

CASES = [
    *[("sample_dir", name) for name in JOBS_WITH_SQL],
    *[("messy_dir", name) for name in JOBS_WITH_SQL],
    *[("empty_dir", name) for name in JOBS_WITH_AN_EMPTY_CASE],
]

# A low threshold forces group splitting on the messy dataset, so both ordering paths are tested.
SMALL_GROUP_ROWS = 12


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""
    small_group_session = spark.newSession()
    small_group_session.conf.set(MAX_GROUP_ROWS, SMALL_GROUP_ROWS)

    def compare_with_sql(session, name, data_dir):
        assert_matches_sql(
            JOBS[name](session, data_dir), build_statement(name), data_dir
        )

    selected_cases = [
        (item.callspec.params["market"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (market, name): pool.submit(
            compare_with_sql,
            small_group_session if market == "messy_dir" else spark,
            name,
            request.getfixturevalue(market),
        )
        for market, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("market", "name"), CASES)
def test_job_output_matches_sql_statement(comparisons, market, name):
    comparisons[market, name].result()
