import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from ledgerloom.plans.stages import StageError
from ledgerloom.session import build_session
from ledgerloom.storage.files import Journal
from ledgerloom.storage.warehouse import Warehouse
from tests.building import write_tables
from tests.messy_market import generate_messy_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a large, fractional-hour UTC offset to catch dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("ledgerloom tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator:
    """Override Spark config for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample dataset of 10,000 offers."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    """Path to a small dataset full of key collisions, duplicates and missing values."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Path to a dataset whose tables are all empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that appends a file to each given input table and returns the data dir."""
    return lambda **tables: write_tables(tmp_path / "in", **tables)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def warehouse(spark, out_dir) -> Warehouse:
    return Warehouse(spark, out_dir)


@pytest.fixture
def despite_stops(monkeypatch):
    """Retry a job until it succeeds, injecting a failure after the first commit to each output."""

    def run_with_failures(job):
        failed_paths, original_add = set(), Journal.add

        def commit_then_fail(journal, version, metadata):
            original_add(journal, version, metadata)
            if journal.path not in failed_paths:
                failed_paths.add(journal.path)
                raise OSError("power cut")

        monkeypatch.setattr(Journal, "add", commit_then_fail)
        while True:
            failures_before = len(failed_paths)
            try:
                result = job()
            except (OSError, StageError, StreamingQueryException):
                assert len(failed_paths) > failures_before
            else:
                assert failed_paths
                return result

    return run_with_failures
