"""Tests for atomic overwrites, hourly histories, upserts and file formats."""

from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from ledgerloom.settings import LOOKUP_SHARDS, MAX_SCAN_BYTES
from ledgerloom.storage import keyed, layout
from ledgerloom.storage.files import ConcurrentWriteError, Journal
from ledgerloom.storage.formats import CSV, CSV_PRESERVE_EMPTY_STRINGS, JSON
from ledgerloom.storage.keyed import TOMBSTONE_COLUMN, TableSpec
from ledgerloom.storage.scratch import (
    CHECKPOINT_DIR,
    materialize,
    materialized,
    get_scratch_dir,
)
from ledgerloom.storage.warehouse import Warehouse, find_superseded_folders
from tests.building import create_df
from tests.comparing import assert_same_rows

SPEC = TableSpec(
    "things", ["k"], {"k": "string", "a": "int", "b": "int"}, lookups=[["a"]]
)
EARLY, LATE = "2024-01-01-00", "2024-01-01-01"


@pytest.fixture
def things(spark):
    return lambda *rows: create_df(spark, "k string, a int, b int", list(rows))


@pytest.fixture(params=[False, True], ids=["plain", "laid out"])
def table(request, spark, configure, out_dir):
    configure({MAX_SCAN_BYTES: 0})
    return Warehouse(spark, out_dir, for_lookups=request.param).table(SPEC)


def test_journal_returns_latest_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "notes"))
    assert journal.latest() == (0, {})
    for version in range(1, 11):
        journal.add(version, {"n": version})
        assert journal.latest() == (version, {"n": version})


def test_reader_keeps_its_snapshot_after_overwrite(warehouse, things):
    dataset = warehouse.dataset("things")
    snapshot_df = dataset.replace(things(("old", 1, 1)))
    dataset.replace(things(("new", 2, 2)))
    assert snapshot_df.collect() == [("old", 1, 1)]
    assert dataset.read().collect() == [("new", 2, 2)]


def test_failed_write_leaves_table_unchanged(spark, warehouse, things):
    table = warehouse.table(SPEC)
    table.reset(things(("old", 1, 1)))
    failing_df = spark.range(99).selectExpr(
        "IF(id < 98, string(id), raise_error('disk full')) AS k"
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.upsert(failing_df, ["a"])
    assert table.read().collect() == [("old", 1, 1)]


def test_concurrent_write_rejects_later_commit(warehouse, things):
    table = warehouse.table(SPEC)
    with pytest.raises(ConcurrentWriteError), table.putting(things(("slow", 1, 1))):
        table.put(things(("fast", 2, 2)))
    assert table.read().collect() == [("fast", 2, 2)]


def test_reading_unpublished_export_raises_error_with_path(warehouse):
    with pytest.raises(FileNotFoundError, match="exports/absent"):
        warehouse.export("absent").read()


def test_replace_hour_leaves_other_hours_unchanged(spark, warehouse):
    history = warehouse.history("counts")
    history.replace_hours(
        create_df(spark, "hour_key string, n int", [(EARLY, 1), (LATE, 2)])
    )
    for n in (3, 4):
        history.replace_hour(LATE, create_df(spark, "n int", [(n,)]))
        assert_same_rows(history.read().collect(), [(EARLY, 1), (LATE, n)])
    history.replace_hour(EARLY, create_df(spark, "n int", []))
    assert history.read().collect() == [(LATE, 4)]
    assert history.read_hours(EARLY, EARLY).isEmpty()


def test_backfill_does_not_overwrite_latest_version(spark, warehouse):
    latest = warehouse.latest("counts")
    latest.publish(LATE, create_df(spark, "n int", [(2,)]))
    assert latest.publish(EARLY, create_df(spark, "n int", [(1,)])).collect() == [(1,)]
    assert latest.read().collect() == [(2,)]


def test_upsert_update_and_insert_modify_only_targeted_rows_and_columns(
    warehouse, things
):
    table = warehouse.table(SPEC)
    assert table.read().isEmpty()
    table.reset(things(("x", 1, 1), ("y", 1, 1), (None, 1, 1)))

    updates_df = things(("x", None, 2), ("new", 2, 2))
    assert_same_rows(
        table.upsert(updates_df, ["a"]).collect(), [("x", None, 1), ("new", 2, 2)]
    )
    assert table.upsert(updates_df, ["a"]).isEmpty()
    table.update(things((None, 3, 3), ("unknown", 3, 3)), ["b"])
    table.insert_missing(things(("y", 4, 4), ("newer", 4, 4)))
    assert_same_rows(
        table.read().collect(),
        [("x", None, 1), ("y", 1, 1), (None, 1, 3), ("new", 2, 2), ("newer", 4, 4)],
    )


@pytest.mark.parametrize(
    "patch_share", [0, 1000], ids=["into the base", "into one patch"]
)
def test_table_matches_reference_dict_across_compactions(
    spark, table, monkeypatch, patch_share
):
    monkeypatch.setattr(keyed, "MAX_PATCHES", 2)
    monkeypatch.setattr(keyed, "PATCH_SHARE_TO_REWRITE", patch_share)
    rng = Random(patch_share)
    expected = dict.fromkeys("abcdef", -1)
    table.reset(create_df(spark, "k string, a int", list(expected.items())))
    for step in range(7):
        changes = [(key, step, rng.random() < 0.4) for key in rng.sample("abcdefgh", 3)]
        table.put(
            create_df(spark, f"k string, a int, {TOMBSTONE_COLUMN} boolean", changes)
        )
        for key, value, is_deleted in changes:
            expected[key] = value
            if is_deleted:
                del expected[key]
        assert_same_rows(table.read().drop("b").collect(), expected.items())
        assert len(table.folders()) <= 3


def test_lookup_by_non_key_column_uses_current_values(spark, table, things):
    table.reset(
        things(("stays", 1, 0), ("leaves", 1, 0), ("visits", 2, 0), ("joins", 2, 0))
    )
    table.put(things(("leaves", 2, 0), ("visits", 1, 0)))
    table.put(things(("visits", 2, 0), ("joins", 1, 0)))
    matched_df = table.rows_for(create_df(spark, "a int", [(1,), (1,)]), ["a"])
    assert sorted(row.k for row in matched_df.collect()) == ["joins", "stays"]


@pytest.mark.parametrize("wanted", [0, 1, 25, 600, 2000])
def test_table_reopened_for_lookups_finds_any_number_of_keys(
    spark, warehouse, monkeypatch, wanted
):
    monkeypatch.setattr(layout, "MAX_SLOTS", 1000)
    df = spark.range(9000).selectExpr("nullif(string(id), '0') AS k", "id AS a")
    warehouse.table(SPEC).reset(df)
    table = Warehouse(spark, warehouse.root, for_lookups=True).table(SPEC)
    matched_df = table.rows_for(df.filter(f"a < {wanted}"))
    assert sorted(row.a for row in matched_df.collect()) == list(range(wanted))


def test_lookup_uses_shard_count_of_each_hour(warehouse, configure, things):
    history = warehouse.history("things")
    for hour, num_shards in ((EARLY, 2), (LATE, 7)):
        configure({LOOKUP_SHARDS: num_shards})
        df = things(*[(f"k{n}", n, 0) for n in range(60)])
        stored_df = history.replace_hour_by_key(hour, df, "k")
        assert len(stored_df.inputFiles()) == num_shards
    assert [history.find(hour, "k", "k5").first().a for hour in (EARLY, LATE)] == [5, 5]


def test_superseded_folders_are_listed_but_not_deleted(spark, warehouse, things):
    table = warehouse.table(SPEC)
    table.reset(things(("x", 1, 1)))
    [old_folder] = table.folders()
    table.reset(things(("y", 2, 2)))
    warehouse.history("counts").replace_hour(EARLY, things())
    with table.putting(things(("under way", 3, 3))):
        assert find_superseded_folders(spark, warehouse.root) == old_folder
    assert list(Path(old_folder).glob("*.parquet"))


# Generates text from characters that have special meaning in CSV or JSON.
SPECIAL_CHARS_STRATEGY = st.none() | st.text(
    "a,\"'\\#\t\r\n \N{NO-BREAK SPACE}星😀", max_size=6
)


@pytest.mark.parametrize("file_format", [CSV, CSV_PRESERVE_EMPTY_STRINGS, JSON])
@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(SPECIAL_CHARS_STRATEGY, SPECIAL_CHARS_STRATEGY),
        min_size=150,
        max_size=150,
    )
)
def test_round_trip_preserves_special_characters(spark, file_format, rows):
    rows = [(first, n, last) for n, (first, last) in enumerate(rows)]
    dataset = Warehouse(spark).latest("text", file_format)
    stored_df = dataset.replace(
        create_df(spark, "first string, n int, last string", rows)
    )
    if file_format is CSV:
        rows = [(first or None, n, last or None) for first, n, last in rows]
    assert_same_rows(stored_df.collect(), rows)


def test_materialize_writes_to_scratch_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert all(get_scratch_dir(spark).removeprefix("file:") in file for file in files)


def test_materialized_deletes_files_on_exit(spark):
    with materialized(spark.range(3)) as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.parent.exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_scratch_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={CHECKPOINT_DIR: "hdfs:///shared/"}
    )
    assert get_scratch_dir(configured_session) == "hdfs:///shared"
