"""The hourly snapshot archive, which is the source for all graphs and tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import strip_white_space
from ledgerloom.functions.times import HOUR, hour_key_to_seconds, seconds_to_hour_key
from ledgerloom.operators.picks import earliest_per_key
from ledgerloom.session import run_concurrently
from ledgerloom.settings import get_shuffle_partitions
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.formats import CSV, CSV_PRESERVE_EMPTY_STRINGS
from ledgerloom.storage.warehouse import Warehouse

# CSV headers are the upper-cased column names, except for these overrides.
_CSV_HEADERS = {"project_name": "NAME", "hour_key": "hour_key"}


class SnapshotArchive:
    """Snapshot rows from earlier runs, overridden by any hours written to this warehouse.

    An hour is written either as a run's snapshot or as republished rows with a ``line_id``. The
    two CSV schemas differ, so each has its own directory; the most recent write takes precedence.
    """

    def __init__(self, inputs: Inputs, warehouse: Warehouse):
        self._inputs = inputs
        self._snapshots = warehouse.history("snapshots", CSV_PRESERVE_EMPTY_STRINGS)
        self._lines = warehouse.history("snapshot_lines", CSV_PRESERVE_EMPTY_STRINGS)

    def add(self, hour: str, snapshot: DataFrame) -> None:
        """Write an hour's snapshot as CSV, replacing any archived data for that hour."""
        self._snapshots.replace_hour(hour, to_csv_headers(snapshot))

    def add_lines(self, snapshots: DataFrame) -> DataFrame:
        """Write snapshot rows as CSV, overwriting the hours they cover, and return the stored rows."""
        # Range partitioning keeps a small hour in one file and splits a large one across several.
        num_partitions = get_shuffle_partitions(snapshots.sparkSession)
        partitioned = snapshots.repartitionByRange(
            num_partitions, "hour_key", "line_id"
        )
        stored = from_csv_headers(
            self._lines.replace_hours(to_csv_headers(partitioned))
        )
        if self._snapshots.exists():
            hours = snapshots.select("hour_key").distinct().collect()
            self._snapshots.withdraw_hours({row.hour_key for row in hours})
        return stored

    def read(self, first_hour: str, last_hour: str) -> DataFrame:
        """Return the snapshot rows from ``first_hour`` to ``last_hour``, inclusive.

        Empty Twitter handles in rows written to this warehouse are read as null.
        """
        hour_key = F.col("hour_key")
        snapshots = self._inputs.read("collection_snapshots").filter(
            hour_key.between(first_hour, last_hour)
        )
        for dataset, line_id in (
            (self._lines, F.col("line_id")),
            (self._snapshots, F.lit(0)),
        ):
            if hours := [
                hour for hour in dataset.hours() if first_hour <= hour <= last_hour
            ]:
                stored = from_csv_headers(
                    dataset.read_hours(first_hour, last_hour)
                ).withColumns(
                    {"line_id": line_id, "twitter": _null_if_empty("twitter")}
                )
                snapshots = snapshots.filter(~hour_key.isin(hours)).union(
                    stored.select(*snapshots.columns)
                )
        return snapshots


def to_csv_headers(df: DataFrame) -> DataFrame:
    """Rename snapshot columns to their CSV headers."""
    return df.toDF(*[_CSV_HEADERS.get(name, name.upper()) for name in df.columns])


def from_csv_headers(df: DataFrame) -> DataFrame:
    """Rename CSV headers back to snapshot columns; the inverse of ``to_csv_headers``."""
    header_to_column = {header: name for name, header in _CSV_HEADERS.items()}
    return df.toDF(
        *[header_to_column.get(header, header.lower()) for header in df.columns]
    )


def deduplicate_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Keep the first row written per hour and issuer, and add the hour in Unix seconds as ``x``."""
    deduplicated = earliest_per_key(snapshots, ["hour_key", "issuer"], by="line_id")
    return deduplicated.withColumn("x", hour_key_to_seconds())


def get_archived_hours(snapshots: DataFrame) -> DataFrame:
    """Return the distinct hours as ``x``. At most 8,784 rows per year, so safe to broadcast."""
    return (
        snapshots.select("hour_key").distinct().select(hour_key_to_seconds().alias("x"))
    )


def clean_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Convert empty strings to null, drop rows without a Twitter handle and trim project names."""
    string_columns = {
        name: _null_if_empty(name)
        for name, dtype in snapshots.dtypes
        if dtype == "string"
    }
    with_handle = snapshots.withColumns(string_columns).filter(F.isnotnull("twitter"))
    return with_handle.withColumn("project_name", strip_white_space("project_name"))


def find_archive_gaps(snapshots: DataFrame) -> DataFrame:
    """Return each issuer's missing hour ranges between its first row and the archive's last hour.

    Gaps are detected by comparing consecutive rows, which avoids generating a row per missing
    hour. Archived hours are numbered so that missing hours with data for other issuers can be
    excluded from ``outage_hours``.
    """
    newest_first_window = Window.orderBy(F.desc("x"))
    archived_hours = get_archived_hours(snapshots).withColumns(
        {
            "place": F.row_number().over(newest_first_window),
            "archive_end": F.first("x").over(newest_first_window) + HOUR,
        }
    )
    issuer_hours = snapshots.select(
        "issuer", hour_key_to_seconds().alias("x")
    ).distinct()
    issuer_window = Window.partitionBy("issuer").orderBy("x")
    intervals = issuer_hours.join(F.broadcast(archived_hours), "x").select(
        "issuer",
        (F.col("x") + HOUR).alias("start"),
        F.coalesce(F.lead("x").over(issuer_window), "archive_end").alias("end"),
        (F.col("place") - F.lead("place", default=0).over(issuer_window) - 1).alias(
            "skipped"
        ),
    )
    gap_hours = ((F.col("end") - F.col("start")) / HOUR).cast("bigint")
    return intervals.filter(F.col("start") < F.col("end")).select(
        "issuer",
        seconds_to_hour_key(F.col("start")).alias("first_missing"),
        seconds_to_hour_key(F.col("end") - HOUR).alias("last_missing"),
        gap_hours.alias("missing_hours"),
        (gap_hours - F.col("skipped")).alias("outage_hours"),
    )


def snapshot_archive_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hour: str | None = None,
) -> DataFrame:
    """Write snapshots as CSV partitioned by hour, and return the stored rows after cleaning.

    The most recent hour is also published as latest. If ``hour`` is given, only that hour is
    written. Hours that aren't written are left unchanged.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    snapshots = inputs.read("collection_snapshots")

    def publish_latest() -> str | None:
        latest_hour = snapshots.agg(F.max("hour_key")).first()[0]
        if latest_hour and hour in (None, latest_hour):
            latest_rows = snapshots.filter(F.col("hour_key") == latest_hour).drop(
                "hour_key"
            )
            warehouse.latest("snapshot_lines", CSV).publish(
                latest_hour, to_csv_headers(latest_rows)
            )
        return latest_hour

    rows_to_write = snapshots.filter(F.col("hour_key") == hour) if hour else snapshots
    stored, latest_hour = run_concurrently(
        spark,
        lambda: SnapshotArchive(inputs, warehouse).add_lines(rows_to_write),
        publish_latest,
    )
    return clean_snapshot_rows(stored).select(
        "line_id",
        "hour_key",
        hour_key_to_seconds().alias("hour_start"),
        "issuer",
        "project_name",
        "twitter",
        "market_cap",
        "supply",
        F.col("hour_key").eqNullSafe(latest_hour).alias("is_latest"),
    )


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour ranges missing from each collection's history, for backfilling."""
    return find_archive_gaps(Inputs(spark, data_dir).read("collection_snapshots"))


def _null_if_empty(column_name: str) -> Column:
    return F.nullif(F.col(column_name), F.lit(""))
