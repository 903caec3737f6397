"""The directory structure of the job outputs, and access to the datasets in it."""

import logging
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import apply_defaults
from ledgerloom.storage.datasets import (
    Dataset,
    HourlyDataset,
    LatestDataset,
    LookupDataset,
)
from ledgerloom.storage.files import Location
from ledgerloom.storage.formats import JSON, Format
from ledgerloom.storage.keyed import KeyedTable, TableSpec
from ledgerloom.storage.scratch import get_scratch_dir

log = logging.getLogger(__name__)


class Warehouse:
    """The datasets under one root path, which defaults to a new directory on shared storage.

    ``for_lookups`` indexes the keyed tables it opens, for callers that read a few keys at a time.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, for_lookups: bool = False
    ):
        apply_defaults(spark)
        self.spark = spark
        self.root = str(
            root or f"{get_scratch_dir(spark)}/ledgerloom-{uuid.uuid4().hex}"
        )
        self._for_lookups = for_lookups
        self._tables: dict[str, KeyedTable] = {}
        self._opening = threading.Lock()

    def table(self, spec: TableSpec) -> KeyedTable:
        """Return a keyed Parquet table. All callers share the same instance and lock."""
        with self._opening:
            if spec.name not in self._tables:
                path = f"{self.root}/tables/{spec.name}"
                self._tables[spec.name] = KeyedTable(
                    self.spark, path, spec, self._for_lookups
                )
            return self._tables[spec.name]

    def dataset(self, name: str) -> Dataset:
        """Return a Parquet table that is fully overwritten on each write."""
        return Dataset(self.spark, f"{self.root}/tables/{name}")

    def export(self, name: str) -> Dataset:
        """Return a JSON output that is not partitioned by hour."""
        return Dataset(self.spark, f"{self.root}/exports/{name}", JSON)

    def latest(self, name: str, file_format: Format = JSON) -> LatestDataset:
        """Return the latest snapshot of an hourly output."""
        return LatestDataset(self.spark, f"{self.root}/latest/{name}", file_format)

    def history(self, name: str, file_format: Format = JSON) -> HourlyDataset:
        """Return the full history of an hourly output."""
        return HourlyDataset(self.spark, f"{self.root}/history/{name}", file_format)

    def lookup(self, name: str, key: str) -> LookupDataset:
        """Return a dataset that serves lookups by key."""
        return LookupDataset(self.spark, f"{self.root}/lookups/{name}", key)

    def findings(self, name: str) -> Dataset:
        """Return the named report from the most recent job run."""
        return Dataset(self.spark, f"{self.root}/reports/{name}", JSON)

    def report(self, name: str, rows: DataFrame) -> None:
        """Write rows that need manual review, and log a warning if there are any."""
        report_dataset = self.findings(name)
        if not report_dataset.replace(rows).isEmpty():
            log.warning(
                "found %s: see %s", name.replace("_", " "), *report_dataset.folders()
            )

    def publish_with_history(
        self,
        name: str,
        hour: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        order_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write JSON to the history, publish it as the latest snapshot and return it as written."""
        written = (
            self.history(name).replace_hour(hour, rows, partition_by).drop("hour_key")
        )
        snapshot = written.orderBy(*order_by) if order_by else written
        self.latest(name).publish(hour, snapshot, partition_by)
        return written


def find_superseded_folders(spark: SparkSession, out_dir: str) -> str:
    """List the superseded folders, one per line. They can be deleted once their readers finish."""
    datasets = [
        Dataset(spark, f"{out_dir}/{subdir}/{name}")
        for subdir in ("tables", "exports", "latest", "history", "lookups", "reports")
        for name in Location(spark, f"{out_dir}/{subdir}").names()
    ]
    return "\n".join(
        folder for dataset in datasets for folder in dataset.superseded_folders()
    )
