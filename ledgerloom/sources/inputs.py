"""Batch and streaming readers for the raw marketplace tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import apply_defaults
from ledgerloom.settings import INPUT_PATH
from ledgerloom.sources.schemas import TABLE_SCHEMAS
from ledgerloom.storage.datasets import Dataset
from ledgerloom.storage.files import Location
from ledgerloom.storage.formats import to_ddl

# By default, a file stream silently skips files more than a week older than the newest one.
_UNLIMITED_FILE_AGE = "1000000d"


class SchemaError(ValueError):
    """Raised when an input is missing required columns."""


@dataclass(frozen=True)
class Inputs:
    """Reader for tables stored under ``data_dir`` as ``<name>.parquet`` files or directories.

    The setting ``spark.ledgerloom.input.<name>`` overrides a table's path. It can point to the
    offers written by the last maintenance job, so that other jobs see all conversions and repairs.
    """

    spark: SparkSession
    data_dir: str

    def __post_init__(self) -> None:
        apply_defaults(self.spark)

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(
            self._path(table)
        )

    def read_checked(self, table: str) -> DataFrame:
        """Read a table, raising if a declared column is missing, as it would read as all null."""
        actual_columns = self.spark.read.parquet(self._path(table)).columns
        missing_columns = [
            name for name in TABLE_SCHEMAS[table] if name not in actual_columns
        ]
        if missing_columns:
            raise SchemaError(
                f"{self._path(table)} lacks the columns {', '.join(missing_columns)}"
            )
        return self.read(table)

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read a table as a stream of its existing files, followed by new files as they arrive."""
        path = self._path(table)
        if Location(self.spark, path).is_file():
            # The file source only accepts directories and globs, so match the file with a glob.
            parent_dir, _, filename = path.rpartition("/")
            path = f"{parent_dir}/{{{filename}}}"
        reader = self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
        return reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
        ).parquet(path)

    def stamp(self, table: str) -> str:
        """Return a fingerprint that changes whenever the table's files change."""
        return Location(self.spark, self._path(table)).stamp()

    def listed(self, list_name: str, column: str) -> DataFrame:
        """Return the IDs in the named list, including duplicates, aliased as ``column``."""
        list_entries = self.read("id_lists").filter(F.col("list_name") == list_name)
        return list_entries.select(F.col("listed_id").alias(column))

    def _path(self, table: str) -> str:
        override_path = self.spark.conf.get(INPUT_PATH.format(table=table), None)
        if override_path is None:
            return f"{self.data_dir}/{table}.parquet"
        [path] = Dataset(self.spark, override_path).folders() or [override_path]
        return path
