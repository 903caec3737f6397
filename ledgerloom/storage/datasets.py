"""Versioned output datasets: fully overwritten, partitioned by hour, or sharded for point lookups.

Nothing is overwritten in place. Spark writes each change to a new ``version=...`` directory, and
only then is a small manifest listing the dataset's directories committed to ``_manifests``. Readers
see either the old version or the new one, and a job that fails midway leaves the old one intact.
"""

import uuid
import zlib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.times import parse_hour
from ledgerloom.operators.ordered import OrderedGroups, sliceable_row_number
from ledgerloom.settings import get_lookup_shards, max_group_rows
from ledgerloom.storage.files import Journal, Location
from ledgerloom.storage.formats import PARQUET, Format, to_ddl

VERSION = "version"
SHARD = "shard"


@dataclass(frozen=True)
class Manifest:
    """Metadata for one committed version of a dataset.

    ``base`` is the directory of the last full write and ``patches`` are the directories that
    override parts of it, oldest first. ``marks`` holds metadata that must be committed atomically
    with the data, such as the last micro-batch applied.
    """

    number: int = 0
    columns: Mapping[str, str] = field(default_factory=dict)
    base: str | None = None
    patches: Sequence[str] = ()
    marks: Mapping[str, Any] = field(default_factory=dict)

    def folders(self) -> list[str]:
        """Return the base directory, if any, followed by the patch directories."""
        return [name for name in (self.base, *self.patches) if name]


class Dataset:
    """A dataset that is fully overwritten on each write. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, file_format: Format = PARQUET):
        self.spark = spark
        self.path = path
        self._format = file_format
        self._journal = Journal(spark, f"{path}/_manifests")

    def manifest(self) -> Manifest:
        """Return the current manifest."""
        return Manifest(**self._journal.latest()[1])

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.manifest().number > 0

    def folders(self) -> list[str]:
        """Return the directories referenced by the current manifest."""
        return [f"{self.path}/{name}" for name in self.manifest().folders()]

    def superseded_folders(self) -> list[str]:
        """Return the version directories that are unreferenced and can no longer be committed."""
        state = self.manifest()
        active_versions = {name.partition("/")[0] for name in state.folders()}
        candidates = [
            name
            for name in Location(self.spark, self.path).names()
            if name.startswith(VERSION) and name < _version_prefix(state.number + 1)
        ]
        return [
            f"{self.path}/{name}" for name in candidates if name not in active_versions
        ]

    def read(self) -> DataFrame:
        """Read the current version; later commits don't affect the returned DataFrame."""
        return self._rows(self._committed())

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        marks: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Atomically overwrite the dataset with ``rows`` and return the written data."""
        state = self.manifest()
        folder = self._write(state, rows, partition_by)
        columns = dict(rows.dtypes)
        return self._rows(
            self._commit(state, marks, columns=columns, base=folder, patches=())
        )

    def _committed(self) -> Manifest:
        state = self.manifest()
        if not state.number:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return state

    def _rows(self, state: Manifest) -> DataFrame:
        return self._scan([state.base], state.columns)

    def _scan(
        self, folders: Sequence[str | None], columns: Mapping[str, str]
    ) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in folders if name]
        if not paths:
            return create_empty_df(self.spark, columns)
        reader = self.spark.read.format(self._format.name).options(
            **self._format.read_options
        )
        reader = reader.schema(to_ddl({**columns, VERSION: "string"})).option(
            "basePath", self.path
        )
        return reader.load(paths).selectExpr(*[f"`{name}`" for name in columns])

    def _find(
        self,
        state: Manifest,
        folders: Sequence[str],
        num_shards: int,
        key: str,
        value: str,
    ) -> DataFrame:
        """Look up a key in data sharded by ``_repartition_by_shard``, listing only its shard."""
        shard = zlib.crc32(value.encode()) % num_shards
        root = Location(self.spark, self.path)
        shard_dirs = [f"{folder}/{SHARD}={shard}" for folder in folders]
        rows = self._scan(
            [name for name in shard_dirs if root.child(name).exists()], state.columns
        )
        return rows.filter(F.col(key) == value).drop(SHARD)

    def _write(
        self,
        state: Manifest,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        leaf: str = "",
        **options: str,
    ) -> str:
        folder = f"{_version_prefix(state.number + 1)}-{uuid.uuid4().hex[:8]}{leaf}"
        writer = rows.write.format(self._format.name).options(
            **self._format.write_options
        )
        writer.save(
            f"{self.path}/{folder}", partitionBy=list(partition_by) or None, **options
        )
        return folder

    def _commit(
        self, state: Manifest, marks: Mapping[str, Any] | None, **changes: Any
    ) -> Manifest:
        merged_marks = {**state.marks, **(marks or {})}
        new_state = replace(
            state, number=state.number + 1, marks=merged_marks, **changes
        )
        self._journal.add(new_state.number, asdict(new_state))
        return new_state

    def _size(self, folders: Sequence[str]) -> int:
        return sum(
            Location(self.spark, f"{self.path}/{name}").size() for name in folders
        )


class LatestDataset(Dataset):
    """A dataset that exposes only the latest snapshot of an hourly output."""

    def publish(
        self, hour: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the snapshot unless it is from a later hour, so backfills can't revert it."""
        parse_hour(hour)
        if self.manifest().marks.get("hour", hour) > hour:
            return rows
        return self.replace(rows, partition_by, {"hour": hour})


class HourlyDataset(Dataset):
    """A historical dataset with one ``hour_key=...`` partition per hour."""

    def replace_hours(
        self, rows: DataFrame, covered_hours: Collection[str] = ()
    ) -> DataFrame:
        """Overwrite only the hourly partitions present in ``rows`` and return the written data.

        Any ``covered_hours`` without rows are dropped. Each task writes one file per hour it holds.
        """
        state = self.manifest()
        columns = dict(rows.dtypes)
        version_dir = self._write(state, rows, ["hour_key"])
        names = Location(self.spark, f"{self.path}/{version_dir}").names()
        new_partitions = [
            f"{version_dir}/{name}" for name in names if name.startswith("hour_key=")
        ]
        replaced_hours = {*covered_hours, *map(_parse_partition_hour, new_partitions)}
        retained = [
            name
            for name in state.patches
            if _parse_partition_hour(name) not in replaced_hours
        ]
        self._commit(state, None, columns=columns, patches=[*retained, *new_partitions])
        return self._scan(new_partitions, columns)

    def withdraw_hours(self, hours: Collection[str]) -> None:
        """Drop hourly partitions from the manifest without deleting their files."""
        state = self.manifest()
        retained = [
            name for name in state.patches if _parse_partition_hour(name) not in hours
        ]
        if len(retained) < len(state.patches):
            self._commit(state, None, patches=retained)

    def replace_hour(
        self,
        hour: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        marks: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite a single hour, even if ``rows`` is empty, and return the written data."""
        parse_hour(hour)
        state = self.manifest()
        rows = rows.drop("hour_key")
        folder = self._write(state, rows, partition_by, leaf=f"/hour_key={hour}")
        retained = [
            name for name in state.patches if _parse_partition_hour(name) != hour
        ]
        columns = {"hour_key": "string", **dict(rows.dtypes)}
        self._commit(state, marks, columns=columns, patches=[*retained, folder])
        return self._scan([folder], columns)

    def replace_hour_by_key(self, hour: str, rows: DataFrame, key: str) -> DataFrame:
        """Like ``replace_hour``, but shard by ``key`` so that ``find`` reads a single directory."""
        num_shards = get_lookup_shards(self.spark)
        sharded = _repartition_by_shard(rows, key, num_shards)
        return self.replace_hour(
            hour, sharded, [SHARD], {_shard_count_key(hour): num_shards}
        ).drop(SHARD)

    def find(self, hour: str, key: str, value: str) -> DataFrame:
        """Return the rows for an hour and key, or an empty DataFrame if either is not found."""
        state = self._committed()
        partitions = [
            name for name in state.patches if _parse_partition_hour(name) == hour
        ]
        return self._find(
            state, partitions, state.marks.get(_shard_count_key(hour), 1), key, value
        )

    def hours(self) -> list[str]:
        """Return the hours in the current manifest, in ascending order."""
        return sorted(_parse_partition_hour(name) for name in self.manifest().patches)

    def read_hours(self, start_hour: str, end_hour: str) -> DataFrame:
        """Read an inclusive range of hours without listing the files of other partitions."""
        state = self._committed()
        partitions = [
            name
            for name in state.patches
            if start_hour <= _parse_partition_hour(name) <= end_hour
        ]
        rows = self._rows(replace(state, patches=partitions))
        return rows.filter(F.col("hour_key").between(start_hour, end_hour))

    def _rows(self, state: Manifest) -> DataFrame:
        return self._scan(state.patches, state.columns)


class LookupDataset(Dataset):
    """A dataset sharded and sorted by key, so a lookup reads one directory and few row groups."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path)
        self._key = key

    def store(
        self, rows: DataFrame, position: Column, marks: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Overwrite the dataset and return the written data.

        ``position`` numbers the items within each key and is used to split hot keys across files.
        """
        num_shards = get_lookup_shards(self.spark)
        sharded = self._in_pieces(rows, position, num_shards)
        return self.replace(
            sharded, [SHARD], {**(marks or {}), "shards": num_shards}
        ).drop(SHARD)

    def store_numbered(
        self,
        rows: DataFrame,
        groups: OrderedGroups,
        order_by: Sequence[Column | str],
        *derived_columns: Column,
    ) -> DataFrame:
        """Like ``store``, but add a per-key row number ``seq`` and columns derived from it.

        Non-skewed keys are numbered by the task that writes their shard, so one shuffle does both.
        """
        num_shards = get_lookup_shards(self.spark)
        columns = [self._key, "seq", *derived_columns, *rows.drop(self._key).columns]
        small_groups, large_groups = groups.split(rows)
        key_window = Window.partitionBy(SHARD, self._key).orderBy(*order_by)
        sharded = (
            small_groups.withColumn(
                SHARD, _compute_shard(self._key, num_shards).cast("int")
            )
            .repartitionById(num_shards, SHARD)
            .withColumn("seq", sliceable_row_number().within(key_window))
            .select(*columns, SHARD)
        )
        if large_groups is not None:
            sliced = groups.in_slices(
                large_groups, order_by, seq=sliceable_row_number()
            ).select(*columns)
            sharded = sharded.unionByName(
                self._in_pieces(sliced, F.col("seq"), num_shards)
            )
        sorted_rows = sharded.sortWithinPartitions(SHARD, self._key)
        return self.replace(sorted_rows, [SHARD], {"shards": num_shards}).drop(SHARD)

    def find(self, value: str) -> DataFrame:
        """Return the rows for a key, or an empty DataFrame if it is not found."""
        state = self._committed()
        return self._find(state, [state.base], state.marks["shards"], self._key, value)

    def _in_pieces(
        self, rows: DataFrame, position: Column, num_shards: int
    ) -> DataFrame:
        return _repartition_by_shard(
            rows, self._key, num_shards, F.floor(position / max_group_rows(self.spark))
        )


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = ", ".join(
        f"CAST(NULL AS {spark_type}) AS `{name}`"
        for name, spark_type in columns.items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def _repartition_by_shard(
    rows: DataFrame, key: str, num_shards: int, salt: Column | int = 0
) -> DataFrame:
    """Cluster rows for a write partitioned by ``shard``, a hash of the key.

    Partitioning by key would create millions of small files. Each (shard, ``salt``) pair gets its
    own task, with extra partitions to reduce hash collisions, and Spark splits oversized ones.
    """
    sharded = rows.withColumns(
        {SHARD: _compute_shard(key, num_shards), "piece": F.lit(salt)}
    )
    rebalanced = sharded.hint("rebalance", num_shards * 8, SHARD, "piece")
    return rebalanced.drop("piece").sortWithinPartitions(SHARD, key)


def _compute_shard(key: str, num_shards: int) -> Column:
    return F.crc32(F.col(key).cast("binary")) % num_shards


def _version_prefix(number: int) -> str:
    return f"{VERSION}={number:010d}"


def _shard_count_key(hour: str) -> str:
    return f"shards_of_{hour}"


def _parse_partition_hour(folder: str) -> str:
    return folder.rpartition("=")[2]
