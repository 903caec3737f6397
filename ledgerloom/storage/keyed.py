"""Merge-on-read upserts for Parquet tables, for which Spark has no ``MERGE``.

Each write stores only the affected rows as a patch, and reads merge the patches into the base
with an anti join. Write cost therefore scales with the change, not the table. Tables used by
streams are also indexed for lookups, so the same holds for the reads of a micro-batch.
"""

import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.hashes import pack_hashes, unpack_hashes
from ledgerloom.operators.joins import lookup, matching, split_by_bloom_filter
from ledgerloom.operators.picks import latest
from ledgerloom.settings import get_max_scan_bytes, get_bloom_filter_blocks
from ledgerloom.storage.datasets import VERSION, Dataset, Manifest
from ledgerloom.storage.layout import (
    BASE_PAGE_OPTIONS,
    LAYOUT_COLUMNS,
    PATCH_PAGE_OPTIONS,
    Slots,
    collect_pruning_slots,
    resolve_primary_slots,
    apply_layout,
    filter_rows_by_slots,
)

# Passing a row to ``put`` with this column set to true deletes its key from the table.
TOMBSTONE_COLUMN = "is_removed"

MAX_PATCHES = 12
PATCH_SHARE_TO_REWRITE = 0.1
BULK_CHANGE_RATIO = 0.25

# A larger Bloom filter would cost more to build than it saves in shuffling the table.
_BYTES_PER_BLOOM_BLOCK = 1024

# Manifest metadata of an indexed table: its lookup columns, and the bytes written since and
# including its base. A table with no lookups in its metadata is always fully scanned.
_LOOKUPS_METADATA_KEY = "lookups"
_BYTES_METADATA_KEY = "bytes"


@dataclass(frozen=True)
class TableSpec:
    """The name, primary key, schema and additional lookup columns of a stored table.

    Rows are clustered by the first of the ``lookups``, so list first the one matching most rows.
    """

    name: str
    keys: Sequence[str]
    columns: Mapping[str, str]
    lookups: Sequence[Sequence[str]] = ()


@dataclass(frozen=True)
class StagedChange:
    """Written but uncommitted rows, with the table's manifests before and after the change."""

    table: "KeyedTable"
    before: Manifest
    after: Manifest
    written: DataFrame

    def is_sweeping(self) -> bool:
        """Return whether the change is so large that a full scan is cheaper than lookups."""
        bytes_before, bytes_after = (
            state.marks.get(_BYTES_METADATA_KEY, 0)
            for state in (self.before, self.after)
        )
        return bytes_after - bytes_before > max(
            bytes_before * BULK_CHANGE_RATIO, get_max_scan_bytes(self.table.spark)
        )

    def read(self) -> DataFrame:
        """Read the whole table with the staged change applied."""
        return self.table.read(self.after)

    def touched(self) -> DataFrame:
        """Return the new rows and the existing rows they replace."""
        candidates = self.table.rows_near(self.written, state=self.before)
        keys = self.table.keys
        replaced = lookup(
            candidates, self.written.select(*keys), keys, "semi", nulls_match=True
        )
        return replaced.unionByName(self.written)

    def rows_for(self, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
        """Run ``KeyedTable.rows_for`` with the staged change applied."""
        return self.table.rows_for(wanted, on, state=self.after)

    def rows_near(self, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
        """Run ``KeyedTable.rows_near`` with the staged change applied."""
        return self.table.rows_near(wanted, on, state=self.after)


class KeyedTable(Dataset):
    """A table that supports upserts and deletes by key. It reads as empty until the first write.

    Threads that share a table must hold ``lock`` for the whole read-modify-write cycle.
    ``for_lookups`` permanently enables the indexed layout; existing data is rewritten once.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, for_lookups: bool = False
    ):
        super().__init__(spark, path)
        self.keys = list(spec.keys)
        self.lock = threading.RLock()
        self._columns = dict(spec.columns)
        self._patch_columns = {**spec.columns, TOMBSTONE_COLUMN: "boolean"}
        self._lookups = [*map(list, spec.lookups), self.keys]
        self._for_lookups = for_lookups
        if (
            for_lookups
            and not self.is_blank()
            and self.mark(_LOOKUPS_METADATA_KEY) != self._lookups
        ):
            self.reset(self.read())

    def read(self, state: Manifest | None = None) -> DataFrame:
        """Read the current snapshot, or the one in ``state``. Later commits don't affect it."""
        return self._rows(state or self.manifest())

    def mark(self, name: str) -> Any:
        """Return a committed metadata value, or None if it is not set."""
        return self.manifest().marks.get(name)

    def has_marks(self, marks: Mapping[str, Any]) -> bool:
        """Return whether the current manifest contains all the given metadata entries."""
        return marks.items() <= self.manifest().marks.items()

    def is_blank(self) -> bool:
        """Return whether the table has no data files, in which case a write needs no merge."""
        return not self.folders()

    def rows_for(
        self,
        wanted: DataFrame,
        on: Sequence[str] | None = None,
        state: Manifest | None = None,
    ) -> DataFrame:
        """Return the stored rows that match ``wanted`` on the primary key, or on columns ``on``.

        If the table is indexed on these columns, a lookup of a few keys reads only their pages.
        """
        return self._look_up(
            state or self.manifest(), wanted, list(on or self.keys), exact=True
        )

    def rows_near(
        self,
        wanted: DataFrame,
        on: Sequence[str] | None = None,
        state: Manifest | None = None,
    ) -> DataFrame:
        """Like ``rows_for``, but allow false positives to avoid a shuffle when there are many keys.

        Use this when the result is then joined or grouped on the same columns.
        """
        return self._look_up(
            state or self.manifest(), wanted, list(on or self.keys), exact=False
        )

    def unlisted(self, rows: DataFrame) -> DataFrame:
        """Like ``missing``, but scan the whole table. Use for inputs much larger than the table."""
        state = self.manifest()
        return self._without(rows, self._rows(state), sifting=self._is_large(state))

    def beside_stored(self, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the stored rows that have the same keys, for aggregation by key."""
        return self.rows_for(rows).unionByName(rows, allowMissingColumns=True)

    def missing(self, rows: DataFrame) -> DataFrame:
        """Return the input rows whose key is not in the table."""
        return self._without(rows, self.rows_for(rows))

    def reset(
        self, rows: DataFrame | None, marks: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows``, or truncate it if ``rows`` is None."""
        state = replace(self.manifest(), base=None, patches=())
        if rows is not None:
            state = self._with_base(state, rows)
        return self._rows(self._commit(state, marks, columns=self._columns))

    def put(self, rows: DataFrame, marks: Mapping[str, Any] | None = None) -> DataFrame:
        """Upsert whole rows, which must be unique by key, and return them.

        Columns missing from ``rows`` are set to null.
        """
        with self.putting(rows, marks) as change:
            return change.written

    @contextmanager
    def putting(
        self, rows: DataFrame, marks: Mapping[str, Any] | None = None
    ) -> Iterator[StagedChange]:
        """Stage a ``put``: write the rows, yield the change, and commit when the block exits.

        Update derived tables inside the block. If the block fails, this table is unchanged, so
        a retry computes the same change again.
        """
        before = self.manifest()
        if before.folders():
            after = self._with_patch(before, rows)
            written = _drop_tombstones(
                self._patches(replace(after, patches=after.patches[-1:]))
            )
        else:
            after = self._with_base(
                before, _drop_tombstones(_conform_to_schema(rows, self._patch_columns))
            )
            written = self._base(after)
        yield StagedChange(self, before, after, written.drop(VERSION))
        committed = self._commit(after, marks, columns=self._columns)
        if len(committed.patches) > MAX_PATCHES:
            self._compact(committed)

    def insert_missing(
        self, rows: DataFrame, marks: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Insert the rows whose key is not yet in the table, and return them."""
        return self.put(self.missing(rows), marks)

    def update(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Update ``columns`` for existing keys only, and return the changed rows."""
        return self.put(self._changed(rows, self.rows_near(rows), columns, "inner"))

    def upsert(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        marks: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Update ``columns`` for existing keys, insert new keys, and return the changed rows."""
        if not self.is_blank():
            rows = self._changed(rows, self.read(), columns, "left")
        return self.put(rows, marks)

    def _changed(
        self, rows: DataFrame, stored: DataFrame, columns: Sequence[str], how: str
    ) -> DataFrame:
        value_columns = [name for name in self._columns if name not in self.keys]
        stored = stored.select(*self.keys, F.struct(*value_columns).alias("stored"))
        joined = lookup(
            _conform_to_schema(rows, self._columns),
            stored,
            self.keys,
            how,
            nulls_match=True,
        )
        is_unchanged = " AND ".join(f"{name} <=> stored.{name}" for name in columns)
        preserved_columns = {
            name: F.expr(f"IF(stored IS NULL, {name}, stored.{name})")
            for name in value_columns
            if name not in columns
        }
        return joined.filter(f"stored IS NULL OR NOT ({is_unchanged})").withColumns(
            preserved_columns
        )

    def _rows(self, state: Manifest) -> DataFrame:
        base = self._base(state)
        if not state.patches:
            return base
        patches = self._patches(state)
        unpatched = self._without(base, patches, sifting=self._is_large(state))
        return unpatched.unionByName(_drop_tombstones(self._fold(state, patches)))

    def _look_up(
        self, state: Manifest, wanted: DataFrame, on: list[str], exact: bool
    ) -> DataFrame:
        if not state.folders():
            return self._base(state)
        slots = self._slots(state, wanted, on)
        use_bloom_filter = slots is None and self._is_large(state)

        def filter_by_lookup_keys(rows: DataFrame) -> DataFrame:
            if use_bloom_filter:
                num_blocks = (
                    state.marks[_BYTES_METADATA_KEY] // _BYTES_PER_BLOOM_BLOCK + 1
                )
                rows, _ = split_by_bloom_filter(
                    rows,
                    wanted,
                    on,
                    min(num_blocks, get_bloom_filter_blocks(self.spark)),
                )
            return (
                matching(rows, wanted, on, nulls_match=True)
                if exact or not use_bloom_filter
                else rows
            )

        base = filter_by_lookup_keys(self._base(state, slots))
        if not state.patches:
            return base
        patches = filter_by_lookup_keys(self._patches(state, slots))
        if set(on) <= set(self.keys):
            latest_rows = self._fold(state, patches)
            return self._without(base, latest_rows).unionByName(
                _drop_tombstones(latest_rows)
            )
        # Non-key columns can change, so a row may be superseded by one that no longer matches.
        if slots is not None:
            matched_keys = base.select(*self.keys).union(patches.select(*self.keys))
            slots = self._slots(replace(state, base=None), matched_keys, self.keys)
        patches = self._patches(state, slots)
        latest_rows = self._fold(state, patches)
        return self._without(base, patches, use_bloom_filter).unionByName(
            filter_by_lookup_keys(_drop_tombstones(latest_rows))
        )

    def _base(self, state: Manifest, slots: Slots = None) -> DataFrame:
        return self._stored(state, [state.base], self._columns, slots)

    def _patches(self, state: Manifest, slots: Slots = None) -> DataFrame:
        return self._stored(
            state, state.patches, {**self._patch_columns, VERSION: "string"}, slots
        )

    def _stored(
        self,
        state: Manifest,
        folders: Sequence[str],
        columns: Mapping[str, str],
        slots: Slots,
    ) -> DataFrame:
        if _BYTES_METADATA_KEY not in state.marks:
            return self._scan(folders, columns)
        return filter_rows_by_slots(
            self._scan(folders, {**columns, **LAYOUT_COLUMNS}), slots
        )

    def _is_large(self, state: Manifest) -> bool:
        return state.marks.get(_BYTES_METADATA_KEY, 0) > get_max_scan_bytes(self.spark)

    def _slots(self, state: Manifest, wanted: DataFrame, on: list[str]) -> Slots:
        lookups = state.marks.get(_LOOKUPS_METADATA_KEY, [])
        if on not in lookups or not self._is_large(state):
            return None
        lookup_keys = _conform_to_schema(
            wanted, {name: self._columns[name] for name in on}
        )
        slots = collect_pruning_slots(lookup_keys.select(F.hash("*")))
        if not slots or on == lookups[0]:
            return slots
        return resolve_primary_slots(
            self._scan(state.folders(), LAYOUT_COLUMNS), lookups.index(on), slots
        )

    def _with_base(self, state: Manifest, rows: DataFrame) -> Manifest:
        """Write ``rows`` as the new base and return the uncommitted manifest."""
        rows = _conform_to_schema(rows, self._columns)
        if not (self._for_lookups or _BYTES_METADATA_KEY in state.marks):
            return replace(state, base=self._write(state, rows), patches=())
        folder = self._write(
            state, apply_layout(rows, self._lookups), **BASE_PAGE_OPTIONS
        )
        metadata = {
            **state.marks,
            _LOOKUPS_METADATA_KEY: self._lookups,
            _BYTES_METADATA_KEY: self._size([folder]),
        }
        return replace(state, base=folder, patches=(), marks=metadata)

    def _with_patch(self, state: Manifest, rows: DataFrame) -> Manifest:
        """Write ``rows`` as an additional patch and return the uncommitted manifest."""
        rows = _conform_to_schema(rows, self._patch_columns)
        if _BYTES_METADATA_KEY not in state.marks:
            return replace(state, patches=[*state.patches, self._write(state, rows)])
        lookups = state.marks.get(_LOOKUPS_METADATA_KEY, [self.keys])
        folder = self._write(state, apply_layout(rows, lookups), **PATCH_PAGE_OPTIONS)
        metadata = {
            **state.marks,
            _BYTES_METADATA_KEY: state.marks[_BYTES_METADATA_KEY]
            + self._size([folder]),
        }
        return replace(state, patches=[*state.patches, folder], marks=metadata)

    def _fold(self, state: Manifest, patches: DataFrame) -> DataFrame:
        latest_rows = (
            latest(patches, self.keys, by=VERSION)
            if len(state.patches) > 1
            else patches
        )
        return latest_rows.drop(VERSION)

    def _without(
        self, rows: DataFrame, excluded: DataFrame, sifting: bool = False
    ) -> DataFrame:
        if sifting:
            candidates, unmatched = split_by_bloom_filter(rows, excluded, self.keys)
            false_positives = self._without(
                pack_hashes(candidates), pack_hashes(excluded)
            )
            return unmatched.unionByName(unpack_hashes(false_positives))
        return lookup(
            rows, excluded.select(*self.keys), self.keys, "anti", nulls_match=True
        )

    def _compact(self, state: Manifest) -> None:
        """Merge the patches into one, or into the base once they are large relative to it."""
        base_size = self._size([state.base]) if state.base else 0
        if self._size(state.patches) < base_size * PATCH_SHARE_TO_REWRITE:
            merged_patch = self._fold(state, self._patches(state))
            self._commit(
                self._with_patch(replace(state, patches=()), merged_patch), None
            )
        else:
            self._commit(self._with_base(state, self._rows(state)), None)


def with_tombstones(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Build ``put`` input: the ``rows`` matching the distinct ``keys``, tombstones for the rest."""
    upserts = rows.withColumn(TOMBSTONE_COLUMN, F.lit(False))
    return keys.join(upserts, keys.columns, "left").fillna({TOMBSTONE_COLUMN: True})


def _drop_tombstones(patch: DataFrame) -> DataFrame:
    return patch.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE").drop(TOMBSTONE_COLUMN)


def _conform_to_schema(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    input_columns = set(rows.columns)
    return rows.selectExpr(
        *[
            f"CAST({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        ]
    )
