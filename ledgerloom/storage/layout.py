"""An indexed file layout that lets Parquet page pruning serve key lookups without a full scan.

Each row is written once, with the hash of its clustering columns as its ``slot``. Every other set
of lookup columns adds a secondary index entry, holding the hash of those columns and the row's
primary slot as ``home``. Each partition is sorted by slot and written in small pages, so writes
need no shuffle and a key lookup reads one page per file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAYOUT_COLUMNS = {"lookup": "int", "slot": "int", "home": "int"}
# Sorting by hash spreads an issuer's rows across pages, so only dictionary encoding compresses
# the repeated values.
_DICTIONARY_OPTIONS = {"parquet.enable.dictionary#issuer": "true"}
BASE_PAGE_OPTIONS = {**_DICTIONARY_OPTIONS, "parquet.page.row.count.limit": "256"}
# Patches consist of many small files, so they use smaller pages.
PATCH_PAGE_OPTIONS = {
    **_DICTIONARY_OPTIONS,
    "parquet.page.row.count.limit": "64",
    "parquet.page.size.row.check.min": "64",
}

# Above this many slots, checking every page against each slot costs more than pruning saves.
MAX_SLOTS = 500
# Parquet reduces a longer IN list to a min/max range check.
_MAX_IN_LIST_SIZE = 10
# A sample of this size usually contains all slots or exceeds MAX_SLOTS, which avoids a shuffle.
_PROBE_ROW_LIMIT = 10_000

# The key hashes to read; None disables pruning.
Slots = Sequence[int] | None


def collect_pruning_slots(hashes: DataFrame) -> Slots:
    """Collect the distinct values of a single column, or None if there are too many to prune by."""
    hash_rows = hashes.take(_PROBE_ROW_LIMIT)
    if len(hash_rows) == _PROBE_ROW_LIMIT and len(set(hash_rows)) <= MAX_SLOTS:
        hash_rows = hashes.distinct().take(MAX_SLOTS + 1)
    slots = sorted({row[0] for row in hash_rows})
    return slots if len(slots) <= MAX_SLOTS else None


def filter_rows_by_slots(indexed_df: DataFrame, slots: Slots) -> DataFrame:
    """Return the data rows in the given slots, without the layout columns."""
    return _filter_index_entries(indexed_df, 0, slots).drop(*LAYOUT_COLUMNS)


def resolve_primary_slots(indexed_df: DataFrame, lookup: int, slots: Slots) -> Slots:
    """Resolve slots of a secondary index to the primary slots of the rows they reference."""
    return collect_pruning_slots(
        _filter_index_entries(indexed_df, lookup, slots).select("home")
    )


def apply_layout(rows: DataFrame, lookups: Sequence[Sequence[str]]) -> DataFrame:
    """Cluster rows by the first lookup and add secondary index entries for the others."""
    slots = F.array(*[F.hash(*columns) for columns in lookups])
    entries = rows.select("*", F.posexplode(slots).alias("lookup", "slot"))
    is_data_row = F.col("lookup") == 0
    data_columns = [
        F.when(is_data_row, F.col(name)).alias(name) for name in rows.columns
    ]
    primary_slot = F.when(~is_data_row, F.hash(*lookups[0])).alias("home")
    # Pack the sort key into a single long so that comparisons don't have to read the rows.
    sort_key = F.shiftleft(F.col("lookup").cast("bigint"), 32) + F.col("slot")
    return entries.select(
        *data_columns, "lookup", "slot", primary_slot
    ).sortWithinPartitions(sort_key)


def _filter_index_entries(
    indexed_df: DataFrame, lookup: int, slots: Slots
) -> DataFrame:
    entries = indexed_df.filter(F.col("lookup") == lookup)
    if slots is None:
        return entries
    chunks = [
        slots[i : i + _MAX_IN_LIST_SIZE]
        for i in range(0, len(slots), _MAX_IN_LIST_SIZE)
    ]
    predicates = [f"slot IN ({', '.join(map(str, chunk))})" for chunk in chunks]
    return entries.filter(" OR ".join(predicates) or "false")
