"""Stored projections of the current offers, for aggregates that must handle retractions."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from ledgerloom.offers.changes import OFFER_KEY, get_unapplied_changes
from ledgerloom.operators.joins import anti_join
from ledgerloom.storage.keyed import StagedChange, KeyedTable, TableSpec

# change_id is null for exported rows, so any change takes precedence over them.
MIRROR_COLUMNS = {
    "tx_hash": "string",
    "change_id": "bigint",
    "offer_index": "string",
    "nft_token_id": "string",
    "issuer": "string",
    "taxon": "bigint",
}


class OfferMirror:
    """The offers one stream needs: the ``exported`` snapshot with the change feed applied.

    ``export_mark`` identifies the export, so the table is reloaded only when it changes.
    """

    def __init__(
        self, table: KeyedTable, exported: DataFrame, export_mark: dict[str, str]
    ):
        self._table = table
        if not table.has_marks(export_mark):
            changed = table.read().filter("change_id IS NOT NULL")
            unchanged = anti_join(exported, changed, OFFER_KEY)
            table.reset(
                changed.unionByName(unchanged, allowMissingColumns=True), export_mark
            )

    def read(self) -> DataFrame:
        """Read the current state of all offers."""
        return self._table.read()

    def is_only_export(self) -> bool:
        """Return whether the initial export is the only commit, so no changes have been applied."""
        return self._table.manifest().number == 1

    def applying(self, changes: DataFrame) -> AbstractContextManager[StagedChange]:
        """Stage each offer's latest change, unless it is stale, and commit when the block exits."""
        existing = (
            self.read().limit(0)
            if self.is_only_export()
            else self._table.rows_near(changes)
        )
        return self._table.putting(get_unapplied_changes(changes, existing))


def build_mirror_spec(
    name: str, *lookups: list[str], **extra_columns: str
) -> TableSpec:
    """Build the table spec for an offer mirror."""
    return TableSpec(name, OFFER_KEY, {**MIRROR_COLUMNS, **extra_columns}, lookups)
