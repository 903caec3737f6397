"""The maintained offers table: the current export with all stored changes and repairs applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.offers.changes import OFFER_KEY, merge_changes, get_unapplied_changes
from ledgerloom.operators.joins import lookup
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.schemas import OFFER_STATE_COLUMNS, TABLE_SCHEMAS
from ledgerloom.storage.keyed import TableSpec
from ledgerloom.storage.warehouse import Warehouse

APPLIED_CHANGES = TableSpec(
    "applied_changes", OFFER_KEY, {"change_id": "bigint", **OFFER_STATE_COLUMNS}
)

# Maps each repairable column to the columns its repair is derived from, which act as the join key.
# If a change or a new export alters any of them, the repair no longer applies.
_REPAIR_KEYS = {
    "xrp_amount": [*OFFER_KEY, "amount", "currency", "amount_issuer"],
    "offer_index": OFFER_KEY,
}


class OfferStore:
    """Shared offer state that lets maintenance jobs build on each other's results.

    The source export is re-read on every access and is never modified.
    """

    def __init__(self, inputs: Inputs, warehouse: Warehouse):
        self._inputs = inputs
        self._published = warehouse.dataset("offers")
        self._changes = warehouse.table(APPLIED_CHANGES)
        self._repairs = {
            column: warehouse.table(
                TableSpec(
                    f"{column}_repairs", keys, dict.fromkeys([*keys, column], "string")
                )
            )
            for column, keys in _REPAIR_KEYS.items()
        }

    def read(self) -> DataFrame:
        """Return all offers with all columns, plus each row's merge result in ``outcome``."""
        offers = merge_changes(self._inputs.read("nft_offers"), self._changes.read())
        repair_tables = {
            name: table for name, table in self._repairs.items() if not table.is_blank()
        }
        if not repair_tables:
            return offers
        # Join only the offers with a null in a repairable column, to avoid shuffling the rest.
        is_complete = F.expr(
            " AND ".join(f"{column} IS NOT NULL" for column in repair_tables)
        )
        repaired_df = offers.filter(~is_complete)
        for column, table in repair_tables.items():
            repair_values = table.read().withColumnRenamed(column, "repair")
            repaired_df = lookup(
                repaired_df, repair_values, table.keys, nulls_match=True
            )
            repaired_df = repaired_df.withColumn(
                column, F.coalesce(column, "repair")
            ).drop("repair")
        return offers.filter(is_complete).unionByName(repaired_df)

    def apply(self, changes: DataFrame) -> None:
        """Upsert the changes that are newer than those already applied, and publish the table."""
        self._changes.put(get_unapplied_changes(changes, self._changes.read()))
        self._publish()

    def repair(self, column: str, repaired_df: DataFrame) -> None:
        """Store the values backfilled for nulls in ``column``, and publish the table."""
        table = self._repairs[column]
        table.put(
            repaired_df.filter(F.isnotnull(column))
            .select(*table.keys, column)
            .distinct()
        )
        self._publish()

    def _publish(self) -> None:
        self._published.replace(self.read().select(*TABLE_SCHEMAS["nft_offers"]))


def offers_merge_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the offers table and return each row's merge outcome."""
    inputs = Inputs(spark, data_dir)
    store = OfferStore(inputs, Warehouse(spark, out_dir))
    store.apply(inputs.read("offer_changes"))
    return store.read().select(
        "tx_hash",
        "offer_index",
        "nft_token_id",
        "xrp_amount",
        "accept_offer_hash",
        "cancel_offer_hash",
        "outcome",
    )
