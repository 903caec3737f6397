"""The ownership activity log (acquisitions and sales) and the current owners table built on it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.ownership.transfers import get_latest_transfers, read_transfers
from ledgerloom.session import run_concurrently
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.keyed import TableSpec
from ledgerloom.storage.warehouse import Warehouse

ACQUIRED = "Acquired"
SOLD = "Sold"

OWNER_ACTIVITY = TableSpec(
    "owner_activity",
    ["accept_offer_tx_hash", "action"],
    {
        "activity_id": "string",
        "nft_token_id": "string",
        "owner_address": "string",
        "action": "string",
        "activity_time": "bigint",
        "create_offer_tx_hash": "string",
        "accept_offer_tx_hash": "string",
    },
    lookups=[["nft_token_id"]],
)

# activity_id references the owner's row in the activity log.
CURRENT_OWNERS = TableSpec(
    "current_owners",
    ["nft_token_id"],
    {
        "nft_token_id": "string",
        "owner_address": "string",
        "acquired_at": "bigint",
        "accept_offer_tx_hash": "string",
        "transfers": "bigint",
        "activity_id": "string",
    },
)


def build_activity_rows(transfers: DataFrame) -> DataFrame:
    """Build two activity rows per transfer, even if buyer and seller are the same account."""
    roles = F.stack(F.lit(2), F.lit(ACQUIRED), "buyer", F.lit(SOLD), "seller")
    return transfers.select(
        "nft_token_id",
        roles.alias("action", "owner_address"),
        F.col("time").alias("activity_time"),
        F.col("tx_hash").alias("create_offer_tx_hash"),
        F.col("accept_hash").alias("accept_offer_tx_hash"),
    ).withColumn("activity_id", _activity_id(F.col("action")))


def compute_current_owners(activity_log: DataFrame) -> DataFrame:
    """Return each token's current owner from the activity log, regardless of write order."""
    purchases = activity_log.filter(F.col("action") == ACQUIRED).selectExpr(
        "nft_token_id",
        "owner_address AS buyer",
        "activity_time AS time",
        "accept_offer_tx_hash AS accept_hash",
    )
    owners = get_latest_transfers(purchases).withColumnsRenamed(
        {
            "buyer": "owner_address",
            "time": "acquired_at",
            "accept_hash": "accept_offer_tx_hash",
        }
    )
    return owners.withColumn("activity_id", _activity_id(F.lit(ACQUIRED)))


def find_unmatched_accepts(accepts: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the distinct accept hashes that have no matching offer."""
    offer_accept_hashes = offers.select(
        F.col("accept_offer_hash").alias("accept_hash")
    ).distinct()
    return (
        accepts.select("accept_hash")
        .distinct()
        .join(offer_accept_hashes, "accept_hash", "anti")
    )


def sync_activity_log(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Upsert transfers into the activity log and return the full log.

    Missing rows are inserted and incorrect timestamps are updated in a single commit, so an
    interrupted run is safe to retry.
    """
    log_table = warehouse.table(OWNER_ACTIVITY)
    log_table.upsert(build_activity_rows(read_transfers(inputs)), ["activity_time"])
    return log_table.read()


def owner_activity_catchup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the activity log from all accepts and report those with no matching offer."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    unmatched = find_unmatched_accepts(
        inputs.read("nft_accepts"), inputs.read("nft_offers")
    )
    activity_log, _ = run_concurrently(
        spark,
        lambda: sync_activity_log(inputs, warehouse),
        lambda: warehouse.report("accepts_without_offer", unmatched),
    )
    return activity_log


def current_owner_catchup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync the activity log, then upsert each token's current owner from it.

    The log also contains rows written by the streams, so replaying older accepts never overwrites
    a newer owner.
    """
    warehouse = Warehouse(spark, out_dir)
    updates = compute_current_owners(
        sync_activity_log(Inputs(spark, data_dir), warehouse)
    )
    owners_table = warehouse.table(CURRENT_OWNERS)
    owners_table.upsert(
        updates, [name for name in updates.columns if name not in owners_table.keys]
    )
    return owners_table.read().drop("transfers", "activity_id")


def _activity_id(action: Column) -> Column:
    return F.concat_ws(":", "accept_offer_tx_hash", action)
