"""Cast the string columns of raw offers to their proper types and quarantine invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import as_decimal
from ledgerloom.functions.offers import (
    exact_drops,
    is_accepted,
    is_cancelled,
    offer_time,
)
from ledgerloom.session import run_concurrently
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.warehouse import Warehouse


class RowCountMismatchError(RuntimeError):
    """Raised when a load writes a different number of rows than it read."""


def validate_offers(offers: DataFrame) -> DataFrame:
    """Add typed amounts, ``created_at``, ``state`` and ``problem`` (the first failed check, if any).

    The raw columns are left unchanged, and malformed values never fail the job.
    """
    state = (
        F.when(is_accepted(), "accepted")
        .when(is_cancelled(), "cancelled")
        .otherwise("open")
    )
    validation_error = (
        F.when(F.isnull("offer_index"), "no_index")
        .when(F.isnull("created_at"), "bad_date")
        .when(F.isnull("typed_amount"), "bad_amount")
        .when(
            F.isnotnull("xrp_amount") & F.isnull("typed_xrp_amount"), "bad_xrp_amount"
        )
        .when(is_accepted() & is_cancelled(), "closed_twice")
    )
    typed_columns = {
        "typed_amount": as_decimal(F.col("amount")),
        "typed_xrp_amount": exact_drops(),
        "created_at": offer_time(),
        "state": state,
    }
    return offers.withColumns(typed_columns).withColumn("problem", validation_error)


def typed_offers(validated_df: DataFrame) -> DataFrame:
    """Replace the raw string columns of validated offers with their typed equivalents."""
    typed_df = validated_df.drop("amount", "xrp_amount", "ledger_date")
    return typed_df.withColumnsRenamed(
        {"typed_amount": "amount", "typed_xrp_amount": "xrp_amount"}
    )


def offers_typed_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid offers to a typed table and quarantine invalid raw rows with their ``problem``."""
    offers = Inputs(spark, data_dir).read_checked("nft_offers")
    warehouse = Warehouse(spark, out_dir)
    validated_df = validate_offers(offers)
    valid_df = typed_offers(validated_df.filter(F.isnull("problem"))).drop("problem")
    invalid_df = validated_df.filter(F.isnotnull("problem")).select(
        *offers.columns, "problem"
    )

    loaded_count, quarantined_count, read_count = run_concurrently(
        spark,
        lambda: warehouse.dataset("typed_offers").replace(valid_df).count(),
        lambda: warehouse.dataset("quarantined_offers").replace(invalid_df).count(),
        offers.count,
    )
    if loaded_count + quarantined_count != read_count:
        raise RowCountMismatchError(
            f"read {read_count} offers, loaded {loaded_count} and quarantined {quarantined_count}"
        )

    return typed_offers(validated_df).select(
        "offer_index",
        "tx_hash",
        "nft_token_id",
        "amount",
        "xrp_amount",
        "created_at",
        "state",
        "problem",
    )
