"""Helpers for the manually maintained sheet of tracked issuers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import matching
from ledgerloom.operators.picks import earliest_per_key


def get_tracked_issuers(sheet: DataFrame) -> DataFrame:
    """Deduplicate the sheet by ``issuer``, keeping the first row for each.

    ``tracked_taxon`` is null if all of the issuer's taxons are tracked.
    """
    issuers = sheet.withColumnsRenamed(
        {"issuer_account": "issuer", "taxon": "tracked_taxon"}
    )
    return earliest_per_key(
        issuers.filter(F.isnotnull("issuer")), ["issuer"], by="sheet_row"
    )


def filter_by_tracked_issuers(df: DataFrame, sheet: DataFrame) -> DataFrame:
    """Return the rows whose ``issuer`` exactly matches an issuer on the sheet."""
    return matching(
        df, sheet.select(F.col("issuer_account").alias("issuer")), ["issuer"]
    )
