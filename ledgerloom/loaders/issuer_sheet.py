"""Load the manually maintained sheet of tracked issuers and report data quality issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import last_url_segment, strip_white_space
from ledgerloom.sources.delimited import read_issuer_sheet
from ledgerloom.sources.sheet import get_tracked_issuers
from ledgerloom.storage.warehouse import Warehouse


def annotate_sheet(sheet: DataFrame) -> DataFrame:
    """Add the Twitter ``handle`` and an ``is_effective`` flag marking each issuer's first row."""
    first_rows = get_tracked_issuers(sheet).select(
        "sheet_row", F.lit(True).alias("is_first")
    )
    return sheet.join(first_rows, "sheet_row", "left").select(
        *sheet.columns,
        F.nullif(last_url_segment("twitter_url"), F.lit("")).alias("handle"),
        F.isnotnull("is_first").alias("is_effective"),
    )


def sheet_slips(annotated: DataFrame) -> DataFrame:
    """Return rows whose issuer is ``blank``, ``repeated`` or ``padded`` (so it never matches)."""
    trimmed_issuer = F.coalesce(strip_white_space("issuer_account"), F.lit(""))
    problem = (
        F.when(trimmed_issuer == "", "blank")
        .when(~F.col("is_effective"), "repeated")
        .when(trimmed_issuer != F.col("issuer_account"), "padded")
    )
    classified = annotated.select(
        "sheet_row", "issuer_account", problem.alias("problem")
    )
    return classified.filter(F.isnotnull("problem"))


def load_issuer_sheet(
    spark: SparkSession, sheet_file: str, out_dir: str | None = None
) -> DataFrame:
    """Read the sheet from CSV, store it with its effective rows flagged, and report any issues."""
    warehouse = Warehouse(spark, out_dir)
    annotated = annotate_sheet(read_issuer_sheet(spark, sheet_file))
    stored = warehouse.dataset("issuer_sheet").replace(annotated)
    warehouse.report("sheet_slips", sheet_slips(stored))
    return stored
