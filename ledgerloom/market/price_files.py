"""Read the JSON price files from earlier runs. Each file's metadata is encoded in its path."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.documents import parse_document, extract_typed_fields
from ledgerloom.sources.inputs import Inputs

PRICE_FILE_FIELDS = {
    "floor_price": ("$.floor_price", "double"),
    "mid_price": ("$.mid_price", "double"),
}
FILE_KINDS = ("tokens", "taxons")

_HOUR_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}"
_PROJECT_FILE_PATTERN = rf"(?s)\A(.*)/(0|-?[1-9][0-9]*)/{_HOUR_PATTERN}\.json\z"
_DETAIL_FILE_PATTERN = rf"(?s)\A{_HOUR_PATTERN}/[^/]+/(?:{'|'.join(FILE_KINDS)})/."
_HOUR_SUFFIX_LENGTH = len("YYYY-MM-DD-HH.json")


def parse_project_price_files(objects: DataFrame, hour_filter: Column) -> DataFrame:
    """Parse prices from the ``{issuer}/{taxon}/{hour_key}.json`` files matching ``hour_filter``.

    A price is null if its file is empty or truncated, or the field is missing or non-numeric.
    """
    hour_key = F.substring("object_key", -_HOUR_SUFFIX_LENGTH, len("YYYY-MM-DD-HH"))
    files = objects.withColumn("hour_key", hour_key).filter(hour_filter)
    return (
        files.filter(F.col("object_key").rlike(_PROJECT_FILE_PATTERN))
        .withColumn("document", parse_document(F.col("body")))
        .select(
            "hour_key",
            F.regexp_extract("object_key", _PROJECT_FILE_PATTERN, 1).alias("issuer"),
            F.regexp_extract("object_key", _PROJECT_FILE_PATTERN, 2)
            .try_cast("bigint")
            .alias("taxon"),
            *extract_typed_fields(F.col("document"), PRICE_FILE_FIELDS),
        )
        .filter(F.isnotnull("taxon"))
    )


def select_detail_files(objects: DataFrame) -> DataFrame:
    """List token and taxon files at ``{hour_key}/{issuer}/{kind}/{file_name}``.

    File contents are not validated, so corrupt files are included.
    """
    path_columns = ("hour_key", "issuer", "kind", "file_name")
    return (
        objects.filter(F.col("object_key").rlike(_DETAIL_FILE_PATTERN))
        .withColumn("path", F.split("object_key", "/", len(path_columns)))
        .select(
            "object_key",
            *[F.col("path")[i].alias(name) for i, name in enumerate(path_columns)],
        )
    )


def dumped_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored token and taxon price files of every issuer and hour."""
    return select_detail_files(Inputs(spark, data_dir).read("price_objects"))


def find_price_files(
    spark: SparkSession, data_dir: str, issuer: str, hour: str, kind: str
) -> DataFrame:
    """List an issuer's price files for one hour and kind.

    The path prefix filter is pushed down to the Parquet scan.
    """
    if kind not in FILE_KINDS:
        raise ValueError(f"kind must be one of {', '.join(FILE_KINDS)}, not {kind!r}")
    objects = Inputs(spark, data_dir).read("price_objects")
    return select_detail_files(
        objects.filter(F.col("object_key").startswith(f"{hour}/{issuer}/{kind}/"))
    )
