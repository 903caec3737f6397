"""Readers for manually maintained CSV and TSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.inputs import SchemaError
from ledgerloom.sources.schemas import TABLE_SCHEMAS
from ledgerloom.storage.formats import CSV, to_ddl


def read_issuer_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the tracked issuer sheet from CSV, preserving text and treating empty cells as null.

    Each file's header is validated against the schema, case-insensitively, at read time.
    A mismatched header or a non-integer taxon fails the job: reading such a taxon as null
    would silently track all of the issuer's taxons.
    """
    reader = spark.read.schema(to_ddl(TABLE_SCHEMAS["issuer_sheet"])).options(
        **CSV.read_options
    )
    return reader.csv(path)


def read_id_column(
    spark: SparkSession, path: str, column_name: str, separator: str
) -> DataFrame:
    """Read one column of a delimited file as ``listed_id``, matching its name ignoring case."""
    df = spark.read.csv(
        path, sep=separator, header=True, escape='"', enforceSchema=False
    )
    matching_columns = [
        name for name in df.columns if name.lower() == column_name.lower()
    ]
    if not matching_columns:
        raise SchemaError(
            f"{path} has no column {column_name}; its header is {df.columns}"
        )
    return df.select(F.coalesce(df[matching_columns[0]], F.lit("")).alias("listed_id"))
