"""File formats and the read/write options needed for lossless round trips."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Format:
    """A Spark data source and its options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


# The data is mostly hashes, which don't benefit from dictionary encoding; zstd level 1 compresses
# the rest just as well.
PARQUET = Format(
    "parquet",
    {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "1",
        "parquet.enable.dictionary": "false",
    },
)

JSON = Format("json", {"ignoreNullFields": "false"}, {"mode": "FAILFAST"})

# RFC 4180: quotes are escaped by doubling, fields may span lines and whitespace is not trimmed.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV = Format(
    "csv",
    _CSV_OPTIONS,
    {**_CSV_OPTIONS, "multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST"},
)

# Like CSV, but "" reads as an empty string and only an unquoted empty field as null. Spark tells
# the two apart when nullValue is non-empty; U+FFFF is a noncharacter that should not occur in text.
CSV_PRESERVE_EMPTY_STRINGS = Format(
    "csv", _CSV_OPTIONS, {**CSV.read_options, "nullValue": "\uffff"}
)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {spark_type}" for name, spark_type in columns.items())
