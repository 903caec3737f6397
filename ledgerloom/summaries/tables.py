"""Specs for the per-token summary tables, shared by backfill and streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom.functions.numbers import MONEY_TYPE
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.keyed import KeyedTable, TableSpec

TOKEN_KEY = ["nft_token_id"]

# Commit markers that record a table's state so that the jobs sharing it can coordinate.
# Version stamp of the export whose tokens are all loaded, not just those a stream has updated:
BACKFILLED = "backfilled"
# Which tokens are priced from the stream's order book; cleared when a batch job writes prices:
PRICED_FROM_BOOK = "priced_from_book"
# The stream that owns the table's counts:
COUNTED_BY = "counted_by"
# The last change feed batch included in the table's volumes:
LAST_ADDED_BATCH = "last_added_batch"

_TOKEN_COLUMNS = {
    "nft_token_id": "string",
    "issuer": "string",
    "taxon": "bigint",
    "burn_offer_hash": "string",
}

# first_change is null until the token appears in the change feed. A token that has not been
# backfilled takes its project from that change and is flagged with project_from_feed.
TOKEN_PRICES = TableSpec(
    "token_prices",
    TOKEN_KEY,
    {
        **_TOKEN_COLUMNS,
        "floor_price": "double",
        "max_buy_offer": "double",
        "first_change": "struct<change_id:bigint,issuer:string,taxon:bigint>",
        "project_from_feed": "boolean",
    },
)

# Store exact_volume alongside volume so totals are rounded only once, however they are aggregated.
TOKEN_VOLUMES = TableSpec(
    "token_volumes",
    TOKEN_KEY,
    {
        **_TOKEN_COLUMNS,
        "volume": "bigint",
        "exact_volume": MONEY_TYPE,
        "additions": "bigint",
    },
)

# Log of every applied change, used to deduplicate redeliveries no matter how late they arrive.
VOLUME_ADDITIONS = TableSpec(
    "volume_additions",
    ["change_id"],
    {
        "change_id": "bigint",
        "nft_token_id": "string",
        "issuer": "string",
        "taxon": "bigint",
        "exact_volume": MONEY_TYPE,
    },
)

TOKEN_SALES = TableSpec(
    "token_sales", TOKEN_KEY, {**_TOKEN_COLUMNS, "sale_count": "bigint"}
)

TOKEN_BURNS = TableSpec(
    "token_burns", TOKEN_KEY, {"nft_token_id": "string", "burn_offer_hash": "string"}
)


class TableInUseError(RuntimeError):
    """The table is owned by a stream whose counts would be corrupted by another job's writes."""


def build_backfill_marker(inputs: Inputs) -> dict[str, str]:
    """Return the marker to commit with a full backfill. Call this before reading the export."""
    return {BACKFILLED: inputs.stamp("nft_offers")}


def ensure_backfilled(
    table: KeyedTable, inputs: Inputs, build_summary: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Insert missing tokens unless this export is already backfilled, and return the full table."""
    marks = build_backfill_marker(inputs)
    if not table.has_marks(marks):
        table.insert_missing(build_summary(inputs.read("nft_offers")), marks)
    return table.read()


def check_table_ownership(table: KeyedTable, *allowed_streams: str) -> None:
    """Raise if the table's counts are owned by a stream that is not in ``allowed_streams``."""
    stream = table.mark(COUNTED_BY)
    if stream and stream not in allowed_streams:
        raise TableInUseError(
            f"{stream} keeps {table.path}; resume that stream, or give this job another out_dir"
        )
