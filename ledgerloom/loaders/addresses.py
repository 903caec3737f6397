"""Load account details from address API responses."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.documents import (
    extract_text,
    extract_typed_fields,
    extract_variant,
)
from ledgerloom.operators.joins import matching, anti_join
from ledgerloom.operators.picks import earliest_per_key
from ledgerloom.session import run_concurrently
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.responses import (
    parse_responses,
    materialize_parsed_responses,
    get_invalid_responses,
)
from ledgerloom.storage.keyed import TableSpec
from ledgerloom.storage.warehouse import Warehouse

ADDRESS_KEY = ["address"]

# Column name -> (JSON path, Spark type), for every column except the address.
_DETAIL_FIELDS = {
    "xaddress": ("$.xAddress", "string"),
    "inception": ("$.inception", "bigint"),
    "initial_balance": ("$.initial_balance", "bigint"),
    "genesis": ("$.genesis", "boolean"),
    "service": ("$.service", "string"),
    "username": ("$.username", "string"),
    "verified_domain": ("$.verified_domain", "string"),
    "ledger_info": ("$.ledger_info", "string"),
}

ADDRESS_DETAILS = TableSpec(
    "address_details",
    ADDRESS_KEY,
    {
        "address": "string",
        **{name: spark_type for name, (_, spark_type) in _DETAIL_FIELDS.items()},
    },
)


def has_address() -> Column:
    """Check whether ``document`` describes an account rather than an error."""
    return _extract_address().isNotNull()


def is_complete() -> Column:
    """Check whether ``document`` has an address and every detail key. Null details are allowed."""
    key_checks = [
        extract_variant(F.col("document"), path).isNotNull()
        for path, _ in _DETAIL_FIELDS.values()
    ]
    return reduce(operator.and_, key_checks, has_address())


def parse_address_responses(responses: DataFrame) -> DataFrame:
    """Parse each address response into details or a ``problem``. Mistyped values become null."""
    fields = [
        _extract_address().alias("address"),
        *extract_typed_fields(F.col("document"), _DETAIL_FIELDS),
    ]
    return materialize_parsed_responses(
        parse_responses(responses, "address"), *fields, is_complete=is_complete()
    )


def extract_address_details(parsed: DataFrame) -> DataFrame:
    """Return the earliest complete record per address from ``parse_address_responses`` output."""
    details = parsed.filter(F.isnull("problem")).select(
        "response_id", *ADDRESS_DETAILS.columns
    )
    return earliest_per_key(details, ADDRESS_KEY, by="response_id").drop("response_id")


def address_details_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the details of listed addresses that aren't loaded yet, and return the new rows.

    The ``loaded_addresses`` export is rebuilt from the table after the insert, so if a run fails
    between the two writes, the next run repairs it.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    requested = inputs.listed("addresses", "request_key")
    externally_loaded = inputs.listed("loaded_addresses", "address")
    parsed = parse_address_responses(
        matching(inputs.read("api_responses"), requested, ["request_key"])
    )
    table = warehouse.table(ADDRESS_DETAILS)

    inserted, _ = run_concurrently(
        spark,
        lambda: table.insert_missing(
            anti_join(extract_address_details(parsed), externally_loaded, ADDRESS_KEY)
        ),
        lambda: warehouse.report("unusable_addresses", get_invalid_responses(parsed)),
    )
    loaded = table.read().select(*ADDRESS_KEY).unionByName(externally_loaded).distinct()
    warehouse.export("loaded_addresses").replace(loaded)
    return inserted


def _extract_address() -> Column:
    return extract_text(F.col("document"), "$.address")
