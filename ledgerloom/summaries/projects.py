"""Resolve a token's project (issuer and taxon) when its offers have conflicting values."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import run_concurrently
from ledgerloom.storage.keyed import TableSpec
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse


def token_project_aggs() -> list[Column]:
    """Return aggregates that pick the minimum issuer and taxon, plus maximums to detect conflicts."""
    return [
        F.min("issuer").alias("issuer"),
        F.min("taxon").alias("taxon"),
        F.max("issuer").alias("other_issuer"),
        F.max("taxon").alias("other_taxon"),
    ]


def find_project_conflicts(summary: DataFrame) -> DataFrame:
    """Return the tokens in ``summary`` whose source rows had more than one issuer or taxon."""
    conflicts = summary.filter("issuer <> other_issuer OR taxon <> other_taxon")
    return conflicts.select(
        "nft_token_id", "issuer", "other_issuer", "taxon", "other_taxon"
    )


def store_and_report_conflicts(
    warehouse: Warehouse,
    spec: TableSpec,
    summary: DataFrame,
    write_fn: Callable[[DataFrame], None],
) -> DataFrame:
    """Write ``summary`` with ``write_fn``, report its project conflicts and return the summary."""
    summary = materialize(summary)
    run_concurrently(
        warehouse.spark,
        lambda: write_fn(summary),
        lambda: warehouse.report(
            f"disputed_{spec.name}", find_project_conflicts(summary)
        ),
    )
    return summary
