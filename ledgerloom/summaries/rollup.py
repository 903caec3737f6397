"""Project-level metrics rolled up from the per-token summary tables.

When streams keep the summaries up to date, this reads one row per token instead of every offer.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.market.figures import compute_metrics_from_summaries
from ledgerloom.market.prices import PROJECT_KEY
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.sheet import filter_by_tracked_issuers
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.summaries.burns import (
    ensure_summaries,
    update_burn_flags,
    get_latest_burns,
)
from ledgerloom.summaries.tables import TOKEN_PRICES, TOKEN_VOLUMES


def project_summary_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Roll up the token summaries by project for tracked issuers, backfilling them if needed."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    ensure_summaries(warehouse, inputs)
    update_burn_flags(warehouse, get_latest_burns(inputs.read("nft_burns")))
    prices, volumes = (
        warehouse.table(spec).read() for spec in (TOKEN_PRICES, TOKEN_VOLUMES)
    )
    project_metrics = compute_metrics_from_summaries(prices, volumes, PROJECT_KEY).drop(
        "is_offered", "is_traded"
    )
    return filter_by_tracked_issuers(project_metrics, inputs.read("issuer_sheet"))
