"""Daily holder counts per issuer, reconstructed from the transfers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.times import DAY, parse_hour
from ledgerloom.operators.grids import Grid, compute_running_totals
from ledgerloom.ownership.transfers import get_latest_transfers, build_transfers
from ledgerloom.settings import FIRST_LEDGER_MIDNIGHT, RUN_HOUR
from ledgerloom.sources.inputs import Inputs


def compute_holder_history(
    accepts: DataFrame, offers: DataFrame, grid: Grid
) -> DataFrame:
    """Compute each issuer's ``owned_tokens`` and distinct ``holders`` at every grid point ``x``.

    Works on deltas to avoid generating a row per token and day. Ownership changes between grid
    points yield balance deltas, and an account counts as a holder while its balance is positive.
    Each window partition contains at most one row per grid point.
    """
    transfers = build_transfers(accepts, offers).filter(F.col("time") <= grid.last)
    owners = get_latest_transfers(
        transfers.withColumn("point", grid.next_point(F.col("time"))), "point"
    )
    token_issuers = (
        offers.filter(F.isnotnull("issuer"))
        .select("nft_token_id", "issuer")
        .distinct()
        .groupBy("nft_token_id")
        .agg(F.min("issuer").alias("issuer"))
    )
    previous_owner = F.lag("buyer").over(
        Window.partitionBy("nft_token_id").orderBy("point")
    )
    balance_deltas = (
        owners.withColumn("loser", previous_owner)
        .join(token_issuers, "nft_token_id")
        .selectExpr(
            "issuer", "point", "stack(2, buyer, 1, loser, -1) AS (account, gain)"
        )
        .filter(F.isnotnull("account"))
        .groupBy("issuer", "account", "point")
        .agg(F.sum("gain").alias("gain"))
    )
    balance = F.sum("gain").over(
        Window.partitionBy("issuer", "account").orderBy("point")
    )
    count_deltas = balance_deltas.withColumn("balance", balance).selectExpr(
        "issuer",
        "point AS time",
        "gain AS owned_tokens",
        "int(balance > 0) - int(balance - gain > 0) AS holders",
    )
    return compute_running_totals(
        count_deltas, ["issuer"], ["owned_tokens", "holders"], grid
    )


def holder_count_history(
    spark: SparkSession,
    data_dir: str,
    since: str = FIRST_LEDGER_MIDNIGHT,
    hour: str = RUN_HOUR,
) -> DataFrame:
    """Count each issuer's holders at every UTC midnight from ``since`` to ``hour``."""
    read = Inputs(spark, data_dir).read
    start, end = parse_hour(since), parse_hour(hour)
    daily_grid = Grid(start + -start % DAY, end - end % DAY, DAY)
    return compute_holder_history(read("nft_accepts"), read("nft_offers"), daily_grid)
