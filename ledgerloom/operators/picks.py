"""Select the earliest, latest or top N rows per key.

Each task reduces its rows map-side before the shuffle, so a hot key costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def earliest_per_key(df: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """Return the row with the lowest ``by`` for each key. Tied rows must be exact duplicates."""
    return _pick_row_per_key(df, keys, by, F.min_by)


def latest(df: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """Return the row with the highest ``by`` for each key. Tied rows must be exact duplicates."""
    return _pick_row_per_key(df, keys, by, F.max_by)


def nulls_last_sort_key(*columns: str) -> Column:
    """Build a struct that sorts by each column in turn with nulls last, for use in ``min``."""
    fields = [
        field
        for name in columns
        for field in (F.isnull(name).alias(f"no_{name}"), name)
    ]
    return F.struct(*fields)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, as long as ``limit`` is at most
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def _pick_row_per_key(
    df: DataFrame, keys: Sequence[str], by: str, agg_func: Callable[[str, str], Column]
) -> DataFrame:
    # Aggregate each column separately, not as a struct, so unused columns are pruned from the scan.
    agg_exprs = [
        agg_func(name, by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)
