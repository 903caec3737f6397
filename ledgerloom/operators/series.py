"""Time spans, period-over-period changes and published documents for hourly ``(x, y)`` series.

``x`` is in Unix seconds and a series has at most one point per hour, so the size of every window
and collected list is bounded by the time range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.changes import direction
from ledgerloom.functions.numbers import null_to_zero
from ledgerloom.functions.times import DAY, HOUR, WEEK

DAY_POINTS = 24
WEEK_POINTS = 168
MONTH_HOURS = 672

PERIODS = ("day", "week", "month", "all")

# The relative change that published documents report when the base value is zero.
ZERO_BASE_CHANGE = 0.01


def split_into_spans(
    points: DataFrame, keys: Sequence[str], spans: Sequence[str]
) -> DataFrame:
    """Return one row for each point and each ``span`` that contains it.

    ``day`` and ``week`` are the last 24 and 168 points, so they reach further back if the series
    has gaps. ``month`` is time-based: points less than 672 hours before the last one. ``all``
    contains every point.
    """
    newest_first = Window.partitionBy(*keys).orderBy(F.desc("x"))
    points_with_age = points.withColumns(
        {
            "place": F.row_number().over(newest_first),
            "age": F.first("x").over(newest_first) - F.col("x"),
        }
    )
    span_conditions = {
        "day": F.col("place") <= DAY_POINTS,
        "week": F.col("place") <= WEEK_POINTS,
        "month": F.col("age") < MONTH_HOURS * HOUR,
        "all": F.lit(True),
    }
    span = F.explode(F.array(*[F.when(span_conditions[name], name) for name in spans]))
    return points_with_age.select(*keys, span.alias("span"), "x", "y").filter(
        F.isnotnull("span")
    )


def compute_period_changes(
    points: DataFrame,
    keys: Sequence[str],
    now: Column,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Compare each series' last point to its base value, returning one row per ``period``.

    For ``day`` and ``week``, the base is the point exactly one period before ``now``, or 0 if it
    is missing; a nearby point is never used. For ``month`` and ``all``, it is the first point.
    """
    points_with_age = points.select(
        *keys, (now - F.col("x")).alias("age"), F.col("y").cast("double")
    )
    reference_values = points_with_age.groupBy(*keys).agg(
        F.min_by("y", "age").alias("current_value"),
        F.max_by("y", "age").alias("first_value"),
        null_to_zero(F.max(F.when(F.col("age") == DAY, F.col("y")))).alias("day_ago"),
        null_to_zero(F.max(F.when(F.col("age") == WEEK, F.col("y")))).alias("week_ago"),
    )
    base_cols = {
        "day": "day_ago",
        "week": "week_ago",
        "month": "first_value",
        "all": "first_value",
    }
    unpivoted_df = reference_values.unpivot(
        [*keys, "current_value"],
        [F.col(base_cols[period]).alias(period) for period in periods],
        "period",
        "base_value",
    )
    period_values = unpivoted_df.select(*keys, "period", "current_value", "base_value")
    return with_change(period_values, ZERO_BASE_CHANGE)


def with_change(df: DataFrame, on_zero_base: float) -> DataFrame:
    """Add columns describing the change from ``base_value`` to ``current_value``.

    ``pct_change`` is the percentage change. ``pct_change_ref`` is the value that consumers of the
    published documents expect, which divides the ratio by 100 instead of multiplying it.
    """
    current = F.col("current_value")
    base = F.col("base_value")
    difference = current - base
    return df.withColumns(
        {
            "difference": difference,
            "direction": direction(current, base),
            "pct_change_ref": F.coalesce(
                F.try_divide(difference, base * 100), F.lit(on_zero_base)
            ),
            "pct_change": F.try_divide(difference * 100, base),
        }
    )


def build_graph_documents(
    points: DataFrame, keys: Sequence[str], x: Column
) -> DataFrame:
    """Build one document per graph, with ``points`` oldest first and ``x`` in the given unit."""
    point = F.struct(x.alias("x"), "y")
    return points.groupBy(*keys).agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )


def build_change_struct() -> Column:
    """Build a struct of the change columns, using the field names of the published documents."""
    return F.struct(
        F.col("difference").alias("valueDifference"),
        F.col("pct_change_ref").alias("percentageChange"),
        F.col("direction").alias("directionOfChange"),
    )


def build_change_documents(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one nested document per series, with its changes keyed by period."""
    entries = F.collect_list(F.struct("period", build_change_struct()))
    changes_by_period = F.map_from_entries(F.sort_array(entries))
    return changes.groupBy(*keys).agg(
        F.max("current_value").alias("currentValue"),
        changes_by_period.alias("percentageChanges"),
    )


def x_to_milliseconds() -> Column:
    """Convert ``x`` from seconds to milliseconds, the unit that most chart widgets expect."""
    return F.col("x") * 1000


def x_to_seconds() -> Column:
    """Convert ``x`` from milliseconds to seconds; the inverse of ``x_to_milliseconds``."""
    return F.expr("x DIV 1000")
