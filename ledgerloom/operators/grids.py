"""Resample events and intervals onto a regular time grid without a range join.

Rows are first aggregated to grid points, so the number of rows per key in later stages is bounded
by the grid size, regardless of how many events the key has.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.times import HOUR, ceil_to
from ledgerloom.settings import get_shuffle_partitions

_POINTS_PER_SEGMENT = 8


@dataclass(frozen=True)
class Grid:
    """Timestamps ``first, first + step, ..., last`` in Unix seconds, all multiples of ``step``."""

    first: int
    last: int
    step: int = HOUR

    def __post_init__(self) -> None:
        if self.first > self.last or self.first % self.step or self.last % self.step:
            raise ValueError(f"{self} must run forward between multiples of its step")

    @classmethod
    def hours_ending(cls, last: int, num_points: int) -> "Grid":
        """Create an hourly grid of ``num_points`` points ending at ``last``, inclusive."""
        return cls(last - (num_points - 1) * HOUR, last)

    @property
    def points(self) -> int:
        """The number of points in the grid."""
        return (self.last - self.first) // self.step + 1

    def next_point(self, time: Column) -> Column:
        """Return the first grid point at or after ``time``, or ``last + step`` if there is none."""
        clamped = F.least(
            F.greatest(time, F.lit(self.first)), F.lit(self.last + self.step)
        )
        return ceil_to(clamped.cast("bigint"), self.step)


def compute_running_totals(
    deltas: DataFrame, keys: Sequence[str], measures: Sequence[str], grid: Grid
) -> DataFrame:
    """Sum each measure over all ``deltas`` with a ``time`` at or before each grid point ``x``.

    Each key gets a row at every grid point from its first delta onward.
    """
    deltas_per_point = (
        deltas.filter(F.col("time") <= grid.last)
        .groupBy(*keys, grid.next_point(F.col("time")).alias("since"))
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    time_window = Window.partitionBy(*keys).orderBy("since")
    totals = deltas_per_point.select(
        *keys,
        "since",
        F.coalesce(
            F.lead("since").over(time_window) - grid.step, F.lit(grid.last)
        ).alias("until"),
        *[F.sum(name).over(time_window).alias(name) for name in measures],
    )
    points = F.explode(F.sequence("since", "until", F.lit(grid.step)))
    return totals.select(*keys, points.alias("x"), *measures)


def compute_rolling_sums(
    events: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    grid: Grid,
    width: int,
) -> DataFrame:
    """Sum each measure over the events with a ``time`` in ``(x - width, x]``, for every ``x``.

    Each event is added to a running total at its ``time`` and subtracted ``width`` later. Every
    key in ``events`` gets a row at every grid point, even if none of its events is in range.
    """

    def build_delta(time: Column, sign: int) -> Column:
        signed_measures = [(F.col(name) * sign).alias(name) for name in measures]
        return F.struct(time.cast("bigint").alias("time"), *signed_measures)

    time = F.col("time")
    deltas = F.array(
        build_delta(F.lit(grid.first), 0),
        build_delta(time, 1),
        build_delta(time + width, -1),
    )
    return compute_running_totals(
        events.select(*keys, F.inline(deltas)), keys, measures, grid
    )


def compute_active_interval_min(
    intervals: DataFrame, keys: Sequence[str], grid: Grid
) -> DataFrame:
    """Return the minimum (``lowest``) and count (``standing``) of intervals active at each ``x``.

    An interval has a ``value`` and is active over ``[since, until)``, or indefinitely if ``until``
    is null. A minimum cannot be maintained as a running total, and exploding to one row per
    interval and point would multiply the input by the grid size. Instead, as in a segment tree,
    each interval is decomposed into aligned blocks of 1, 2, 4, ... points, at most two of each
    size. Only the aggregated blocks are expanded.
    """

    def to_grid_index(time: Column) -> Column:
        return ((grid.next_point(time) - grid.first) / grid.step).cast("int")

    until = F.coalesce("until", F.lit(grid.last + grid.step))
    index_ranges = intervals.select(
        *keys,
        "value",
        to_grid_index(F.col("since")).alias("low"),
        to_grid_index(until).alias("high"),
    ).filter("low < high")

    # In units of the block size, an interval covers [left, right). An odd boundary marks a block
    # that cannot be merged into a block of twice the size.
    block_sizes = F.lit([1 << level for level in range(grid.points.bit_length())])
    block_ranges = (
        index_ranges.withColumn("size", F.explode(block_sizes))
        .selectExpr(
            "*", "(low + size - 1) DIV size AS `left`", "high DIV size AS `right`"
        )
        .filter("`left` < `right`")
    )
    boundary_blocks_sql = "array(IF(`left` % 2 = 1, `left`, NULL), IF(`right` % 2 = 1, `right` - 1, NULL))"
    blocks = (
        block_ranges.withColumn("block", F.explode(F.expr(boundary_blocks_sql)))
        .filter(F.isnotnull("block"))
        .groupBy(*keys, "size", "block")
        .agg(F.min("value").alias("lowest"), F.count("*").alias("standing"))
    )
    return _expand_blocks_to_points(blocks, keys, grid)


def _expand_blocks_to_points(
    blocks: DataFrame, keys: Sequence[str], grid: Grid
) -> DataFrame:
    """Aggregate overlapping blocks into one wide row per key and segment, then explode to points.

    The output is far larger than the wide rows, so they are repartitioned before exploding. Each
    task gets a few segments, so a time-partitioned write produces few files without another
    shuffle. On a large cluster, a salt spreads the keys of a segment over several partitions.
    """
    last_index_sql = "(block + 1) * size - 1"
    segment_ids = F.expr(
        f"sequence(block * size DIV {_POINTS_PER_SEGMENT}, ({last_index_sql}) DIV {_POINTS_PER_SEGMENT})"
    )
    in_block_conditions = [
        f"(stretch * {_POINTS_PER_SEGMENT} + {offset}) DIV size = block"
        for offset in range(_POINTS_PER_SEGMENT)
    ]
    aggregates_sql = ", ".join(
        f"struct(min(IF({condition}, lowest, NULL)) AS lowest, sum(IF({condition}, standing, 0)) AS standing)"
        for condition in in_block_conditions
    )
    segments = (
        blocks.withColumn("stretch", F.explode(segment_ids))
        .groupBy(*keys, "stretch")
        .agg(F.expr(f"array({aggregates_sql}) AS figures"))
    )

    num_partitions = get_shuffle_partitions(blocks.sparkSession)
    salt = F.pmod(F.hash(*keys), F.lit(math.ceil(num_partitions / grid.points)))
    x = (
        F.col("stretch") * _POINTS_PER_SEGMENT + F.col("offset")
    ) * grid.step + grid.first
    return (
        segments.repartition(num_partitions, "stretch", salt)
        .select(*keys, "stretch", F.posexplode("figures").alias("offset", "figure"))
        .select(*keys, x.alias("x"), "figure.*")
        .filter("standing > 0")
    )
