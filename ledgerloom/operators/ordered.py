"""Window functions over groups of any size.

A plain window sorts each group in one task. Here the groups that are too large for that are cut
into ordered slices. Each slice runs the window alone and is then corrected by what the slices
around it contribute, which takes one summary row per slice. The result is exactly the window's.
"""

import copy
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import null_to_zero
from ledgerloom.operators.joins import lookup
from ledgerloom.settings import max_group_rows
from ledgerloom.storage.scratch import materialize

# Beyond this many slices, scheduling them costs more than making each larger.
MAX_SLICES = 50_000


@dataclass(frozen=True)
class SliceableWindow:
    """A window function, stated so that it can be computed slice by slice.

    ``within`` is the function over one slice, ``summary`` aggregates a slice to one value,
    ``across`` turns the ordered summaries into each slice's correction and ``combine`` applies it.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def sliceable_row_number() -> SliceableWindow:
    """The row's place in its group, from 1."""
    return SliceableWindow(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        summary=F.count("*"),
        across=lambda sizes, window: F.sum(sizes).over(_preceding_rows(window)),
        combine=lambda place, rows_before: place + null_to_zero(rows_before),
    )


def running_sum(column: str) -> SliceableWindow:
    """The column's sum over the group's rows up to this one."""

    def so_far(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    return SliceableWindow(
        within=lambda window: F.try_sum(column).over(so_far(window)),
        summary=F.try_sum(column),
        across=lambda sums, window: F.try_sum(sums).over(_preceding_rows(window)),
        combine=lambda own, earlier: F.try_add(own, null_to_zero(earlier)),
    )


def last_non_null_before(column: str) -> SliceableWindow:
    """The column's nearest non-null value in the group's earlier rows."""

    def carry(value: Column | str, window: WindowSpec) -> Column:
        return F.last(value, ignorenulls=True).over(_preceding_rows(window))

    return SliceableWindow(
        within=lambda window: carry(column, window),
        summary=F.max_by(column, F.when(F.isnotnull(column), F.col("place_in_slice"))),
        across=carry,
        combine=F.coalesce,
    )


def next_value(column: str) -> SliceableWindow:
    """The next row's value of a column that is never null."""
    return SliceableWindow(
        within=lambda window: F.lead(column).over(window),
        summary=F.min_by(column, "place_in_slice"),
        across=lambda firsts, window: F.lead(firsts).over(window),
        combine=F.coalesce,
    )


class OrderedGroups:
    """The groups of a key, measured once so that the oversized ones can be sliced.

    ``census`` has the key columns and about as many rows per key as the frames that will be
    ordered; with a ``weight``, each of its rows stands for that many. It may be a cheap stand-in
    such as a raw table, because it decides only how the work is split and never the result.
    """

    def __init__(
        self, census: DataFrame, keys: Sequence[str], weight: Column | int = 1
    ):
        self.keys = list(keys)
        self._measured_keys = list(keys)
        spark = census.sparkSession
        limit = max_group_rows(spark)
        sizes = census.groupBy(*keys).agg(F.sum(F.lit(weight)).alias("group_rows"))
        oversized = sizes.filter(F.col("group_rows") > limit)
        hot_rows = oversized.agg(null_to_zero(F.sum("group_rows"))).first()[0]
        self._hot_keys = materialize(oversized) if hot_rows else None
        slices = max(math.ceil(hot_rows / limit), spark.sparkContext.defaultParallelism)
        self._slices = min(slices, MAX_SLICES)

    def subdivided(self, *more_keys: str) -> "OrderedGroups":
        """The groups of a longer key. Only parts of oversized groups can be oversized."""
        finer = copy.copy(self)
        finer.keys = [*self.keys, *more_keys]
        return finer

    def with_windows(
        self, rows: DataFrame, order: Sequence[Column | str], **windows: SliceableWindow
    ) -> DataFrame:
        """Add one column per keyword, computed over each group in the given order."""
        whole_group = Window.partitionBy(*self.keys).orderBy(*order)
        plain = {name: window.within(whole_group) for name, window in windows.items()}
        small, large = self.split(rows)
        columns = [*rows.columns, *windows]
        if large is None:
            return small.withColumns(plain)
        sliced = self.in_slices(large, order, **windows)
        return (
            small.withColumns(plain)
            .select(*columns)
            .unionByName(sliced.select(*columns))
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """The rows of ordinary groups, and those of oversized ones if there are any."""
        if self._hot_keys is None:
            return rows, None
        # The stored row id lets a run of equal rows be cut too, and is the same on every retry.
        sized = lookup(rows, self._hot_keys, self._measured_keys, nulls_match=True)
        marks = {
            "row_id": F.monotonically_increasing_id(),
            "is_hot": F.isnotnull("group_rows"),
        }
        marked = materialize(
            sized.withColumns(marks).drop("group_rows"), partition_by="is_hot"
        )
        return marked.filter("NOT is_hot"), marked.filter("is_hot")

    def in_slices(
        self, rows: DataFrame, order: Sequence[Column | str], **windows: SliceableWindow
    ) -> DataFrame:
        """``with_windows`` for the oversized rows of ``split``, with working columns left in."""
        slice_keys = [*self.keys, "slice_id"]
        one_slice = Window.partitionBy(*slice_keys).orderBy(*order, "row_id")
        # Range bounds are drawn anew by every action, so the slices are stored before their use.
        sliced = materialize(
            rows.repartitionByRange(self._slices, *self.keys, *order, "row_id")
            .withColumn("slice_id", F.spark_partition_id())
            .repartitionById(self._slices, "slice_id")
            .withColumn("place_in_slice", F.row_number().over(one_slice))
            .withColumns(
                {name: window.within(one_slice) for name, window in windows.items()}
            )
        )

        all_slices = Window.partitionBy(*self.keys).orderBy("slice_id")
        summaries = sliced.groupBy(*slice_keys).agg(
            *[window.summary.alias(name) for name, window in windows.items()]
        )
        corrections = summaries.select(
            *slice_keys,
            *[
                window.across(F.col(name), all_slices).alias(f"{name}_correction")
                for name, window in windows.items()
            ],
        )
        return lookup(sliced, corrections, slice_keys, nulls_match=True).withColumns(
            {
                name: window.combine(F.col(name), F.col(f"{name}_correction"))
                for name, window in windows.items()
            }
        )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
