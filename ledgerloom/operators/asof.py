"""As-of (point-in-time) join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.ordered import OrderedGroups, last_non_null_before


def asof_join(
    events: DataFrame,
    states: DataFrame,
    groups: OrderedGroups,
    time_col: str,
    tie_breaker: str,
) -> DataFrame:
    """Join each event to the latest state for its key at or before its ``time_col``.

    Unmatched events get nulls. Among states with the same time, the one with the highest
    ``tie_breaker`` is used. Both sides are unioned into one timeline per key and the state is
    forward-filled, which avoids the row explosion of a range join.
    """
    value_cols = [
        name for name in states.columns if name not in (*groups.keys, time_col)
    ]
    state_changes = states.select(
        *groups.keys, time_col, F.struct(*value_cols).alias("state")
    )
    timeline = events.unionByName(state_changes, allowMissingColumns=True)
    order_by = [time_col, F.asc_nulls_last(f"state.{tie_breaker}")]
    filled_df = groups.with_windows(
        timeline, order_by, in_force=last_non_null_before("state")
    )
    return filled_df.filter(F.isnull("state")).select(*events.columns, "in_force.*")
