"""As-of (point-in-time) join of events to the value in effect at event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    get,
    lit,
    nullifzero,
    sort_array,
    struct,
    when,
)

from tillwise.operators.groups import cumulative_aggregate
from tillwise.operators.joins import Lookup
from tillwise.sources.scratch import materialise

MAX_PERIODS = 64


def asof_join(
    events: DataFrame, history: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` to each event from its key's latest history row at or before the event's ``time_col``.

    ``history`` must have one row per key and time. Events with no matching row are dropped.

    Each key's history is split into slices of at most ``MAX_PERIODS`` rows, and each event is equi-joined to its slice.
    The slice is found by a recursive as-of join on a much shorter history. Events are read once and never sorted.
    """
    history = history.select(key, time_col, value_col).dropna(subset=[key, time_col])
    return (
        _join_latest_value(events, history, key, time_col, value_col)
        .filter(col("_passed") > 0)
        .select(*events.columns, value_col)
    )


def _join_latest_value(
    events: DataFrame, history: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    history = materialise(history)
    hot_keys = Lookup(
        history.groupBy(key).count().filter(col("count") > MAX_PERIODS).select(key),
        [key],
    )
    if hot_keys.is_empty:
        return _binary_search_history(events, history, [key], time_col, value_col)
    # A key's first slice has a null id, matching the null assigned to events that precede all later slices.
    slice_col = f"_slice_of_{value_col}"
    numbered = cumulative_aggregate(
        hot_keys.attach(history).withColumn(slice_col, lit(1)),
        [key],
        [time_col],
        [slice_col],
    )
    sliced = materialise(
        numbered.withColumn(
            slice_col, nullifzero(floor((col(slice_col) - 1) / MAX_PERIODS))
        )
    )
    slice_starts = (
        sliced.dropna(subset=slice_col)
        .groupBy(key, slice_col)
        .agg(F.min(time_col).alias(time_col))
    )
    full_history = sliced.unionByName(
        hot_keys.without(history), allowMissingColumns=True
    )
    return _binary_search_history(
        _join_latest_value(events, slice_starts, key, time_col, slice_col),
        full_history,
        [key, slice_col],
        time_col,
        value_col,
    )


def _binary_search_history(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Binary search a short history for the row count at or before each event (``_passed``) and the latest value."""
    grouped = history.groupBy(*keys).agg(
        sort_array(collect_list(struct(time_col, value_col))).alias("rows")
    )
    arrays = grouped.select(
        *keys,
        col("rows")[time_col].alias("_times"),
        col("rows")[value_col].alias("_values"),
    )
    events = Lookup(arrays, keys).attach(events, "left").withColumn("_passed", lit(0))
    position = col("_passed")
    for step in (1 << power for power in reversed(range(MAX_PERIODS.bit_length()))):
        increment = when(
            get("_times", position + step - 1) <= col(time_col), step
        ).otherwise(0)
        events = events.withColumn("_passed", position + increment)
    # Use a generator so the search runs once; Spark would inline every step of a plain column into pushed-down filters.
    events = events.withColumn("_passed", explode(array(position)))
    return events.withColumn(value_col, get("_values", position - 1)).drop(
        "_times", "_values"
    )
