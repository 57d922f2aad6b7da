"""As-of (point-in-time) joins and aggregations that avoid a many-to-many join.

Both sides are unioned into one timeline per key, and a running window aggregate propagates the history
along it. This takes one shuffle. A hot key that would overload a task is range-partitioned by time, and
each range starts with a carry-over row that aggregates all preceding ranges.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    lit,
    spark_partition_id,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from halfstar.operators.joins import hot_keys, scatter, stack
from halfstar.runtime import estimate_num_tasks
from halfstar.sources.scratch import store

# Sort order for equal timestamps: carry-over rows, inclusive history, query rows, then exclusive history.
_CARRIED, _KNOWN, _ASKING, _NOT_YET_KNOWN = range(4)


class RunningAggregate(NamedTuple):
    """A ``value`` expression over the history and the aggregate function used to ``combine`` it.

    ``combine`` must also be able to merge its own partial results, as ``F.sum`` and ``F.max`` can.
    """

    value: Column
    combine: Callable[[str], Column]


def _range_partition_timeline(
    timeline: DataFrame,
    sort_cols: Sequence[Column],
    running_aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add a ``range`` partition ID to the timeline, plus a carry-over row for each range of a hot key."""
    hot_hashes = list(hot_keys(timeline, "hash"))
    is_hot = col("hash").isin(hot_hashes)
    non_hot_df = timeline.filter(~is_hot).withColumn("range", lit(0))
    if not hot_hashes:
        return non_hot_df
    # Materialize the ranges because their bounds are sampled and could change if recomputed.
    repartitioned = timeline.filter(is_hot).repartitionByRange(
        estimate_num_tasks(timeline), "hash", *sort_cols, "scatter"
    )
    hot_df = store(repartitioned.withColumn("range", spark_partition_id()))
    range_totals = hot_df.groupBy("key", "range").agg(
        *(agg.combine(name).alias(name) for name, agg in running_aggs.items())
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over_df = range_totals.withColumns(
        {
            name: agg.combine(name).over(preceding_window)
            for name, agg in running_aggs.items()
        }
    )
    return stack(non_hot_df, hot_df, carry_over_df.withColumn("turn", lit(_CARRIED)))


def aggregate_as_of(
    rows: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    time: str,
    aggregates: Mapping[str, RunningAggregate],
    *,
    inclusive: bool = True,
    forward: bool = False,
) -> DataFrame:
    """Add the named aggregates to each row, computed over its key's history up to its time, or null if there is none.

    Both sides must have the ``on`` and ``time`` columns; nulls in these never match. ``inclusive`` includes
    history with an equal timestamp. ``forward`` aggregates later history instead. Duplicate rows are preserved,
    and duplicate history is counted each time. Both sides are scanned more than once, so materialize expensive inputs.
    """
    running_aggs = {f"value_{i}": agg for i, agg in enumerate(aggregates.values())}

    def build_timeline_cols(df: DataFrame, priority: int) -> list[Column]:
        columns = {
            "key": struct(lit(0), *on),
            "time": col(time),
            "turn": lit(priority),
            "scatter": scatter(df),
        }
        return [column.alias(name) for name, column in columns.items()]

    value_cols = [agg.value.alias(name) for name, agg in running_aggs.items()]
    valid_history = history.dropna(subset=[*on, time])
    history_events = valid_history.select(
        *build_timeline_cols(history, _KNOWN if inclusive else _NOT_YET_KNOWN),
        *value_cols,
    )
    timeline = stack(
        rows.select(*build_timeline_cols(rows, _ASKING), struct("*").alias("row")),
        history_events,
    )

    sort_cols = [
        desc_nulls_first("time") if forward else asc_nulls_first("time"),
        col("turn"),
    ]
    running_window = (
        Window.partitionBy("key", "range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = _range_partition_timeline(
        timeline.withColumn("hash", xxhash64("key")), sort_cols, running_aggs
    )
    aggregated = partitioned.withColumns(
        {
            name: agg.combine(name).over(running_window)
            for name, agg in running_aggs.items()
        }
    )
    output_cols = (
        col(internal_name).alias(name)
        for internal_name, name in zip(running_aggs, aggregates)
    )
    return aggregated.filter(col("turn") == _ASKING).select("row.*", *output_cols)


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    time: str,
    tie_breakers: Sequence[str] = (),
    *,
    inclusive: bool = True,
    forward: bool = False,
    within: float | None = None,
    name: str = "match",
) -> DataFrame:
    """Join each row to the latest history row for its key as of its time, as the struct ``name`` (null if unmatched).

    ``forward`` matches the earliest history row from that time onward instead. History rows with equal timestamps
    are ordered by ``tie_breakers``, then by their remaining columns. Matches outside the ``within`` tolerance
    become null. See ``aggregate_as_of`` for the other arguments.
    """
    sortable_struct = struct(
        *dict.fromkeys(
            [
                time,
                *tie_breakers,
                *(column for column in history.columns if column not in on),
            ]
        )
    )
    nearest_agg = {name: RunningAggregate(sortable_struct, F.min if forward else F.max)}
    joined = aggregate_as_of(
        rows, history, on, time, nearest_agg, inclusive=inclusive, forward=forward
    )
    if within is None:
        return joined
    is_within_tolerance = try_subtract(time, col(name)[time]).between(-within, within)
    return joined.withColumn(name, when(is_within_tolerance, col(name)))
