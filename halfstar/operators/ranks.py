"""Exact ranks and per-group quotas without sorting the rows.

Numbering a group's rows with a window would send them all to one task. Instead, the value at a rank is
found by iteratively refining fixed-size histograms, which turns "the first n rows" into a plain filter.
The input is scanned two or three times, so it should be materialized first.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from halfstar.sources.scratch import store

# A histogram has at most 2**12 + 1 bins, regardless of the row count.
_HISTOGRAM_BITS = 12


@dataclass(frozen=True)
class RankBracket:
    """An inclusive value range containing ``rows`` rows, of which the ``rank``-th smallest is the target."""

    low: int
    high: int
    rows: int
    rank: int


def _compute_histograms(df: DataFrame) -> dict[int, list[tuple[int, int, int]]]:
    """Return the (min value, max value, row count) of each bin in ascending order, keyed by search id."""
    bins = (
        df.groupBy("search", "cell")
        .agg(F.min("value"), F.max("value"), F.count("*"))
        .drop("cell")
    )
    histograms = defaultdict(list)
    for search_id, low, high, count in sorted(
        zip(*bins.toArrow().to_pydict().values())
    ):
        histograms[search_id].append((low, high, count))
    return histograms


def _find_bin_at_rank(histogram: list[tuple[int, int, int]], rank: int) -> RankBracket:
    for low, high, count in histogram:
        if rank <= count:
            return RankBracket(low, high, count, rank)
        rank -= count
    raise ValueError("the rank is beyond the last row")


def find_values_at_ranks(
    df: DataFrame,
    value: Column,
    ranks_fn: Callable[[int], Iterable[int]],
    group: Column | None = None,
    value_bits: int = 64,
) -> dict[int, list[RankBracket]]:
    """Find the exact values at the 1-based ranks given by ``ranks_fn(size)``, for a small number of groups.

    ``value`` must be a non-null integer whose range spans at most ``value_bits`` bits. Each
    returned bracket has ``low == high``. Without ``group``, all rows belong to group 0.
    """
    values = df.select(
        (lit(0) if group is None else group).alias("search"),
        value.cast("long").alias("value"),
    )
    coarse = _compute_histograms(
        values.withColumn(
            "cell", shiftright("value", max(value_bits - _HISTOGRAM_BITS, 0))
        )
    )
    group_ids, brackets = [], []
    for group_id, histogram in coarse.items():
        for rank in ranks_fn(sum(count for _, _, count in histogram)):
            group_ids.append(group_id)
            brackets.append(_find_bin_at_rank(histogram, rank))

    while unresolved := [
        i for i, bracket in enumerate(brackets) if bracket.low < bracket.high
    ]:
        bins = array(*(_refine_bin(i, group_ids[i], brackets[i]) for i in unresolved))
        candidates = values.select("value", inline(bins)).filter(isnotnull("cell"))
        for i, histogram in _compute_histograms(candidates).items():
            brackets[i] = _find_bin_at_rank(histogram, brackets[i].rank)

    brackets_by_group = defaultdict(list)
    for group_id, bracket in zip(group_ids, brackets):
        brackets_by_group[group_id].append(bracket)
    return dict(brackets_by_group)


def _refine_bin(search_id: int, group_id: int, bracket: RankBracket) -> Column:
    in_bracket = (col("search") == group_id) & col("value").between(
        bracket.low, bracket.high
    )
    shift = max((bracket.high - bracket.low).bit_length() - _HISTOGRAM_BITS, 0)
    return struct(
        lit(search_id).alias("search"),
        when(in_bracket, shiftright("value", shift)).alias("cell"),
    )


def is_within_quota(
    df: DataFrame,
    order_by: Sequence[Column],
    quota_fn: Callable[[int], int],
    group: Column | None = None,
    value_bits: int = 64,
) -> Column:
    """Build a predicate matching exactly the first ``quota_fn(size)`` rows per group, for a small number of groups.

    ``order_by`` lists non-null integer columns that together uniquely identify a row. Later columns
    are evaluated only if the cutoff falls among rows that tie on the earlier ones.
    """
    sort_key, *tiebreakers = order_by
    group = lit(0) if group is None else group

    def get_cutoff_rank(size: int) -> list[int]:
        return [min(quota_fn(size), size)] if quota_fn(size) > 0 else []

    condition = lit(False)
    for group_id, (cutoff,) in find_values_at_ranks(
        df, sort_key, get_cutoff_rank, group, value_bits
    ).items():
        in_quota = sort_key <= cutoff.low
        if cutoff.rank < cutoff.rows:
            if not tiebreakers:
                raise ValueError("the order does not tell the rows apart")
            tied = df.filter((group == group_id) & (sort_key == cutoff.low))
            tied_in_quota = is_within_quota(
                tied, tiebreakers, lambda _, remaining=cutoff.rank: remaining
            )
            in_quota = (sort_key < cutoff.low) | (
                (sort_key == cutoff.low) & tied_in_quota
            )
        condition = when(group == group_id, in_quota).otherwise(condition)
    return condition


def take_first_n(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows by integer key columns. Unlike ``limit``, this keeps the result distributed."""
    if df.count() <= n:
        return df
    return df.filter(is_within_quota(df, [col(name) for name in order_by], lambda _: n))


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank as ``place``.

    Spark limits each group to ``k`` rows per task before the shuffle, so a large group is
    never sent to a single task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def exclusive_prefix_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Replace each column in ``values`` with its sum over the group's preceding rows.

    ``group_by`` and ``order_by`` must together form a unique, non-null key. Large groups are split across
    range partitions. Only the first group in a partition needs an offset from earlier partitions, so at
    most one row per partition is broadcast.
    """
    partitioned = store(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_part", spark_partition_id()
        )
    )
    prior_partitions = (
        Window.partitionBy(*group_by)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = [
        F.sum(F.sum(name)).over(prior_partitions).alias(f"_{name}") for name in values
    ]
    offsets = (
        partitioned.groupBy(*group_by, "_part")
        .agg(*offset_cols)
        .filter(isnotnull(f"_{values[0]}"))
    )
    prior_rows = (
        Window.partitionBy(*group_by, "_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    zero = lit(0)
    sums = {
        name: coalesce(f"_{name}", zero) + coalesce(F.sum(name).over(prior_rows), zero)
        for name in values
    }
    return (
        partitioned.join(broadcast(offsets), [*group_by, "_part"], "left")
        .withColumns(sums)
        .select(df.columns)
    )
