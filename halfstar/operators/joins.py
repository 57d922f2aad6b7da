"""Skew-aware joins that stay balanced when one user or movie accounts for a large share of the rows."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    grouping,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from halfstar.runtime import fits_broadcast, plan_hash, shuffle_partitions

# Sampling affects only the join strategy, never the result.
_CENSUS_FRACTION = 0.01
_LEAST_SAMPLED_ROWS = 10

# A key is hot if it exceeds 1/4 of a task's rows. It is then salted into buckets of at most 1/8 of a task's rows.
_HOT_KEYS_PER_TASK = 4
_PIECES_PER_TASK = 8

# Rows joined on one of these keys are usually joined on the other too, so both are counted in one scan.
_COUNTED_TOGETHER = ("user_id", "movie_id")


@dataclass(frozen=True)
class _KeyStats:
    rows: int
    pieces: dict[int | None, int]


@lru_cache(maxsize=256)
def _get_key_stats_cache(plan: int) -> dict[int, _KeyStats]:
    """Return a plan's cached key statistics by task count. A stale entry can cause skew, but not wrong results."""
    return {}


def hot_keys(
    rows: DataFrame, key: str, tasks: int | None = None
) -> dict[int | None, int]:
    """Map each key value that would overload a task, including null, to its number of salt buckets.

    By definition there are at most four hot keys per task. One scan covers both user and movie ids, and
    the result is cached per plan. Pass ``tasks`` when using more tasks than the session's shuffle
    partition count, since a smaller share of the rows is then enough to overload one.
    """
    return _get_key_stats(rows, key, tasks).pieces


def estimate_row_count(rows: DataFrame, key: str) -> int:
    """Estimate the row count from the same cached sample scan as ``hot_keys``."""
    return _get_key_stats(rows, key).rows


def _get_key_stats(rows: DataFrame, key: str, tasks: int | None = None) -> _KeyStats:
    tasks = max(tasks or 0, shuffle_partitions(rows.sparkSession))
    cache = _get_key_stats_cache(plan_hash(rows.select(key)))
    if tasks not in cache:
        keys = [name for name in _COUNTED_TOGETHER if rows.columns.count(name) == 1]
        stats_by_key = _take_census(rows, keys if key in keys else [key], tasks)
        cache[tasks] = stats_by_key.pop(key)
        for other_key, stats in stats_by_key.items():
            _get_key_stats_cache(plan_hash(rows.select(other_key)))[tasks] = stats
    return cache[tasks]


def _take_census(
    rows: DataFrame, keys: Sequence[str], tasks: int
) -> dict[str, _KeyStats]:
    sample = rows.select(*keys).sample(fraction=_CENSUS_FRACTION, seed=0)
    key_name = coalesce(*(when(grouping(key) == 0, lit(key)) for key in keys)).alias(
        "counted"
    )
    counts = sample.groupingSets([[], *([key] for key in keys)], *keys).agg(
        key_name, F.count("*").alias("n")
    )
    # The grand total row sorts first.
    top_counts = (
        counts.orderBy(desc("n"), "counted")
        .limit(1 + _HOT_KEYS_PER_TASK * tasks * len(keys))
        .collect()
    )
    salt_counts = {key: {} for key in keys}
    for row in top_counts[1:]:
        task_load = row.n * tasks / top_counts[0].n
        if row.n >= _LEAST_SAMPLED_ROWS and task_load > 1 / _HOT_KEYS_PER_TASK:
            salt_counts[row.counted][row[row.counted]] = 2 ** math.ceil(
                math.log2(task_load * _PIECES_PER_TASK)
            )
    estimated_rows = round(top_counts[0].n / _CENSUS_FRACTION) if top_counts else 0
    return {key: _KeyStats(estimated_rows, salt_counts[key]) for key in keys}


def scatter(rows: DataFrame) -> Column:
    """Return a hash for salting. Integer columns spread distinct rows, and the partition id spreads duplicates.

    Unlike a random salt, it is deterministic across task retries.
    """
    integer_cols = [
        column.name
        for column in rows.schema
        if isinstance(column.dataType, IntegralType)
    ]
    return xxhash64(spark_partition_id(), *integer_cols)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    plain: Sequence[str] = (),
) -> DataFrame:
    """Join with null-safe equality on the ``on`` columns and standard equality on the ``plain`` columns."""
    if not on:
        return left.join(right, list(plain), how)
    right_aliases = {name: f"_other_{name}" for name in [*on, *plain]}
    conditions = [col(name).eqNullSafe(col(right_aliases[name])) for name in on]
    conditions += [col(name) == col(right_aliases[name]) for name in plain]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


@dataclass(frozen=True)
class Lookup:
    """Strategy for joining rows to a lookup table keyed by an id: broadcast the table or salt the hot keys.

    Iterative jobs choose a strategy once and reuse it for each new version of the table. If ``tasks`` is
    set, a shuffle join uses that many partitions regardless of the session's settings.
    """

    key: str
    broadcast: bool = False
    pieces: Mapping[int | None, int] = field(default_factory=dict)
    tasks: int | None = None

    @classmethod
    def choose(
        cls, rows: DataFrame, table: DataFrame, key: str, tasks: int | None = None
    ) -> "Lookup":
        """Choose a broadcast join if the table is small enough; otherwise detect the hot keys in ``rows``."""
        if fits_broadcast(table):
            return cls(key, broadcast=True)
        return cls(key, pieces=hot_keys(rows, key, tasks), tasks=tasks)

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        how: str = "left",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join on the key, and null-safely on ``also_on``. Right and full outer joins are not supported."""
        if self.broadcast:
            table = F.broadcast(table)
        if not self.pieces:
            return self._match(rows, table, how, also_on, [self.key])
        salted = rows.withColumn("_salt", self._salt(rows))
        replicated = table.withColumn(
            "_salt", explode(sequence(lit(0), self._piece_count() - 1))
        )
        return self._match(salted, replicated, how, also_on, [self.key, "_salt"]).drop(
            "_salt"
        )

    def _match(
        self,
        rows: DataFrame,
        table: DataFrame,
        how: str,
        also_on: Sequence[str],
        keys: list[str],
    ) -> DataFrame:
        if self.tasks and not self.broadcast:
            rows = rows.repartition(self.tasks, *keys)
            table = table.repartition(self.tasks, *keys)
        return null_safe_join(rows, table, also_on, how, plain=keys)

    def _piece_count(self) -> Column:
        ids_by_count = defaultdict(list)
        for value, count in self.pieces.items():
            ids_by_count[count].append(value)
        cases = [
            when(col(self.key).isin(ids), count) for count, ids in ids_by_count.items()
        ]
        return coalesce(
            when(isnull(self.key), self.pieces.get(None, 1)), *cases, lit(1)
        )

    def _salt(self, rows: DataFrame) -> Column:
        return pmod(scatter(rows), self._piece_count()).cast("int")


def _prefilter_lookup_table(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Semi-join a large table to the keys of a small input, such as a micro-batch, to avoid shuffling all of it."""
    if fits_broadcast(table) or not fits_broadcast(rows.select(key)):
        return table
    return table.join(rows.select(key).distinct(), key, "left_semi")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join rows to a lookup table keyed by an id, choosing the strategy from the table size and key skew."""
    table = _prefilter_lookup_table(table, rows, key)
    return Lookup.choose(rows, table, key).join(rows, table, how, also_on)


def partitioned_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, tasks: int
) -> DataFrame:
    """Run a left ``lookup_join`` over ``tasks`` partitions. Scale ``tasks`` with the row count to bound each sort."""
    table = _prefilter_lookup_table(table, rows, key)
    return Lookup.choose(rows, table, key, tasks).join(rows, table)


def lookup_movie_and_user(
    rows: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Left-join a movie table and a user table, in the order that keeps shuffled rows narrowest."""
    movies = _prefilter_lookup_table(movies, rows, "movie_id")
    users = _prefilter_lookup_table(users, rows, "user_id")
    movie_lookup = Lookup.choose(rows, movies, "movie_id")
    user_lookup = Lookup.choose(rows, users, "user_id")
    if movie_lookup.broadcast:
        return movie_lookup.join(user_lookup.join(rows, users), movies)
    return user_lookup.join(movie_lookup.join(rows, movies), users)


def null_safe_lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``lookup_join`` on a composite key with columns of any type, using null-safe equality."""
    key_schema = rows.select(*on).union(table.select(*on)).schema
    key_hash = xxhash64(
        *(col(column.name).cast(column.dataType) for column in key_schema)
    )
    return lookup_join(
        rows.withColumn("_key", key_hash),
        table.withColumn("_key", key_hash),
        "_key",
        how,
        on,
    ).drop("_key")


def natural_join(rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """Join on all columns common to both sides, using null-safe equality."""
    common_cols = [name for name in rows.columns if name in table.columns]
    if not common_cols:
        raise ValueError("the tables share no column to join on")
    return null_safe_lookup_join(rows, table, common_cols, how)


def stack(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
