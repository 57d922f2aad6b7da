"""Test as-of joins against a brute-force scan of the full history for each row."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from halfstar.operators import as_of
from halfstar.operators.as_of import RunningAggregate, aggregate_as_of, as_of_join
from halfstar.sources.scratch import store
from halfstar.sources.tables import create_small_table
from tests.awkward import LARGEST, SMALLEST
from tests.support import largest_partition_fraction, physical_plan, rows_of


def random_rows(seed, count):
    rng = random.Random(seed)
    keys = [None, 1, 1, 1, 2, 3, LARGEST]
    times = [None, SMALLEST, LARGEST, *range(0, 300, 3)]
    return [
        (rng.choice(keys), rng.choice(times), rng.randrange(50)) for _ in range(count)
    ]


ROWS = [
    (row_id, key, time) for row_id, (key, time, _) in enumerate(random_rows(1, 300))
] + [(-1, 1, 30)] * 2
HISTORY = random_rows(2, 200) * 2


def expected_matches(key, time, inclusive, forward):
    return sorted(
        (history_time, value)
        for history_key, history_time, value in HISTORY
        if None not in (key, time, history_time)
        and history_key == key
        and (inclusive if history_time == time else forward == (history_time > time))
    )


@pytest.fixture(params=["whole", "in ranges"])
def sides(request, spark, monkeypatch):
    """Return the left and right join inputs, with column names that collide with the join's internal columns."""
    if request.param == "in ranges":
        monkeypatch.setattr(
            as_of,
            "hot_keys",
            lambda rows, key: [h for (h,) in rows.select(key).distinct().head(4)],
        )
    left_df = create_small_table(
        spark, ROWS, "row bigint, key bigint, time bigint"
    ).coalesce(2)
    return left_df, create_small_table(
        spark, HISTORY, "key bigint, time bigint, turn int"
    ).coalesce(2)


@pytest.mark.parametrize(
    ("inclusive", "forward", "within"),
    [(True, False, None), (False, False, 6), (True, True, 3)],
)
def test_as_of_join_matches_nearest_history_row_by_key(
    sides, inclusive, forward, within
):
    def find_nearest_match(key, time):
        candidates = [
            row
            for row in expected_matches(key, time, inclusive, forward)
            if within is None or abs(row[0] - time) <= within
        ]
        return candidates[0 if forward else -1] if candidates else None

    joined_df = as_of_join(
        *sides, ["key"], "time", inclusive=inclusive, forward=forward, within=within
    )
    assert rows_of(joined_df) == sorted(
        (row_id, key, time, find_nearest_match(key, time)) for row_id, key, time in ROWS
    )


def test_forward_sum_and_min_aggregate_all_later_history(sides):
    aggregates = {
        "total": RunningAggregate(col("turn"), F.sum),
        "least": RunningAggregate(col("turn"), F.min),
    }
    result_df = aggregate_as_of(
        *sides, ["key"], "time", aggregates, inclusive=False, forward=True
    )
    values = {
        row_id: [value for _, value in expected_matches(key, time, False, True)]
        for row_id, key, time in ROWS
    }
    expected = [
        (n, sum(values[n]) if values[n] else None, min(values[n], default=None))
        for n, _, _ in ROWS
    ]
    assert rows_of(result_df.select("row", *aggregates)) == sorted(expected)


@pytest.mark.parametrize("time", ["id", "7"], ids=["over time", "at one moment"])
def test_hot_key_is_spread_across_partitions(spark, fixed_tasks, time):
    df = store(
        spark.range(60_000).selectExpr(
            "id", "IF(id % 2 = 0, -1, id) AS user_id", f"{time} AS ts"
        )
    )
    counts_df = aggregate_as_of(
        df, df, ["user_id"], "ts", {"n": RunningAggregate(lit(1), F.sum)}
    )
    assert largest_partition_fraction(counts_df) < 0.4
    hot_user_count_expr = "id / 2 + 1" if time == "id" else "30000"
    assert (
        counts_df.filter(f"n = IF(user_id = -1, {hot_user_count_expr}, 1)").count()
        == 60_000
    )


def test_plan_has_one_shuffle_and_no_join_without_hot_keys(spark):
    df = store(spark.range(20_000).selectExpr("id % 5000 AS user_id", "id AS ts"))
    plan = physical_plan(as_of_join(df, df, ["user_id"], "ts", inclusive=False))
    assert plan.count(") Exchange") == 1 and "Join" not in plan


def test_as_of_join_handles_empty_history_and_no_join_keys(spark):
    df = spark.range(3).toDF("ts")
    assert rows_of(as_of_join(df, df.limit(0), [], "ts")) == [
        (0, None),
        (1, None),
        (2, None),
    ]
    assert rows_of(as_of_join(df, df, [], "ts", inclusive=False)) == [
        (0, None),
        (1, (0,)),
        (2, (1,)),
    ]
