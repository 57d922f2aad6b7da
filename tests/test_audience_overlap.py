"""Test genre audience overlap estimates against exact counts."""

import math
from itertools import combinations

import pytest

from halfstar.operators.audience import (
    estimate_audience_overlap,
    build_audience_sketches,
    merge_audience_sketches,
)
from halfstar.plans.reports import approx_audience_overlap
from halfstar.plans.reports_sql import EXACT_AUDIENCE_OVERLAP
from halfstar.sources.scratch import store
from halfstar.sources.tables import MOVIES_SCHEMA, create_small_table
from tests.support import assert_same_rows, connect, physical_plan, rows_of


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
def test_overlap_is_exact_within_sketch_capacity(request, spark, data):
    data_dir = request.getfixturevalue(data)
    expected = connect(data_dir).sql(EXACT_AUDIENCE_OVERLAP).to_arrow_table()
    assert_same_rows(approx_audience_overlap(spark, data_dir), expected)


def test_merged_sketches_of_large_audiences_stay_within_error_bound(spark):
    audiences = [
        range(900_000),
        range(600_000, 1_000_000),
        range(0, 900_000, 40),
        range(-9, 0),
        range(900_000),
    ]
    movies_df = create_small_table(
        spark,
        [(movie_id, None, str(movie_id)) for movie_id in range(len(audiences))],
        MOVIES_SCHEMA,
    )
    ranges = [
        (movie_id, users.start, users.stop - 1, users.step)
        for movie_id, users in enumerate(audiences)
    ]
    ratings_df = create_small_table(
        spark, ranges, "movie_id bigint, low bigint, high bigint, step bigint"
    ).selectExpr("movie_id", "explode(sequence(low, high, step)) AS user_id")
    sketch_dfs = [
        store(build_audience_sketches(ratings_df.filter(predicate), movies_df))
        for predicate in ("user_id < 700000", "user_id > 300000")
    ]
    assert (
        max(len(row.sketch) for sketch_df in sketch_dfs for row in sketch_df.collect())
        <= 256 * 1024
    )
    estimates = rows_of(estimate_audience_overlap(merge_audience_sketches(*sketch_dfs)))
    for (a, b), (_, _, users_a, users_b, users_both) in zip(
        combinations(map(set, audiences), 2), estimates, strict=True
    ):
        assert (users_a, users_b) == pytest.approx((len(a), len(b)), rel=0.03)
        assert abs(users_both - len(a & b)) <= 0.03 * math.sqrt(
            len(a) * len(b)
        ) and 0 <= users_both <= min(users_a, users_b)


def test_each_genre_pair_appears_once_without_cross_join(spark, no_broadcast):
    movies_df = create_small_table(
        spark,
        [(movie_id, None, f"g{movie_id}|g{movie_id + 1}") for movie_id in range(149)],
        MOVIES_SCHEMA,
    )
    overlap_df = estimate_audience_overlap(
        build_audience_sketches(
            movies_df.selectExpr("movie_id", "movie_id AS user_id"), movies_df
        )
    )
    assert "Cartesian" not in physical_plan(
        overlap_df
    ) and "NestedLoop" not in physical_plan(overlap_df)
    rows = overlap_df.collect()
    assert len({row[:2] for row in rows}) == len(rows) == math.comb(150, 2)
    assert sum(row.users_both for row in rows) == 149
