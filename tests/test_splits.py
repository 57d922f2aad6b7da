"""Test exact ranks, splits and samples against pure Python reference implementations."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, isnull, when

from halfstar.operators import splits
from halfstar.operators.ranks import is_within_quota, take_first_n, find_values_at_ranks
from halfstar.operators.sampling import sample_parquet_rows
from halfstar.plans.preparation import sample_ratings
from halfstar.sources.scratch import store
from halfstar.sources.tables import (
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    read_table,
    create_small_table,
)
from tests.awkward import LARGEST, SMALLEST
from tests.support import physical_plan, rows_of


def expected_stratified_sample(rows, seed):
    boundaries = sorted(
        set(np.quantile([row[2] for row in rows], [0, 0.25, 0.5, 0.75, 1]))
    )
    strata = defaultdict(list)
    for user_id, movie_id, rating, _ in rows:
        row_hash = hashlib.md5(f"{seed}:{user_id}:{movie_id}".encode()).hexdigest()
        strata[max(1, sum(boundary < rating for boundary in boundaries))].append(
            (row_hash, user_id, movie_id)
        )
    return sorted(
        row[1:]
        for stratum in strata.values()
        for row in sorted(stratum)[: -(-len(stratum) // 10)]
    )


def test_find_values_at_ranks_handles_full_64_bit_range(spark):
    rng = random.Random(1)
    clustered_values = [2**62 + rng.randrange(99) for _ in range(300)]
    values = sorted(
        [SMALLEST, LARGEST, *[5] * 300, *clustered_values, *range(-200, 200)]
    )
    ranks = [1, 2, 250, 400, 800, len(values)]
    df = create_small_table(spark, [(value,) for value in values], "x bigint")
    brackets = find_values_at_ranks(df, col("x"), lambda _: ranks)[0]
    assert [bracket.low for bracket in brackets] == [values[rank - 1] for rank in ranks]


@pytest.mark.parametrize("n", [0, 150, 5000])
def test_take_first_n_handles_cutoff_within_one_user(spark, n):
    pairs = [(1, 1), *((2, movie_id) for movie_id in range(-200, 200)), (LARGEST, 0)]
    df = create_small_table(spark, pairs, "user_id bigint, movie_id bigint")
    assert rows_of(take_first_n(df, df.columns, n)) == pairs[:n]


def test_quota_requires_unique_sort_key(spark):
    with pytest.raises(ValueError, match="tell the rows apart"):
        is_within_quota(spark.range(4), [col("id") % 2], lambda _: 1)


@pytest.mark.parametrize(
    "stars",
    [
        lambda rng: rng.randint(1, 10) / 2,
        lambda rng: rng.uniform(0.5, 5),
        lambda rng: 3.0,
        lambda rng: rng.choice([1.0, 5.0, 5.0, 5.0, 5.0]),
    ],
    ids=["half stars", "continuous", "all equal", "repeated quartiles"],
)
def test_stratified_sample_matches_sorting_each_stratum(spark, stars):
    rng = random.Random(2)
    rows = [
        (user_id - 5, movie_id, stars(rng), None)
        for user_id in range(30)
        for movie_id in range(21)
    ]
    marked_df = splits.mark_stratified_sample(
        create_small_table(spark, rows, RATINGS_SCHEMA).repartition(3, "movie_id"),
        seed=9,
    )
    assert rows_of(
        marked_df.filter("selected").select("user_id", "movie_id")
    ) == expected_stratified_sample(rows, 9)


def test_stratified_sample_does_not_shuffle_ratings(spark):
    ratings_df = store(
        create_small_table(
            spark, [(i, i, i % 9 / 2 + 0.5, i) for i in range(100)], RATINGS_SCHEMA
        )
    )
    assert "Exchange" not in physical_plan(splits.mark_stratified_sample(ratings_df))


def test_cold_start_ratings_move_to_train_in_holdout_split_and_are_dropped_in_tuning_split(
    spark,
):
    ratings_df = create_small_table(
        spark, [(user_id, 1, 3.0, 0) for user_id in range(20)], RATINGS_SCHEMA
    )
    split_counts = Counter(
        rows_of(splits.split_holdout(ratings_df).select("side", "returned"))
    )
    assert split_counts == {("train", False): 18, ("train", True): 2}
    assert [
        split_df.count() for split_df in splits.materialize_holdout_split(ratings_df)
    ] == [20, 0]
    train_df, test_df = splits.split_for_tuning(
        ratings_df, create_small_table(spark, [], MOVIES_SCHEMA)
    )
    assert (train_df.count(), test_df.count()) == (18, 0)


def test_tuning_subset_is_stratified_by_its_own_quartiles(spark):
    rows = [
        (user, movie, 0.5 + (user + movie) // 5 / 2, 0)
        for user in range(30)
        for movie in range(15)
    ]
    ratings_df = create_small_table(spark, rows, RATINGS_SCHEMA)
    movies_df = create_small_table(spark, [], MOVIES_SCHEMA)
    train_df, test_df = splits.split_for_tuning(ratings_df, movies_df, subset_rows=200)
    assert rows_of(train_df.unionByName(test_df)) == rows[:200]
    assert rows_of(test_df.select("user_id", "movie_id")) == expected_stratified_sample(
        rows[:200], splits.TUNING_SEED
    )


def test_sample_has_exact_size_and_is_deterministic_and_representative(
    spark, medium_data
):
    log_df = read_table(spark, medium_data, "ratings")
    population = Counter(rows_of(log_df))
    sample = rows_of(sample_ratings(spark, medium_data))
    assert len(sample) == 1000 and Counter(sample) <= population
    assert (
        sample
        == rows_of(sample_ratings(spark, medium_data))
        != rows_of(sample_parquet_rows(log_df, 1000, seed=4))
    )
    for col_index in (1, 2):
        sample_counts, log_counts = (
            Counter(row[col_index] for row in rows)
            for rows in (sample, population.elements())
        )
        assert all(
            abs(sample_counts[value] / 1000 - n / log_counts.total()) < 0.05
            for value, n in log_counts.items()
        )


def test_duplicate_rows_are_sampled_independently(spark):
    parquet_df = store(
        spark.range(9000).select(when(col("id") % 3 > 0, col("id")).alias("value"))
    )
    assert (
        270
        < sample_parquet_rows(parquet_df, 1000).filter(isnull("value")).count()
        < 400
    )
    assert sample_parquet_rows(parquet_df, 10_000).count() == 9000
