"""Tests that ratings tiled by user give the same results as joins, without further shuffles."""

import pytest

from halfstar import TrainingSet
from halfstar.jobs.report import publish_report
from halfstar.learning import challengers
from halfstar.model import variances
from halfstar.model.biases import GenreMode, Penalties
from halfstar.model.user_tiles import UserTiles
from halfstar.operators import cleaning
from halfstar.plans import exploration, fitting, reports
from halfstar.plans.dataset import Dataset
from halfstar.plans.evaluation_sql import HALF_STAR_PREDICTIONS
from halfstar.plans.fitting_sql import PREDICT_TRAINING
from halfstar.plans.reports_sql import GENRE_PROFILE
from halfstar.sources import scratch
from halfstar.sources.scratch import store
from halfstar.sources.tables import MOVIES_SCHEMA, create_small_table
from halfstar.streaming.job import starting_with
from tests.support import (
    assert_same_rows,
    connect,
    largest_partition_fraction,
    shuffled_columns,
    write_data_folder,
)

GENRE_LISTS = ["Spy", "Spy|Farce", "Farce|Farce|Féerie", "", "|", None, " Spy|"]
CATALOGUE = [
    (movie_id, f"Title ({1950 + movie_id})", GENRE_LISTS[movie_id % 7])
    for movie_id in range(20)
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    pairs = [
        (user, movie)
        for user in range(40)
        for movie in range(24)
        if user < 15 or (user + movie) % 5 == 0
    ]
    ratings = [
        (user, movie, 0.5 + (user * movie + user) % 10 / 2, user * 10**7)
        for user, movie in pairs
    ]
    folder = tmp_path_factory.mktemp("tiles")
    return write_data_folder(
        folder, ratings=ratings, holdout_ratings=ratings[::7], movies=CATALOGUE
    )


@pytest.fixture
def stored(monkeypatch, no_broadcast):
    """Record the DataFrames written to scratch storage during the test, with broadcast joins disabled."""
    stored_dfs, original_write = [], scratch._written
    monkeypatch.setattr(
        scratch,
        "_written",
        lambda spark, df, target: stored_dfs.append(df)
        or original_write(spark, df, target),
    )
    return stored_dfs


def count_shuffles_with_columns(columns, *dfs):
    return sum(
        set(columns) <= shuffle_cols
        for df in dfs
        for shuffle_cols in shuffled_columns(df)
    )


def test_fit_shuffles_clean_ratings_once_by_movie_and_once_by_user(
    spark, data_dir, stored
):
    training = Dataset(spark, data_dir).training
    stored.clear()
    training.fit()
    assert len(stored) == 2 and not count_shuffles_with_columns(["user_id"], *stored)


def test_tiled_fit_with_untiled_hot_user_matches_join_based_fit(spark):
    columns = (
        "IF(id % 3 = 0, -1, id DIV 9) user_id",
        "IF(id % 3 = 0, id, id % 25) movie_id",
        "1D + id % 7 / 2 rating",
    )
    ratings_df = store(
        spark.range(9000).selectExpr(*columns, "nullif(id % 11, 0) * 100000000 ts")
    )
    movies_df = create_small_table(spark, CATALOGUE, MOVIES_SCHEMA)
    fit_args = (Penalties(0, 1, 2, 3), GenreMode.AS_CODED)
    join_model = TrainingSet(ratings_df, movies_df).fit(*fit_args)
    with starting_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        training = TrainingSet(ratings_df, movies_df)
        tiled_model = training.fit(*fit_args)
        assert (
            training._tiles.busy_users == [-1] and training._tiles.rows.count() == 6000
        )
        assert_same_rows(tiled_model.estimates(), join_model.estimates())
        assert_same_rows(
            *(
                model.predict_training(ratings_df).drop("genres")
                for model in (tiled_model, join_model)
            )
        )


def test_refit_with_new_movie_penalty_does_not_reshuffle_ratings(
    spark, data_dir, stored
):
    training = Dataset(spark, data_dir).training
    training.fit()
    stored.clear()
    training.fit(Penalties(movie=7))
    assert stored and not count_shuffles_with_columns(["movie_id"], *stored)


def test_variance_estimation_avoids_shuffle_by_user(spark, data_dir, monkeypatch):
    expected = variances.estimate_variances(Dataset(spark, data_dir).training)
    moment_dfs = []
    original_solver = variances.likeliest_variances
    monkeypatch.setattr(
        variances,
        "likeliest_variances",
        lambda df: moment_dfs.append(df) or original_solver(df),
    )
    with starting_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            variances.estimate_variances(Dataset(spark, data_dir).training), expected
        )
        assert len(moment_dfs) == 4 and not count_shuffles_with_columns(
            ["user_id"], *moment_dfs
        )


def test_leave_one_out_avoids_shuffle_by_user(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    expected = challengers.leave_one_out_terms(dataset.model, dataset.clean).toArrow()
    with starting_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        dataset = Dataset(spark, data_dir)
        terms_df = challengers.leave_one_out_terms(dataset.model, dataset.clean)
        assert not count_shuffles_with_columns(["user_id"], terms_df)
        assert_same_rows(terms_df, expected)


def test_predict_training_does_not_shuffle(spark, data_dir, no_broadcast):
    assert not shuffled_columns(fitting.predict_training(spark, data_dir))


@pytest.mark.parametrize(
    "query",
    [
        exploration.wide_genre_biases,
        exploration.genre_column_means,
        fitting.genre_bias,
        reports.genre_profile,
        exploration.training_genre_biases,
        fitting.user_genre_effect,
    ],
)
def test_tiled_genre_biases_match_joins_without_shuffle_by_user_and_genre(
    spark, data_dir, stored, query
):
    tiled_df = query(spark, data_dir)
    assert not count_shuffles_with_columns(["user_id", "genre"], tiled_df, *stored)
    with starting_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert_same_rows(tiled_df, query(spark, data_dir))


def test_movie_join_partition_count_scales_with_rating_count(
    spark, data_dir, monkeypatch, no_broadcast
):
    training = Dataset(spark, data_dir).training
    monkeypatch.setattr(UserTiles, "dealing", lambda df, *_: df)
    joined_df = UserTiles.of(training.ratings, 30_000_000, training.movie_totals)
    assert joined_df.rdd.getNumPartitions() == 30 and joined_df.count() == training.n


def test_report_materializes_user_totals_only_for_tuning(
    spark, data_dir, stored, tmp_path
):
    publish_report(spark, data_dir, str(tmp_path))
    assert (
        sum(
            "user_total" in df.columns and "movie_id" not in df.columns for df in stored
        )
        == 1
    )
    for name, sql in (
        ("genre_profile", GENRE_PROFILE),
        ("half_star_predictions", HALF_STAR_PREDICTIONS),
    ):
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)),
            connect(data_dir).sql(sql).to_arrow_table(),
        )


def test_predict_training_does_not_materialize_user_totals(spark, data_dir, stored):
    predictions_df = fitting.predict_training(spark, data_dir)
    assert not any("user_total" in df.columns for df in stored)
    assert_same_rows(
        predictions_df, connect(data_dir).sql(PREDICT_TRAINING).to_arrow_table()
    )


@pytest.mark.parametrize("n", [60_000, 120_000])
def test_deduplication_partition_size_stays_bounded_as_log_grows(
    spark, stored, monkeypatch, n
):
    monkeypatch.setattr(cleaning, "_RATINGS_PER_TASK", 4000)
    log_df = spark.range(n).selectExpr(
        "id DIV 10 user_id", "id % 5 movie_id", "3D rating", "id ts"
    )
    assert_same_rows(
        cleaning.materialize_latest_ratings(log_df), log_df.filter("ts % 10 >= 5")
    )
    assert largest_partition_fraction(stored[0]) * n < 1.5 * 4000
