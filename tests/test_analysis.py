"""Test LOESS trends, connected components, sketches and confidence intervals against reference results."""

import math
import random

import numpy as np
import pytest

from halfstar.functions.genres import NULL_GENRE_KEY
from halfstar.model.evaluation import (
    bootstrap_rmse,
    fit_effect_weights,
    half_star_confusion_matrix,
)
from halfstar.operators.components import rating_components
from halfstar.operators.reshape import column_names, pivot_by_genre
from halfstar.operators.smoothing import with_loess_trend
from halfstar.operators.statistics import correlate_age_and_rating
from halfstar.plans import common_sql as sql
from halfstar.plans import evaluation, reports
from halfstar.plans.dataset import Dataset
from halfstar.sources.tables import create_small_table
from tests.support import connect, rows_of, write_data_folder


def local_quadratic(x, y, x0):
    distance = np.abs(x - x0)
    bandwidth = np.sort(distance)[max(int(0.75 * len(x)) - 1, 0)]
    in_window = distance < bandwidth
    if in_window.sum() < 3:
        return None
    weight = (1 - (distance[in_window] / bandwidth) ** 3) ** 3
    return np.polynomial.polynomial.polyfit(
        (x[in_window] - x0) / bandwidth, y[in_window], 2, w=np.sqrt(weight)
    )[0]


@pytest.fixture(scope="module")
def scored(small_data):
    return (
        connect(small_data)
        .sql(f"WITH {sql.SCORED_CTES} SELECT *, rating - pred AS error FROM scored")
        .df()
    )


def test_loess_trend_matches_weighted_quadratic_fit(spark):
    rng = np.random.default_rng(3)
    series = [np.arange(n) * 5 for n in (1, 5, 6, 7)] + [
        np.array([*range(12), 1990, 2015]),
        np.arange(600) ** 2,
    ]
    points, expected = [(0, None, 1.0)], []
    for series_id, x in enumerate(series):
        y = rng.uniform(1, 5, len(x))
        points += [(series_id, int(x_i), y_i) for x_i, y_i in zip(x, y)]
        expected += [local_quadratic(x, y, x_i) for x_i in x]
    trends_df = with_loess_trend(
        create_small_table(spark, points, "name int, x int, y double"),
        ["name"],
        "x",
        "y",
    )
    assert [row[-1] for row in rows_of(trends_df)] == pytest.approx(expected, abs=1e-9)


def test_long_shuffled_chain_forms_one_connected_component(spark):
    movie_ids = random.Random(4).sample(range(10, 74), 64)
    chain = [
        (user_id, movie_ids[user_id + offset])
        for user_id in range(63)
        for offset in (0, 1)
    ]
    edges_df = create_small_table(
        spark, [*chain, (900, 5), (900, 5), (901, 5)], "user_id bigint, movie_id bigint"
    )
    components_df = (
        rating_components(edges_df).groupBy("component", "n_users", "n_movies").count()
    )
    assert rows_of(components_df) == [(5, 2, 1, 3), (10, 63, 64, 127)]


def test_correlation_is_null_for_constant_column(spark):
    rows = [(age, 3.3) for age in (0, 5, 5, 5, 10, 10, 10, 10, 10, 10, 10)] + [
        (None, 1.0)
    ]
    ratings_df = create_small_table(
        spark, rows, "years_since_release int, rating double"
    )
    assert rows_of(correlate_age_and_rating(ratings_df)) == [(11, None, None, None)]


def test_genres_that_differ_only_by_case_get_separate_columns(spark):
    biases = [(1, "small", 1.0), (1, "SMALL", 2.0), (1, None, 3.0)]
    biases_df = create_small_table(spark, biases, "id int, genre string, bias double")
    wide_df = pivot_by_genre(
        biases_df, ["small", "SMALL", "Id", "", NULL_GENRE_KEY], "bias"
    )
    expected = {
        "id": 1,
        "small": 2.0,
        "small_2": 1.0,
        "id_2": None,
        "unnamed": None,
        "no_genre": 3.0,
    }
    assert wide_df.first().asDict() == expected
    assert column_names(["Féerie", "Song & Dance"]) == {
        "Féerie": "feerie",
        "Song & Dance": "song_dance",
    }


def test_wide_genre_profile_has_one_column_per_training_genre(
    spark, small_data, tmp_path
):
    reports.genre_profile(spark, small_data, str(tmp_path))
    wide_pdf = spark.read.parquet(str(tmp_path / "genre_profile_wide")).toPandas()
    genre_biases = wide_pdf.drop(
        columns=["user_id", "movie_id", "title", "rating", "user_genre_bias"]
    )
    genres = (
        connect(small_data)
        .sql(f"WITH {sql.MODEL_CTES} SELECT DISTINCT genre FROM fit_genres")
        .fetchall()
    )
    assert genre_biases.shape == (5, len(genres))
    assert genre_biases.mean(axis=1).tolist() == pytest.approx(
        wide_pdf.user_genre_bias.tolist()
    )


def test_approx_distinct_raters_is_within_five_percent(spark, medium_data):
    query = f"""WITH {sql.IN_RANGE_RATINGS_CTE} SELECT genre, rating_year, count(*), count(DISTINCT user_id)
        FROM {sql.explode_by_genre("counted")} WHERE user_id IS NOT NULL GROUP BY ALL"""
    expected = {
        (genre, year): (n_ratings, pytest.approx(n_raters, rel=0.05, abs=2))
        for genre, year, n_ratings, n_raters in connect(medium_data)
        .sql(query)
        .fetchall()
    }
    assert {
        row[:2]: row[2:]
        for row in rows_of(reports.approx_distinct_raters(spark, medium_data))
    } == expected


def test_approx_error_quantiles_are_within_rank_tolerance(spark, small_data, scored):
    by_genre = scored.explode("genre_list").fillna({"genre_list": NULL_GENRE_KEY})
    errors = {
        genre: np.sort(group.error.abs())
        for genre, group in by_genre.groupby("genre_list")
    }
    quantiles_df = evaluation.approx_error_quantiles(spark, small_data).fillna(
        NULL_GENRE_KEY, ["genre"]
    )
    for genre, n, *estimates in quantiles_df.collect():
        sorted_errors = errors.pop(genre)
        assert n == len(sorted_errors)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low, high = np.clip(
                [
                    math.floor((quantile - 0.005) * n),
                    math.ceil((quantile + 0.005) * n) + 1,
                ],
                1,
                n,
            )
            assert (
                sorted_errors[low - 1] - 1e-9
                <= estimate
                <= sorted_errors[high - 1] + 1e-9
            )
    assert not errors


def test_bootstrap_interval_matches_delta_method(spark, small_data, scored):
    squared_errors = scored.error**2
    rmse = math.sqrt(squared_errors.mean())
    std_error = squared_errors.std(ddof=0) / (2 * rmse * math.sqrt(len(squared_errors)))
    interval = evaluation.bootstrap_rmse_interval(spark, small_data).first()
    assert (interval.n, interval.rmse) == (len(squared_errors), pytest.approx(rmse))
    assert interval.std_error == pytest.approx(std_error, rel=0.25)
    assert (interval.low, interval.high) == pytest.approx(
        (rmse - 1.96 * std_error, rmse + 1.96 * std_error), abs=std_error
    )


def test_effect_weights_match_numpy_least_squares(spark, small_data, scored):
    design_matrix = scored.assign(one=1.0)[
        ["one", "movie_bias", "user_bias", "user_genre_bias", "recency_bias"]
    ]
    weights, (rss,), *_ = np.linalg.lstsq(design_matrix, scored.rating)
    expected = (
        len(scored),
        *weights,
        math.sqrt((scored.error**2).mean()),
        math.sqrt(rss / len(scored)),
    )
    assert tuple(
        evaluation.learn_effect_weights(spark, small_data).first()
    ) == pytest.approx(expected, abs=1e-9)


def test_weights_and_interval_are_null_for_empty_input(spark, empty_data):
    assert rows_of(evaluation.learn_effect_weights(spark, empty_data)) == [
        (0, *[None] * 7)
    ]
    assert rows_of(evaluation.bootstrap_rmse_interval(spark, empty_data)) == [
        (0, *[None] * 4)
    ]


def test_error_metrics_are_null_not_zero_without_training_data(spark, tmp_path):
    unscored_df = Dataset(
        spark, write_data_folder(tmp_path, holdout_ratings=[(1, 1, 3.0, 0)])
    ).scored
    assert rows_of(bootstrap_rmse(unscored_df)) == [(1, *[None] * 4)]
    assert rows_of(fit_effect_weights(unscored_df)) == [(1, *[None] * 7)]
    assert rows_of(half_star_confusion_matrix(unscored_df)) == [(3.0, None, 1, 1.0)]
