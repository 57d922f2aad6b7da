"""Test trained models on holdout ratings or against a direct solution."""

import numpy as np
import pandas as pd
import pytest

from halfstar import Penalties, TrainingSet
from halfstar.learning.challengers import leave_one_out_terms
from halfstar.learning.cold_start import estimate_prior_movie_biases
from halfstar.operators.cleaning import PAIR
from halfstar.plans import common_sql as sql
from halfstar.sources.scratch import store
from halfstar.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, create_small_table
from tests.support import connect, rows_of


def rmse_ratio(scored):
    return np.sqrt(
        ((scored.rating - scored.pred) ** 2).sum()
        / ((scored.rating - scored.base_pred) ** 2).sum()
    )


def log_loss(labels, probabilities):
    return -np.where(labels, np.log(probabilities), np.log(1 - probabilities)).mean()


def compute_baseline(data_dir, prediction_expr):
    query = f"WITH {sql.SCORED_CTES} SELECT user_id, movie_id, rating, {prediction_expr} AS base_pred FROM scored"
    return connect(data_dir).sql(query).to_arrow_table()


def test_leave_one_out_terms_exclude_own_rating(spark):
    ratings_df = create_small_table(
        spark,
        [(1, 1, 5.0, 0), (2, 1, 3.0, 0), (1, 2, 1.0, 0), (3, 2, 3.0, 0)],
        RATINGS_SCHEMA,
    )
    model = TrainingSet(ratings_df, create_small_table(spark, [], MOVIES_SCHEMA)).fit(
        Penalties(0, 1, 1, 1)
    )
    terms_df = leave_one_out_terms(model, ratings_df).select(
        *PAIR, "movie_bias", "user_bias", "user_genre_bias"
    )
    assert rows_of(terms_df) == [
        (1, 1, 0, -0.5, -0.25),
        (1, 2, 0, 0.5, 0.25),
        (2, 1, 2, 0, 0),
        (3, 2, -2, 0, 0),
    ]


@pytest.mark.parametrize(
    ("biases", "priors"),
    [
        ([], [None] * 3),
        ([(1, 0.5)], [0.5] * 3),
        ([(1, 0.5), (2, 1.5)], [1] * 3),
        ([(1, 0.0), (3, 1.0)], [0.25, 0.25, 0.75]),
    ],
    ids=["none rated", "one rated", "same traits", "shared decade"],
)
def test_cold_start_with_few_rated_movies(spark, biases, priors):
    movies_df = create_small_table(
        spark, [(1, None, "Spy"), (2, None, "Spy"), (3, None, "Farce")], MOVIES_SCHEMA
    )
    result_df = estimate_prior_movie_biases(
        movies_df,
        create_small_table(spark, biases, "movie_id bigint, movie_bias double"),
    )
    assert [row[2] for row in rows_of(result_df)] == pytest.approx(priors)
