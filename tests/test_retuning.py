"""Compare the single-scan penalty search with a full model refit for every candidate."""

from dataclasses import astuple, replace

import pytest

from halfstar import Penalties
from halfstar.model.biases import EFFECTS
from halfstar.model.retuning import PenaltySearch
from halfstar.model.tuning import best_penalty, penalty_grid
from halfstar.plans import common_sql as sql
from halfstar.plans.dataset import Dataset
from halfstar.plans.tuning import retune_until_stable
from tests.support import connect, rows_of

GRID = (0.0, 2.0, 9.0)


def refitted_rmse(connection, penalties):
    movie, user, genre, recency = map(str, astuple(penalties))
    scored_sql = sql.with_predictions("fit", "holdout", penalty=recency)
    query = f"WITH {sql.TRAIN_HOLDOUT_CTES}, {sql.fit_model_ctes('fit', 'train', movie, user, genre)} SELECT {sql.RMSE} FROM {scored_sql}"
    return connection.sql(query).fetchall()[0][0]


def brute_force_coordinate_descent(connection):
    penalties, history = Penalties(), []
    for iteration in (1, 2, 3):
        previous_penalties = penalties
        for effect in EFFECTS:
            candidates = [replace(penalties, **{effect: value}) for value in GRID]
            penalties = min(
                candidates,
                key=lambda candidate: round(refitted_rmse(connection, candidate), 10),
            )
        history.append(
            pytest.approx(
                (iteration, *astuple(penalties), refitted_rmse(connection, penalties))
            )
        )
        if penalties == previous_penalties:
            break
    return history


def test_penalty_grid_with_default_and_custom_ranges():
    assert penalty_grid() == tuple(i / 2 for i in range(41))
    assert len(penalty_grid(0.3, 0.1)) == 4


def test_best_penalty_breaks_ties_by_smallest_value():
    assert best_penalty({0.0: None, 1.0: 0.8 + 1e-13, 2.0: 0.8}) == 1.0
    assert best_penalty({0.0: None}) is None


@pytest.mark.parametrize(
    "ratings_per_piece", [10_000, 6], ids=["whole users", "users in pieces"]
)
def test_search_scores_match_full_refit(spark, awkward_data, ratings_per_piece):
    data = Dataset(spark, awkward_data)
    connection = connect(awkward_data)
    search = PenaltySearch(data.training, data.holdout, GRID, ratings_per_piece)
    search.improve(Penalties())
    assert len(search.scores) > 3 * len(GRID)
    expected_scores = {
        candidate: refitted_rmse(connection, candidate) for candidate in search.scores
    }
    assert search.scores == pytest.approx(expected_scores, abs=1e-12)


def test_retuning_returns_no_iterations_for_empty_holdout(spark, empty_data):
    assert retune_until_stable(spark, empty_data).isEmpty()
