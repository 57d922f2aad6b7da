"""DuckDB SQL reference queries for the tuning plans. Every test row is scored at every penalty."""

from halfstar.plans.common_sql import (
    PENALTY_GRID,
    MODEL_CTES,
    RMSE,
    TRAIN_HOLDOUT_CTES,
    explode_by_genre,
    clean,
    draw,
    fit_model_ctes,
    genre_stage,
    movie_stage,
    with_predictions,
    seen,
    tuning_split_ctes,
    user_stage,
    with_biases,
    with_genre_terms,
)
from halfstar.plans.ingestion_sql import LINES_SPLIT_CTES
from halfstar.plans.preparation_sql import FIRST_MILLION_RATINGS

_EFFECTS = ("movie", "user", "genre", "recency")


def _rmse_curve(
    train: str, test: str, join_keys: list[str], join_type: str = "JOIN"
) -> str:
    """Build a subquery for the RMSE per penalty from train and test queries with a residual ``error`` column."""
    join_condition = " AND ".join(
        f"t.{key} IS NOT DISTINCT FROM g.{key}" for key in join_keys
    )
    return f"""(
        SELECT penalty, count(error) AS n_test, sqrt(avg((error - coalesce(total / (n + penalty), 0)) ** 2)) AS rmse
        FROM {PENALTY_GRID} LEFT JOIN (
            SELECT error, n, total FROM ({test}) AS t
            {join_type} (SELECT {", ".join(join_keys)}, count(*) AS n, sum(error) AS total FROM ({train}) GROUP BY ALL) AS g
            ON {join_condition}) ON true
        GROUP BY penalty)"""


def _rmse_curves_by_effect(train: str, test: str) -> dict[str, str]:
    mean_residuals = (
        f"SELECT *, rating - (SELECT avg(rating) FROM {train}) AS error FROM {{}}"
    )
    movie_residuals = "SELECT user_id, rating - mu - movie_bias AS error FROM {} JOIN fit_movies USING (movie_id), fit_mean"
    user_residuals = (
        f"SELECT *, residual AS error FROM {explode_by_genre(with_biases('fit', '{}'))}"
    )
    return {
        "movie": _rmse_curve(
            mean_residuals.format(train), mean_residuals.format(test), ["movie_id"]
        ),
        "user": _rmse_curve(
            movie_residuals.format(train), movie_residuals.format(test), ["user_id"]
        ),
        "genre": _rmse_curve(
            user_residuals.format(train),
            user_residuals.format(test),
            ["user_id", "genre"],
        ),
        "recency": _rmse_curve(
            "SELECT age, residual - as_coded_tuning AS error FROM fit_rows",
            f"SELECT age, residual - documented AS error FROM {with_genre_terms('fit', test)}",
            ["age"],
            "LEFT JOIN",
        ),
    }


def _selected_penalty(effect: str) -> str:
    return f"(SELECT penalty FROM {effect}_pick)"


def _greedy_search_ctes(train: str, test: str) -> str:
    """Build an ``<effect>_pick`` CTE for each effect, plus the ``fit`` stage CTEs using the selected penalties."""
    stage_builders = {"movie": movie_stage, "user": user_stage, "genre": genre_stage}
    ctes = []
    for effect, curve in _rmse_curves_by_effect(train, test).items():
        best_penalty_query = f"FROM {curve} WHERE rmse IS NOT NULL ORDER BY round(rmse, 10), penalty LIMIT 1"
        ctes.append(f"{effect}_pick AS MATERIALIZED ({best_penalty_query})")
        if effect in stage_builders:
            ctes.append(stage_builders[effect]("fit", train, _selected_penalty(effect)))
    return ",".join(ctes)


_TEST = f"test AS MATERIALIZED {seen('holdout', 'train')}"
_PICKED_PENALTIES = ", ".join(
    f"{_selected_penalty(effect)} AS {effect}_penalty" for effect in _EFFECTS
)

TUNE_MOVIE = f"WITH {MODEL_CTES}, {_TEST} SELECT * FROM {_rmse_curves_by_effect('train', 'test')['movie']}"

TUNE_USER = f"WITH {MODEL_CTES}, {_TEST} SELECT * FROM {_rmse_curves_by_effect('train', 'test')['user']}"

TUNE_GENRE = f"WITH {MODEL_CTES}, {_TEST} SELECT * FROM {_rmse_curves_by_effect('train', 'test')['genre']}"

TUNE_RECENCY = f"WITH {MODEL_CTES}, {_TEST} SELECT * FROM {_rmse_curves_by_effect('train', 'test')['recency']}"

TUNE_ALL = (
    f"WITH {TRAIN_HOLDOUT_CTES}, {_TEST}, {_greedy_search_ctes('train', 'test')} "
    + " UNION ALL ".join(
        f"SELECT {stage} AS stage, '{effect}' AS effect, max(penalty) AS penalty, max(rmse) AS rmse FROM {effect}_pick"
        for stage, effect in enumerate(_EFFECTS, start=1)
    )
)

GREEDY_CURVES = (
    f"WITH {TRAIN_HOLDOUT_CTES}, {_TEST}, {_greedy_search_ctes('train', 'test')} "
    + " UNION ALL ".join(
        f"SELECT {stage} AS stage, '{effect}' AS effect, penalty, rmse FROM {curve}"
        for stage, (effect, curve) in enumerate(
            _rmse_curves_by_effect("train", "test").items(), start=1
        )
    )
)

TUNE_MOVIE_USER_JOINTLY = f"""
WITH {MODEL_CTES}, {_TEST},
movie_biases AS MATERIALIZED (
    SELECT movie_id, penalty AS movie_penalty, sum(rating - mu) / (count(*) + penalty) AS movie_bias
    FROM train, fit_mean, {PENALTY_GRID} GROUP BY movie_id, penalty),
user_sums AS (
    SELECT user_id, movie_penalty, count(*) AS n, sum(rating - mu - movie_bias) AS total
    FROM train JOIN movie_biases USING (movie_id), fit_mean GROUP BY ALL),
surface AS (
    SELECT movie_penalty, penalty, sqrt(avg((rating - mu - movie_bias - total / (n + penalty)) ** 2)) AS rmse
    FROM test JOIN movie_biases USING (movie_id) JOIN user_sums USING (user_id, movie_penalty), fit_mean, {PENALTY_GRID}
    GROUP BY ALL)
SELECT movie_penalty, penalty AS user_penalty, rmse
FROM {PENALTY_GRID} AS m(movie_penalty) CROSS JOIN {PENALTY_GRID} LEFT JOIN surface USING (movie_penalty, penalty)
"""

CROSS_VALIDATE_MOVIE_PENALTY = f"""
WITH folded AS MATERIALIZED (
    SELECT *, (('0x' || left({draw(1)}, 8))::BIGINT % 10)::INT AS fold FROM {clean("ratings")}),
folds AS (SELECT DISTINCT fold FROM folded),
others AS (
    SELECT f.fold, movie_id, rating, avg(rating) OVER (PARTITION BY f.fold) AS mu
    FROM folds AS f JOIN folded AS r ON f.fold <> r.fold),
fits AS (SELECT fold, movie_id, mu, count(*) AS n, sum(rating - mu) AS total FROM others GROUP BY ALL)
SELECT fold, penalty, count(rating) AS n_test, sqrt(avg((rating - mu - total / (n + penalty)) ** 2)) AS rmse
FROM folds CROSS JOIN {PENALTY_GRID} LEFT JOIN (FROM folded JOIN fits USING (fold, movie_id)) USING (fold)
GROUP BY fold, penalty
"""

TUNE_REFIT_VALIDATE = f"""
WITH {TRAIN_HOLDOUT_CTES}, {tuning_split_ctes(FIRST_MILLION_RATINGS)}, {_greedy_search_ctes("inner_train", "inner_test")},
{fit_model_ctes("refit", "train", _selected_penalty("movie"), _selected_penalty("user"), _selected_penalty("genre"))}
SELECT {_PICKED_PENALTIES}, train_rows, holdout_rows, mu, rmse, rmse < 0.8649 AS meets_target
FROM refit_mean, (
    SELECT count(*) AS holdout_rows, CASE WHEN {_selected_penalty("recency")} IS NOT NULL THEN {RMSE} END AS rmse
    FROM {with_predictions("refit", "holdout", "as_coded", _selected_penalty("recency"))})
"""

# Expected result of tuning on archives, with the archive members extracted into rating_lines and movie_lines.
TUNING_OF_LINES = f"""
WITH {LINES_SPLIT_CTES}, {tuning_split_ctes("(FROM split WHERE side = 'train')", "catalogue")},
{_greedy_search_ctes("inner_train", "inner_test")},
in_sample AS (
    SELECT residual - as_coded_tuning AS error,
           sum(error) OVER (PARTITION BY age) / (count(*) OVER (PARTITION BY age) + {_selected_penalty("recency")}) AS bias
    FROM fit_rows)
SELECT (SELECT count(*) FROM inner_train) AS fit_rows, (SELECT count(*) FROM inner_test) AS test_rows,
       {_PICKED_PENALTIES},
       (SELECT sqrt(avg((error - bias) ** 2)) FROM in_sample) AS train_rmse,
       (SELECT {RMSE} FROM {with_predictions("fit", "inner_test", "as_coded_tuning", _selected_penalty("recency"))}) AS test_rmse
"""
