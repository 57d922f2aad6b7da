"""DuckDB SQL equivalents of the fitting queries."""

from halfstar.plans.common_sql import (
    REQUEST_PREDICTIONS,
    IN_RANGE_RATINGS_CTE,
    MODEL_CTES,
    PREDICTION_COLUMNS,
    RMSE,
    SCORED_CTES,
    explode_by_genre,
    clean,
    with_movie_features,
    fit_model_ctes,
    with_predictions,
    recency,
    seen,
    with_biases,
)
from halfstar.plans.ingestion_sql import LINES_SPLIT_CTES

MOVIE_BIAS = f"WITH {MODEL_CTES} SELECT movie_id, movie_n AS n, movie_mean AS avg_rating, movie_bias FROM fit_movies"

USER_BIAS = f"WITH {MODEL_CTES} SELECT user_id, user_n AS n, user_bias FROM fit_users"

GENRE_BIAS = f"WITH {MODEL_CTES} SELECT * FROM fit_genres"

USER_GENRE_EFFECT = f"WITH {MODEL_CTES} SELECT user_id, movie_id, k, documented, as_coded, as_coded_tuning FROM fit_rows"

RECENCY_BIAS = f"WITH {MODEL_CTES} " + " UNION ALL ".join(
    f"SELECT '{mode}' AS genre_mode, age AS years_since_release, n, bias AS recency_bias FROM {recency('fit', mode)}"
    for mode in ("documented", "as_coded", "as_coded_tuning")
)

MOVIE_AGE_BIAS = f"""
WITH {MODEL_CTES}
SELECT movie_id, age AS years_since_release, count(*) AS n, sum(residual - documented) / (count(*) + 20) AS age_bias
FROM fit_rows GROUP BY movie_id, age
"""

SHRUNK_MEANS_BY_KEY = f"WITH {IN_RANGE_RATINGS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{key}' AS key_name, {key}::VARCHAR AS key_value, count(*) AS n,
               sum(rating - (SELECT avg(rating) FROM counted)) / (count(*) + 2.5) AS bias
        FROM counted GROUP BY {key}"""
    for key in ("release_year", "rating_year", "title", "genres")
)

_BACKFIT_ITERATION_CTES = ",".join(
    f"""
    movies_{i} AS MATERIALIZED (
        SELECT movie_id, sum(rating - mu - user_bias) / (count(*) + 2.5) AS movie_bias
        FROM train JOIN users_{i - 1} USING (user_id), fit_mean GROUP BY movie_id),
    users_{i} AS MATERIALIZED (
        SELECT user_id, sum(rating - mu - movie_bias) / (count(*) + 4.5) AS user_bias
        FROM train JOIN movies_{i} USING (movie_id), fit_mean GROUP BY user_id)"""
    for i in range(2, 11)
)

BACKFIT_BIASES = f"""
WITH {MODEL_CTES}, users_1 AS (FROM fit_users), {_BACKFIT_ITERATION_CTES}
SELECT 'movie' AS kind, movie_id AS id, movie_n AS n, f.movie_bias AS first_bias, l.movie_bias AS bias
FROM fit_movies AS f JOIN movies_10 AS l USING (movie_id)
UNION ALL
SELECT 'user', user_id, user_n, f.user_bias, l.user_bias FROM fit_users AS f JOIN users_10 AS l USING (user_id)
"""

FOLD_IN_NEW_USERS = f"""
WITH {MODEL_CTES},
newcomers AS (
    SELECT user_id, genre_list, residual,
           sum(residual) OVER (PARTITION BY user_id) / (count(*) OVER (PARTITION BY user_id) + 4.5) AS user_bias
    FROM {with_biases("fit", with_movie_features(clean("rating_feed")))} WHERE user_n IS NULL)
SELECT user_id, genre, user_bias, count(*) AS n, sum(residual - user_bias) / (count(*) + 15) AS genre_bias
FROM {explode_by_genre("newcomers")} GROUP BY user_id, genre, user_bias
"""

PREDICT_STAGED = f"""
WITH {MODEL_CTES}
SELECT user_id, movie_id, rating, mu + movie_bias AS movie_pred, mu + movie_bias + user_bias AS user_pred
FROM {with_biases("fit", seen("holdout", "train"))}
"""

PREDICT_TRAINING = f"WITH {MODEL_CTES} SELECT {PREDICTION_COLUMNS} FROM {with_predictions('fit', 'train')}"

PREDICT_HOLDOUT = f"WITH {SCORED_CTES} SELECT {PREDICTION_COLUMNS} FROM scored"

PREDICT_HOLDOUT_AS_CODED = f"WITH {MODEL_CTES} SELECT {PREDICTION_COLUMNS} FROM {with_predictions('fit', 'holdout', 'as_coded')}"

TRAIN_AND_SAVE_MODEL = f"""
WITH {MODEL_CTES}
SELECT term, user_id, movie_id, genre, age, n, estimate FROM (
    SELECT 'mu' AS term, train_rows AS n, mu AS estimate FROM fit_mean
    UNION ALL BY NAME SELECT 'movie' AS term, movie_id, movie_n AS n, movie_bias AS estimate FROM fit_movies
    UNION ALL BY NAME SELECT 'user' AS term, user_id, user_n AS n, user_bias AS estimate FROM fit_users
    UNION ALL BY NAME SELECT 'genre' AS term, user_id, genre, n, genre_bias AS estimate FROM fit_genres
    UNION ALL BY NAME SELECT 'recency' AS term, age, n, bias AS estimate FROM {recency("fit", "documented")})
"""

SCORE_WITH_SAVED_MODEL = f"""
WITH {MODEL_CTES}
SELECT request_id, user_id, movie_id, movie_bias, user_bias, user_genre_bias, recency_bias, pred FROM {REQUEST_PREDICTIONS}
"""

# Expected result of archive validation, given the archive members extracted into rating_lines and movie_lines.
VALIDATION_OF_LINES = f"""
WITH {LINES_SPLIT_CTES},
train AS MATERIALIZED {with_movie_features("(FROM split WHERE side = 'train')", "catalogue")},
holdout AS MATERIALIZED {with_movie_features("(FROM split WHERE side = 'holdout')", "catalogue")},
{fit_model_ctes("fit", "train")}
SELECT train_rows, holdout_rows, mu, rmse, rmse < 0.8649 AS meets_target
FROM fit_mean, (SELECT count(*) AS holdout_rows, {RMSE} AS rmse FROM {with_predictions("fit", "holdout", "as_coded")})
"""

_RATINGS_WITH_FEED = clean(
    "(FROM ratings UNION ALL SELECT user_id, movie_id, rating, ts FROM rating_feed)"
)

RETRAIN_AND_PROMOTE = f"""
WITH {MODEL_CTES},
grown AS MATERIALIZED {with_movie_features(_RATINGS_WITH_FEED)},
{fit_model_ctes("refit", "grown")},
test AS MATERIALIZED (FROM holdout ANTI JOIN grown USING (user_id, movie_id)),
errors AS MATERIALIZED (
    SELECT 'champion' AS model, (SELECT count(*) FROM train) AS train_rows, count(*) AS test_rows, {RMSE} AS rmse
    FROM {with_predictions("fit", "test")}
    UNION ALL SELECT 'challenger', (SELECT count(*) FROM grown), count(*), {RMSE} FROM {with_predictions("refit", "test")})
SELECT *, rmse < 0.8649 AS meets_target,
       (model = 'challenger') = coalesce(
           (SELECT round(rmse, 10) FROM errors WHERE model = 'challenger')
           < (SELECT round(rmse, 10) FROM errors WHERE model = 'champion'), false) AS released
FROM errors
"""

_PRECEDING_WINDOW = "ORDER BY ts RANGE UNBOUNDED PRECEDING EXCLUDE GROUP"

POINT_IN_TIME_BIASES = f"""
SELECT *, count(*) OVER own AS user_n,
       coalesce(sum(rating - mu - movie_bias) OVER own, 0) / (user_n + 4.5) AS user_bias,
       mu + movie_bias + user_bias AS pred
FROM (SELECT *, avg(rating) OVER ({_PRECEDING_WINDOW}) AS mu, count(*) OVER movie AS movie_n,
             coalesce(sum(rating) OVER movie - movie_n * mu, 0) / (movie_n + 2.5) AS movie_bias
      FROM {clean("ratings")} WHERE ts IS NOT NULL WINDOW movie AS (PARTITION BY movie_id {_PRECEDING_WINDOW}))
WINDOW own AS (PARTITION BY user_id {_PRECEDING_WINDOW})
"""

PREDICT_FROM_BUCKETS = PREDICT_HOLDOUT
