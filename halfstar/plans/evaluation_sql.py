"""DuckDB SQL reference implementations of the evaluation queries."""

from halfstar.plans.common_sql import (
    PREDICTION_COLUMNS,
    RMSE,
    SCORED_CTES,
    TRAIN_HOLDOUT_CTES,
    explode_by_genre,
    draw,
    with_predictions,
)

HALF_STARS = "round_even(pred * 2, 0) / 2 + 0.0"

_STAGES = {
    "mu": "mu",
    "movie": "mu + movie_bias",
    "user": "mu + movie_bias + user_bias",
    "genre": "mu + movie_bias + user_bias + user_genre_bias",
    "recency": "pred",
}

RMSE_BY_STAGE = (
    f"WITH {SCORED_CTES}, in_sample AS MATERIALIZED {with_predictions('fit', 'train')} "
    + " UNION ALL ".join(
        f"""SELECT '{split}' AS side, '{stage}' AS stage, count(*) AS n,
               sqrt(avg((rating - ({prediction})) ** 2)) AS rmse, avg(abs(rating - ({prediction}))) AS mae
        FROM {source}"""
        for split, source in (("train", "in_sample"), ("holdout", "scored"))
        for stage, prediction in _STAGES.items()
    )
)

HOLDOUT_RMSE = f"WITH {SCORED_CTES} SELECT count(*) AS n, {RMSE} AS rmse, rmse < 0.8649 AS meets_target FROM scored"

COMPARE_GENRE_MODES = f"WITH {SCORED_CTES} " + " UNION ALL ".join(
    f"""SELECT '{mode}' AS genre_mode, count(*) AS n, {RMSE} AS rmse, max(abs(pred - plain)) AS max_shift
        FROM {with_predictions("fit", "holdout", mode)}
        JOIN (SELECT user_id, movie_id, pred AS plain FROM scored) USING (user_id, movie_id)"""
    for mode in ("documented", "as_coded", "as_coded_tuning")
)

LARGE_ERRORS = f"""
WITH {SCORED_CTES} SELECT {PREDICTION_COLUMNS} FROM scored WHERE abs(rating - pred) > 1 ORDER BY user_id, movie_id LIMIT 10
"""

HALF_STAR_PREDICTIONS = f"""
WITH {SCORED_CTES}
SELECT user_id, movie_id, title, rating, {HALF_STARS} AS prediction FROM scored ORDER BY {draw(3)} LIMIT 20
"""

HALF_STAR_CONFUSION = f"""
WITH {SCORED_CTES}
SELECT *, n / sum(n) OVER (PARTITION BY prediction) AS share
FROM (SELECT rating, {HALF_STARS} AS prediction, count(*) AS n FROM scored GROUP BY ALL)
"""

ERROR_BY_GENRE_AND_AGE = f"""
WITH {SCORED_CTES}
SELECT genre, age AS years_since_release, count(*) AS n, avg(rating - pred) AS mean_error, {RMSE} AS rmse,
       count(*) FILTER (abs(rating - pred) > 1) AS n_large
FROM {explode_by_genre("scored")} GROUP BY genre, age
"""

_BAND = """CASE WHEN {0} >= 1000 THEN 1000 WHEN {0} >= 100 THEN 100
                WHEN {0} >= 10 THEN 10 WHEN {0} >= 1 THEN 1 ELSE 0 END"""

ERROR_BY_SUPPORT = f"""
WITH {SCORED_CTES}
SELECT {_BAND.format("user_n")} AS user_band, {_BAND.format("movie_n")} AS movie_band,
       count(*) AS n, {RMSE} AS rmse, sqrt(avg((rating - mu) ** 2)) AS baseline_rmse
FROM scored GROUP BY ALL
"""

RANKING_QUALITY = f"""
WITH {SCORED_CTES},
places AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(pred, 9) DESC, movie_id) AS place,
           row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS ideal
    FROM scored)
SELECT user_id, count(*) AS n, arg_min(movie_id, place) AS top_movie_id,
       sum(rating / log2(place + 1)) FILTER (place <= 10) / sum(rating / log2(ideal + 1)) FILTER (ideal <= 10) AS ndcg
FROM places GROUP BY user_id HAVING count(*) >= 2
"""

YEARLY_BACKTEST = f"""
WITH {TRAIN_HOLDOUT_CTES},
past AS MATERIALIZED (
    SELECT test_year, user_id, movie_id, rating
    FROM (SELECT DISTINCT rating_year AS test_year FROM train) JOIN train ON rating_year < test_year),
means AS (SELECT test_year, count(*) AS train_rows, avg(rating) AS mu FROM past GROUP BY ALL),
movie_biases AS (
    SELECT test_year, movie_id, sum(rating - mu) / (count(*) + 2.5) AS movie_bias
    FROM past JOIN means USING (test_year) GROUP BY ALL),
user_biases AS (
    SELECT test_year, user_id, sum(rating - mu - movie_bias) / (count(*) + 4.5) AS user_bias
    FROM past JOIN means USING (test_year) JOIN movie_biases USING (test_year, movie_id) GROUP BY ALL)
SELECT test_year, train_rows, count(*) AS test_rows, sqrt(avg((rating - mu) ** 2)) AS mu_rmse,
       sqrt(avg((rating - mu - coalesce(movie_bias, 0)) ** 2)) AS movie_rmse,
       sqrt(avg((rating - mu - coalesce(movie_bias, 0) - coalesce(user_bias, 0)) ** 2)) AS user_rmse
FROM (SELECT rating_year AS test_year, user_id, movie_id, rating FROM train) JOIN means USING (test_year)
LEFT JOIN movie_biases USING (test_year, movie_id) LEFT JOIN user_biases USING (test_year, user_id)
GROUP BY ALL
"""

PREDICTION_INTERVALS = f"""
WITH {SCORED_CTES},
banded AS (
    SELECT *, abs(rating - pred) AS miss, CASE WHEN {draw(1)}[1] < '8' THEN 'calibration' ELSE 'test' END AS side,
           CASE WHEN user_n IS NULL THEN 0 ELSE least(10 ** (length(user_n::TEXT) - 1), 1000)::INT END AS user_band
    FROM scored),
widths AS (
    SELECT user_band, list(miss ORDER BY miss)[(9 * (count(*) + 1) + 9) // 10] AS half_width
    FROM banded WHERE side = 'calibration' GROUP BY user_band)
SELECT user_id, movie_id, rating, pred, side, user_band, half_width, pred - half_width AS low,
       pred + half_width AS high, miss <= half_width + 1e-9 AS covered
FROM banded LEFT JOIN widths USING (user_band)
"""

USER_ERRORS_FROM_BUCKETS = f"""
WITH {SCORED_CTES}
FROM (SELECT user_id, count(*) AS train_n, {RMSE} AS train_rmse FROM {with_predictions("fit", "train")} GROUP BY user_id)
JOIN (SELECT user_id, count(*) AS holdout_n, {RMSE} AS holdout_rmse FROM scored GROUP BY user_id) USING (user_id)
"""
