"""DuckDB SQL equivalents of the exploration queries."""

from halfstar.plans.common_sql import (
    PENALTY_GRID,
    MODEL_CTES,
    RATING_IN_RANGE,
    TRAIN_HOLDOUT_CTES,
    IS_VALID_RATING,
    explode_by_genre,
    clean,
    with_movie_features,
    draw,
    with_predictions,
    seen,
    with_biases,
)
from halfstar.plans.ingestion_sql import parsed_movies, parsed_ratings, text_file_lines
from halfstar.plans.preparation_sql import FIRST_MILLION_RATINGS
from halfstar.plans.tuning_sql import (
    CROSS_VALIDATE_MOVIE_PENALTY,
    GREEDY_CURVES,
    TUNE_ALL,
)

RATINGS_IN_FILES = f"SELECT user_id, movie_id, rating, ts FROM {parsed_ratings(text_file_lines('rating_lines'))}"

MOVIES_IN_FILES = f"SELECT movie_id, title, genres FROM {parsed_movies(text_file_lines('movie_lines'))}"

TAB_SEPARATED_LINES = (
    "SELECT line_id, file_name, replace(line, '::', chr(9)) AS line FROM rating_lines"
)

MOVIE_LINE_FIELDS = f"""
SELECT line_id, split_part(line, '::', 1) AS movie_id, title, genres
FROM movie_lines JOIN {parsed_movies("movie_lines")} USING (line_id)
"""

TYPED_MOVIE_LINES = f"""
SELECT line_id, file_name, movie_id, title, genres FROM movie_lines JOIN {parsed_movies("movie_lines")} USING (line_id)
"""

TITLE_SUFFIXES = "SELECT movie_id, right(title, 6) AS suffix FROM movies"

RELEASE_YEARS = """
SELECT movie_id, nullif(regexp_extract(right(title, 6), '[0-9]+'), '')::INT AS release_year FROM movies
"""

TITLE_LABELS = "SELECT movie_id, left(title, 25) AS label FROM movies"

RATING_MATRIX = "SELECT user_id, movie_id, rating FROM ratings"

ALL_RATINGS = "SELECT * FROM ratings UNION ALL SELECT * FROM holdout_ratings"

RATING_YEARS = f"SELECT user_id, movie_id, rating, ts, rating_year FROM {with_movie_features('ratings')}"

TITLED_RATINGS = "SELECT user_id, movie_id, rating, ts, title, genres FROM ratings LEFT JOIN movies USING (movie_id)"

RESTORED_TITLED_RATINGS = TITLED_RATINGS

MODEL_INPUTS = f"SELECT user_id, movie_id, rating, age AS years_since_release FROM {with_movie_features('ratings')}"

CHARTED_RATINGS = """
SELECT user_id, movie_id, rating, ts, title FROM ratings JOIN movies USING (movie_id)
WHERE title IN (SELECT title FROM report_titles WHERE chart = 'averages')
"""

AGE_RANGE = f"SELECT min(age) AS least_age, max(age) AS greatest_age FROM {with_movie_features('ratings')}"

FIRST_RATINGS = f"SELECT * FROM {FIRST_MILLION_RATINGS}"

EXAMPLE_RATINGS = f"SELECT * FROM {clean('ratings')} ORDER BY {draw(3)} LIMIT 5"

GENRE_BREAKDOWN = f"""
SELECT user_id, movie_id, rating, title, unnest(coalesce(string_split(genres, '|'), [NULL])) AS genre
FROM ({EXAMPLE_RATINGS}) LEFT JOIN movies USING (movie_id)
"""

BASELINE_MEAN = f"SELECT avg(rating) AS mu FROM {clean('ratings')}"

BASELINE_RESIDUALS = f"SELECT *, avg(rating) OVER () AS mu, rating - mu AS residual FROM ratings WHERE {RATING_IN_RANGE}"

BASELINE_ERRORS = f"""
SELECT user_id, movie_id, abs(residual) AS absolute_error, residual ** 2 AS squared_error FROM ({BASELINE_RESIDUALS})
"""

RATINGS_FAR_FROM_MEAN = f"SELECT user_id, movie_id, rating, ts FROM ({BASELINE_RESIDUALS}) WHERE abs(residual) > 1"

MOVIE_STATISTICS = f"""
SELECT movie_id, count(*) AS n, sum(rating) AS total, avg(rating) AS avg_rating
FROM ratings WHERE movie_id IS NOT NULL AND {RATING_IN_RANGE} GROUP BY movie_id
"""

MOVIES_WORST_FIRST = f"{MOVIE_STATISTICS} ORDER BY avg_rating, movie_id"

MOVIE_STARS = f"SELECT movie_id, round_even(avg_rating * 2, 0) / 2 AS stars FROM ({MOVIE_STATISTICS})"

ROUNDED_MOVIE_MEANS = f"SELECT movie_id, round_even(total * 1000 / n, 0) / 1000 AS avg_rating FROM ({MOVIE_STATISTICS})"

MOVIE_CAPTIONS = f"""
SELECT movie_id, concat_ws(' ', title, 'ratings:', n) AS caption FROM ({MOVIE_STATISTICS}) JOIN movies USING (movie_id)
"""

USER_GENRE_MEANS = f"""
SELECT user_id, genre, avg(rating) AS avg_rating FROM {explode_by_genre(with_movie_features("ratings"))} WHERE {IS_VALID_RATING} GROUP BY ALL
"""

USER_EFFECT_ALONE = f"""
SELECT user_id, sum(residual) / (count(*) + 4.5) AS bias
FROM ({BASELINE_RESIDUALS}) WHERE user_id IS NOT NULL GROUP BY user_id
"""

PAIRS_HELD_OUT = """
SELECT *, EXISTS (FROM holdout_ratings AS h WHERE h.user_id = r.user_id AND h.movie_id = r.movie_id) AS held_out
FROM ratings AS r
"""

_ROW_MATCH_CONDITION = " AND ".join(
    f"h.{name} IS NOT DISTINCT FROM r.{name}"
    for name in ("user_id", "movie_id", "rating", "ts")
)

HOLDOUT_COPIES = f"""
SELECT h.*, copies
FROM holdout_ratings AS h JOIN (SELECT *, count(*) AS copies FROM ratings GROUP BY ALL) AS r ON {_ROW_MATCH_CONDITION}
"""

HOLDOUT_WITHOUT_COPIES = f"""
SELECT * FROM holdout_ratings AS h ANTI JOIN (SELECT DISTINCT * FROM ratings) AS r ON {_ROW_MATCH_CONDITION}
"""

HOLDOUT_OF_KNOWN_IDS = f"WITH {TRAIN_HOLDOUT_CTES} SELECT user_id, movie_id, rating, ts FROM {seen('holdout', 'train')}"

EXAMPLE_PREDICTIONS = f"""
WITH {MODEL_CTES}
SELECT user_id, movie_id, rating, title, mu + movie_bias AS movie_pred, mu + movie_bias + user_bias AS user_pred
FROM {with_biases("fit", "train")} ORDER BY {draw(3)} LIMIT 5
"""

HOLDOUT_MOVIE_BIASES = f"""
WITH {MODEL_CTES} SELECT user_id, movie_id, rating, movie_bias FROM holdout JOIN fit_movies USING (movie_id)
"""

HOLDOUT_BIASES_OR_ZERO = f"""
WITH {MODEL_CTES} SELECT user_id, movie_id, rating, movie_bias, user_bias FROM {with_biases("fit", "holdout")}
"""

_WITH_GENRE_BIASES = f"""
SELECT r.user_id, movie_id, r.genre, genre_bias FROM {explode_by_genre("{}")} AS r
LEFT JOIN fit_genres AS g ON r.user_id = g.user_id AND r.genre IS NOT DISTINCT FROM g.genre
"""

HOLDOUT_GENRE_BIASES = f"WITH {MODEL_CTES} {_WITH_GENRE_BIASES.format('holdout')}"

TRAINING_GENRE_BIASES = f"WITH {MODEL_CTES} {_WITH_GENRE_BIASES.format('train')}"

GENRE_COLUMN_MEANS = (
    f"WITH {MODEL_CTES} SELECT user_id, movie_id, documented AS mean_bias FROM fit_rows"
)

HOLDOUT_GENRE_TERMS = f"WITH {MODEL_CTES} SELECT * FROM " + " NATURAL JOIN ".join(
    f"(SELECT user_id, movie_id, user_genre_bias AS {mode} FROM {with_predictions('fit', 'holdout', mode)})"
    for mode in ("documented", "as_coded", "as_coded_tuning")
)

SHRINKAGE_BY_PENALTY = f"""
WITH {MODEL_CTES}
SELECT penalty, avg(size) AS mean_size, max(size) AS max_size
FROM (SELECT penalty, abs(sum(rating - mu)) / (count(*) + penalty) AS size
      FROM train, fit_mean, {PENALTY_GRID} GROUP BY movie_id, penalty)
GROUP BY penalty
"""

BEST_PENALTY_PER_FOLD = f"""
SELECT fold, first(penalty ORDER BY round(rmse, 10), penalty) FILTER (rmse IS NOT NULL) AS penalty
FROM ({CROSS_VALIDATE_MOVIE_PENALTY}) GROUP BY fold
"""

TUNING_SUMMARY = f"SELECT effect, penalty, round(rmse, 6) AS rmse FROM ({TUNE_ALL})"

TUNING_CURVES = GREEDY_CURVES
