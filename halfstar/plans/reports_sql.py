"""DuckDB SQL reference queries for the report plans."""

from halfstar.operators.reshape import column_names
from halfstar.plans.common_sql import (
    IN_RANGE_RATINGS_CTE,
    MODEL_CTES,
    RATING_IN_RANGE,
    IS_VALID_RATING,
    explode_by_genre,
    clean,
    draw,
)
from halfstar.plans.evaluation_sql import HALF_STAR_PREDICTIONS
from halfstar.plans.reports import USUAL_GENRES
from halfstar.plans.tuning_sql import TUNE_ALL

_CHOSEN = "title IN (SELECT title FROM report_titles WHERE chart = '{}')"
_MU = "(SELECT avg(rating) FROM counted)"


def _loess_trend_query(points_query: str, series_col: str, x_col: str) -> str:
    """Build a quadratic LOESS query. Each fit is the weighted mean of the parabolas through all triples of points."""
    return f"""
    WITH points AS MATERIALIZED (
        SELECT {series_col} AS series, {x_col} AS x, avg_rating AS y FROM ({points_query}) WHERE {x_col} IS NOT NULL),
    pairs AS (
        SELECT p.series, p.x, (q.x - p.x)::DOUBLE AS d, q.y
        FROM points AS p JOIN points AS q ON p.series IS NOT DISTINCT FROM q.series),
    reach AS (
        SELECT series, x, list_sort(list(abs(d)))[floor(0.75 * count(*))::INT] AS h FROM pairs GROUP BY series, x),
    near AS MATERIALIZED (
        SELECT dense_rank() OVER (ORDER BY p.series, p.x) AS point, p.*, (1 - (abs(d) / h) ** 3) ** 3 AS w
        FROM pairs AS p JOIN reach AS r ON p.series IS NOT DISTINCT FROM r.series AND p.x = r.x WHERE abs(d) < h),
    parabolas AS (
        SELECT a.series, a.x, a.w * b.w * c.w * ((b.d - a.d) * (c.d - a.d) * (c.d - b.d)) ** 2 AS weight,
               a.y * b.d * c.d / ((a.d - b.d) * (a.d - c.d)) + b.y * a.d * c.d / ((b.d - a.d) * (b.d - c.d))
               + c.y * a.d * b.d / ((c.d - a.d) * (c.d - b.d)) AS height
        FROM near AS a
        JOIN near AS b ON a.point = b.point AND a.d < b.d
        JOIN near AS c ON b.point = c.point AND b.d < c.d),
    trends AS (SELECT series, x, sum(weight * height) / sum(weight) AS trend FROM parabolas GROUP BY ALL)
    SELECT p.series AS {series_col}, p.x AS {x_col}, y AS avg_rating, trend
    FROM points AS p LEFT JOIN trends AS t ON p.series IS NOT DISTINCT FROM t.series AND p.x = t.x
    """


RATING_SUMMARY = f"""
WITH {IN_RANGE_RATINGS_CTE}
SELECT count(*) AS n, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mu,
       min(rating) AS min_rating, max(rating) AS max_rating, min(ts) AS first_ts, max(ts) AS last_ts,
       printf('Mean rating: %.3f', round_even(avg(rating), 3)) AS caption
FROM counted
"""

TITLE_AVERAGES = f"""
WITH {IN_RANGE_RATINGS_CTE}
SELECT title, left(title, 25) AS label, avg(rating) AS avg_rating,
       (row_number() OVER (ORDER BY avg(rating), title))::INT AS place
FROM counted WHERE {_CHOSEN.format("averages")} GROUP BY title
"""

TITLE_POPULARITY = f"""
WITH {IN_RANGE_RATINGS_CTE}
SELECT title, count(*) AS n, avg(rating) AS avg_rating, (row_number() OVER (ORDER BY count(*), title))::INT AS place
FROM counted WHERE {_CHOSEN.format("averages")} GROUP BY title
"""

EXTREMES_BY_POPULARITY = f"""
WITH {IN_RANGE_RATINGS_CTE},
means AS (SELECT count(*) AS n, avg(rating) AS mean FROM counted WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT (2 ** floor(log2(n)))::BIGINT AS band, count(*) AS n_movies, sum(n)::BIGINT AS n_ratings, avg(mean) AS avg_mean,
       min(mean) AS min_mean, max(mean) AS max_mean, stddev_pop(mean) AS sd_mean
FROM means GROUP BY band
"""

AGE_PROFILE = f"""
WITH {IN_RANGE_RATINGS_CTE}
SELECT age AS years_since_release, count(*) AS n, avg(rating) + 0.1 AS avg_rating, {_MU} AS mu FROM counted GROUP BY age
"""

TITLE_AGE_PROFILE = f"""
WITH {IN_RANGE_RATINGS_CTE}
SELECT title, age AS years_since_release, count(*) AS n, avg(rating) AS avg_rating, {_MU} AS mu
FROM counted WHERE {_CHOSEN.format("ageing")} GROUP BY title, age
"""

SMOOTHED_TREND = _loess_trend_query(
    f"({TITLE_AGE_PROFILE}) UNION ALL BY NAME ({AGE_PROFILE})",
    "title",
    "years_since_release",
)

MOVIE_AGEING_CURVES = _loess_trend_query(
    f"""WITH {IN_RANGE_RATINGS_CTE}
    SELECT movie_id, rating_year - release_year AS age, avg(rating) AS avg_rating FROM counted GROUP BY 1, 2""",
    "movie_id",
    "age",
)

_CORRELATION = (
    "CASE WHEN min({0}) < max({0}) AND min({1}) < max({1}) THEN corr({0}, {1}) END"
)

AGE_RATING_CORRELATION = f"""
WITH {IN_RANGE_RATINGS_CTE},
ranked AS (
    SELECT age, rating, rank() OVER (ORDER BY age) + (count(*) OVER (PARTITION BY age) - 1) / 2 AS age_rank,
           rank() OVER (ORDER BY rating) + (count(*) OVER (PARTITION BY rating) - 1) / 2 AS rating_rank
    FROM counted WHERE age IS NOT NULL),
buckets AS (SELECT age, avg(rating) AS mean FROM ranked GROUP BY age)
SELECT count(*) AS n, {_CORRELATION.format("age", "rating")} AS row_pearson,
       {_CORRELATION.format("age_rank", "rating_rank")} AS row_spearman,
       (SELECT {_CORRELATION.format("age", "mean")} FROM buckets) AS bucket_pearson
FROM ranked
"""

_MOMENTS = """(
    SELECT movie_id, count(*) AS n, avg(rating) AS mean, var_samp(rating) AS variance FROM {} GROUP BY movie_id)"""

MOVIE_RATING_DRIFT = f"""
SELECT movie_id, old.n AS old_n, new.n AS new_n, old.mean AS old_avg, new.mean AS new_avg,
       (new.mean - old.mean) / nullif(sqrt(old.variance / old.n + new.variance / new.n), 0) AS t_score
FROM {_MOMENTS.format(clean("ratings"))} AS old JOIN {_MOMENTS.format(clean("rating_feed"))} AS new USING (movie_id)
WHERE old.n >= 2 AND new.n >= 2
"""

GENRE_PROFILE = f"""
WITH {MODEL_CTES}
SELECT r.user_id, movie_id, r.genre, title, rating, genre_bias, documented AS user_genre_bias
FROM {explode_by_genre(f"(FROM fit_rows ORDER BY {draw(3)} LIMIT 5)")} AS r
JOIN fit_genres AS g ON r.user_id = g.user_id AND r.genre IS NOT DISTINCT FROM g.genre
"""

GENRE_CELLS = ", ".join(
    f"max(genre_bias) FILTER (genre = '{genre}') AS {column_names(USUAL_GENRES)[genre]}"
    for genre in USUAL_GENRES
)

USER_GENRE_MATRIX = f"""
WITH {MODEL_CTES}
SELECT user_id, {GENRE_CELLS}, avg(genre_bias) FILTER (genre IN {USUAL_GENRES}) AS mean_bias
FROM fit_genres GROUP BY user_id
"""

RATING_GRAPH_COMPONENTS = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT user_id, movie_id FROM ratings WHERE {IS_VALID_RATING}),
labels(movie_id, component) USING KEY (movie_id) AS (
    SELECT DISTINCT movie_id, movie_id FROM links
    UNION ALL
    SELECT l.movie_id, min(offered) FROM (
        SELECT user_id, min(component) AS offered FROM labels JOIN links USING (movie_id) GROUP BY user_id)
    JOIN links AS l USING (user_id) JOIN recurring.labels AS held ON l.movie_id = held.movie_id
    WHERE offered < held.component GROUP BY l.movie_id),
nodes AS (
    SELECT 'movie' AS kind, movie_id AS id, component FROM labels
    UNION ALL
    SELECT DISTINCT 'user', user_id, component FROM labels JOIN links USING (movie_id))
SELECT *, count(*) FILTER (kind = 'user') OVER (PARTITION BY component) AS n_users,
       count(*) FILTER (kind = 'movie') OVER (PARTITION BY component) AS n_movies
FROM nodes
"""

APPROX_MOST_RATED_MOVIES = """
SELECT movie_id, count(*) AS n_estimate, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id QUALIFY n_estimate * 1000 > n_total
"""

_REPORT = {
    "rating_summary": RATING_SUMMARY,
    "title_averages": TITLE_AVERAGES,
    "title_popularity": TITLE_POPULARITY,
    "age_profile": AGE_PROFILE,
    "title_age_profile": TITLE_AGE_PROFILE,
    "smoothed_trend": SMOOTHED_TREND,
    "tune_all": TUNE_ALL,
    "genre_profile": GENRE_PROFILE,
    "half_star_predictions": HALF_STAR_PREDICTIONS,
}

PUBLISH_REPORT_TABLES = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) AS n_rows FROM ({query})"
    for name, query in _REPORT.items()
)

HOLDOUT_GENRE_MATRIX = f"""
WITH {MODEL_CTES},
cells AS (
    SELECT h.user_id, movie_id, h.genre, genre_bias FROM {explode_by_genre("holdout")} AS h
    JOIN fit_genres AS g ON h.user_id = g.user_id AND h.genre IS NOT DISTINCT FROM g.genre)
SELECT user_id, movie_id, genre, rating, genre_bias,
       coalesce(avg(genre_bias) OVER (PARTITION BY user_id, movie_id), 0) AS user_genre_bias,
       (SELECT count(*) FROM (SELECT DISTINCT genre FROM {explode_by_genre("holdout")}))::INT AS n_columns
FROM holdout LEFT JOIN cells USING (user_id, movie_id)
"""

EXACT_AUDIENCE_OVERLAP = f"""
WITH members AS MATERIALIZED (
    SELECT DISTINCT user_id, unnest(string_split(genres, '|')) AS genre
    FROM ratings JOIN movies USING (movie_id) WHERE user_id IS NOT NULL AND {RATING_IN_RANGE}),
audiences AS MATERIALIZED (SELECT genre, count(*) AS users FROM members GROUP BY genre),
shared AS (
    SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n
    FROM members AS a JOIN members AS b USING (user_id) GROUP BY ALL)
SELECT a.genre AS genre_a, b.genre AS genre_b, a.users AS users_a, b.users AS users_b, coalesce(n, 0) AS users_both
FROM audiences AS a JOIN audiences AS b ON a.genre < b.genre LEFT JOIN shared ON (a.genre, b.genre) = (genre_a, genre_b)
"""
