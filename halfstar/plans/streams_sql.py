"""DuckDB SQL reference queries for the streaming jobs' final output, computed in batch over the full input."""

from halfstar.plans.common_sql import (
    REQUEST_PREDICTIONS,
    DEDUPLICATED_EVENTS,
    MODEL_CTES,
    RATING_IN_RANGE,
    RMSE,
    IS_VALID_RATING,
    day,
    with_movie_features,
    with_predictions,
)
from halfstar.plans.evaluation_sql import HALF_STARS

_DISTINCT_EVENTS = f"(SELECT DISTINCT * FROM rating_feed WHERE {RATING_IN_RANGE})"

STREAM_CURRENT_RATINGS = f"""
SELECT user_id, movie_id, rating, ts, event_id, count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
FROM {_DISTINCT_EVENTS} WHERE {IS_VALID_RATING}
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC, event_id) = 1
"""

STREAM_MOVIE_BIAS = f"""
SELECT movie_id, count(*) AS n, mu, sum(rating - mu) / (count(*) + 2.5) AS movie_bias
FROM (SELECT *, avg(rating) OVER () AS mu FROM {_DISTINCT_EVENTS} WHERE movie_id IS NOT NULL) GROUP BY movie_id, mu
"""

STREAM_TRENDING_MOVIES = f"""
WITH weeks AS (
    SELECT {day()} - back::INT AS window_start, movie_id, count(*) AS n, avg(rating) AS avg_rating
    FROM {_DISTINCT_EVENTS}, range(7) AS days(back)
    WHERE movie_id IS NOT NULL AND abs(received_ts::HUGEINT - ts) <= 86400 GROUP BY ALL)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY n DESC, movie_id))::INT AS place,
       movie_id, n, avg_rating
FROM weeks QUALIFY place <= 10
"""

STREAM_RATING_SESSIONS = f"""
WITH gaps AS (
    SELECT *, ts::HUGEINT - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800 AS after_break
    FROM {_DISTINCT_EVENTS} WHERE user_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM gaps)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_events, avg(rating) AS avg_rating
FROM numbered GROUP BY user_id, session
"""

STREAM_SCORE_REQUESTS = f"""
WITH {MODEL_CTES}
SELECT request_id, pred, {HALF_STARS} AS prediction,
       user_n IS NOT NULL AS known_user, movie_n IS NOT NULL AS known_movie
FROM {REQUEST_PREDICTIONS}
"""

STREAM_DAILY_RMSE = f"""
WITH {MODEL_CTES}
SELECT {day()} AS rating_day, count(*) AS n, count(*) FILTER (received_ts::HUGEINT - ts > 86400) AS n_late,
       {RMSE} AS rmse, rmse < 0.8649 AS meets_target
FROM {with_predictions("fit", with_movie_features(f"(FROM {_DISTINCT_EVENTS} WHERE {IS_VALID_RATING})"))} WHERE rating_year IS NOT NULL GROUP BY rating_day
"""

STREAM_REQUEST_OUTCOMES = f"""
SELECT request_id, event_id, rating, e.ts - r.ts AS wait_seconds
FROM score_requests AS r LEFT JOIN {_DISTINCT_EVENTS} AS e
ON r.user_id = e.user_id AND r.movie_id = e.movie_id AND e.ts::HUGEINT - r.ts BETWEEN 0 AND 86400
"""

STREAM_SILENT_USERS = f"""
SELECT user_id, delivered_ts AS last_active_ts, (sum(count(*)) OVER in_order)::BIGINT AS n_events,
       lead(delivered_ts) OVER in_order AS returned_ts
FROM {DEDUPLICATED_EVENTS} GROUP BY user_id, delivered_ts WINDOW in_order AS (PARTITION BY user_id ORDER BY delivered_ts)
QUALIFY coalesce(returned_ts, (SELECT max(delivered_ts) FROM feed_deliveries))::HUGEINT - last_active_ts > 604800
"""

STREAM_CURRENT_RATINGS_REPLAY = f"""
SELECT user_id, movie_id, rating, ts, event_id, delivered_ts,
       count(*) OVER pair AS n_events, (sum(copies) OVER pair)::BIGINT AS n_copies
FROM {DEDUPLICATED_EVENTS} WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC, event_id) = 1
"""

_RETRAIN_PERIOD_INDEX = "(greatest(delivered_ts, 1609459200) - 1609459200) // 604800"

# All model versions are fitted in one query, each on its own copy of the rows delivered before its period.
STREAM_RETRAIN_AND_SERVE_VERSIONS = f"""
WITH asked AS MATERIALIZED {with_movie_features(f"(SELECT *, {_RETRAIN_PERIOD_INDEX} AS version FROM request_deliveries)")},
log AS (
    SELECT user_id, movie_id, rating, ts, -1 AS period FROM ratings
    UNION ALL SELECT user_id, movie_id, rating, ts, {_RETRAIN_PERIOD_INDEX} FROM feed_deliveries),
clean AS (
    FROM log JOIN (SELECT DISTINCT version FROM asked) ON period < version WHERE {IS_VALID_RATING}
    QUALIFY row_number() OVER (PARTITION BY version, user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1),
with_mean AS (SELECT *, avg(rating) OVER (PARTITION BY version) AS mu FROM {with_movie_features("clean")}),
with_movie AS (
    SELECT *, sum(rating - mu) OVER w / (count(*) OVER w + 2.5) AS movie_bias
    FROM with_mean WINDOW w AS (PARTITION BY version, movie_id)),
train AS MATERIALIZED (
    SELECT *, sum(rating - mu - movie_bias) OVER w / (count(*) OVER w + 4.5) AS user_bias,
           rating - mu - movie_bias - user_bias AS residual
    FROM with_movie WINDOW w AS (PARTITION BY version, user_id)),
tastes AS MATERIALIZED (
    SELECT *, sum(residual) OVER w / (count(*) OVER w + 15) AS genre_bias
    FROM (SELECT version, user_id, movie_id, age, residual, unnest(genre_list) AS genre FROM train)
    WINDOW w AS (PARTITION BY version, user_id, genre)),
ages AS (
    SELECT version, age, sum(remainder) / (count(*) + 20) AS recency_bias
    FROM (SELECT version, user_id, movie_id, age, avg(residual - genre_bias) AS remainder FROM tastes GROUP BY ALL)
    GROUP BY ALL),
genre_terms AS (
    SELECT request_id, avg(genre_bias) AS genre_term FROM (SELECT *, unnest(genre_list) AS genre FROM asked) AS r
    JOIN (SELECT DISTINCT version, user_id, genre, genre_bias FROM tastes) AS t
    ON r.version = t.version AND r.user_id = t.user_id AND r.genre IS NOT DISTINCT FROM t.genre GROUP BY ALL)
SELECT request_id, r.version, coalesce(n, 0) AS train_rows,
       mu + coalesce(movie_bias, 0) + coalesce(user_bias, 0) + coalesce(genre_term, 0) + coalesce(recency_bias, 0)
       AS pred
FROM asked AS r LEFT JOIN (SELECT version, mu, count(*) AS n FROM train GROUP BY ALL) USING (version)
LEFT JOIN (SELECT DISTINCT version, movie_id, movie_bias FROM train) USING (version, movie_id)
LEFT JOIN (SELECT DISTINCT version, user_id, user_bias FROM train) USING (version, user_id)
LEFT JOIN genre_terms USING (request_id)
LEFT JOIN ages AS a ON r.version = a.version AND r.age IS NOT DISTINCT FROM a.age
"""
