"""DuckDB SQL reference queries for the as-of joins. Each request is compared with every row sharing its join key."""

from halfstar.plans.common_sql import DEDUPLICATED_EVENTS

RATINGS_KNOWN_AT_REQUEST = f"""
WITH known AS MATERIALIZED (
    SELECT request_id, r.movie_id AS asked_movie, r.delivered_ts AS asked_ts, e.*
    FROM request_deliveries AS r LEFT JOIN {DEDUPLICATED_EVENTS} AS e
    ON r.user_id = e.user_id AND e.delivered_ts < r.delivered_ts),
own AS (
    SELECT request_id, rating AS own_rating FROM known WHERE movie_id = asked_movie
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1)
SELECT request_id, count(event_id) OVER (PARTITION BY request_id) AS n_known, event_id AS last_event_id,
       movie_id AS last_movie_id, rating AS last_rating, asked_ts - delivered_ts AS idle_seconds, own_rating
FROM known LEFT JOIN own USING (request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY delivered_ts DESC, delivery_id DESC) = 1
"""

NEXT_RATING_AFTER_REQUEST = f"""
SELECT request_id, event_id, e.movie_id, rating, e.delivered_ts - r.delivered_ts AS wait_seconds
FROM request_deliveries AS r LEFT JOIN {DEDUPLICATED_EVENTS} AS e
ON r.user_id = e.user_id AND e.delivered_ts::HUGEINT - r.delivered_ts BETWEEN 0 AND 86400
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY e.delivered_ts, delivery_id) = 1
"""

CATALOGUE_AT_REQUEST = """
SELECT request_id, update_id, coalesce(NOT withdrawn, m.movie_id IS NOT NULL) AS listed,
       CASE WHEN update_id IS NULL THEN m.title WHEN listed THEN u.title END AS title,
       CASE WHEN update_id IS NULL THEN m.genres WHEN listed THEN u.genres END AS genres
FROM request_deliveries AS r LEFT JOIN movies AS m ON r.movie_id = m.movie_id
LEFT JOIN movie_updates AS u ON r.movie_id = u.movie_id AND changed_ts <= delivered_ts
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_ts DESC, update_id DESC) = 1
"""
