"""DuckDB SQL reference queries for the data preparation plans."""

from halfstar.plans.common_sql import (
    RATING_IN_RANGE,
    TRAIN_HOLDOUT_CTES,
    clean,
    covered,
    with_movie_features,
    repaired_split_ctes,
    stratified_split_ctes,
    tuning_split_ctes,
)

FIRST_MILLION_RATINGS = (
    f"(FROM {clean('ratings')} ORDER BY user_id, movie_id LIMIT 1000000)"
)

CLEAN_RATINGS = f"SELECT * FROM {clean('ratings')}"

AUDIT_RATINGS = f"""
SELECT count(*) AS n_rows,
       count(*) FILTER (user_id IS NULL OR movie_id IS NULL) AS missing_id,
       count(*) FILTER (rating IS NULL OR isnan(rating)) AS missing_rating,
       count(*) FILTER (ts IS NULL) AS missing_ts,
       count(*) FILTER (NOT isnan(rating) AND NOT {RATING_IN_RANGE}) AS off_scale,
       count(*) FILTER ({RATING_IN_RANGE} AND rating * 2 <> floor(rating * 2)) AS off_step,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_rows,
       (SELECT count(*) FROM (
            SELECT 1 FROM (SELECT DISTINCT * FROM ratings) WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
            GROUP BY user_id, movie_id HAVING count(*) > 1)) AS conflicting_pairs,
       count(*) FILTER (movie_id IS NOT NULL AND NOT listed) AS unknown_movie,
       count(*) FILTER (listed AND release_year IS NULL) AS no_release_year,
       count(*) FILTER (rating_year < release_year) AS before_release
FROM (SELECT *, movie_id IN (SELECT movie_id FROM movies) AS listed FROM {with_movie_features("ratings")})
"""

HOLDOUT_OVERLAP = """
SELECT *, CASE WHEN EXISTS (FROM ratings AS r
                            WHERE r.user_id IS NOT DISTINCT FROM h.user_id
                              AND r.movie_id IS NOT DISTINCT FROM h.movie_id
                              AND r.rating IS NOT DISTINCT FROM h.rating AND r.ts IS NOT DISTINCT FROM h.ts) THEN 'copy'
               WHEN EXISTS (FROM ratings AS r WHERE r.user_id = h.user_id AND r.movie_id = h.movie_id) THEN 'same_pair'
               ELSE 'new' END AS overlap
FROM holdout_ratings AS h
"""

TIME_FEATURES = f"""
SELECT user_id, movie_id, rating, ts, title, release_year, rating_year, age AS years_since_release
FROM {with_movie_features("ratings")}
"""

EXPLODE_GENRES = """
SELECT user_id, movie_id, rating, ts, CASE WHEN genre IS NOT NULL THEN place::INT END AS genre_no, genre
FROM (SELECT *, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS genre
      FROM (SELECT r.*, coalesce(string_split(genres, '|'), [NULL]) AS tokens
            FROM ratings AS r LEFT JOIN movies USING (movie_id)))
"""

STRATIFIED_SPLIT = f"""
WITH {stratified_split_ctes("split", clean("ratings"), 1)}
SELECT user_id, movie_id, rating, stratum, CASE WHEN selected THEN 'holdout' ELSE 'train' END AS side FROM split
"""

HOLDOUT_WITH_REPAIR = f"""
WITH {repaired_split_ctes("split", clean("ratings"))}
SELECT user_id, movie_id, rating, side, returned FROM split
"""

COVERAGE_FILTER = f"""
WITH {TRAIN_HOLDOUT_CTES}
SELECT user_id, movie_id, rating, ts, age AS years_since_release FROM {covered("holdout", "train")}
"""

TUNING_SUBSET = f"""
WITH {tuning_split_ctes(FIRST_MILLION_RATINGS)}
SELECT user_id, movie_id, rating, age AS years_since_release, 'train' AS side FROM inner_train
UNION ALL
SELECT user_id, movie_id, rating, age, 'test' FROM inner_test
"""
