"""DuckDB SQL reference queries for the exact recommendation plans. Every candidate is scored."""

from halfstar.plans.common_sql import (
    MODEL_CTES,
    TRAIN_HOLDOUT_CTES,
    explode_by_genre,
    clean,
    with_movie_features,
    fit_model_ctes,
    recency,
    with_biases,
)
from halfstar.plans.ingestion_sql import MERGE_MOVIE_UPDATES

TOP_MOVIES_PER_GENRE = f"""
WITH {MODEL_CTES},
listed AS (
    SELECT movie_id, title, movie_n AS n, mu + movie_bias AS score,
           unnest(list_distinct(string_split(genres, '|'))) AS genre
    FROM fit_movies JOIN movies USING (movie_id), fit_mean)
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id))::INT AS place,
       movie_id, title, n, score
FROM listed QUALIFY place <= 10
"""


def _top_ten_query(ratings: str, movies: str) -> str:
    return f"""
WITH train AS MATERIALIZED {with_movie_features(ratings, movies)}, {fit_model_ctes("fit", "train")},
offers AS MATERIALIZED (
    SELECT movie_id, genre_list, coalesce(movie_bias, 0) + coalesce(bias, 0) AS appeal
    FROM {with_movie_features(f"(SELECT movie_id, epoch(DATE '2021-01-01')::BIGINT AS ts FROM {movies})", movies)} AS o
    LEFT JOIN fit_movies USING (movie_id)
    LEFT JOIN {recency("fit", "documented")} AS a ON o.age IS NOT DISTINCT FROM a.age),
tastes AS (
    SELECT user_id, movie_id, avg(genre_bias) AS taste
    FROM {explode_by_genre("offers")} AS o JOIN fit_genres AS g ON o.genre IS NOT DISTINCT FROM g.genre GROUP BY ALL),
candidates AS (
    SELECT user_id, movie_id, mu + appeal + user_bias + coalesce(taste, 0) AS pred
    FROM fit_users CROSS JOIN offers CROSS JOIN fit_mean
    LEFT JOIN tastes USING (user_id, movie_id) ANTI JOIN train USING (user_id, movie_id))
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(pred, 9) DESC, movie_id))::INT AS place,
       movie_id, pred
FROM candidates QUALIFY place <= 10
"""


RECOMMEND_UNSEEN_MOVIES = _top_ten_query(clean("ratings"), "movies")

PUBLISH_RECOMMENDATION_CHANGES = f"""
WITH rated AS MATERIALIZED {clean("(FROM ratings UNION ALL BY NAME FROM rating_feed)")},
catalogue AS MATERIALIZED ({MERGE_MOVIE_UPDATES}),
old_lists AS ({RECOMMEND_UNSEEN_MOVIES}),
new_lists AS ({_top_ten_query("rated", "catalogue")})
SELECT user_id, movie_id, o.place AS old_place, n.place AS new_place, n.pred,
       CASE WHEN o.place = n.place THEN 'kept' WHEN o.place <> n.place THEN 'moved' WHEN o.place IS NULL THEN 'added'
            WHEN movie_id NOT IN (SELECT movie_id FROM catalogue) THEN 'withdrawn'
            WHEN rating IS NOT NULL THEN 'rated' ELSE 'outranked' END AS change
FROM old_lists AS o FULL JOIN new_lists AS n USING (user_id, movie_id) LEFT JOIN rated USING (user_id, movie_id)
"""

EVALUATE_RECOMMENDATIONS = f"""
WITH {TRAIN_HOLDOUT_CTES},
unseen AS MATERIALIZED (
    SELECT user_id, movie_id, coalesce(n, 0) AS n FROM (SELECT DISTINCT user_id FROM train) CROSS JOIN movies
    LEFT JOIN (SELECT movie_id, count(*) AS n FROM train GROUP BY ALL) USING (movie_id)
    ANTI JOIN train USING (user_id, movie_id)),
lists AS MATERIALIZED (
    SELECT 'model' AS method, user_id, place, movie_id FROM ({RECOMMEND_UNSEEN_MOVIES})
    UNION ALL
    SELECT 'popular', user_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id) AS place, movie_id
    FROM unseen QUALIFY place <= 10),
methods(method) AS (VALUES ('model'), ('popular')),
judged AS (
    SELECT method, user_id, count(*) AS relevant, count(place) AS hits, coalesce(1 / min(place), 0) AS reciprocal
    FROM (FROM holdout SEMI JOIN unseen USING (user_id, movie_id) WHERE rating >= 4) CROSS JOIN methods
    LEFT JOIN lists USING (method, user_id, movie_id) GROUP BY method, user_id)
SELECT method, count(user_id) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       (SELECT count(DISTINCT movie_id) FROM lists WHERE lists.method = methods.method) AS n_movies,
       avg(hits / 10) AS precision_at_10, avg(hits / relevant) AS recall_at_10, avg(reciprocal) AS mrr
FROM methods LEFT JOIN judged USING (method) GROUP BY methods.method
"""

_SIMILARITY_CTES = f"""{MODEL_CTES},
vectors AS MATERIALIZED (
    SELECT user_id, movie_id, residual, sqrt(sum(residual ** 2) OVER (PARTITION BY movie_id)) AS length
    FROM {with_biases("fit", "train")}),
cosines AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_common,
           sum(a.residual * b.residual / (a.length * b.length)) AS similarity
    FROM vectors AS a JOIN vectors AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    WHERE a.length > 0 AND b.length > 0 GROUP BY ALL),
alike AS MATERIALIZED (
    SELECT movie_id,
           (row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, other_movie_id))::INT AS place,
           other_movie_id, n_common, similarity
    FROM cosines WHERE n_common >= 3 AND round(similarity, 9) > 0 QUALIFY place <= 10)"""

SIMILAR_MOVIES = f"WITH {_SIMILARITY_CTES} SELECT * FROM alike"

NEIGHBOUR_PREDICTIONS = f"""
WITH {_SIMILARITY_CTES},
corrections AS (
    SELECT h.user_id, h.movie_id, count(*) AS n, sum(similarity * residual) / (sum(similarity) + 1) AS correction
    FROM holdout AS h JOIN alike AS s ON h.movie_id = s.movie_id
    JOIN vectors AS v ON v.user_id = h.user_id AND v.movie_id = s.other_movie_id GROUP BY ALL)
SELECT user_id, movie_id, rating, coalesce(n, 0)::INT AS n_neighbours,
       mu + movie_bias + user_bias + coalesce(correction, 0) AS pred
FROM {with_biases("fit", "holdout")} LEFT JOIN corrections USING (user_id, movie_id)
"""
