"""Shared DuckDB SQL for the reference queries: cleaning, train/test splits and row-level model fitting.

Each function returns either a single expression or common table expressions (CTEs) for a ``WITH`` clause.
"""

PENALTY_GRID = "(SELECT i * 0.5::DOUBLE AS penalty FROM range(41) AS steps(i))"
RATING_IN_RANGE = "rating BETWEEN 0.5 AND 5"
IS_VALID_RATING = f"user_id IS NOT NULL AND movie_id IS NOT NULL AND {RATING_IN_RANGE}"
PREDICTION_COLUMNS = "user_id, movie_id, rating, movie_bias, user_bias, user_genre_bias, recency_bias, pred"
RMSE = "sqrt(avg((rating - pred) ** 2))"
DEDUPLICATED_EVENTS = f"""(
    FROM (SELECT *, count(*) OVER (PARTITION BY event_id) - 1 AS copies FROM feed_deliveries
          QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivered_ts, delivery_id) = 1)
    WHERE {IS_VALID_RATING})"""


def clean(source: str) -> str:
    """Return a subquery that selects the latest valid rating per user and movie."""
    return f"""(
        SELECT user_id, movie_id, rating, ts FROM {source} WHERE {IS_VALID_RATING}
        QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1)"""


def day(ts: str = "ts") -> str:
    """Return an expression that converts epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    return f"CASE WHEN {ts} BETWEEN -62135596800 AND 253402300799 THEN DATE '1970-01-01' + floor({ts} / 86400)::INT END"


def draw(seed: int) -> str:
    """Return an expression for the seeded hash of a row's user and movie IDs."""
    return f"md5(concat('{seed}:', user_id, ':', movie_id))"


def with_movie_features(source: str, movies: str = "movies") -> str:
    """Return a subquery that enriches ``source`` with title, genres, release year, rating year and age bucket."""
    return f"""(
        SELECT r.*, title, genres,
               CASE WHEN genres IS NULL THEN [NULL] ELSE list_distinct(string_split(genres, '|')) END AS genre_list,
               nullif(regexp_extract(right(title, 6), '[0-9]+'), '')::INT AS release_year,
               year({day()})::INT AS rating_year,
               (round((rating_year - release_year) / 5) * 5)::INT AS age
        FROM {source} AS r LEFT JOIN {movies} AS m ON r.movie_id = m.movie_id)"""


def stratified_split_ctes(name: str, source: str, seed: int) -> str:
    """Return CTEs defining ``name``, which adds ``stratum`` and the ``selected`` flag to ``source``."""
    return f"""
    {name}_cuts AS MATERIALIZED (
        SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS cut FROM {source}),
    {name} AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY {draw(seed)}, user_id, movie_id)
                  <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS selected
        FROM (SELECT *, greatest(1, (SELECT count(*) FROM {name}_cuts WHERE cut < rating))::INT AS stratum
              FROM {source}))"""


def repaired_split_ctes(name: str, source: str) -> str:
    """Return CTEs defining ``name``, which adds ``side`` and flags rows reassigned to training as ``returned``."""
    return f"""{stratified_split_ctes(f"{name}_drawn", source, 1)},
    {name} AS MATERIALIZED (
        SELECT user_id, movie_id, rating, ts,
               CASE WHEN selected AND known THEN 'holdout' ELSE 'train' END AS side, selected AND NOT known AS returned
        FROM (SELECT *, user_id IN (SELECT user_id FROM {name}_drawn WHERE NOT selected)
                        AND movie_id IN (SELECT movie_id FROM {name}_drawn WHERE NOT selected) AS known
              FROM {name}_drawn))"""


def seen(test: str, train: str) -> str:
    """Return a subquery that selects the test rows whose user and movie appear in training."""
    return f"""(
        FROM {test} WHERE user_id IN (SELECT user_id FROM {train}) AND movie_id IN (SELECT movie_id FROM {train}))"""


def covered(test: str, train: str) -> str:
    """Like ``seen``, but the age bucket must also appear in training. Both inputs need movie features."""
    return f"""(
        FROM {seen(test, train)} AS t
        SEMI JOIN (SELECT DISTINCT age FROM {train}) AS a ON t.age IS NOT DISTINCT FROM a.age)"""


def tuning_split_ctes(source: str, movies: str = "movies") -> str:
    """Return CTEs defining the tuning split, ``inner_train`` and ``inner_test``, with movie features."""
    splits = {
        predicate: with_movie_features(
            f"(SELECT user_id, movie_id, rating, ts FROM inner_split WHERE {predicate})",
            movies,
        )
        for predicate in ("selected", "NOT selected")
    }
    return f"""{stratified_split_ctes("inner_split", source, 2)},
    inner_train AS MATERIALIZED {splits["NOT selected"]},
    inner_test AS MATERIALIZED {covered(splits["selected"], "inner_train")}"""


def movie_stage(fit: str, train: str, penalty: str) -> str:
    """Return the ``<fit>_mean`` and ``<fit>_movies`` CTEs, fitted on training rows with movie features."""
    return f"""
    {fit}_mean AS MATERIALIZED (SELECT avg(rating) AS mu, count(*) AS train_rows FROM {train}),
    {fit}_movies AS MATERIALIZED (
        SELECT movie_id, count(*) AS movie_n, avg(rating) AS movie_mean,
               sum(rating - mu) / (count(*) + {penalty}) AS movie_bias
        FROM {train}, {fit}_mean GROUP BY movie_id)"""


def user_stage(fit: str, train: str, penalty: str) -> str:
    """Return the ``<fit>_users`` CTE, which holds the user biases."""
    return f"""
    {fit}_users AS MATERIALIZED (
        SELECT user_id, count(*) AS user_n, sum(rating - mu - movie_bias) / (count(*) + {penalty}) AS user_bias
        FROM {train} JOIN {fit}_movies USING (movie_id), {fit}_mean GROUP BY user_id)"""


def with_biases(fit: str, source: str) -> str:
    """Return a subquery that adds the movie and user biases (0 if unknown) and the resulting ``residual``."""
    return f"""(
        SELECT r.*, mu, movie_n, user_n, coalesce(m.movie_bias, 0) AS movie_bias, coalesce(u.user_bias, 0) AS user_bias,
               rating - mu - coalesce(m.movie_bias, 0) - coalesce(u.user_bias, 0) AS residual
        FROM {source} AS r
        LEFT JOIN {fit}_movies AS m USING (movie_id) LEFT JOIN {fit}_users AS u USING (user_id), {fit}_mean)"""


def explode_by_genre(source: str) -> str:
    """Return a subquery that explodes ``genre_list`` into one row per ``genre``."""
    return f"(SELECT *, unnest(genre_list) AS genre FROM {source})"


def with_genre_terms(fit: str, source: str) -> str:
    """Like ``with_biases``, but also add the sum ``s`` and count ``k`` of known genre biases. Rows must be distinct."""
    return f"""(
        SELECT *, CASE WHEN k > 0 THEN s / k ELSE 0 END AS documented, (user_bias + s) / (k + 1) AS as_coded,
               (user_bias + s + documented) / (k + 2) AS as_coded_tuning
        FROM (SELECT r.* EXCLUDE (genre), coalesce(sum(genre_bias), 0) AS s, count(genre_bias)::INT AS k
              FROM {explode_by_genre(with_biases(fit, source))} AS r
              LEFT JOIN {fit}_genres AS g ON r.user_id = g.user_id AND r.genre IS NOT DISTINCT FROM g.genre
              GROUP BY ALL))"""


def genre_stage(fit: str, train: str, penalty: str) -> str:
    """Return the CTEs ``<fit>_genres`` (user-genre biases) and ``<fit>_rows`` (training rows with genre terms)."""
    return f"""
    {fit}_genres AS MATERIALIZED (
        SELECT user_id, genre, count(*) AS n, sum(residual) / (count(*) + {penalty}) AS genre_bias
        FROM {explode_by_genre(with_biases(fit, train))} GROUP BY user_id, genre),
    {fit}_rows AS MATERIALIZED {with_genre_terms(fit, train)}"""


def recency(fit: str, mode: str, penalty: str = "20") -> str:
    """Return a subquery that computes the recency bias per age bucket."""
    return f"""(
        SELECT age, count(*) AS n, sum(residual - {mode}) / (count(*) + {penalty}) AS bias
        FROM {fit}_rows GROUP BY age)"""


def fit_model_ctes(
    fit: str, train: str, movie: str = "2.5", user: str = "4.5", genre: str = "15"
) -> str:
    """Return the CTEs for the movie, user and genre stages, given the penalty for each."""
    return ",".join(
        [
            movie_stage(fit, train, movie),
            user_stage(fit, train, user),
            genre_stage(fit, train, genre),
        ]
    )


def with_predictions(
    fit: str, source: str, mode: str = "documented", penalty: str = "20"
) -> str:
    """Return a subquery that adds the four bias terms and ``pred``. Rows must be distinct and have movie features."""
    genre_term = (
        "documented"
        if mode == "documented"
        else "coalesce((bias + s) / (k + 1), documented)"
    )
    return f"""(
        SELECT r.*, {genre_term} AS user_genre_bias, coalesce(bias, 0) AS recency_bias,
               mu + movie_bias + user_bias + user_genre_bias + recency_bias AS pred
        FROM {with_genre_terms(fit, source)} AS r
        LEFT JOIN {recency(fit, mode, penalty)} AS a ON r.age IS NOT DISTINCT FROM a.age)"""


TRAIN_HOLDOUT_CTES = f"""
    train AS MATERIALIZED {with_movie_features(clean("ratings"))},
    holdout AS MATERIALIZED {with_movie_features(clean("holdout_ratings"))}"""
MODEL_CTES = f"{TRAIN_HOLDOUT_CTES}, {fit_model_ctes('fit', 'train')}"
SCORED_CTES = (
    f"{MODEL_CTES}, scored AS MATERIALIZED {with_predictions('fit', 'holdout')}"
)
IN_RANGE_RATINGS_CTE = f"counted AS MATERIALIZED {with_movie_features(f'(FROM ratings WHERE {RATING_IN_RANGE})')}"
REQUEST_PREDICTIONS = with_predictions(
    "fit", with_movie_features("(SELECT *, NULL::DOUBLE AS rating FROM score_requests)")
)
