"""DuckDB SQL equivalents of the ingestion queries, except those that read zip archives, which SQL cannot do."""

from halfstar.plans.common_sql import clean, repaired_split_ctes


def _parse_integer(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, ' *-?[0-9]+ *') THEN try_cast(trim({field}) AS BIGINT) END"


def text_file_lines(table: str) -> str:
    """Return a subquery that splits the table's values into text file lines, with an order-preserving ``line_id``."""
    return rf"""(
        SELECT [line_id, generate_subscripts(parts, 1)] AS line_id, unnest(parts) AS line
        FROM (SELECT line_id, regexp_split_to_array(line || chr(10), '\r\n|\r|\n')[:-2] AS parts FROM {table}))"""


def parsed_ratings(lines: str) -> str:
    """Return a subquery that parses each four-field line into typed rating columns."""
    return rf"""(
        SELECT line_id, {_parse_integer("f[1]")} AS user_id, {_parse_integer("f[2]")} AS movie_id,
               CASE WHEN regexp_full_match(f[3], ' *-?[0-9]+(\.[0-9]+)? *') THEN trim(f[3])::DOUBLE END AS rating,
               {_parse_integer("f[4]")} AS ts
        FROM (SELECT line_id, string_split(line, '::') AS f FROM {lines}) WHERE len(f) = 4)"""


def parsed_movies(lines: str) -> str:
    """Return a subquery that parses each line into typed movie columns."""
    return f"""(
        SELECT line_id, {_parse_integer("f[1]")} AS movie_id, coalesce(f[2], '') AS title,
               coalesce(array_to_string(f[3:], '::'), '') AS genres
        FROM (SELECT line_id, string_split(line, '::') AS f FROM {lines}))"""


LINES_SPLIT_CTES = f"""
    catalogue AS MATERIALIZED (
        FROM {parsed_movies("movie_lines")} WHERE movie_id IS NOT NULL
        QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id)),
    {repaired_split_ctes("split", clean(parsed_ratings("rating_lines")))}"""

_RATINGS_WITH_FEED = clean(
    "(FROM ratings UNION ALL SELECT user_id, movie_id, rating, ts FROM rating_feed)"
)

INGEST_RATING_LINES = f"SELECT * FROM {parsed_ratings('rating_lines')}"

INGEST_MOVIE_LINES = f"SELECT * FROM {parsed_movies('movie_lines')}"

INGEST_PLAIN_FILES = f"""
SELECT user_id, movie_id, rating, ts, title, genres FROM {parsed_ratings(text_file_lines("rating_lines"))}
LEFT JOIN (SELECT DISTINCT ON (movie_id) movie_id, title, genres FROM {parsed_movies(text_file_lines("movie_lines"))}
           ORDER BY line_id DESC) USING (movie_id)
"""

PREPARE_SNAPSHOT = f"""
WITH {LINES_SPLIT_CTES}
SELECT user_id, movie_id, rating, ts, title, genres, side FROM split LEFT JOIN catalogue USING (movie_id)
"""

MERGE_RATING_FEED = f"""
SELECT new.*, CASE WHEN old.user_id IS NULL THEN 'inserted'
                   WHEN old.rating = new.rating AND old.ts IS NOT DISTINCT FROM new.ts THEN 'kept'
                   ELSE 'updated' END AS outcome
FROM {_RATINGS_WITH_FEED} AS new
LEFT JOIN {clean("ratings")} AS old ON old.user_id = new.user_id AND old.movie_id = new.movie_id
"""

MERGE_MOVIE_UPDATES = """
WITH deciding AS (
    FROM movie_updates WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_ts DESC, update_id DESC) = 1)
SELECT movie_id, title, genres, update_id FROM deciding WHERE NOT withdrawn
UNION ALL
SELECT movie_id, title, genres, NULL FROM movies ANTI JOIN deciding USING (movie_id)
"""

REFRESH_MOVIE_BIAS = f"""
WITH old_rows AS {clean("ratings")}, new_rows AS {_RATINGS_WITH_FEED},
old AS (SELECT movie_id, count(*) AS n, sum(rating - (SELECT avg(rating) FROM old_rows)) / (count(*) + 2.5) AS bias
        FROM old_rows GROUP BY movie_id),
new AS (SELECT movie_id, count(*) AS n, sum(rating - (SELECT avg(rating) FROM new_rows)) / (count(*) + 2.5) AS bias
        FROM new_rows GROUP BY movie_id)
SELECT movie_id, coalesce(old.n, 0) AS old_n, old.bias AS old_bias, new.n AS new_n, new.bias AS new_bias
FROM new LEFT JOIN old USING (movie_id)
"""
