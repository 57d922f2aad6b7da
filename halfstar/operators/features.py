"""Enrich ratings with catalogue features: title, genres, release year and movie age."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode_outer

from halfstar.functions.dates import AGE_COLUMN, age_bucket, release_year, utc_year
from halfstar.functions.genres import distinct_genres, split_genres
from halfstar.operators.joins import lookup_join


def extract_movie_features(movies: DataFrame) -> DataFrame:
    """Return each movie's array of distinct ``genres`` and its ``release_year``.

    Titles and genre lists are parsed here once per movie rather than once per rating.
    """
    return movies.select(
        "movie_id",
        distinct_genres("genres").alias("genres"),
        release_year(col("title")).alias("release_year"),
    )


def age_bucket_at_rating() -> Column:
    """Return the movie's age bucket at rating time. Requires the ``ts`` and ``release_year`` columns."""
    return age_bucket(utc_year(col("ts")), col("release_year"))


def with_age(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``years_since_release``; null if the movie, release year or timestamp is unknown."""
    with_release_year = lookup_join(
        ratings, extract_movie_features(movies).drop("genres"), "movie_id"
    )
    return with_release_year.select(
        *ratings.columns, age_bucket_at_rating().alias(AGE_COLUMN)
    )


def with_time_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title``, ``release_year``, ``rating_year`` and ``years_since_release`` to every row."""
    titles = movies.select(
        "movie_id", "title", release_year(col("title")).alias("release_year")
    )
    return lookup_join(ratings, titles, "movie_id").select(
        *ratings.columns,
        "title",
        "release_year",
        utc_year(col("ts")).alias("rating_year"),
        age_bucket_at_rating().alias(AGE_COLUMN),
    )


def with_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` and ``genres``; null for movies missing from the catalogue."""
    return lookup_join(ratings, movies, "movie_id").select(
        *ratings.columns, "title", "genres"
    )


def explode_genre_tokens(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Explode each rating into one row per genre token, numbered from 1. Ratings without genres are kept."""
    genre_tokens = movies.select("movie_id", split_genres("genres").alias("tokens"))
    token_cols = posexplode_outer("tokens").alias("genre_no", "genre")
    exploded = lookup_join(ratings, genre_tokens, "movie_id").select(
        *ratings.columns, token_cols
    )
    return exploded.withColumn("genre_no", col("genre_no") + 1)


def totals_by_movie_and_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating count ``n`` and sum ``total`` per movie and ``rating_year``, with catalogue attributes.

    This is the base aggregate for reports. Aggregating first leaves a few rows per movie, so the join has no hot key.
    ``listed`` is null for movies missing from the catalogue.
    """
    totals = ratings.groupBy("movie_id", utc_year(col("ts")).alias("rating_year")).agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    catalogue = movies.withColumns(
        {"release_year": release_year(col("title")), "listed": lit(True)}
    )
    joined = totals.join(catalogue, "movie_id", "left")
    return joined.withColumn(
        AGE_COLUMN, age_bucket(col("rating_year"), col("release_year"))
    )
