"""Descriptive statistics for the report's charts.

The functions take already filtered ratings and aggregate them by movie before any join, so they
cost one scan and popular movies do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    count_distinct,
    format_string,
    length,
    row_number,
    stddev_pop,
    substring,
    when,
)

from halfstar.functions.dates import AGE_COLUMN
from halfstar.functions.numbers import shrink_to_zero
from halfstar.operators.features import totals_by_movie_and_year
from halfstar.operators.joins import lookup_join, stack
from halfstar.operators.smoothing import with_loess_trend
from halfstar.sources.scratch import store

# Report conventions: the maximum axis label length and the vertical offset of the age chart.
MAX_LABEL_LENGTH = 25
AGE_CHART_OFFSET = 0.1

SCREENED_KEYS = ("release_year", "rating_year", "title", "genres")


def _count_and_mean(offset: float = 0.0) -> list[Column]:
    return [
        F.sum("n").alias("n"),
        (F.sum("total") / F.sum("n") + offset).alias("avg_rating"),
    ]


def global_mean(ratings: DataFrame) -> Column:
    """Return the global mean rating as a scalar subquery."""
    return ratings.agg(avg("rating")).scalar()


def chart_label(title: Column | str) -> Column:
    """Truncate a title for use as an axis label."""
    return substring(title, 1, MAX_LABEL_LENGTH)


def filter_chart_movies(movies: DataFrame, titles: DataFrame, chart: str) -> DataFrame:
    """Keep movies whose title exactly matches one that an analyst listed for ``chart``."""
    return movies.join(
        titles.filter(col("chart") == chart), "title", "left_semi"
    ).select(*movies.columns)


def summarise_ratings(ratings: DataFrame) -> DataFrame:
    """Return a single summary row with counts, the mean rating, rating and timestamp ranges, and a caption."""
    mu = avg("rating")
    return ratings.agg(
        count("*").alias("n"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        mu.alias("mu"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        when(mu.isNotNull(), format_string("Mean rating: %.3f", bround(mu, 3))).alias(
            "caption"
        ),
    )


def _filter_by_movies(ratings: DataFrame, selected_movies: DataFrame) -> DataFrame:
    return lookup_join(
        ratings, store(selected_movies.select("movie_id")), "movie_id", "left_semi"
    )


def rank_titles(
    ratings: DataFrame, selected_movies: DataFrame, order_by: str
) -> DataFrame:
    """Return ``n`` and ``avg_rating`` per selected title, with its ascending rank (``place``) by one of the two.

    Movies that share a title are aggregated together. The single-partition window ranks only one chart's titles.
    """
    totals = (
        _filter_by_movies(ratings, selected_movies)
        .groupBy("movie_id")
        .agg(count("*").alias("n"), F.sum("rating").alias("total"))
    )
    means = (
        totals.join(selected_movies, "movie_id")
        .groupBy("title")
        .agg(*_count_and_mean())
    )
    return means.withColumn(
        "place", row_number().over(Window.orderBy(order_by, "title"))
    )


def title_averages(ratings: DataFrame, selected_movies: DataFrame) -> DataFrame:
    """Return the mean rating and axis label of each selected title, ranked lowest first."""
    ranked = rank_titles(ratings, selected_movies, "avg_rating")
    return ranked.select(
        "title", chart_label("title").alias("label"), "avg_rating", "place"
    )


def age_profile(
    ratings: DataFrame, movies: DataFrame, offset: float = AGE_CHART_OFFSET
) -> DataFrame:
    """Return ``n``, the mean rating plus ``offset``, and the global mean ``mu`` for each age bucket."""
    totals = totals_by_movie_and_year(ratings, movies)
    by_age = totals.groupBy(AGE_COLUMN).agg(
        *_count_and_mean(offset), F.sum("total").alias("total")
    )
    # Every rating falls into one of a few buckets, so the global mean needs no second scan.
    global_window = Window.partitionBy()
    return by_age.withColumn(
        "mu", F.sum("total").over(global_window) / F.sum("n").over(global_window)
    ).drop("total")


def title_age_profile(ratings: DataFrame, selected_movies: DataFrame) -> DataFrame:
    """Return ``n``, the mean rating, and the global mean ``mu`` for each selected title and age bucket."""
    totals = totals_by_movie_and_year(
        _filter_by_movies(ratings, selected_movies), selected_movies
    )
    return (
        totals.groupBy("title", AGE_COLUMN)
        .agg(*_count_and_mean())
        .withColumn("mu", global_mean(ratings))
    )


def fit_trend_lines(overall: DataFrame, by_title: DataFrame) -> DataFrame:
    """Fit a LOESS trend to each title's profile and to the overall ``age_profile``, which gets a null title."""
    return with_loess_trend(
        stack(by_title, overall), ["title"], AGE_COLUMN, "avg_rating"
    )


def fit_ageing_curves(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each movie's mean rating and LOESS trend by ``age`` in years, without bucketing."""
    points = totals_by_movie_and_year(ratings, movies).select(
        "movie_id",
        (col("rating_year") - col("release_year")).alias("age"),
        (col("total") / col("n")).alias("avg_rating"),
    )
    return with_loess_trend(points, ["movie_id"], "age", "avg_rating")


def extremes_by_popularity(ratings: DataFrame) -> DataFrame:
    """Summarise the movies' mean ratings by ``band``, the rating count rounded down to a power of two."""
    movie_stats = ratings.groupBy("movie_id").agg(
        count("*").alias("n"), avg("rating").alias("mean")
    )
    band = F.pow(2, length(F.bin("n")) - 1).cast("long")
    return movie_stats.groupBy(band.alias("band")).agg(
        count("*").alias("n_movies"),
        F.sum("n").alias("n_ratings"),
        avg("mean").alias("avg_mean"),
        F.min("mean").alias("min_mean"),
        F.max("mean").alias("max_mean"),
        stddev_pop("mean").alias("sd_mean"),
    )


def screen_effects(
    ratings: DataFrame,
    movies: DataFrame,
    penalty: float,
    keys: Sequence[str] = SCREENED_KEYS,
) -> DataFrame:
    """Compute the regularized mean residual for each value of each key in a single scan.

    A key can be any catalogue column, 'release_year', 'rating_year' or 'years_since_release'.
    """
    key_cols = [col(key).cast("string").alias(key) for key in keys]
    unpivoted = totals_by_movie_and_year(ratings, movies).unpivot(
        ["n", "total"], key_cols, "key_name", "key_value"
    )
    groups = unpivoted.groupBy("key_name", "key_value").agg(*_count_and_mean())
    bias = shrink_to_zero(
        col("n") * (col("avg_rating") - global_mean(ratings)), col("n"), penalty
    )
    return groups.select("key_name", "key_value", "n", bias.alias("bias"))
