"""Audience statistics: distinct users per genre, audience overlap, and the most frequently rated movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from halfstar.functions.dates import utc_year
from halfstar.operators.features import extract_movie_features
from halfstar.operators.joins import lookup_join, stack
from halfstar.sources.scratch import store

# A HyperLogLog sketch with 2**15 registers takes 16 kB and has a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15

# A theta sketch retains the 2**14 to 2**15 smallest user hashes, in at most 256 kB. It is exact until it is full.
# After that, an intersection has a standard error of at most 0.8% of the geometric mean of the two audience sizes.
_THETA_LG_NOM_ENTRIES = 14
_SKETCHES_PER_TILE_SIDE = 32


def estimate_raters_by_genre_and_year(
    ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the exact ``n_ratings`` and the approximate number of distinct ``raters`` per genre and year.

    Only fixed-size sketches are shuffled, regardless of how many users a genre has.
    """
    exploded = lookup_join(
        ratings, extract_movie_features(movies).drop("release_year"), "movie_id"
    ).select(
        "user_id",
        utc_year(col("ts")).alias("rating_year"),
        explode_outer("genres").alias("genre"),
    )
    raters = hll_sketch_estimate(hll_sketch_agg("user_id", _HLL_LG_CONFIG_K))
    return exploded.groupBy("genre", "rating_year").agg(
        count("*").alias("n_ratings"), raters.alias("raters")
    )


def build_audience_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Build a theta ``sketch`` of the users who rated each ``genre``, ignoring rows without a user or genre."""
    genres = extract_movie_features(movies).drop("release_year")
    joined = lookup_join(
        ratings.select("user_id", "movie_id").dropna(), genres, "movie_id", "inner"
    )
    sketch = theta_sketch_agg("user_id", _THETA_LG_NOM_ENTRIES).alias("sketch")
    return (
        joined.select("user_id", explode("genres").alias("genre"))
        .groupBy("genre")
        .agg(sketch)
    )


def merge_audience_sketches(*sketches: DataFrame) -> DataFrame:
    """Union sketches by genre, so stored sketches can be updated incrementally without rescanning old ratings."""
    return (
        stack(*sketches)
        .groupBy("genre")
        .agg(theta_union_agg("sketch", _THETA_LG_NOM_ENTRIES).alias("sketch"))
    )


def estimate_audience_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate ``users_a``, ``users_b`` and ``users_both`` for each genre pair with ``genre_a < genre_b``.

    The self-join is split into tiles of bounded size, regardless of the number of genres. It joins only
    sketches, never user-level rows.
    """
    estimates = store(
        sketches.select(
            "genre", "sketch", theta_sketch_estimate("sketch").alias("users")
        )
    )
    num_buckets = estimates.count() // _SKETCHES_PER_TILE_SIDE + 1
    bucket = pmod(F.hash("genre"), lit(num_buckets))
    all_buckets = explode(sequence(lit(0), lit(num_buckets - 1)))
    left = estimates.select("*", bucket, all_buckets).toDF(
        "genre_a", "sketch_a", "users_a", "row", "column"
    )
    right = estimates.select("*", bucket, all_buckets).toDF(
        "genre_b", "sketch_b", "users_b", "column", "row"
    )
    # Force a sort-merge join: Spark's size estimate ignores the replicated rows, so it could choose a broadcast.
    pairs = left.join(right.hint("merge"), ["row", "column"]).filter(
        col("genre_a") < col("genre_b")
    )
    overlap = least(
        theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b")),
        "users_a",
        "users_b",
    )
    return pairs.select(
        "genre_a", "genre_b", "users_a", "users_b", overlap.alias("users_both")
    )


def find_frequent_movies(ratings: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return movies with more than ``1 / inverse_support`` of the ``n_total`` rows that have a movie id.

    ``n_estimate`` is exact: counts are partially aggregated in each task, so a sketch would save very little.
    """
    counts = store(
        ratings.filter(isnotnull("movie_id"))
        .groupBy("movie_id")
        .agg(count("*").alias("n_estimate"))
    )
    with_total = counts.withColumn("n_total", counts.agg(F.sum("n_estimate")).scalar())
    return with_total.filter(col("n_estimate") * inverse_support > col("n_total"))
