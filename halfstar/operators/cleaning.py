"""Validate and deduplicate raw ratings, keeping the latest rating per user and movie for the model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnan,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from halfstar.operators.joins import estimate_row_count, hot_keys
from halfstar.operators.ranks import top_k_per_group
from halfstar.runtime import shuffle_partitions
from halfstar.sources.scratch import store

PAIR = ("user_id", "movie_id")
RATING_COLUMNS = (*PAIR, "rating", "ts")

# The rating scale, in stars.
LOWEST_RATING = 0.5
HIGHEST_RATING = 5.0

# Affects partitioning only, never the result.
_RATINGS_PER_TASK = 1_000_000


def is_rating_in_range() -> Column:
    """Return whether the rating is within the valid range. Values between half stars are allowed."""
    return col("rating").between(LOWEST_RATING, HIGHEST_RATING)


def is_rating_missing() -> Column:
    """Return whether the rating is null or NaN."""
    return isnull("rating") | isnan("rating")


def filter_valid_ratings(
    ratings: DataFrame, required: Sequence[str] = PAIR
) -> DataFrame:
    """Keep rows with an in-range rating and no nulls in the ``required`` columns. Does not deduplicate."""
    is_valid = is_rating_in_range()
    for name in required:
        is_valid &= isnotnull(name)
    return ratings.filter(is_valid)


def invalid_ratings(ratings: DataFrame, required: Sequence[str] = PAIR) -> DataFrame:
    """Return the rows rejected by ``filter_valid_ratings``, each with the first ``reason`` that applies."""
    reason = coalesce(
        *(when(isnull(name), f"missing {name}") for name in required),
        when(is_rating_missing(), "missing rating").when(
            ~is_rating_in_range(), "rating off the scale"
        ),
    )
    return ratings.withColumn("reason", reason).filter(isnotnull("reason"))


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Deduplicate by user and movie, keeping the latest ``ts`` (nulls sort lowest), then the highest rating."""
    latest = F.max(struct("ts", "rating")).alias("latest")
    return (
        ratings.groupBy(*PAIR).agg(latest).select(*PAIR, "latest.rating", "latest.ts")
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating for each (user, movie) pair."""
    return latest_per_pair(filter_valid_ratings(ratings))


def materialize_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Materialize the same rows as ``get_latest_ratings``, with each user's ratings co-located.

    Deduplication needs a shuffle anyway. Partitioning it by user lets later per-user aggregations do nearly
    all their work map-side. Hot users that would overload a task are deduplicated by (user, movie) instead.
    Inputs too large for the session's shuffle partition count get more partitions, to bound each task's sort.
    """
    valid = filter_valid_ratings(ratings).select(*RATING_COLUMNS)
    is_hot_user = col("user_id").isin(list(hot_keys(valid, "user_id")))
    num_partitions = estimate_row_count(valid, "user_id") // _RATINGS_PER_TASK
    unskewed = valid.filter(~is_hot_user)
    is_large = num_partitions > shuffle_partitions(ratings.sparkSession)
    by_user = (
        unskewed.repartition(num_partitions, "user_id")
        if is_large
        else unskewed.repartition("user_id")
    )
    # Partial aggregation saves nothing after the shuffle, so ranking the sorted rows is cheaper.
    deduplicated = top_k_per_group(by_user, PAIR, [desc("ts"), desc("rating")], 1)
    return store(
        deduplicated.drop("place").unionByName(
            latest_per_pair(valid.filter(is_hot_user))
        )
    )


def require_clean_ratings(ratings: DataFrame) -> None:
    """Raise ``ValueError`` if any row is invalid or any (user, movie) pair is duplicated."""
    is_valid = isnotnull("user_id") & isnotnull("movie_id") & is_rating_in_range()
    pairs = ratings.groupBy(*PAIR).agg(
        count("*").alias("rows"), count_if(is_valid).alias("valid")
    )
    invalid, repeated = pairs.agg(
        F.sum(col("rows") - col("valid")), count_if(col("rows") > 1)
    ).first()
    if invalid or repeated:
        raise ValueError(
            f"the ratings are not clean: {invalid} invalid rows, {repeated} repeated (user, movie) pairs"
        )


def deduplicate_catalogue(entries: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the last entry for each non-null ``movie_id``, ordered by the ``order_by`` columns."""
    last_entry = max_by(struct("title", "genres"), struct(*order_by)).alias("last")
    return (
        entries.filter(isnotnull("movie_id"))
        .groupBy("movie_id")
        .agg(last_entry)
        .select("movie_id", "last.*")
    )
