"""Statistical checks for the analysis: correlation between age and rating, and per-movie rating drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    least,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from halfstar.functions.dates import AGE_COLUMN
from halfstar.operators.joins import stack
from halfstar.sources.scratch import store

# Values are ranked within bins of this width, in stars or years. There are at most a few thousand bins.
_RATING_BIN_WIDTH = 2**-10
_AGE_BIN_WIDTH = 1000

# Means of identical ratings can differ by this much due to floating-point error.
_ROUNDING_TOLERANCE = 1e-12


def _average_ranks(
    counts: DataFrame, column: str, bin_width: float, alias: str
) -> DataFrame:
    """Return the average rank of each distinct value of ``column``. Each row of ``counts`` represents ``n`` rows."""
    values = (
        counts.groupBy(column)
        .agg(F.sum("n").alias("n"))
        .withColumn("cell", floor(col(column) / bin_width))
    )
    bin_sizes = values.groupBy("cell").agg(F.sum("n").alias("n"))
    bin_offsets = bin_sizes.select(
        "cell", (F.sum("n").over(Window.orderBy("cell")) - col("n")).alias("start")
    )
    rank = (
        col("start")
        + F.sum("n").over(Window.partitionBy("cell").orderBy(column))
        - (col("n") - 1) / 2
    )
    return values.join(broadcast(bin_offsets), "cell").select(column, rank.alias(alias))


def _weighted_pearson(
    df: DataFrame, x: str, y: str, weight: Column, alias: str
) -> DataFrame:
    """Return one row with the weighted Pearson correlation, which is null if either column is constant."""

    def subtract_mean(column: str) -> Column:
        return (
            col(column) - df.agg(F.sum(weight * col(column)) / F.sum(weight)).scalar()
        )

    w, dx, dy = col("w"), col("dx"), col("dy")
    has_variance = (
        least(F.max(dx) - F.min(dx), F.max(dy) - F.min(dy)) > _ROUNDING_TOLERANCE
    )
    correlation = try_divide(
        F.sum(w * dx * dy), sqrt(F.sum(w * dx * dx) * F.sum(w * dy * dy))
    )
    deviations = df.select(
        weight.alias("w"), subtract_mean(x).alias("dx"), subtract_mean(y).alias("dy")
    )
    return deviations.agg(when(has_variance, correlation).alias(alias))


def correlate_age_and_rating(ratings: DataFrame) -> DataFrame:
    """Return one row with the row-level Pearson and Spearman correlations, and Pearson over age-bucket means.

    Ranks are computed from counts per age and rating, which avoids sorting the ratings themselves.
    """
    counts = store(
        ratings.filter(isnotnull(AGE_COLUMN))
        .groupBy(AGE_COLUMN, "rating")
        .agg(count("*").alias("n"))
    )
    age_ranks = broadcast(
        _average_ranks(counts, AGE_COLUMN, _AGE_BIN_WIDTH, "age_rank")
    )
    rating_ranks = _average_ranks(counts, "rating", _RATING_BIN_WIDTH, "rating_rank")
    ranks = store(counts.join(age_ranks, AGE_COLUMN).join(rating_ranks, "rating"))
    weight = col("n").cast("double")
    bucket_means = counts.groupBy(AGE_COLUMN).agg(
        (F.sum(weight * col("rating")) / F.sum(weight)).alias("mean")
    )
    metrics = stack(
        counts.agg(coalesce(F.sum("n"), lit(0)).alias("n")),
        _weighted_pearson(counts, AGE_COLUMN, "rating", weight, "row_pearson"),
        _weighted_pearson(ranks, "age_rank", "rating_rank", weight, "row_spearman"),
        _weighted_pearson(bucket_means, AGE_COLUMN, "mean", lit(1.0), "bucket_pearson"),
    )
    return metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))


def compute_rating_drift(old_ratings: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """Compute Welch's t-statistic of new versus old ratings for each movie with at least two of each."""

    def summarize(ratings: DataFrame, prefix: str) -> DataFrame:
        return (
            ratings.groupBy("movie_id")
            .agg(
                count("*").alias(f"{prefix}_n"),
                avg("rating").alias(f"{prefix}_avg"),
                (var_samp("rating") / count("*")).alias(f"{prefix}_noise"),
                (F.min("rating") < F.max("rating")).alias(f"{prefix}_varies"),
            )
            .filter(col(f"{prefix}_n") >= 2)
        )

    t_score = try_divide(
        col("new_avg") - col("old_avg"), sqrt(col("old_noise") + col("new_noise"))
    )
    return (
        summarize(old_ratings, "old")
        .join(summarize(new_ratings, "new"), "movie_id")
        .withColumn("t_score", when(col("old_varies") | col("new_varies"), t_score))
        .select("movie_id", "old_n", "new_n", "old_avg", "new_avg", "t_score")
    )
