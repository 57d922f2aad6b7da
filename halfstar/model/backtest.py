"""Expanding-window backtest of the movie and user biases. Each year is fitted on prior years, all years at once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    lead,
    lit,
    try_divide,
    when,
)

from halfstar.functions.dates import utc_year
from halfstar.functions.numbers import null_to_zero, rmse_from_sums
from halfstar.model.biases import Penalties
from halfstar.model.training import movie_bias_expr
from halfstar.operators.cleaning import PAIR
from halfstar.operators.joins import Lookup, lookup_join
from halfstar.sources.scratch import store


def _compute_prior_year_stats(movie_years: DataFrame) -> DataFrame:
    """Return the count and mean of all earlier ratings for each ``test_year``.

    The unpartitioned window is safe because there are at most 9,999 years.
    """
    prior_years_window = Window.orderBy("year").rowsBetween(
        Window.unboundedPreceding, -1
    )
    yearly_totals = movie_years.groupBy("year").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    return yearly_totals.select(
        col("year").alias("test_year"),
        F.sum("n").over(prior_years_window).alias("train_rows"),
        (
            F.sum("total").over(prior_years_window)
            / F.sum("n").over(prior_years_window)
        ).alias("mu"),
    ).filter(isnotnull("train_rows"))


def _compute_movie_biases(
    movie_years: DataFrame, prior_stats: DataFrame, penalty: float
) -> DataFrame:
    """Return each movie's bias as of the start of every test year after its first rating."""
    test_years = lit(
        [year for (year,) in prior_stats.select("test_year").collect()]
    ).cast("array<int>")
    movie_window = Window.partitionBy("movie_id").orderBy("year")
    running_totals = movie_years.select(
        "movie_id",
        "year",
        lead("year").over(movie_window).alias("next_year"),
        F.sum("n").over(movie_window).alias("movie_n"),
        F.sum("total").over(movie_window).alias("movie_total"),
    )
    effective_years = F.filter(
        test_years,
        lambda year: (year > col("year")) & (year <= coalesce("next_year", year)),
    )
    return (
        running_totals.withColumn("test_year", explode(effective_years))
        .join(broadcast(prior_stats), "test_year")
        .select(
            "movie_id",
            "test_year",
            movie_bias_expr(col("mu"), penalty).alias("movie_bias"),
        )
    )


def backtest_by_year(
    ratings: DataFrame, penalties: Penalties = Penalties()
) -> DataFrame:
    """Return the RMSE of the global mean, and after adding each bias, for every year except the first.

    Expects cleaned ratings. A user's bias is only needed for years in which that user is active, so
    each rating is exploded to those years only and partially aggregated before the shuffle.
    """
    dated_ratings = store(
        ratings.select(*PAIR, "rating", utc_year(col("ts")).alias("year")).filter(
            isnotnull("year")
        )
    )
    movie_years = store(
        dated_ratings.groupBy("movie_id", "year").agg(
            count("*").alias("n"), F.sum("rating").alias("total")
        )
    )
    prior_stats = store(_compute_prior_year_stats(movie_years))
    movie_biases = store(
        _compute_movie_biases(movie_years, prior_stats, penalties.movie)
    )
    active_years = dated_ratings.select("user_id", "year").distinct()
    user_years = active_years.groupBy("user_id").agg(
        collect_list("year").alias("years")
    )

    exploded = (
        lookup_join(dated_ratings, user_years, "user_id")
        .withColumn("test_year", explode("years"))
        .filter(col("test_year") >= col("year"))
        .join(broadcast(prior_stats), "test_year")
    )
    exploded = Lookup.choose(dated_ratings, movie_biases, "movie_id").join(
        exploded, movie_biases, also_on=["test_year"]
    )
    is_test = col("year") == col("test_year")
    mu_residual = col("rating") - col("mu")
    movie_residual = mu_residual - null_to_zero("movie_bias")
    user_bias = try_divide(
        F.sum(when(~is_test, movie_residual)), count_if(~is_test) + penalties.user
    )
    by_user = exploded.groupBy("test_year", "train_rows", "user_id").agg(
        null_to_zero(user_bias).alias("bias"),
        count_if(is_test).alias("cases"),
        F.sum(when(is_test, mu_residual * mu_residual)).alias("mu_squares"),
        F.sum(when(is_test, movie_residual)).alias("error"),
        F.sum(when(is_test, movie_residual * movie_residual)).alias("movie_squares"),
    )
    user_squares = col("movie_squares") - col("bias") * (
        2 * col("error") - col("cases") * col("bias")
    )
    rmse_columns = [
        rmse_from_sums(F.sum(f"{stage}_squares"), F.sum("cases")).alias(f"{stage}_rmse")
        for stage in ("mu", "movie", "user")
    ]
    by_year = by_user.withColumn("user_squares", user_squares).groupBy(
        "test_year", "train_rows"
    )
    return by_year.agg(F.sum("cases").alias("test_rows"), *rmse_columns)
