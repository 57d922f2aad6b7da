"""Evaluation metrics. ``scored`` always refers to ``BiasModel.predict`` output that includes the true rating."""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    log2,
    percentile,
    percentile_approx,
    sequence,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from halfstar.functions.dates import AGE_COLUMN
from halfstar.functions.draws import uniform_to_poisson, uniform
from halfstar.functions.numbers import (
    rounded_desc,
    double,
    half_stars,
    null_to_zero,
    rmse,
    rmse_from_sums,
)
from halfstar.model.biases import EFFECTS, BIAS_COLUMNS, BiasModel, GenreMode, Penalties
from halfstar.model.training import TrainingSet, residual
from halfstar.operators.cleaning import PAIR
from halfstar.operators.joins import null_safe_join
from halfstar.operators.ranks import top_k_per_group
from halfstar.operators.sampling import SAMPLE_SEED, sample_with_titles
from halfstar.sources.scratch import store
from halfstar.sources.tables import create_small_table

# The holdout RMSE a model must beat, and the absolute error (in stars) above which an error counts as large.
TARGET_RMSE = 0.8649
LARGE_ERROR_THRESHOLD = 1.0

PREDICTION_COLUMNS = (*PAIR, "rating", *BIAS_COLUMNS, "pred")
SUPPORT_BANDS = (1, 10, 100, 1000)

_QUANTILE_ACCURACY = 2000


def error() -> Column:
    """Return the true rating minus the prediction."""
    return col("rating") - col("pred")


def overall_error(scored: DataFrame, target: float = TARGET_RMSE) -> DataFrame:
    """Return a single row with ``n``, ``rmse`` and a ``meets_target`` flag."""
    metrics = scored.agg(count("*").alias("n"), rmse(error()).alias("rmse"))
    return metrics.withColumn("meets_target", col("rmse") < target)


def get_first_large_errors(scored: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows with an absolute error above one star, ordered by user and movie, not by error."""
    return (
        scored.filter(F.abs(error()) > LARGE_ERROR_THRESHOLD)
        .orderBy(*PAIR)
        .limit(n)
        .select(*PREDICTION_COLUMNS)
    )


def showcase(
    model: BiasModel,
    holdout: DataFrame,
    movies: DataFrame,
    n: int = 20,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample holdout rows with their title, true rating and ``prediction`` rounded to half stars."""
    scored = model.predict(sample_with_titles(holdout, movies, n, seed))
    return scored.select(
        *PAIR, "title", "rating", half_stars(col("pred")).alias("prediction")
    )


def error_by_stage(scored: DataFrame, mu: float | None) -> DataFrame:
    """Compute RMSE and MAE for the global mean alone and after adding each effect in turn."""
    predictions = accumulate(map(col, BIAS_COLUMNS), initial=double(mu))
    stage_metrics = [
        struct(
            lit(stage).alias("stage"),
            count("*").alias("n"),
            rmse(col("rating") - prediction).alias("rmse"),
            avg(F.abs(col("rating") - prediction)).alias("mae"),
        )
        for stage, prediction in zip(("mu", *EFFECTS), predictions)
    ]
    return scored.agg(array(*stage_metrics).alias("stages")).select(inline("stages"))


def error_by_genre_mode(
    training: TrainingSet, holdout: DataFrame, penalties: Penalties = Penalties()
) -> DataFrame:
    """Compute each genre mode's RMSE and its maximum absolute difference from the ``DOCUMENTED`` predictions.

    The modes differ only in the last two terms, so all three share one fit and one pass over the data.
    """
    with_recency = training.with_every_recency(holdout, penalties)

    def mode_residual(mode: GenreMode) -> Column:
        recency_bias = col(mode.value)
        return residual(
            training.mu,
            "movie_bias",
            "user_bias",
            mode.scoring_term(recency_bias),
            recency_bias,
        )

    mode_metrics = [
        struct(
            lit(mode.value).alias("genre_mode"),
            count("*").alias("n"),
            rmse(mode_residual(mode)).alias("rmse"),
            F.max(
                F.abs(mode_residual(mode) - mode_residual(GenreMode.DOCUMENTED))
            ).alias("max_shift"),
        )
        for mode in GenreMode
    ]
    return with_recency.agg(array(*mode_metrics).alias("modes")).select(inline("modes"))


def half_star_confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count rows by true rating and half-star prediction. ``share`` is normalized within each predicted value."""
    counts = store(
        scored.groupBy("rating", half_stars(col("pred")).alias("prediction")).agg(
            count("*").alias("n")
        )
    )
    totals = counts.groupBy("prediction").agg(F.sum("n").alias("total"))
    share = (col("n") / col("total")).alias("share")
    return null_safe_join(counts, totals, ["prediction"]).select(
        "rating", "prediction", "n", share
    )


def _explode_errors_by_genre(scored: DataFrame) -> DataFrame:
    return scored.select(
        AGE_COLUMN, error().alias("error"), explode_outer("genres").alias("genre")
    )


def error_by_genre_and_age(scored: DataFrame) -> DataFrame:
    """Compute error metrics per genre and age bucket. A row is counted once for each of its genres."""
    return (
        _explode_errors_by_genre(scored)
        .groupBy("genre", AGE_COLUMN)
        .agg(
            count("*").alias("n"),
            avg("error").alias("mean_error"),
            rmse(col("error")).alias("rmse"),
            count_if(F.abs("error") > LARGE_ERROR_THRESHOLD).alias("n_large"),
        )
    )


def error_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Approximate the absolute error quantiles per genre, using a mergeable sketch with 0.05% rank error."""
    quantiles = percentile_approx(
        F.abs("error"), [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    genre_stats = (
        _explode_errors_by_genre(scored)
        .groupBy("genre")
        .agg(count("*").alias("n"), quantiles.alias("quantiles"))
    )
    return genre_stats.select(
        "genre",
        "n",
        *(col("quantiles")[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
    )


def support_band(count_col: str, bands: Sequence[int] = SUPPORT_BANDS) -> Column:
    """Bin a training rating count to its band's lower bound. Nulls and counts below every band map to 0."""
    return greatest(
        lit(0),
        *(when(col(count_col) >= lower_bound, lower_bound) for lower_bound in bands),
    )


def error_by_support(
    scored: DataFrame, mu: float | None, bands: Sequence[int] = SUPPORT_BANDS
) -> DataFrame:
    """Compare model RMSE with the global-mean baseline, binned by the user's and movie's training rating counts."""
    return scored.groupBy(
        *(
            support_band(f"{entity}_n", bands).alias(f"{entity}_band")
            for entity in ("user", "movie")
        )
    ).agg(
        count("*").alias("n"),
        rmse(error()).alias("rmse"),
        rmse(residual(mu)).alias("baseline_rmse"),
    )


def ranking_quality(scored: DataFrame, k: int = 10) -> DataFrame:
    """Return the top predicted movie and NDCG@k for each user with at least two rows."""
    predictions = store(scored.select(*PAIR, "rating", "pred"))
    dcg = F.sum(col("rating") / log2(col("place") + 1))
    top_movie = F.max(when(col("place") == 1, col("movie_id")))
    predicted = top_k_per_group(
        predictions, ["user_id"], [rounded_desc("pred"), "movie_id"], k
    ).groupBy("user_id")
    ideal = top_k_per_group(predictions, ["user_id"], [desc("rating")], k).groupBy(
        "user_id"
    )
    return (
        predictions.groupBy("user_id")
        .agg(count("*").alias("n"))
        .filter(col("n") >= 2)
        .join(
            predicted.agg(dcg.alias("gain"), top_movie.alias("top_movie_id")), "user_id"
        )
        .join(ideal.agg(dcg.alias("best_gain")), "user_id")
        .select(
            "user_id",
            "n",
            "top_movie_id",
            least(col("gain") / col("best_gain"), lit(1.0)).alias("ndcg"),
        )
    )


def bootstrap_rmse(
    scored: DataFrame, num_resamples: int = 200, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return a single row with the RMSE, its bootstrap standard error and its 95% confidence interval.

    Uses the Poisson bootstrap, so all resamples are aggregated in one scan and only their totals
    are shuffled. Resample 0 gives every row a weight of 1 and yields the exact count and RMSE.
    """
    squared_errors = store(
        scored.select(xxhash64(*PAIR).alias("row"), (error() * error()).alias("square"))
    )
    is_exact = col("resample") == 0
    weighted = (
        squared_errors.withColumn(
            "resample", explode(sequence(lit(0), lit(num_resamples)))
        )
        .withColumn("draw", uniform(seed, "row", "resample"))
        .withColumn(
            "weight", when(is_exact, 1).otherwise(uniform_to_poisson(col("draw")))
        )
    )
    resample_metrics = weighted.groupBy("resample").agg(
        F.sum("weight").alias("n"),
        rmse_from_sums(F.sum(col("weight") * col("square")), F.sum("weight")).alias(
            "rmse"
        ),
    )
    resampled_rmse = when(~is_exact, col("rmse"))
    return resample_metrics.agg(
        coalesce(F.max(when(is_exact, col("n"))), lit(0)).alias("n"),
        F.max(when(is_exact, col("rmse"))).alias("rmse"),
        stddev_samp(resampled_rmse).alias("std_error"),
        percentile(resampled_rmse, 0.025).alias("low"),
        percentile(resampled_rmse, 0.975).alias("high"),
    )


def fit_effect_weights(scored: DataFrame) -> DataFrame:
    """Regress ratings on the four bias terms; return one row with the intercept, weights, and RMSE before and after.

    Covariances are computed in one pass. Constant or collinear terms get the minimum-norm least-squares solution.
    """
    input_cols = [*BIAS_COLUMNS, "rating"]
    n, rmse_before, means, covariances = scored.agg(
        count("*"),
        rmse(error()),
        array(*map(avg, input_cols)),
        array(
            *(
                null_to_zero(covar_pop(*sorted((a, b))))
                for a in input_cols
                for b in input_cols
            )
        ),
    ).first()
    results = [None] * (len(BIAS_COLUMNS) + 3)
    if rmse_before is not None:
        cov_matrix = np.reshape(covariances, (len(input_cols), len(input_cols)))
        weights = np.linalg.lstsq(
            cov_matrix[:-1, :-1], cov_matrix[:-1, -1], rcond=1e-13
        )[0]
        rmse_after = math.sqrt(
            max(cov_matrix[-1, -1] - weights @ cov_matrix[:-1, -1], 0.0)
        )
        results = [
            means[-1] - weights @ means[:-1],
            *weights,
            rmse_before,
            min(rmse_after, rmse_before),
        ]
    output_cols = [
        "intercept",
        *(f"{effect}_weight" for effect in EFFECTS),
        "rmse_before",
        "rmse_after",
    ]
    schema = ", ".join(["n bigint", *(f"{name} double" for name in output_cols)])
    return create_small_table(scored.sparkSession, [(n, *results)], schema)
