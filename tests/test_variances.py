"""Tests for variance-component penalties against row-level expectation-maximisation (EM) and known true values."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from halfstar import Penalties
from halfstar.model.variances import group_moments, likeliest_variances
from halfstar.plans.tuning import estimate_penalties
from tests.support import rows_of, training_rows


def expectation_maximisation(residuals, groups, effect_var=1.0):
    """Return the log-likelihood, effect variance and noise variance at the local maximum reached from `effect_var`.

    Each iteration also rescales the effects (PX-EM; Liu, Rubin and Wu, 1998), because plain EM converges slowly
    when the variance is small.
    """
    n = np.bincount(groups)
    totals = np.bincount(groups, residuals)
    noise_var = 1.0
    prev_effect_var = math.inf
    while abs(effect_var - prev_effect_var) > 1e-14:
        posterior_means = totals / (n + noise_var / effect_var)
        posterior_vars = noise_var / (n + noise_var / effect_var)
        scale = totals @ posterior_means / (n @ (posterior_means**2 + posterior_vars))
        effect_var, prev_effect_var = (
            scale**2 * np.mean(posterior_means**2 + posterior_vars),
            effect_var,
        )
        noise_var = np.mean(
            (residuals - scale * posterior_means[groups]) ** 2
            + scale**2 * posterior_vars[groups]
        )
    sum_squares = residuals @ residuals - totals @ (
        totals / (n + noise_var / effect_var)
    )
    return (
        -(
            len(groups) * math.log(noise_var)
            + np.log1p(n * effect_var / noise_var).sum()
            + sum_squares / noise_var
        )
        / 2,
        effect_var,
        noise_var,
    )


def estimate_variances(spark, residuals, groups):
    residuals_df = spark.createDataFrame(
        pd.DataFrame({"group": groups, "residual": residuals})
    )
    return likeliest_variances(group_moments(residuals_df, col("residual"), "group"))


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_every_stage_matches_expectation_maximisation(request, spark, data):
    data_dir = request.getfixturevalue(data)
    estimates = {
        row.effect: row for row in estimate_penalties(spark, data_dir).collect()
    }
    ratings_pdf = training_rows(data_dir)
    ratings_pdf["residual"] = ratings_pdf.rating - ratings_pdf.rating.mean()
    stage_keys = {
        "movie": ["movie_id"],
        "user": ["user_id"],
        "genre": ["user_id", "genre_list"],
        "recency": ["age"],
    }
    for name, keys in stage_keys.items():
        stage_pdf, row = (
            ratings_pdf.explode("genre_list") if name == "genre" else ratings_pdf
        ), estimates[name]
        groups = stage_pdf.groupby(keys, dropna=False)
        _, effect_var, noise_var = expectation_maximisation(
            stage_pdf.residual.to_numpy(), groups.ngroup().to_numpy()
        )
        assert (row.n, row.n_groups) == (len(stage_pdf), groups.ngroups)
        assert (row.effect_variance, row.noise_variance) == pytest.approx(
            (effect_var, noise_var), rel=1e-6, abs=1e-10
        )
        biases = groups.residual.transform("sum") / (
            groups.residual.transform("size") + (row.penalty or math.inf)
        )
        ratings_pdf["residual"] -= biases.groupby(level=0).mean()


def test_recovers_true_penalty_far_above_search_grid_with_hot_group(spark):
    rng = np.random.default_rng(0)
    groups = np.concatenate([np.zeros(100_000, int), rng.integers(1, 2000, 200_000)])
    estimate = estimate_variances(
        spark,
        rng.normal(0, 0.1, 2000)[groups] + rng.normal(0, 0.9, len(groups)),
        groups,
    )
    assert estimate.noise == pytest.approx(
        0.81, rel=0.01
    ) and estimate.penalty == pytest.approx(81, rel=0.15)


@pytest.mark.parametrize("outliers", [2, 8])
def test_selects_global_maximum_of_bimodal_likelihood(spark, outliers):
    # The large groups favour a small effect variance, while a few single-row outlier groups favour a large one.
    groups = np.concatenate([np.repeat(np.arange(10), 100), 10 + np.arange(outliers)])
    residuals = np.concatenate([np.tile([1.12, -0.88], 500), np.full(outliers, 5.0)])
    local_maxima = sorted(
        expectation_maximisation(residuals, groups, initial_var)
        for initial_var in (0.001, 100)
    )
    assert abs(math.log(local_maxima[0][1] / local_maxima[1][1])) > 3
    assert estimate_variances(spark, residuals, groups)[2:] == pytest.approx(
        local_maxima[1][1:], rel=1e-6
    )


def test_empty_ratings_return_four_rows_with_null_estimates(spark, empty_data):
    assert [row[1:] for row in rows_of(estimate_penalties(spark, empty_data))] == [
        (0, 0, None, None, None)
    ] * 4
