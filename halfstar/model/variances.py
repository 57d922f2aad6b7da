"""Penalty estimation from the variance components of the training ratings, without a grid search or test set.

Each residual is modeled as a group effect plus noise, both normally distributed with mean 0. The best estimate
of the effect is then the regularized mean with penalty = noise variance / effect variance. The likelihood
of these variances depends on the data only through a few sums per group size. Spark computes them in
one pass, and n rows have fewer than sqrt(2n) distinct group sizes.
"""

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    explode,
    isnull,
    lit,
    var_pop,
    when,
)

from halfstar.functions.dates import AGE_COLUMN
from halfstar.functions.genres import to_genre_keys
from halfstar.functions.numbers import shrink_to_zero
from halfstar.model.biases import Penalties
from halfstar.model.training import Transform, TrainingSet, residual
from halfstar.operators.joins import lookup_join
from halfstar.sources.tables import create_small_table

_COLUMNS = "effect string, n bigint, n_groups bigint, effect_variance double, noise_variance double, penalty double"

# Residual variances and shrinkage factors below these tolerances differ from 0 only by floating-point error.
_ROUNDING_VARIANCE = 1e-24
_ROUNDING_FACTOR = 1e-11

_SCANS_PER_DOUBLING = 8
_BISECTIONS = 48


class VarianceComponents(NamedTuple):
    """Maximum likelihood variance estimates for ``n`` residuals. Both are None if no group has two distinct values."""

    n: int
    n_groups: int
    effect: float | None
    noise: float | None

    @property
    def penalty(self) -> float:
        """The noise-to-effect variance ratio. Infinite if the groups show no effect, which makes every bias 0."""
        return self.noise / self.effect if self.effect else math.inf


@dataclass(frozen=True)
class _ProfileLikelihood:
    """The likelihood as a function of the effect-to-noise variance ``ratio``, with the noise variance profiled out."""

    sizes: np.ndarray
    groups: np.ndarray
    # Between-group sum of squares per group size, and the total within-group sum of squares.
    between: np.ndarray
    within: float

    def noise(self, ratio: float) -> float:
        return (self.within + np.sum(self.between / (1 + self.sizes * ratio))) / (
            self.sizes @ self.groups
        )

    def deviance(self, ratio: float) -> float:
        return self.groups @ (
            self.sizes * math.log(self.noise(ratio)) + np.log1p(self.sizes * ratio)
        )

    def improves_at(self, ratio: float) -> bool:
        damping = 1 / (1 + self.sizes * ratio)
        return (self.sizes * damping) @ (
            self.groups - self.between * damping / self.noise(ratio)
        ) < 0

    def best_ratio(self) -> float:
        """Return the ratio that maximizes the likelihood.

        Unbalanced groups can produce several local maxima, so all are compared, up to a bound beyond which none exist.
        """
        min_ratio = _ROUNDING_FACTOR / self.sizes.max()
        max_ratio = 2 + 4 * self.sizes.max() * self.between.sum() / self.within
        ratio_grid = np.geomspace(
            min_ratio,
            max_ratio,
            math.ceil(_SCANS_PER_DOUBLING * math.log2(max_ratio / min_ratio)),
        )
        is_increasing = np.array([self.improves_at(ratio) for ratio in ratio_grid])
        local_maxima = [
            self._peak(*ratio_grid[i : i + 2])
            for i in np.flatnonzero(is_increasing[:-1] & ~is_increasing[1:])
        ]
        return float(
            min(
                local_maxima if is_increasing[0] else [0.0, *local_maxima],
                key=self.deviance,
            )
        )

    def _peak(self, low: float, high: float) -> float:
        for _ in range(_BISECTIONS):
            middle = (low + high) / 2
            low, high = (middle, high) if self.improves_at(middle) else (low, middle)
        return low


def group_moments(rows: DataFrame, value: Column, *keys: str) -> DataFrame:
    """Compute ``n``, ``mean`` and ``variance`` of ``value`` per group. Partial aggregation handles large groups."""
    moments = (
        count("*").alias("n"),
        avg(value).alias("mean"),
        var_pop(value).alias("variance"),
    )
    return rows.groupBy(*keys).agg(*moments)


def likeliest_variances(moments: DataFrame) -> VarianceComponents:
    """Estimate the effect and noise variances by maximum likelihood from the output of ``group_moments``."""
    n = col("n")
    mean = col("mean")
    variance = col("variance")
    by_size = moments.groupBy(n).agg(
        count("*"), F.sum(n * mean * mean), F.sum(n * variance), F.max(variance)
    )
    sizes, group_counts, between, within, max_variances = (
        column.to_numpy() for column in by_size.toArrow().sort_by("n").columns
    )
    counts = int(sizes @ group_counts), int(group_counts.sum())
    if not (max_variances > _ROUNDING_VARIANCE).any():
        return VarianceComponents(*counts, None, None)
    likelihood = _ProfileLikelihood(sizes, group_counts, between, within.sum())
    ratio = likelihood.best_ratio()
    noise = float(likelihood.noise(ratio))
    return VarianceComponents(*counts, ratio * noise, noise)


def estimate_variances(training: TrainingSet) -> DataFrame:
    """Return one row per ``effect`` with its residual count ``n``, ``n_groups``, both variances and ``penalty``.

    Each effect is estimated on the residuals of the preceding effects, using their newly estimated penalties.
    A null penalty means that the effect should be omitted. The ratings are scanned five times in total.
    """
    movie = likeliest_variances(
        group_moments(training.ratings, residual(training.mu), "movie_id")
    )
    penalties = Penalties(movie=movie.penalty)

    residual_col = residual(training.mu, "movie_bias")
    is_user_total = isnull("genre")
    user_keys = ("tile", "user_id")

    def estimate_by_user(moments: Transform) -> VarianceComponents:
        def compute_untiled_moments(ratings: DataFrame) -> DataFrame:
            return moments(
                lookup_join(
                    ratings, training.movie_biases(penalties), "movie_id"
                ).withColumn("tile", lit(0))
            )

        return likeliest_variances(
            training.user_by_user(penalties, moments, compute_untiled_moments)
        )

    def compute_genre_moments(rows: DataFrame) -> DataFrame:
        # The user bias is constant within each of a user's genre groups, so it is subtracted after aggregation.
        rows = rows.withColumn(
            "genre",
            explode(array_append(to_genre_keys("genres"), lit(None).cast("string"))),
        )
        user_bias = when(
            is_user_total,
            shrink_to_zero(col("n") * col("mean"), col("n"), user.penalty),
        )
        adjusted_mean = col("mean") - F.max(user_bias).over(
            Window.partitionBy(*user_keys)
        )
        return (
            group_moments(rows, residual_col, *user_keys, "genre")
            .withColumn("mean", adjusted_mean)
            .filter(~is_user_total)
        )

    user = estimate_by_user(lambda rows: group_moments(rows, residual_col, *user_keys))
    genre = estimate_by_user(compute_genre_moments)

    rows = training.with_biases(
        training.ratings, replace(penalties, user=user.penalty, genre=genre.penalty)
    )
    recency = likeliest_variances(
        group_moments(rows, training.unexplained(), AGE_COLUMN)
    )

    estimates = {"movie": movie, "user": user, "genre": genre, "recency": recency}
    records = [
        (name, *estimate, estimate.penalty if estimate.effect else None)
        for name, estimate in estimates.items()
    ]
    return create_small_table(training.ratings.sparkSession, records, _COLUMNS)
