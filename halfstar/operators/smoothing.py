"""Vectorized local quadratic regression (LOESS; Cleveland and Devlin, 1988) over many series."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    collect_list,
    inline,
    isnotnull,
    sort_array,
    struct,
)

from halfstar.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

LOESS_SPAN = 0.75

_POLYNOMIAL_DEGREE = 2
_MAX_CELLS_PER_CHUNK = 250_000


def _fit_local_quadratics(
    x: np.ndarray, y: np.ndarray, target_index: np.ndarray, n_neighbours: int
) -> np.ndarray:
    """Fit a weighted quadratic to the series in each row and evaluate it at point ``target_index``.

    The fit projects onto orthogonal polynomials, because an extreme outlier in age makes the
    normal equations too ill-conditioned.
    """
    rows = np.arange(len(x))
    offset = x - x[rows, target_index, None]
    bandwidth = np.partition(np.abs(offset), n_neighbours - 1, axis=1)[
        :, n_neighbours - 1, None
    ]
    scaled = np.clip(offset / bandwidth, -1, 1)
    weight = (1 - np.abs(scaled) ** 3) ** 3

    def orthogonalize(values: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
        for vector in basis:
            weighted = weight * vector
            values = (
                values
                - vector
                * ((weighted * values).sum(1) / (weighted * vector).sum(1))[:, None]
            )
        return values

    with np.errstate(divide="ignore", invalid="ignore"):
        basis = [np.ones_like(scaled)]
        for _ in range(_POLYNOMIAL_DEGREE):
            basis.append(orthogonalize(scaled * basis[-1], basis))
        fitted = (y - orthogonalize(y, basis))[rows, target_index]
    return np.where((weight > 0).sum(1) > _POLYNOMIAL_DEGREE, fitted, np.nan)


def _fit_loess_batch(xs: pa.ListArray, ys: pa.ListArray, span: float) -> pa.ListArray:
    """Compute the LOESS trend of every series in a batch. Series of equal length are fitted together."""
    x, y = (list_array.flatten().to_numpy().astype(float) for list_array in (xs, ys))
    lengths = xs.value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    series_start = np.repeat(offsets[:-1], lengths)
    series_length = np.repeat(lengths, lengths)
    trend = np.full(len(x), np.nan)
    for length in np.unique(lengths):
        n_neighbours = int(span * length)
        if n_neighbours <= _POLYNOMIAL_DEGREE:
            continue
        points = np.flatnonzero(series_length == length)
        for chunk in np.array_split(
            points,
            min(len(points), len(points) * int(length) // _MAX_CELLS_PER_CHUNK + 1),
        ):
            indices = series_start[chunk, None] + np.arange(length)
            trend[chunk] = _fit_local_quadratics(
                x[indices], y[indices], chunk - series_start[chunk], n_neighbours
            )
    return pa.ListArray.from_arrays(offsets, pa.array(trend, from_pandas=True))


def with_loess_trend(
    points: DataFrame, keys: Sequence[str], x: str, y: str, span: float = LOESS_SPAN
) -> DataFrame:
    """Return the points with a non-null ``x`` and their LOESS ``trend``, fitted per series as grouped by ``keys``.

    The nearest ``span`` fraction of a series' points get tricube weights, and the trend is null
    where fewer than three have a positive weight. Each series must have one point per ``x`` and is
    collected into a single row. That suits yearly profiles, whose length is bounded by the number
    of years rather than the number of ratings.
    """
    if not 0 < span <= 1:
        raise ValueError(f"span must be above 0 and at most 1, not {span}")

    @arrow_udf("array<double>")
    def loess_udf(xs: pa.Array, ys: pa.Array) -> pa.Array:
        return _fit_loess_batch(xs, ys, span)

    ordered = sort_array(collect_list(struct(x, y))).alias("points")
    grouped = (
        points.where(isnotnull(x))
        .groupBy(*keys)
        .agg(ordered)
        .select(*keys, f"points.{x}", f"points.{y}")
    )
    return grouped.withColumn("trend", loess_udf(x, y)).select(
        *keys, inline(arrays_zip(x, y, "trend"))
    )
