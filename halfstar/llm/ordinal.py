"""Cumulative-link ordinal regression (McCullagh, "Regression Models for Ordinal Data", 1980).

A single weight vector scores each row, and increasing thresholds map the score to grade probabilities:
``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from halfstar.llm.buffers import changes
from halfstar.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_ITERATIONS = 500
_LBFGS_HISTORY_SIZE = 20
_TOLERANCE = 1e-9
_RESCALE_INTERVAL = 5

# Compute matrix-vector products in blocks so that temporary arrays fit in the CPU cache.
_BLOCK_ENTRIES = 2**16


def _compact_indices(mask: np.ndarray) -> np.ndarray:
    """Return each selected item's index after masking, in the smallest dtype since one is stored per matrix entry."""
    return (mask.cumsum() - mask).astype(np.min_scalar_type(mask.sum()))


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format. Products are fastest when entries are grouped by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        sums = np.zeros(self.shape[0])
        for block, run_rows, run_offsets in self._runs:
            products = self.values[block] * weights.take(
                self.columns[block], mode="clip"
            )
            np.add.at(sums, run_rows, np.add.reduceat(products, run_offsets[:-1]))
        return sums

    def transposed_times(
        self, row_weights: np.ndarray, squared: bool = False
    ) -> np.ndarray:
        """Multiply the transposed matrix by ``row_weights``, squaring its entries first if ``squared`` is set."""
        sums = np.zeros(self.shape[1])
        for block, run_rows, offsets in self._runs:
            values = self.values[block] ** 2 if squared else self.values[block]
            sums += np.bincount(
                self.columns[block],
                values * row_weights[run_rows].repeat(np.diff(offsets)),
                len(sums),
            )
        return sums

    def part(
        self, row_mask: np.ndarray, column_ids: np.ndarray, scales: np.ndarray
    ) -> "SparseRows":
        """Return the submatrix of ``row_mask`` and ``column_ids``, with columns in that order and times ``scales``."""
        column_map = np.full(
            self.shape[1], len(column_ids), np.min_scalar_type(len(column_ids))
        )
        column_map[column_ids] = np.arange(len(column_ids))
        entry_mask = row_mask[self.rows] & (column_map < len(column_ids))[self.columns]
        rows = _compact_indices(row_mask)[self.rows[entry_mask]]
        columns = column_map[self.columns[entry_mask]]
        values = scales[columns]
        values *= self.values[entry_mask]
        return SparseRows(rows, columns, values, (int(row_mask.sum()), len(column_ids)))

    @cached_property
    def _runs(self) -> list[tuple[slice, np.ndarray, np.ndarray]]:
        """Run-length encode each block's row indices as (block, rows, offsets), so products need one lookup per run."""
        runs = []
        for start in range(0, len(self.values), _BLOCK_ENTRIES):
            rows = self.rows[block := slice(start, start + _BLOCK_ENTRIES)]
            run_starts = np.flatnonzero(changes(rows))
            runs.append(
                (
                    block,
                    rows[run_starts].astype(np.intp),
                    np.append(run_starts, len(rows)),
                )
            )
        return runs


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal model with weights shared by all grades and one threshold between each pair of adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return ``P(grade > k)`` for each row and threshold k. Each row sums to its expected grade."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    hessian_diagonal: Callable[[np.ndarray], np.ndarray],
    params: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search, preconditioned by the Hessian diagonal."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for iteration in range(_MAX_ITERATIONS):
        if iteration % _RESCALE_INTERVAL == 0:
            scale = 1 / (hessian_diagonal(params) + _TOLERANCE)
        direction, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction = direction - alphas[-1] * y
        s, y = history[-1] if history else (None, None)
        direction *= scale * (
            s @ y / (y**2 @ scale) if history else (1 + gradient**2 @ scale) ** -0.5
        )
        for (s, y), alpha in zip(history, reversed(alphas)):
            direction += (alpha - y @ direction / (s @ y)) * s

        while (
            not (trial := objective(params + direction))[0]
            <= loss + 1e-4 * gradient @ direction
        ):
            direction /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        improvement, params, (loss, gradient) = (
            loss - trial[0],
            params + direction,
            trial,
        )
        if improvement <= tolerance * (1 + loss):
            break
    return params


def fit_ordinal(
    features: SparseRows,
    grades: np.ndarray,
    n_grades: int,
    penalty: float,
    initial_model: OrdinalModel | None = None,
    tolerance: float = _TOLERANCE,
) -> OrdinalModel:
    """Fit a model by maximum likelihood with a ridge ``penalty``. Grades range from 0 to ``n_grades - 1``.

    Rows without features are aggregated into one weighted row per grade. Each gets a pseudocount of 0.1,
    so thresholds stay finite and ordered even for grades that do not occur. Pass a similar model as
    ``initial_model`` to warm-start. Fitting stops when the relative loss improvement falls below ``tolerance``.
    """
    nonempty = np.zeros(len(grades), bool)
    nonempty[features.rows] = True
    n_rows = int(nonempty.sum())
    n_features = features.shape[1]
    features = SparseRows(
        _compact_indices(nonempty)[features.rows],
        features.columns,
        features.values,
        (n_rows, n_features),
    )
    counts = np.append(
        np.ones(n_rows), np.bincount(grades[~nonempty], minlength=n_grades) + 0.1
    )
    grades = np.append(grades[nonempty], np.arange(n_grades))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        bounds = np.concatenate([[-np.inf], params[n_features:], [np.inf]])
        if (np.diff(bounds) <= 0).any():
            return np.inf, params
        scores = np.append(features.times(weights), np.zeros(n_grades))
        below = bounds[grades] - scores
        above = scores - bounds[grades + 1]
        gap = np.diff(bounds)[grades]
        gap_factor = -np.expm1(-gap)
        loss = np.sum(
            counts
            * (np.logaddexp(0, below) + np.logaddexp(0, above) - np.log(gap_factor))
        )
        d_below = counts * _sigmoid(below)
        d_above = counts * _sigmoid(above)
        gap_term = counts * (1 / gap_factor - 1)
        weight_grad = (
            features.transposed_times((d_above - d_below)[:n_rows]) + penalty * weights
        )
        threshold_grad = (
            np.bincount(grades, d_below + gap_term)[1:]
            - np.bincount(grades, d_above + gap_term)[:-1]
        )
        return loss + penalty / 2 * weights @ weights, np.append(
            weight_grad, threshold_grad
        )

    def hessian_diagonal(params: np.ndarray) -> np.ndarray:
        bounds = np.concatenate([[-np.inf], params[n_features:], [np.inf]])
        scores = np.append(features.times(params[:n_features]), np.zeros(n_grades))
        d2_below, d2_above = (
            counts * p * (1 - p)
            for p in _sigmoid(scores - bounds[[grades, grades + 1]])
        )
        gap_factor = -np.expm1(-np.diff(bounds)[grades])
        gap_term = counts * (1 - gap_factor) / gap_factor**2
        threshold_hess = (
            np.bincount(grades, d2_below + gap_term)[1:]
            + np.bincount(grades, d2_above + gap_term)[:-1]
        )
        return np.append(
            features.transposed_times((d2_below + d2_above)[:n_rows], squared=True)
            + penalty,
            threshold_hess,
        )

    cdf = np.bincount(grades, counts).cumsum()[:-1] / counts.sum()
    initial_model = initial_model or OrdinalModel(
        np.zeros(n_features), np.log(cdf / (1 - cdf))
    )
    optimum = _minimise_lbfgs(
        objective,
        hessian_diagonal,
        np.append(initial_model.weights, initial_model.thresholds),
        tolerance,
    )
    return OrdinalModel(optimum[:n_features], optimum[n_features:])
