"""Coordinate descent on the four penalties, minimizing the full model's holdout RMSE.

Refitting for each candidate would take hundreds of fits, each with its own shuffles. However, once
ratings are joined with their movie's aggregates, the user and genre effects depend only on that
user's ratings. Ratings are therefore grouped by user once, and a single scan refits all candidates
for a penalty, emitting only sums per age bucket. ``sweep_penalties`` uses those sums to compute the
RMSE including the recency effect.

To handle skew, users with many ratings are split into chunks. Their user-level sums are
pre-aggregated in Spark and joined to each chunk.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from halfstar.arrow import flatten_lists
from halfstar.functions.genres import NULL_GENRE_KEY, to_genre_keys
from halfstar.functions.numbers import double, null_to_zero
from halfstar.model.biases import EFFECTS, Penalties
from halfstar.model.training import TrainingSet, movie_excess, residual
from halfstar.model.tuning import PENALTY_GRID, best_penalty, sweep_penalties
from halfstar.operators.features import age_bucket_at_rating
from halfstar.operators.joins import lookup_join, lookup_movie_and_user, stack
from halfstar.runtime import register_pickle_by_value
from halfstar.sources.scratch import store

register_pickle_by_value(__name__)

RATINGS_PER_CHUNK = 4096

# Sentinel label for the sum over all of a user's ratings. Like the null genre key, it cannot collide with a real genre.
_ALL_GENRES = NULL_GENRE_KEY * 2
_USER_SUMS_TYPE = "array<struct<label: string, sums: array<double>>>"
_AGE_SUM_FIELDS = ("n", "total", "cases", "error", "squares")


def _refit(
    chunks: pa.RecordBatch, fits: Sequence[tuple[float, ...]]
) -> Iterator[pa.RecordBatch]:
    """For each fit, yield the residuals after the movie, user and genre effects, summed per age bucket."""
    chunk_idx, ratings = flatten_lists(chunks["ratings"])
    is_train, centered_rating, movie_residual_sum, movie_n = (
        ratings.field(name).to_numpy(zero_copy_only=False)
        for name in ("trains", "excess", "movie_excess", "movie_n")
    )
    ages = ratings.field("age").dictionary_encode(null_encoding="encode")
    age_split_idx = 2 * ages.indices.to_numpy() + is_train

    # Sums are grouped by (chunk, label). The all-genres label comes first, so its dictionary code is 0.
    rating_idx, labels = flatten_lists(ratings.field("labels"))
    preagg_chunk_idx, preagg = flatten_lists(chunks["user_sums"])
    codes = (
        pa.concat_arrays([labels, preagg.field("label")])
        .dictionary_encode()
        .indices.to_numpy()
    )
    groups, group_idx = np.unique(
        np.concatenate([chunk_idx[rating_idx], preagg_chunk_idx]) * (codes.max() + 1)
        + codes,
        return_inverse=True,
    )
    group_chunk_idx, group_codes = np.divmod(groups, codes.max() + 1)
    local_group_idx, preagg_group_idx = np.split(group_idx, [len(rating_idx)])
    preagg_sums = (
        pc.list_flatten(preagg.field("sums"))
        .to_numpy()
        .reshape(len(preagg), len(fits) + 1)
    )
    is_local_train = is_train & ~np.isin(chunk_idx, preagg_chunk_idx)

    def sum_by_group(values: np.ndarray, preagg_column: int) -> np.ndarray:
        sums = np.bincount(
            local_group_idx, (values * is_local_train)[rating_idx], len(groups)
        )
        sums[preagg_group_idx] = preagg_sums[:, preagg_column]
        return sums

    def sum_by_age(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(age_split_idx, values, 2 * len(ages.dictionary))
            .reshape(-1, 2)
            .T
        )

    group_n = sum_by_group(np.ones(len(chunk_idx)), -1)
    is_all_genres = group_codes == 0
    has_genre_bias = ((group_n > 0) & ~is_all_genres)[local_group_idx]
    genre_weight = (
        has_genre_bias
        / np.maximum(np.bincount(rating_idx, has_genre_bias), 1)[rating_idx]
    )
    holdout_n, train_n = sum_by_age(np.ones(len(chunk_idx)))
    for fit_idx, (movie_penalty, user_penalty, genre_penalty, _) in enumerate(fits):
        residuals = centered_rating - movie_residual_sum / (movie_n + movie_penalty)
        group_sum = sum_by_group(residuals, fit_idx)
        user_bias = group_sum[is_all_genres] / np.maximum(
            group_n[is_all_genres] + user_penalty, 1
        )
        genre_bias = (group_sum - group_n * user_bias[group_chunk_idx]) / np.maximum(
            group_n + genre_penalty, 1
        )
        residuals -= user_bias[chunk_idx] + np.bincount(
            rating_idx, genre_weight * genre_bias[local_group_idx]
        )
        (holdout_sum, train_sum), (holdout_sum_sq, _) = sum_by_age(
            residuals
        ), sum_by_age(residuals * residuals)
        sums = dict(
            zip(
                _AGE_SUM_FIELDS,
                (train_n, train_sum, holdout_n, holdout_sum, holdout_sum_sq),
            )
        )
        yield pa.RecordBatch.from_pydict(
            {"fit": np.full(len(holdout_n), fit_idx), "age": ages.dictionary, **sums}
        )


def _collect_ratings_by_user(
    training: TrainingSet, holdout: DataFrame, ratings_per_chunk: int
) -> DataFrame:
    """Collect training and holdout ratings into one array per user, or per chunk for skewed (``busy``) users.

    Returns no rows if the training set is empty, since the global mean is then undefined.
    """
    all_ratings = stack(
        training.ratings.withColumn("trains", lit(True)),
        store(holdout).withColumn("trains", lit(False)),
    )
    chunk_counts = all_ratings.groupBy("user_id").agg(
        ceil(count("*") / ratings_per_chunk).alias("pieces")
    )
    joined = lookup_movie_and_user(
        all_ratings,
        training.movie_totals,
        store(chunk_counts.filter(col("pieces") > 1)),
    )
    rating_struct = struct(
        "trains",
        age_bucket_at_rating().alias("age"),
        array_prepend(to_genre_keys("genres"), _ALL_GENRES).alias("labels"),
        residual(training.mu).alias("excess"),
        null_to_zero(movie_excess(double(training.mu))).alias("movie_excess"),
        coalesce("movie_n", lit(1)).alias("movie_n"),
    )
    return (
        joined.select(
            "user_id",
            pmod(xxhash64("movie_id"), "pieces").alias("piece"),
            rating_struct.alias("rating"),
        )
        .filter(isnotnull("rating.excess"))
        .repartition("user_id", "piece")
        .groupBy("user_id", "piece")
        .agg(collect_list("rating").alias("ratings"))
        .select("user_id", "piece", isnotnull("piece").alias("busy"), "ratings")
    )


def _sum_user_residuals(chunks: DataFrame, fits: Sequence[Penalties]) -> DataFrame:
    """Sum each fit's training residuals after the movie effect, per user and label. The last element is the count."""
    sum_exprs = [
        f"sum(excess - movie_excess / (movie_n + {fit.movie}D))" for fit in fits
    ]
    return (
        chunks.select("user_id", inline("ratings"))
        .filter("trains")
        .withColumn("label", explode("labels"))
        .groupBy("user_id", "label")
        .agg(expr(f"array({', '.join(sum_exprs)}, count(*))").alias("sums"))
        .groupBy("user_id")
        .agg(collect_list(struct("label", "sums")).alias("user_sums"))
    )


class PenaltySearch:
    """Evaluates candidate penalties on cleaned holdout rows, equivalent to refitting the model for each."""

    def __init__(
        self,
        training: TrainingSet,
        holdout: DataFrame,
        grid: Sequence[float] = PENALTY_GRID,
        ratings_per_chunk: int = RATINGS_PER_CHUNK,
    ):
        self.grid = sorted(set(grid))
        self.scores: dict[Penalties, float | None] = {}
        self._pieces = store(
            _collect_ratings_by_user(training, holdout, ratings_per_chunk)
        )
        self._has_busy_users = not self._pieces.filter("busy").isEmpty()

    def improve(self, penalties: Penalties) -> Penalties | None:
        """Set each penalty in turn to its best grid value. Return ``None`` if there is nothing to score."""
        for effect in EFFECTS:
            candidates = {
                value: replace(penalties, **{effect: value}) for value in self.grid
            }
            if unscored := [
                candidate
                for candidate in candidates.values()
                if candidate not in self.scores
            ]:
                self._score(unscored)
            best_value = best_penalty(
                {
                    value: self.scores[candidate]
                    for value, candidate in candidates.items()
                }
            )
            if best_value is None:
                return None
            penalties = candidates[best_value]
        return penalties

    def _score(self, candidates: Sequence[Penalties]) -> None:
        """Score the candidates in one scan, covering every recency penalty in the grid at no extra cost."""
        fits = list(
            dict.fromkeys(replace(candidate, recency=0.0) for candidate in candidates)
        )
        penalty_tuples = [astuple(fit) for fit in fits]

        def refit_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.concat_batches(list(_refit(batch, penalty_tuples)))
                for batch in batches
            )

        chunks = self._pieces.filter(~col("busy")).withColumn(
            "user_sums", lit(None).cast(_USER_SUMS_TYPE)
        )
        if self._has_busy_users:
            skewed_chunks = self._pieces.filter("busy")
            chunks = chunks.unionByName(
                lookup_join(
                    skewed_chunks,
                    store(_sum_user_residuals(skewed_chunks, fits)),
                    "user_id",
                )
            )
        schema = ", ".join(
            ["fit bigint", "age int", *(f"{name} double" for name in _AGE_SUM_FIELDS)]
        )
        age_sums = (
            chunks.mapInArrow(refit_batches, schema)
            .groupBy("fit", "age")
            .sum(*_AGE_SUM_FIELDS)
            .toDF("fit", "age", *_AGE_SUM_FIELDS)
        )
        recency_penalties = sorted(
            {*self.grid, *(candidate.recency for candidate in candidates)}
        )
        self.scores |= dict.fromkeys(candidates)
        for fit_idx, recency, _, rmse in sweep_penalties(
            age_sums, recency_penalties, by=["fit"]
        ).collect():
            self.scores[replace(fits[fit_idx], recency=recency)] = rmse
