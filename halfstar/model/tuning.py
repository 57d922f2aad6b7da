"""Penalty tuning: each RMSE curve takes one pass over the data, regardless of the grid size.

A group with ``n`` training rows that sum to ``total`` gets the bias ``b = total / (n + penalty)``.
If its test rows have errors ``e`` before that bias is applied, their sum of squared errors afterwards is

    sum(e * e) - 2 * b * sum(e) + count(e) * b * b

The penalty only appears alongside ``n``. Groups with equal ``n`` are therefore aggregated first, and the
grid is evaluated on a table with one row per distinct count: fewer than sqrt(2N) rows for N ratings.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    try_divide,
    var_pop,
)

from halfstar.functions.dates import AGE_COLUMN
from halfstar.functions.draws import assign_fold
from halfstar.functions.genres import get_genre_value, to_genre_keys
from halfstar.functions.numbers import (
    RMSE_DECIMALS,
    double,
    double_array_literal,
    null_to_zero,
    rmse_from_sums,
    shrink_to_zero,
)
from halfstar.model.biases import (
    EFFECTS,
    BiasModel,
    GenreMode,
    Penalties,
    with_genre_sums,
)
from halfstar.model.training import (
    TrainingSet,
    movie_excess,
    residual,
    compute_user_effects,
)
from halfstar.operators.joins import (
    null_safe_join,
    lookup_join,
    lookup_movie_and_user,
    stack,
)
from halfstar.operators.splits import HOLDOUT_SEED, with_seen_flag
from halfstar.sources.scratch import store
from halfstar.sources.tables import create_small_table

NUM_FOLDS = 10


def penalty_grid(max_penalty: float = 20.0, step: float = 0.5) -> tuple[float, ...]:
    """Return evenly spaced penalties from 0 to ``max_penalty`` inclusive."""
    if step <= 0 or max_penalty < 0:
        raise ValueError("a grid needs a positive step and an upper end of at least 0")
    return tuple(float(i * step) for i in range(int(round(max_penalty / step, 9)) + 1))


PENALTY_GRID = penalty_grid()


def explode_penalties(grid: Sequence[float]) -> Column:
    """Return a generator expression that produces one row per penalty in the grid."""
    return explode(double_array_literal(grid))


def best_penalty(curve: dict[float, float | None]) -> float | None:
    """Return the penalty with the lowest RMSE, preferring the smaller on ties, or None if there is no RMSE."""
    candidates = [
        (round(rmse, RMSE_DECIMALS), penalty)
        for penalty, rmse in curve.items()
        if rmse is not None
    ]
    return min(candidates)[1] if candidates else None


def _to_sweep_columns(error: Column, n: Column, total: Column) -> list[Column]:
    """Map a single test row to the input columns of ``sweep_penalties``."""
    return [
        n.alias("n"),
        total.alias("total"),
        lit(1).alias("cases"),
        error.alias("error"),
        (error * error).alias("squares"),
    ]


def sweep_penalties(
    stats_df: DataFrame, grid: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``penalty``, ``n_test`` and ``rmse`` for every penalty in the grid.

    Each row of ``stats_df`` holds a group's training aggregates (``n``, ``total``) and aggregates over some of its
    test rows (``cases``, ``error``, ``squares``). Null values are allowed and contribute nothing.
    ``by`` lists grouping keys, with one curve per group. The RMSE of a curve without test rows is null.
    """
    by_count = stats_df.groupBy(*by, "n").agg(
        F.sum("cases").alias("cases"),
        F.sum("squares").alias("squares"),
        F.sum(col("total") * col("error")).alias("cross"),
        F.sum(col("cases") * col("total") * col("total")).alias("spread"),
    )
    scale = null_to_zero(try_divide(lit(1.0), col("n") + col("penalty")))
    sse = (
        null_to_zero("squares")
        - 2 * scale * null_to_zero("cross")
        + scale * scale * null_to_zero("spread")
    )
    if not by:
        by_count = stack(
            by_count, create_small_table(stats_df.sparkSession, [(0,)], "cases bigint")
        )
    return (
        by_count.withColumn("penalty", explode_penalties(grid))
        .groupBy(*by, "penalty")
        .agg(
            coalesce(F.sum("cases"), lit(0)).alias("n_test"),
            rmse_from_sums(F.sum(sse), F.sum("cases")).alias("rmse"),
        )
    )


@dataclass(frozen=True)
class TuningResult:
    """The result of a greedy penalty search. ``model`` is None if any curve had no test rows."""

    curves: DataFrame
    picks: DataFrame
    penalties: dict[str, float | None]
    model: BiasModel | None


class Tuner:
    """Computes an RMSE curve per effect on materialized test rows whose users and movies appear in training.

    Each curve holds the penalties of the preceding effects fixed.
    """

    def __init__(
        self,
        training: TrainingSet,
        test: DataFrame,
        grid: Sequence[float] = PENALTY_GRID,
    ):
        self.training = training
        self.test = test
        self.grid = sorted(set(grid))
        self._joined: dict[float, DataFrame] = {}

    @classmethod
    def on_seen_rows(
        cls,
        training: TrainingSet,
        holdout: DataFrame,
        grid: Sequence[float] = PENALTY_GRID,
    ) -> "Tuner":
        """Create a tuner that tests on the cleaned ``holdout`` rows whose user and movie both appear in training."""
        return cls(
            training,
            store(
                with_seen_flag(holdout, training.ratings).filter("seen").drop("seen")
            ),
            grid,
        )

    def movie_curve(self) -> DataFrame:
        """Return the RMSE curve of the global mean plus the movie effect."""
        mu = self.training.mu
        df = lookup_join(
            self.test,
            self.training.movie_totals.select("movie_id", "movie_n", "movie_total"),
            "movie_id",
        )
        return sweep_penalties(
            df.select(
                _to_sweep_columns(
                    residual(mu), col("movie_n"), movie_excess(double(mu))
                )
            ),
            self.grid,
        )

    def user_curve(self, penalties: Penalties = Penalties()) -> DataFrame:
        """Return the RMSE curve after adding the user effect."""
        sweep_cols = _to_sweep_columns(
            residual(self.training.mu, "movie_bias"), col("user_n"), col("user_total")
        )
        return sweep_penalties(
            self._with_user_totals(penalties).select(sweep_cols), self.grid
        )

    def genre_curve(self, penalties: Penalties = Penalties()) -> DataFrame:
        """Return the RMSE curve after adding a single genre bias.

        Each test row counts once for each of its genres that its user has rated. Because the rows are
        exploded, this curve is not comparable with the others.
        """
        exploded = (
            self._with_user_totals(penalties)
            .withColumn(
                "user_bias",
                shrink_to_zero(col("user_total"), col("user_n"), penalties.user),
            )
            .withColumn("genre", explode(to_genre_keys("genres")))
            .filter(array_contains("rated_genres", col("genre")))
        )
        n, total = (
            get_genre_value(array_col, col("genre"))
            for array_col in ("genre_counts", "genre_totals")
        )
        sweep_cols = _to_sweep_columns(
            residual(self.training.mu, "movie_bias", "user_bias"),
            n,
            total - n * col("user_bias"),
        )
        return sweep_penalties(exploded.select(sweep_cols), self.grid)

    def recency_curve(
        self,
        penalties: Penalties = Penalties(),
        mode: GenreMode = GenreMode.AS_CODED_TUNING,
    ) -> DataFrame:
        """Return the full model's RMSE curve. ``mode`` applies to training; test rows use the plain genre mean."""
        ages = self.training.age_totals(penalties)
        test_with_biases = with_genre_sums(
            compute_user_effects(self._with_user_totals(penalties), penalties)
        )
        joined_df = null_safe_join(
            test_with_biases, broadcast(ages), [AGE_COLUMN], "left"
        )
        sweep_cols = _to_sweep_columns(
            self.training.unexplained(), col("age_n"), null_to_zero(mode.value)
        )
        return sweep_penalties(joined_df.select(sweep_cols), self.grid)

    def tune(self, mode: GenreMode = GenreMode.AS_CODED_TUNING) -> TuningResult:
        """Greedily select the penalty that minimizes RMSE for each effect in turn.

        Once the movie penalty is selected, the test rows are joined and materialized for the three remaining curves.
        """
        curve_fns = {
            "movie": lambda _: self.movie_curve(),
            "user": self.user_curve,
            "genre": self.genre_curve,
            "recency": partial(self.recency_curve, mode=mode),
        }
        curves: dict[str, dict[float, float | None]] = {}
        selected: dict[str, float | None] = dict.fromkeys(EFFECTS)
        penalties = Penalties()
        for effect, curve_fn in curve_fns.items():
            curves[effect] = dict(
                curve_fn(penalties).select("penalty", "rmse").collect()
            )
            selected[effect] = best_penalty(curves[effect])
            if selected[effect] is None:
                break
            penalties = replace(penalties, **{effect: selected[effect]})
            if penalties.movie not in self._joined:
                self._joined[penalties.movie] = store(self._with_user_totals(penalties))

        spark = self.test.sparkSession
        schema = "stage int, effect string, penalty double, rmse double"

        def to_row(effect: str, penalty: float | None) -> tuple:
            return (
                EFFECTS.index(effect) + 1,
                effect,
                penalty,
                curves.get(effect, {}).get(penalty),
            )

        return TuningResult(
            curves=create_small_table(
                spark,
                [
                    to_row(effect, penalty)
                    for effect in EFFECTS
                    for penalty in self.grid
                ],
                schema,
            ),
            picks=create_small_table(
                spark, [to_row(*item) for item in selected.items()], schema
            ),
            penalties=selected,
            model=(
                None
                if selected["recency"] is None
                else self.training.fit(penalties, mode)
            ),
        )

    def joint_surface(self) -> DataFrame:
        """Return the RMSE of the movie and user effects for every combination of their penalties.

        Each movie penalty adds an aggregate column instead of replicating the ratings, so both sides are scanned once.
        """
        mu = self.training.mu
        movies = self.training.movie_totals.select(
            "movie_id", "movie_n", movie_excess(double(mu)).alias("of_movie")
        )
        sums_sql = ", ".join(
            f"sum(excess - of_movie / (movie_n + {penalty}D))" for penalty in self.grid
        )

        def aggregate_by_user(
            ratings: DataFrame, count_col: str, residuals_col: str
        ) -> DataFrame:
            df = lookup_join(
                ratings.select("user_id", "movie_id", residual(mu).alias("excess")),
                movies,
                "movie_id",
            )
            return df.groupBy("user_id").agg(
                count("*").alias(count_col),
                expr(f"array({sums_sql})").alias(residuals_col),
            )

        stats_df = (
            aggregate_by_user(self.training.ratings, "n", "total")
            .join(aggregate_by_user(self.test, "cases", "error"), "user_id")
            .select(
                "*",
                posexplode(double_array_literal(self.grid)).alias(
                    "at", "movie_penalty"
                ),
            )
            .selectExpr(
                "movie_penalty",
                "n",
                "cases",
                "total[at] AS total",
                "error[at] AS error",
            )
        )
        # The squared errors before the user effect need no grouping: their sum is derived from the movie curve.
        sse_df = self.movie_curve().selectExpr(
            "penalty AS movie_penalty", "n_test * rmse * rmse AS squares"
        )
        surface = sweep_penalties(
            stack(stats_df, sse_df), self.grid, by=["movie_penalty"]
        )
        return surface.select(
            "movie_penalty", col("penalty").alias("user_penalty"), "rmse"
        )

    def _with_user_totals(self, penalties: Penalties) -> DataFrame:
        if penalties.movie in self._joined:
            return self._joined[penalties.movie]
        movies = self.training.movie_biases(penalties)
        users = self.training.user_totals(penalties)
        return lookup_movie_and_user(self.test, movies, users)


def cross_validate_movie_effect(
    ratings: DataFrame,
    grid: Sequence[float] = PENALTY_GRID,
    num_folds: int = NUM_FOLDS,
    seed: int = HOLDOUT_SEED,
) -> DataFrame:
    """Return the movie effect's RMSE curve for each non-empty ``fold`` of cleaned ratings, trained on the other folds.

    The ratings are aggregated once by movie and fold. A fold's training sums are the overall sums minus its own.
    """
    movie_fold_stats = store(
        ratings.groupBy("movie_id", assign_fold(seed, num_folds).alias("fold")).agg(
            count("*").alias("cases"),
            F.sum("rating").alias("stars"),
            var_pop("rating").alias("variance"),
        )
    )
    fold_totals = (
        movie_fold_stats.groupBy("fold").agg(F.sum("cases"), F.sum("stars")).collect()
    )
    total_count = sum(n for _, n, _ in fold_totals)
    total_sum = sum(fold_sum for _, _, fold_sum in fold_totals)
    train_means = create_small_table(
        ratings.sparkSession,
        [
            (
                fold,
                (total_sum - fold_sum) / (total_count - n) if n < total_count else None,
            )
            for fold, n, fold_sum in fold_totals
        ],
        "fold int, mu double",
    )

    # ``movie_fold_stats`` has at most one row per movie and fold, and ``train_means`` has one row per fold.
    def sum_other_folds(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("movie_id")) - col(name)

    mean_error = col("stars") / col("cases") - col("mu")
    stats_df = movie_fold_stats.join(broadcast(train_means), "fold").select(
        "fold",
        "cases",
        sum_other_folds("cases").alias("n"),
        (sum_other_folds("stars") - sum_other_folds("cases") * col("mu")).alias(
            "total"
        ),
        (col("cases") * mean_error).alias("error"),
        (col("cases") * (col("variance") + mean_error * mean_error)).alias("squares"),
    )
    return sweep_penalties(
        stack(stats_df.filter(col("n") > 0), train_means.select("fold")),
        grid,
        by=["fold"],
    )
