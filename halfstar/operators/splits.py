"""Reproducible train/test splits.

These functions take cleaned ratings and scan them several times, so pass a materialized table.
Results depend only on the seed and the data, never on row order or partitioning.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, lit, when

from halfstar.functions.dates import AGE_COLUMN
from halfstar.functions.draws import pair_hash_sort_keys
from halfstar.operators.cleaning import PAIR
from halfstar.operators.features import with_age
from halfstar.operators.joins import Lookup, null_safe_join
from halfstar.operators.ranks import is_within_quota, take_first_n, find_values_at_ranks
from halfstar.sources.scratch import store

HOLDOUT_SHARE = 0.1
HOLDOUT_SEED = 1
TUNING_SEED = 2
TUNING_ROWS = 1_000_000

# Every double from 0.5 to 5 is an integer multiple of 2**-53, and that integer fits in 56 bits.
_STEPS_PER_STAR = float(2**53)
_STEP_BITS = 56
_RANDOM_KEY_BITS = 60


def rating_quartiles(ratings: DataFrame) -> list[float]:
    """Return the exact 0, 25, 50, 75 and 100% quantiles, linearly interpolated, or an empty list for empty input."""
    positions: list[Fraction] = []

    def quartile_ranks(n: int) -> list[int]:
        positions[:] = [Fraction((n - 1) * quartile, 4) + 1 for quartile in range(5)]
        return [
            round_fn(position)
            for position in positions
            for round_fn in (math.floor, math.ceil)
        ]

    brackets = find_values_at_ranks(
        ratings, col("rating") * _STEPS_PER_STAR, quartile_ranks, value_bits=_STEP_BITS
    )
    values = [bracket.low / _STEPS_PER_STAR for bracket in brackets.get(0, [])]
    bounds = zip(positions, values[::2], values[1::2])
    return [
        lower + float(position % 1) * (upper - lower)
        for position, lower, upper in bounds
    ]


def rating_stratum(quartiles: Sequence[float]) -> Column:
    """Return the 1-based index of the right-closed interval between distinct quartiles that contains the rating."""
    inner_cuts = sorted(set(quartiles))[1:-1]
    return sum(((col("rating") > cut).cast("int") for cut in inner_cuts), lit(1))


def mark_stratified_sample(
    ratings: DataFrame, seed: int = HOLDOUT_SEED, fraction: float = HOLDOUT_SHARE
) -> DataFrame:
    """Add ``stratum``, and flag exactly ``fraction`` of each stratum, rounded up, as ``selected``.

    The rows with the lowest seeded hashes are selected, without shuffling the ratings.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"share must be from 0 to 1, not {fraction}")
    strata = ratings.withColumn("stratum", rating_stratum(rating_quartiles(ratings)))
    exact_fraction = Fraction(str(fraction))
    is_selected = is_within_quota(
        strata,
        pair_hash_sort_keys(seed),
        lambda n: math.ceil(n * exact_fraction),
        col("stratum"),
        _RANDOM_KEY_BITS,
    )
    return strata.withColumn("selected", is_selected)


def _materialize_split(
    ratings: DataFrame, seed: int, fraction: float
) -> tuple[DataFrame, DataFrame]:
    flagged = store(mark_stratified_sample(ratings, seed, fraction).drop("stratum"))
    return flagged.filter(~col("selected")).drop("selected"), flagged.filter(
        "selected"
    ).drop("selected")


def with_seen_flag(test: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``seen``, which is true if the row's user and movie each appear in ``train``."""
    flagged = test
    for key in PAIR:
        train_keys = train.select(key).distinct().withColumn(f"_has_{key}", lit(True))
        flagged = Lookup.choose(test, train_keys, key).join(flagged, train_keys)
    return flagged.select(
        *test.columns,
        (isnotnull("_has_user_id") & isnotnull("_has_movie_id")).alias("seen"),
    )


def split_holdout(
    ratings: DataFrame, seed: int = HOLDOUT_SEED, fraction: float = HOLDOUT_SHARE
) -> DataFrame:
    """Add ``side`` ('train' or 'holdout') such that every hold-out user and movie appears in training.

    A selected row whose user or movie has no unselected row is reassigned to training and flagged
    as ``returned``. Only the selected rows are joined.
    """
    train, selected = _materialize_split(ratings, seed, fraction)
    assigned = with_seen_flag(selected, train).select(
        *ratings.columns,
        when(col("seen"), "holdout").otherwise("train").alias("side"),
        (~col("seen")).alias("returned"),
    )
    return train.withColumns(
        {"side": lit("train"), "returned": lit(False)}
    ).unionByName(assigned)


def materialize_holdout_split(
    ratings: DataFrame, seed: int = HOLDOUT_SEED, fraction: float = HOLDOUT_SHARE
) -> tuple[DataFrame, DataFrame]:
    """Materialize the training and hold-out sets of ``split_holdout``. Only selected rows are written twice."""
    train, selected = _materialize_split(ratings, seed, fraction)
    flagged = store(with_seen_flag(selected, train))
    return train.unionByName(flagged.filter(~col("seen")).drop("seen")), flagged.filter(
        "seen"
    ).drop("seen")


def filter_covered_rows(
    test: DataFrame, train: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the test rows whose movie, user and age bucket each appear in training, with the age column added."""
    train_ages = with_age(train, movies).select(AGE_COLUMN).distinct()
    seen = with_seen_flag(with_age(test, movies), train).filter("seen").drop("seen")
    return null_safe_join(seen, broadcast(train_ages), [AGE_COLUMN], "left_semi")


def split_for_tuning(
    ratings: DataFrame,
    movies: DataFrame,
    seed: int = TUNING_SEED,
    subset_rows: int | None = None,
    fraction: float = HOLDOUT_SHARE,
) -> tuple[DataFrame, DataFrame]:
    """Return training and test sets for tuning, dropping test rows with an unseen movie, user or age bucket.

    If ``subset_rows`` is set, only that many ratings are used: the first when ordered by user and movie.
    """
    if subset_rows is not None:
        ratings = take_first_n(ratings, PAIR, subset_rows)
    train, selected = _materialize_split(ratings, seed, fraction)
    return train, filter_covered_rows(selected, train, movies).drop(AGE_COLUMN)
