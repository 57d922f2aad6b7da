"""Data quality checks for rating logs: defects that would distort a model fit, and train/test leakage."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from halfstar.functions.numbers import half_stars
from halfstar.operators.cleaning import (
    PAIR,
    RATING_COLUMNS,
    is_rating_in_range,
    is_rating_missing,
)
from halfstar.operators.features import totals_by_movie_and_year
from halfstar.operators.joins import null_safe_lookup_join, stack
from halfstar.sources.scratch import store


def _conditional_counts(conditions: Mapping[str, Column]) -> list[Column]:
    return [
        F.sum(when(condition, col("n"))).alias(name)
        for name, condition in conditions.items()
    ]


def count_defects(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return a single row of defect counts for the whole log. An input row may count towards several defects."""
    has_ids = isnotnull("user_id") & isnotnull("movie_id")
    value_counts = ratings.agg(
        count("*").alias("n_rows"),
        count_if(~has_ids).alias("missing_id"),
        count_if(is_rating_missing()).alias("missing_rating"),
        count_if(isnull("ts")).alias("missing_ts"),
        count_if(~is_rating_missing() & ~is_rating_in_range()).alias("off_scale"),
        count_if(
            is_rating_in_range() & (half_stars(col("rating")) != col("rating"))
        ).alias("off_step"),
    )
    distinct_rows = ratings.groupBy(*RATING_COLUMNS).agg(count("*").alias("n"))
    pairs = distinct_rows.groupBy(*PAIR).agg(
        F.sum("n").alias("n"), count("*").alias("versions")
    )
    duplicate_counts = pairs.agg(
        F.sum(col("n") - col("versions")).alias("repeated_rows"),
        count_if(has_ids & (col("versions") > 1)).alias("conflicting_pairs"),
    )
    catalogue_defects = {
        "unknown_movie": isnotnull("movie_id") & isnull("listed"),
        "no_release_year": col("listed") & isnull("release_year"),
        "before_release": col("rating_year") < col("release_year"),
    }
    catalogue_counts = totals_by_movie_and_year(ratings, movies).agg(
        *_conditional_counts(catalogue_defects)
    )
    counts = stack(value_counts, duplicate_counts, catalogue_counts)
    return counts.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts.columns)
    )


def find_shared_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the (user, movie) pairs present in both inputs, using null-safe equality."""
    combined = stack(
        *(
            df.select(*PAIR, lit(side).alias("side"))
            for side, df in enumerate((left, right))
        )
    )
    return (
        combined.groupBy(*PAIR)
        .agg((F.min("side") < F.max("side")).alias("both"))
        .filter("both")
        .drop("both")
    )


def with_overlap(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``overlap``: 'copy' if the row is also in ``train``, 'same_pair' if only its pair is, otherwise 'new'.

    Full rows are compared only for the (user, movie) pairs present in both inputs, which are usually few.
    """
    shared_pairs = store(find_shared_pairs(holdout, train))
    candidates = store(
        null_safe_lookup_join(train, shared_pairs, PAIR, "left_semi")
        .select(*RATING_COLUMNS)
        .distinct()
    )
    flagged = null_safe_lookup_join(
        holdout, shared_pairs.withColumn("_pair", lit(True)).dropna(), PAIR
    )
    flagged = null_safe_lookup_join(
        flagged, candidates.withColumn("_copy", lit(True)), RATING_COLUMNS
    )
    overlap = (
        when(col("_copy"), "copy").when(col("_pair"), "same_pair").otherwise("new")
    )
    return flagged.select(*holdout.columns, overlap.alias("overlap"))
