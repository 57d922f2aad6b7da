"""Numeric expressions shared by fitting, tuning and reporting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    count,
    expr,
    lit,
    min_by,
    rint,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

HALF_STAR = 0.5

# Decimal places used in comparisons, so that floating-point summation order never breaks a tie.
RANKING_DECIMALS = 9
RMSE_DECIMALS = 10


def double(value: float | None) -> Column:
    """Return a literal of type double, even when the value is None."""
    return lit(value).cast("double")


def double_array_literal(values: Sequence[float]) -> Column:
    """Build an array literal of finite doubles in a single JVM call."""
    return expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0.0))


def round_to_step(value: Column, step: float) -> Column:
    """Round half to even to the nearest multiple of ``step``, normalising negative zero."""
    return rint(value / step) * step + 0.0


def half_stars(value: Column) -> Column:
    """Round to the nearest half star, with ties going to the whole star. The result is not clamped."""
    return round_to_step(value, HALF_STAR)


def shrink_to_zero(total: Column, n: Column, penalty: Column | float) -> Column:
    """Return the mean shrunk toward zero, as if there were ``penalty`` extra observations of zero."""
    return total / (n + penalty)


def shrunk_mean(residual: Column, penalty: float) -> Column:
    """Aggregate function: return the group's mean residual, shrunk toward zero."""
    return shrink_to_zero(F.sum(residual), count("*"), penalty)


def rmse(error: Column) -> Column:
    """Aggregate function: return the root mean square of ``error``, or null for empty input."""
    return sqrt(avg(error * error))


def rmse_from_sums(sum_squares: Column, n: Column) -> Column:
    """Compute the RMSE from a sum of squares, clamping it to zero if rounding error made it negative."""
    return sqrt(try_divide(when(sum_squares < 0, 0.0).otherwise(sum_squares), n))


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array of doubles, or 0 for an empty array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def row_mean(columns: Sequence[Column | str]) -> Column:
    """Return the mean across columns, ignoring nulls, or null if all of them are null."""
    non_null_values = array_compact(array(*columns))
    return try_divide(array_sum(non_null_values), size(non_null_values))


def rounded_desc(score: Column | str) -> Column:
    """Return a descending sort expression on the rounded score, so floating-point noise counts as a tie."""
    return F.round(score, RANKING_DECIMALS).desc()


def argmin_by_score(value: Column, score: Column) -> Column:
    """Aggregate function: return the ``value`` with the lowest non-null score, breaking ties by smallest value."""
    sort_key = struct(F.round(score, RMSE_DECIMALS), value)
    return min_by(value, when(score.isNotNull(), sort_key))
