"""Prediction intervals that contain the true rating with a given coverage probability.

Uses split-conformal prediction (Papadopoulos et al., 2002), calibrated separately for each band of users by
training rating count. A band's half-width is an exact order statistic of its absolute holdout errors. The
coverage guarantee is distribution-free: it assumes only that new ratings are exchangeable with the holdout.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, coalesce, col, count_if, when

from halfstar.functions.draws import pair_hash
from halfstar.functions.numbers import double
from halfstar.model.evaluation import error, support_band
from halfstar.operators.ranks import find_values_at_ranks

COVERAGE_PERCENT = 90
CALIBRATION_SEED = 1
CALIBRATION, TEST = "calibration", "test"

# Errors are quantized to integer multiples of this unit for ranking, which supports errors up to 256 stars.
_ERROR_UNIT = 2.0**-55
_ROUNDING_TOLERANCE = 1e-9


def assign_calibration_split(seed: int = CALIBRATION_SEED) -> Column:
    """Split (user, movie) pairs 50/50 by hash into calibration and test sets."""
    return when(pair_hash(seed) < "8", CALIBRATION).otherwise(TEST)


def calibrate(scored: DataFrame, percent: int = COVERAGE_PERCENT) -> dict[int, float]:
    """Compute each user band's half-width from materialized scored rows, omitting bands too small for the coverage.

    Order statistics are found with fixed-size histograms, so no band is sorted or collected.
    """
    if not 0 < percent < 100:
        raise ValueError("the coverage must lie between 0 and 100 percent")

    def get_conformal_ranks(n: int) -> list[int]:
        rank = -(-percent * (n + 1) // 100)
        return [rank] if rank <= n else []

    brackets = find_values_at_ranks(
        scored,
        ceil(F.abs(error()) / _ERROR_UNIT),
        get_conformal_ranks,
        support_band("user_n"),
        value_bits=63,
    )
    return {band: bracket.low * _ERROR_UNIT for band, (bracket,) in brackets.items()}


def with_intervals(
    predictions: DataFrame, half_widths: Mapping[int, float | None]
) -> DataFrame:
    """Add ``user_band``, its ``half_width``, and the unclamped interval bounds ``low`` and ``high``."""
    width_exprs = [
        when(col("user_band") == band, double(width))
        for band, width in half_widths.items()
    ]
    with_band = predictions.withColumn("user_band", support_band("user_n"))
    pred = col("pred")
    half_width = coalesce(*width_exprs, double(None))
    return with_band.withColumns(
        {"half_width": half_width, "low": pred - half_width, "high": pred + half_width}
    )


def is_covered() -> Column:
    """Return whether the interval contains the true rating, or null if the row has no interval."""
    return F.abs(error()) <= col("half_width") + _ROUNDING_TOLERANCE


def coverage_by_band(intervals: DataFrame) -> DataFrame:
    """Summarize each band's half-width, row counts and test coverage. Requires ``side`` and ``covered`` columns."""
    is_test = col("side") == TEST
    return intervals.groupBy("user_band", "half_width").agg(
        count_if(~is_test).alias("calibration_rows"),
        count_if(is_test).alias("test_rows"),
        avg(when(is_test, col("covered").cast("double"))).alias("test_coverage"),
    )
