"""Test prediction intervals: exact half-widths, coverage and scoring of new requests."""

import numpy as np
import pandas as pd
import pytest

from halfstar.jobs.intervals import calibrate_intervals, score_with_intervals
from halfstar.model.intervals import calibrate
from halfstar.sources.tables import create_small_table, table_path


def test_half_widths_are_exact_order_statistics_and_small_bands_are_omitted(spark):
    errors_by_user_n = {
        None: [0.5] * 9,
        9: list(range(1, 9)),
        10: [-(n**1.1) for n in range(19)],
        5000: [0.0] * 95 + [3.0] * 5,
    }
    rows = [
        (float(error), 0.0, user_n)
        for user_n, errors in errors_by_user_n.items()
        for error in errors
    ]
    scored_df = create_small_table(
        spark, rows, "rating double, pred double, user_n bigint"
    )
    assert calibrate(scored_df) == {0: 0.5, 10: 17**1.1, 1000: 0.0}
    assert calibrate(scored_df, percent=50) == {0: 0.5, 1: 5.0, 10: 9**1.1, 1000: 0.0}
    with pytest.raises(ValueError, match="coverage"):
        calibrate(scored_df, percent=100)


def test_intervals_reach_nominal_coverage_and_apply_to_new_requests(
    spark, medium_data, tmp_path
):
    output_dir = str(tmp_path / "calibration")
    requests_path = table_path(medium_data, "score_requests")
    intervals = calibrate_intervals(
        spark, medium_data, output_dir, percent=80
    ).toPandas()
    bands = pd.read_parquet(f"{output_dir}/bands").set_index("user_band").sort_index()
    assert (
        bands.calibration_rows + bands.test_rows
    ).to_dict() == intervals.user_band.value_counts().to_dict()
    large_bands = bands[bands.test_rows >= 100]
    empirical_coverage = (
        intervals[intervals.side == "test"]
        .groupby("user_band")
        .covered.mean()[large_bands.index]
    )
    assert len(large_bands) > 1 and large_bands.test_coverage.tolist() == pytest.approx(
        empirical_coverage.tolist()
    )
    assert (
        abs(large_bands.test_coverage - 0.8)
        <= 3
        * np.sqrt(0.16 / large_bands.test_rows + 0.16 / large_bands.calibration_rows)
    ).all()

    predictions = score_with_intervals(
        spark, output_dir, requests_path, str(tmp_path / "answers")
    ).toPandas()
    assert len(predictions) == len(pd.read_parquet(requests_path))
    assert set((predictions.high - predictions.pred).dropna().round(9)) == set(
        bands.half_width.dropna().round(9)
    )
