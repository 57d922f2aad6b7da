"""Jobs that calibrate prediction intervals on a hold-out set and score requests with them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.model.intervals import (
    CALIBRATION,
    CALIBRATION_SEED,
    COVERAGE_PERCENT,
    coverage_by_band,
    calibrate,
    is_covered,
    assign_calibration_split,
    with_intervals,
)
from halfstar.model.registry import ModelRegistry
from halfstar.model.training import TrainingSet
from halfstar.operators.cleaning import PAIR, get_latest_ratings
from halfstar.sources import files
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.scratch import store
from halfstar.sources.tables import REQUESTS_SCHEMA, read_table, table_path

_INPUT_TABLES = ("ratings", "movies", "holdout_ratings")


def calibrate_intervals(
    spark: SparkSession,
    data_dir: str,
    output: str,
    percent: int = COVERAGE_PERCENT,
    seed: int = CALIBRATION_SEED,
) -> DataFrame:
    """Fit a model, calibrate intervals on half of the hold-out set, and measure their coverage on the other half.

    Writes the ``model``, the ``intervals`` for all hold-out ratings and the ``bands`` summary. Returns the intervals.
    """
    folder = OutputFolder(
        spark,
        output,
        [table_path(data_dir, name) for name in _INPUT_TABLES],
        percent=percent,
        seed=seed,
    )

    def build_intervals() -> DataFrame:
        rating_log, movies, holdout = (
            read_table(spark, data_dir, name) for name in _INPUT_TABLES
        )
        registry = ModelRegistry(spark, files.join(output, "model"))
        model = registry.load_or_fit(
            lambda: TrainingSet.from_log(rating_log, movies).fit()
        )
        scored = model.predict(get_latest_ratings(holdout)).withColumn(
            "side", assign_calibration_split(seed)
        )
        scored = store(scored.select(*PAIR, "rating", "pred", "side", "user_n"))
        half_widths = calibrate(scored.filter(col("side") == CALIBRATION), percent)
        return (
            with_intervals(scored, half_widths)
            .drop("user_n")
            .withColumn("covered", is_covered())
        )

    intervals = folder.table("intervals", build_intervals)
    folder.table("bands", lambda: coverage_by_band(intervals))
    return intervals


def score_with_intervals(
    spark: SparkSession, calibration: str, requests: str, output: str
) -> DataFrame:
    """Write and return ``predictions`` with intervals for a Parquet table of requests, using a saved calibration."""

    def build_predictions() -> DataFrame:
        bands = spark.read.parquet(files.join(calibration, "bands")).select(
            "user_band", "half_width"
        )
        model = ModelRegistry(spark, files.join(calibration, "model")).load()
        scored = model.predict(spark.read.schema(REQUESTS_SCHEMA).parquet(requests))
        return with_intervals(scored, dict(bands.collect())).select(
            "request_id", *PAIR, "pred", "low", "high"
        )

    return OutputFolder(spark, output, [calibration, requests]).table(
        "predictions", build_predictions
    )
