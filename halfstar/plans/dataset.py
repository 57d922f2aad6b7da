"""Loading and preparation steps shared by most predefined queries."""

from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from halfstar.model.biases import BiasModel
from halfstar.model.registry import ModelRegistry
from halfstar.model.training import TrainingSet
from halfstar.operators.cleaning import (
    get_latest_ratings,
    is_rating_in_range,
    materialize_latest_ratings,
)
from halfstar.operators.profiles import filter_chart_movies
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.tables import read_table, table_path


class Dataset:
    """The tables in a data directory and the results derived from them. Properties are computed lazily, once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a raw table from the data directory."""
        return read_table(self.spark, self.data_dir, name)

    def output_folder(
        self, path: str | None, *tables: str, **settings: Any
    ) -> OutputFolder:
        """Return an output folder for results derived from ``tables``, using a scratch path if none is given."""
        input_paths = [table_path(self.data_dir, name) for name in tables]
        return OutputFolder(
            self.spark, path or new_scratch_path(self.spark), input_paths, **settings
        )

    def charted(self, chart: str) -> DataFrame:
        """Return the movies listed in ``report_titles`` for the given chart."""
        return filter_chart_movies(self.movies, self.table("report_titles"), chart)

    @cached_property
    def log(self) -> DataFrame:
        """The raw rating log, including invalid and duplicate rows."""
        return self.table("ratings")

    @cached_property
    def movies(self) -> DataFrame:
        """The movie catalogue."""
        return self.table("movies")

    @cached_property
    def counted(self) -> DataFrame:
        """The rows used in reports: all those with an in-range rating, including duplicates."""
        return self.log.filter(is_rating_in_range())

    @cached_property
    def clean(self) -> DataFrame:
        """The valid, deduplicated training ratings, materialized."""
        return materialize_latest_ratings(self.log)

    @cached_property
    def holdout(self) -> DataFrame:
        """The valid, deduplicated hold-out ratings."""
        return get_latest_ratings(self.table("holdout_ratings"))

    @cached_property
    def training(self) -> TrainingSet:
        """The training set for all four effects."""
        return TrainingSet(self.clean, self.movies)

    @cached_property
    def plain_training(self) -> TrainingSet:
        """The training set for the movie and user effects only, which do not need the movie catalogue."""
        return TrainingSet(self.clean)

    @cached_property
    def model(self) -> BiasModel:
        """The model fitted with the ``documented`` genre mode and the default penalties."""
        return self.training.fit()

    @cached_property
    def model_folder(self) -> str:
        """The path of a scratch directory containing the saved ``model``."""
        path = new_scratch_path(self.spark)
        ModelRegistry(self.spark, path).save(self.model)
        return path

    @cached_property
    def scored(self) -> DataFrame:
        """The cleaned hold-out ratings with predictions from ``model``."""
        return self.model.predict(self.holdout)
