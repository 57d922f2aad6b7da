"""A snapshot bucketed by user, for ratings that are scored and aggregated repeatedly.

The ratings, hold-out and model user tables share the same bucketing, and each rating is denormalised with its
movie's genres and year. Scoring therefore joins ratings to users bucket by bucket. The only other join is the
movie bias lookup, so ratings are never shuffled as long as the movie biases are small enough to broadcast.
"""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from halfstar.functions.numbers import rmse
from halfstar.model.biases import Penalties, with_genre_sums
from halfstar.model.evaluation import PREDICTION_COLUMNS, error
from halfstar.model.registry import ModelRegistry
from halfstar.model.training import TrainingSet
from halfstar.operators.cleaning import PAIR, RATING_COLUMNS, filter_valid_ratings
from halfstar.operators.features import extract_movie_features
from halfstar.operators.joins import Lookup, lookup_join
from halfstar.operators.ranks import top_k_per_group
from halfstar.runtime import run_concurrently
from halfstar.sources import files
from halfstar.sources.buckets import ByUser, UserBuckets
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.tables import read_table, table_path

_RATING_TABLES = ("ratings", "holdout_ratings")


def _get_model_registry(spark: SparkSession, folder: str) -> ModelRegistry:
    return ModelRegistry(spark, files.join(folder, "model"))


class BucketedSnapshot:
    """A completed snapshot of the cleaned ``ratings`` and ``holdout`` splits, with the model fitted on ``ratings``."""

    def __init__(self, spark: SparkSession, folder: str):
        layout = UserBuckets(spark, folder)
        self.ratings, self.holdout, self.users = map(
            layout.read, (*_RATING_TABLES, "users")
        )
        self.model = _get_model_registry(spark, folder).load()

    def predict(self, split: ByUser) -> ByUser:
        """Score the training or hold-out split, returning the same columns as ``BiasModel.predict``."""
        movies = self.model.movies.select("movie_id", "movie_n", "movie_bias")
        movie_lookup = Lookup.choose(split.rows(), movies, "movie_id")
        joined = split.join(self.users).map(
            lambda df: movie_lookup.join(with_genre_sums(df), movies)
        )
        return joined.map(lambda df: self.model.add_up(df, RATING_COLUMNS))

    def holdout_predictions(self) -> DataFrame:
        """Return every hold-out rating with its model terms and prediction."""
        return self.predict(self.holdout).rows().select(*PREDICTION_COLUMNS)

    def user_errors(self) -> DataFrame:
        """Return each split's rating count and RMSE for users present in both. A large gap indicates overfitting."""

        def compute_errors(split: ByUser, prefix: str) -> ByUser:
            metrics = count("*").alias(f"{prefix}_n"), rmse(error()).alias(
                f"{prefix}_rmse"
            )
            return self.predict(split).map(
                lambda scored: scored.groupBy("user_id").agg(*metrics)
            )

        return (
            compute_errors(self.ratings, "train")
            .join(compute_errors(self.holdout, "holdout"), "inner")
            .rows()
        )


def bucket_snapshot(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    buckets: int = 0,
    penalties: Penalties = Penalties(),
) -> BucketedSnapshot:
    """Clean a data directory's ratings and hold-out, fit the model, and store them bucketed by user.

    Deduplication reuses the bucketing shuffle. A restarted job keeps the tables it has already completed.
    """
    tables = {
        name: read_table(spark, data_dir, name) for name in (*_RATING_TABLES, "movies")
    }
    inputs = [table_path(data_dir, name) for name in tables]
    path = OutputFolder(
        spark, folder, inputs, buckets=buckets, penalties=asdict(penalties)
    ).path
    layout = UserBuckets.laid_out_for(
        tables["ratings"].union(tables["holdout_ratings"]), path, buckets
    )

    def build_split(name: str) -> ByUser:
        enriched = lookup_join(
            filter_valid_ratings(tables[name]),
            extract_movie_features(tables["movies"]),
            "movie_id",
        )
        latest_first = [desc("ts"), desc("rating")]
        return layout.deal(enriched).map(
            lambda df: top_k_per_group(df, PAIR, latest_first, 1).drop("place")
        )

    ratings, _ = run_concurrently(
        spark,
        *(
            partial(layout.table, name, partial(build_split, name))
            for name in _RATING_TABLES
        ),
    )
    clean_ratings = ratings.rows().select(*RATING_COLUMNS)
    model = _get_model_registry(spark, path).load_or_fit(
        lambda: TrainingSet(clean_ratings, tables["movies"]).fit(penalties)
    )
    layout.table("users", lambda: layout.deal(model.users))
    return BucketedSnapshot(spark, path)


def score_snapshot(spark: SparkSession, snapshot: str, output: str) -> DataFrame:
    """Write a bucketed snapshot's hold-out ``predictions`` and its ``user_errors``, and return the latter."""
    bucketed = BucketedSnapshot(spark, snapshot)
    folder = OutputFolder(spark, output, [snapshot])
    return folder.tables(
        predictions=bucketed.holdout_predictions, user_errors=bucketed.user_errors
    )["user_errors"]
