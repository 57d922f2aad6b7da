"""Versioned model storage. Each save publishes a new version atomically."""

from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import SparkSession

from halfstar.model.biases import BiasModel, GenreMode, Penalties
from halfstar.runtime import run_concurrently
from halfstar.sources import files
from halfstar.sources.outputs import NumberedFolders, publishing

_SETTINGS_FILE = "model.json"

_MOVIES_SCHEMA = "movie_id bigint, movie_n bigint, genres array<string>, release_year int, movie_bias double"
_USERS_SCHEMA = "user_id bigint, user_n bigint, user_bias double"
_AGES_SCHEMA = "years_since_release int, age_n bigint, recency_bias double"

# The genre table is denormalized to include the user columns, so scoring needs only one join by user.
_USER_GENRES_SCHEMA = f"{_USERS_SCHEMA}, rated_genres array<string>, genre_counts array<bigint>, genre_biases array<double>"


class ModelRegistry:
    """Manages the model versions in a folder. Saving a new version does not affect concurrent readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.versions = NumberedFolders(spark, folder, "version")

    def latest_version(self) -> int:
        """Return the latest committed version number."""
        latest = self.versions.latest()
        if latest is None:
            raise FileNotFoundError(f"{self.versions.path} holds no finished model")
        return latest

    def save(self, model: BiasModel, version: int | None = None) -> int:
        """Save the mean, the penalties and the four bias tables, by default as the next version."""
        if version is None:
            version = self.versions.next_number()
        settings = {
            "mu": model.mu,
            "n": model.n,
            "penalties": asdict(model.penalties),
            "mode": model.mode,
        }
        tables = {"movies": model.movies, "ages": model.ages}

        def write_users(staging_dir: str) -> None:
            model.users.write.parquet(
                user_genres_path := files.join(staging_dir, "user_genres")
            )
            user_genres = self.spark.read.schema(model.users.schema).parquet(
                user_genres_path
            )
            user_genres.select("user_id", "user_n", "user_bias").write.parquet(
                files.join(staging_dir, "users")
            )

        with publishing(self.spark, self.versions.folder(version)) as staging_dir:
            files.write_json(
                self.spark, files.join(staging_dir, _SETTINGS_FILE), settings
            )
            write_tasks = (
                partial(table.write.parquet, files.join(staging_dir, name))
                for name, table in tables.items()
            )
            run_concurrently(
                self.spark, partial(write_users, staging_dir), *write_tasks
            )
        return version

    def load(self, version: int | None = None) -> BiasModel:
        """Load a version, by default the latest, without refitting."""
        folder = self.versions.folder(
            self.latest_version() if version is None else version
        )
        settings = files.read_json(self.spark, files.join(folder, _SETTINGS_FILE))
        movies, users, ages = (
            self.spark.read.schema(schema).parquet(files.join(folder, name))
            for name, schema in (
                ("movies", _MOVIES_SCHEMA),
                ("user_genres", _USER_GENRES_SCHEMA),
                ("ages", _AGES_SCHEMA),
            )
        )
        penalties = Penalties(**settings["penalties"])
        mode = GenreMode(settings["mode"])
        return BiasModel(
            settings["mu"], settings["n"], penalties, mode, movies, users, ages
        )

    def load_or_fit(
        self, fit_fn: Callable[[], BiasModel], version: int = 0
    ) -> BiasModel:
        """Load a version. If it is not committed yet, call ``fit_fn`` and save the result first."""
        if not self.versions.has(version):
            self.save(fit_fn(), version)
        return self.load(version)
