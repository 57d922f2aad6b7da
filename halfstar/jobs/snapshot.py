"""Prepared training and holdout tables, persisted so that downstream jobs can skip ingestion."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.operators.cleaning import (
    invalid_ratings,
    deduplicate_catalogue,
    materialize_latest_ratings,
)
from halfstar.operators.features import with_titles
from halfstar.operators.splits import HOLDOUT_SEED, split_holdout
from halfstar.sources import files
from halfstar.sources.delimited import (
    LineReader,
    find_malformed_rating_lines,
    parse_movie_lines,
    parse_rating_lines,
    read_lines,
)
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.scratch import store
from halfstar.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, table_path

_TITLED_RATINGS = f"{RATINGS_SCHEMA}, title string, genres string"
_TABLES = {
    "ratings": _TITLED_RATINGS,
    "holdout_ratings": _TITLED_RATINGS,
    "movies": MOVIES_SCHEMA,
}


@dataclass(frozen=True)
class Snapshot:
    """Training ratings, holdout ratings and the movie catalogue, stored in the standard data folder layout."""

    ratings: DataFrame
    holdout_ratings: DataFrame
    movies: DataFrame


def _find_missing_tables(spark: SparkSession, folder: str) -> list[str]:
    return [
        name for name in _TABLES if not files.exists(spark, table_path(folder, name))
    ]


def restore_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Load a completed snapshot. Tables are written atomically, so an interrupted snapshot has a missing table."""
    if missing := _find_missing_tables(spark, folder):
        raise FileNotFoundError(
            f"{folder} is not a finished snapshot: it lacks {', '.join(missing)}"
        )
    tables = {
        name: spark.read.schema(schema).parquet(table_path(folder, name))
        for name, schema in _TABLES.items()
    }
    return Snapshot(**tables)


def prepare_snapshot(
    spark: SparkSession,
    rating_files: str,
    movie_files: str,
    folder: str,
    seed: int = HOLDOUT_SEED,
    read: LineReader = read_lines,
) -> Snapshot:
    """Ingest, clean and split raw text files into ``folder``, reusing any tables already completed there."""
    input_paths = [rating_files, movie_files]
    output_folder = OutputFolder(spark, folder, input_paths, seed=seed)
    if _find_missing_tables(spark, folder):
        lines = read(spark, rating_files)
        raw_ratings = store(parse_rating_lines(lines))
        output_folder.tables(
            malformed_lines=lambda: find_malformed_rating_lines(lines),
            invalid_ratings=lambda: invalid_ratings(raw_ratings),
        )
        movies = output_folder.table(
            "movies.parquet",
            lambda: deduplicate_catalogue(
                parse_movie_lines(read(spark, movie_files)), ["line_id"]
            ),
        )
        splits_df = split_holdout(materialize_latest_ratings(raw_ratings), seed)

        def get_split(name: str) -> DataFrame:
            return with_titles(
                splits_df.filter(col("side") == name).drop("side", "returned"), movies
            )

        output_folder.tables(
            **{
                "ratings.parquet": lambda: get_split("train"),
                "holdout_ratings.parquet": lambda: get_split("holdout"),
            }
        )
    return restore_snapshot(spark, folder)
