"""Jobs that ingest source files into typed tables. Rejected records are stored with the rejection reason."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.cleaning import (
    get_latest_ratings,
    invalid_ratings,
    deduplicate_catalogue,
)
from halfstar.operators.features import with_titles
from halfstar.runtime import once
from halfstar.sources.archives import UnpackedArchives
from halfstar.sources.delimited import (
    LineReader,
    find_malformed_rating_lines,
    find_invalid_movie_ids,
    parse_movie_lines,
    parse_rating_lines,
    read_lines,
)
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.scratch import store
from halfstar.sources.tables import RATINGS_SCHEMA


def load_rating_files(
    spark: SparkSession, source: str, output: str, read: LineReader = read_lines
) -> DataFrame:
    """Write ``ratings`` and ``malformed_lines`` from '::'-delimited text files, and return the ratings."""
    lines = read(spark, source)
    return OutputFolder(spark, output, [source]).tables(
        ratings=lambda: parse_rating_lines(lines).drop("file_name"),
        malformed_lines=lambda: find_malformed_rating_lines(lines),
    )["ratings"]


def load_movie_files(
    spark: SparkSession, source: str, output: str, read: LineReader = read_lines
) -> DataFrame:
    """Write ``movies``, one row per line of the text files, and ``id_problems``; return the movies."""
    folder = OutputFolder(spark, output, [source])
    movies = folder.table(
        "movies", lambda: parse_movie_lines(read(spark, source)).drop("file_name")
    )
    folder.table("id_problems", lambda: find_invalid_movie_ids(movies))
    return movies


def load_plain_files(
    spark: SparkSession, rating_source: str, movie_source: str, output: str
) -> DataFrame:
    """Write ``ratings``, with titles and genres, and ``malformed_lines`` from '::' text files; return the ratings.

    Files are read in filename order, and the catalogue is deduplicated by keeping each movie's last line.
    """
    folder = OutputFolder(spark, output, [rating_source, movie_source])
    get_lines = cache(lambda: read_lines(spark, rating_source))

    def build_ratings_with_titles() -> DataFrame:
        catalogue = deduplicate_catalogue(
            parse_movie_lines(read_lines(spark, movie_source)), ["line_id"]
        )
        return with_titles(
            parse_rating_lines(get_lines().select("line")), store(catalogue)
        )

    folder.table("malformed_lines", lambda: find_malformed_rating_lines(get_lines()))
    return folder.table("ratings", build_ratings_with_titles)


def load_archives(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write ``ratings``, with titles and genres, and ``rejects`` from a directory of zip files; return the ratings."""
    folder = OutputFolder(spark, output, [source])
    get_archives = once(lambda: UnpackedArchives.of_folder(spark, source))
    return folder.tables(
        ratings=lambda: with_titles(
            get_archives().ratings(), store(get_archives().catalogue())
        ),
        rejects=lambda: get_archives().rejects(),
    )["ratings"]


def clean_rating_log(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Validate and deduplicate a rating log, writing ``ratings`` and ``invalid_ratings``; return the ratings."""
    rating_log = spark.read.schema(RATINGS_SCHEMA).parquet(source)
    return OutputFolder(spark, output, [source]).tables(
        ratings=lambda: get_latest_ratings(rating_log),
        invalid_ratings=lambda: invalid_ratings(rating_log),
    )["ratings"]
