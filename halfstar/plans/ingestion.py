"""Queries that ingest raw files and incrementally update stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.jobs import ingest, merges, snapshot
from halfstar.operators.joins import stack
from halfstar.sources.archives import list_members
from halfstar.sources.delimited import read_numbered_lines
from halfstar.sources.replay import (
    stage_plain_text_files,
    stage_numbered_text_files,
    stage_zip_files,
    split_into_batches,
)
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.tables import read_table, table_path


def ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rating files into a typed table, quarantining malformed lines."""
    source_dir = stage_numbered_text_files(read_table(spark, data_dir, "rating_lines"))
    return ingest.load_rating_files(
        spark, source_dir, new_scratch_path(spark), read_numbered_lines
    )


def ingest_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw movie files into a typed table, preserving titles verbatim."""
    source_dir = stage_numbered_text_files(read_table(spark, data_dir, "movie_lines"))
    return ingest.load_movie_files(
        spark, source_dir, new_scratch_path(spark), read_numbered_lines
    )


def ingest_plain_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load '::'-delimited rating and movie files, as found in an extracted download, into one table."""
    source_dirs = (
        stage_plain_text_files(read_table(spark, data_dir, name))
        for name in ("rating_lines", "movie_lines")
    )
    return ingest.load_plain_files(spark, *source_dirs, new_scratch_path(spark))


def ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw zip archives into one table of ratings with titles and genres."""
    return ingest.load_archives(
        spark,
        stage_zip_files(read_table(spark, data_dir, "rating_archives")),
        new_scratch_path(spark),
    )


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archive member's compressed and uncompressed size, to estimate load size before extraction."""
    return list_members(
        spark, stage_zip_files(read_table(spark, data_dir, "rating_archives"))
    )


def prepare_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write training and holdout tables from the raw text files, and return their union labelled by split."""
    source_dirs = (
        stage_numbered_text_files(read_table(spark, data_dir, name))
        for name in ("rating_lines", "movie_lines")
    )
    snapshot_tables = snapshot.prepare_snapshot(
        spark, *source_dirs, new_scratch_path(spark), read=read_numbered_lines
    )
    ratings_by_split = {
        "train": snapshot_tables.ratings,
        "holdout": snapshot_tables.holdout_ratings,
    }
    return stack(
        *(
            df.withColumn("side", lit(split_name))
            for split_name, df in ratings_by_split.items()
        )
    )


def merge_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rating feed into the training table in batches, and return the outcome for each (user, movie) pair."""
    ratings_table = merges.RatingsTable(spark, new_scratch_path(spark))
    ratings_table.begin_with(read_table(spark, data_dir, "ratings"))
    for batch_id, events in enumerate(
        split_into_batches(read_table(spark, data_dir, "rating_feed"), "received_ts"),
        start=1,
    ):
        ratings_table.merge(batch_id, events)
    return ratings_table.current()


def merge_movie_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply inserts, updates and deletes to the movie catalogue table in batches."""
    catalogue_table = merges.CatalogueTable(spark, new_scratch_path(spark))
    catalogue_table.begin_with(read_table(spark, data_dir, "movies"))
    for batch_id, updates in enumerate(
        split_into_batches(read_table(spark, data_dir, "movie_updates"), "update_id"),
        start=1,
    ):
        catalogue_table.merge(batch_id, updates)
    return catalogue_table.current()


def refresh_movie_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored movie biases from the rating feed, and return the old and new values."""
    history_path = table_path(data_dir, "ratings")
    feed_path = table_path(data_dir, "rating_feed")
    return merges.refresh_movie_biases(
        spark, history_path, feed_path, new_scratch_path(spark)
    )
