"""Streaming ingestion of archives and live ratings into stored tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, concat, lit, struct

from halfstar.operators.cleaning import (
    PAIR,
    RATING_COLUMNS,
    invalid_ratings,
    filter_valid_ratings,
)
from halfstar.operators.joins import lookup_join, stack
from halfstar.runtime import run_concurrently
from halfstar.sources.archives import UnpackedArchives, find_empty_zip_files
from halfstar.sources.batches import AppendTable, UpsertTable
from halfstar.sources.scratch import store
from halfstar.sources.tables import FEED_SCHEMA, MOVIES_SCHEMA, RATINGS_SCHEMA
from halfstar.streaming.job import StreamJob, deduplicate_events

_LINEAGE_SCHEMA = "archive_id bigint, line_no bigint"
_LEDGER_SCHEMA = "archive_id bigint, status string, accepted_lines bigint, rejected_lines bigint, catalogue_lines bigint"


def _find_duplicate_archives(archives: DataFrame, ingested_ids: DataFrame) -> DataFrame:
    """Return files whose archive ID was already ingested or is used by a file in this batch whose name sorts first."""
    archive_keys = archives.select("archive_id", "file_name")
    existing_ids = lookup_join(
        ingested_ids, archive_keys.select("archive_id"), "archive_id", "left_semi"
    ).withColumn("taken", lit(True))
    first_file_name = F.min("file_name").over(Window.partitionBy("archive_id"))
    flagged = archive_keys.join(existing_ids, "archive_id", "left").withColumn(
        "late", col("taken") | (col("file_name") > first_file_name)
    )
    return flagged.filter("late").select(archive_keys.columns)


class ArchiveIngestion(StreamJob):
    """Extracts archives as they arrive. The result is a ledger of each archive's status and line counts.

    A file with a duplicate archive ID is quarantined in full. Spark's file source skips zero-byte files,
    so the ``landing_dir`` directory, if given, is scanned for them separately.
    """

    def __init__(
        self, spark: SparkSession, output: str, landing_dir: str | None = None
    ):
        super().__init__(spark, output)
        self.landing = landing_dir
        self.ratings = AppendTable(
            spark, self.path("ratings"), f"{_LINEAGE_SCHEMA}, {RATINGS_SCHEMA}"
        )
        self.movies = AppendTable(
            spark, self.path("movies"), f"{_LINEAGE_SCHEMA}, {MOVIES_SCHEMA}"
        )
        self.quarantine = AppendTable(
            spark,
            self.path("quarantine"),
            f"{_LINEAGE_SCHEMA}, line string, reason string",
        )
        self.ledger = AppendTable(spark, self.path("ledger"), _LEDGER_SCHEMA)

    def transform(self, archives: DataFrame) -> DataFrame:
        return archives.select("archive_id", "file_name", "content")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ingested_ids = self.ledger.read(before=batch_id).select("archive_id")
        if self.landing:
            empty_files = find_empty_zip_files(self.spark, self.landing).join(
                ingested_ids, "archive_id", "left_anti"
            )
            batch_df = batch_df.unionByName(store(empty_files))
        duplicates = store(_find_duplicate_archives(batch_df, ingested_ids))
        unpacked = UnpackedArchives.of_table(
            batch_df.join(duplicates, ["archive_id", "file_name"], "left_anti")
        )
        duplicate_rejects = duplicates.select(
            "archive_id", concat(lit("id already taken: "), "file_name").alias("reason")
        )
        run_concurrently(
            self.spark,
            lambda: self.ratings.append(batch_id, unpacked.ratings()),
            lambda: self.movies.append(batch_id, unpacked.movie_entries()),
            lambda: self.quarantine.append(
                batch_id, stack(unpacked.rejects(), duplicate_rejects)
            ),
        )
        # Write the ledger last so that it never lists an archive whose rows are not yet committed.
        self.ledger.append(batch_id, unpacked.ledger())

    def result(self) -> DataFrame:
        return self.ledger.read()


def _latest_event_per_pair(events: DataFrame) -> DataFrame:
    # Bitwise NOT breaks ties in favor of the smallest event ID and, unlike negation, cannot overflow.
    latest = F.max(struct("ts", "rating", bitwise_not("event_id"), "event_id")).alias(
        "latest"
    )
    pairs = events.groupBy(*PAIR).agg(latest, F.sum("n_events").alias("n_events"))
    return pairs.select(
        *PAIR, "latest.rating", "latest.ts", "latest.event_id", "n_events"
    )


class CurrentRatings(StreamJob):
    """Maintains the latest rating and the event count for each user and movie."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = f"{RATINGS_SCHEMA}, event_id bigint, n_events bigint"
        self.ratings = UpsertTable(
            spark, self.path("ratings"), schema, PAIR, _latest_event_per_pair
        )
        self.quarantine = AppendTable(
            spark, self.path("quarantine"), f"{FEED_SCHEMA}, reason string"
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        return deduplicate_events(feed)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_events = filter_valid_ratings(batch_df).select(
            *RATING_COLUMNS, "event_id", lit(1).alias("n_events")
        )
        run_concurrently(
            self.spark,
            lambda: self.ratings.upsert(batch_id, valid_events),
            lambda: self.quarantine.append(batch_id, invalid_ratings(batch_df)),
        )

    def result(self) -> DataFrame:
        return self.ratings.read()
