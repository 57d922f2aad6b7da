"""Tables maintained by incremental upserts, where the cost of an update depends only on the batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, struct, when

from halfstar.functions.numbers import null_to_zero
from halfstar.model.biases import Penalties
from halfstar.model.training import global_mean_rating, movie_bias_expr, sum_by_movie
from halfstar.operators.cleaning import (
    PAIR,
    RATING_COLUMNS,
    get_latest_ratings,
    invalid_ratings,
    latest_per_pair,
    filter_valid_ratings,
)
from halfstar.runtime import run_concurrently
from halfstar.sources import files
from halfstar.sources.batches import AppendTable, UpsertTable
from halfstar.sources.scratch import store
from halfstar.sources.tables import (
    FEED_SCHEMA,
    MOVIE_UPDATES_SCHEMA,
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
)

_MOVIE_TOTALS_SCHEMA = "movie_id bigint, movie_n bigint, movie_total double"


def _get_latest_with_outcome(rows: DataFrame) -> DataFrame:
    """Like ``latest_per_pair``, with an ``outcome`` that stays 'kept' while the initial version is latest or tied."""
    latest = F.max(
        struct("ts", "rating", (col("outcome") == "kept").alias("kept"))
    ).alias("latest")
    in_initial_load = bool_or(col("outcome") != "inserted").alias("was_there")
    outcome = (
        when(col("latest.kept"), "kept")
        .when(col("was_there"), "updated")
        .otherwise("inserted")
    )
    pairs = rows.groupBy(*PAIR).agg(latest, in_initial_load)
    return pairs.select(*PAIR, "latest.rating", "latest.ts", outcome.alias("outcome"))


class RatingsTable:
    """The training table, holding the latest rating per user and movie. Batch 0 is the initial load."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        schema = f"{RATINGS_SCHEMA}, outcome string"
        self.table = UpsertTable(
            spark, files.join(folder, "ratings"), schema, PAIR, _get_latest_with_outcome
        )
        self.quarantine = AppendTable(
            spark, files.join(folder, "quarantine"), f"{FEED_SCHEMA}, reason string"
        )

    def begin_with(self, history: DataFrame) -> None:
        """Initialise the table from the cleaned rows of a rating log. No-op if already initialised."""
        self.table.upsert(
            0, filter_valid_ratings(history).withColumn("outcome", lit("kept"))
        )

    def merge(self, batch: int, events: DataFrame) -> None:
        """Upsert valid feed events and quarantine the rest. Batch ids start at 1; committed batches are skipped."""
        run_concurrently(
            self.spark,
            lambda: self.table.upsert(
                batch,
                filter_valid_ratings(events).withColumn("outcome", lit("inserted")),
            ),
            lambda: self.quarantine.append(batch, invalid_ratings(events)),
        )

    def current(self) -> DataFrame:
        """Return the current rows with their ``outcome`` since the initial load: 'inserted', 'updated' or 'kept'."""
        return self.table.read()


def _get_latest_updates(updates: DataFrame) -> DataFrame:
    latest = F.max(
        struct("changed_ts", "update_id", "withdrawn", "title", "genres")
    ).alias("last")
    return updates.groupBy("movie_id").agg(latest).select("movie_id", "last.*")


class CatalogueTable:
    """The movie catalogue, supporting inserts, updates and soft deletes.

    A withdrawn movie is kept as a tombstone, so that a late-arriving older update cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = UpsertTable(
            spark,
            files.join(folder, "movies"),
            MOVIE_UPDATES_SCHEMA,
            ["movie_id"],
            _get_latest_updates,
        )

    def begin_with(self, movies: DataFrame) -> None:
        """Write the initial catalogue if there is none. Its rows have null timestamps, so any update overrides them."""
        null_long = lit(None).cast("long")
        self.table.upsert(
            0,
            movies.withColumns(
                {
                    "update_id": null_long,
                    "changed_ts": null_long,
                    "withdrawn": lit(False),
                }
            ),
        )

    def merge(self, batch: int, updates: DataFrame) -> None:
        """Upsert a batch of updates. Batch ids start at 1; committed batches are skipped."""
        self.table.upsert(batch, updates.filter(isnotnull("movie_id")))

    def current(self) -> DataFrame:
        """Return the active movies, each with the ``update_id`` of its latest update, if any."""
        return (
            self.table.read()
            .filter(~col("withdrawn"))
            .select("movie_id", "title", "genres", "update_id")
        )


def _sum_movie_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("movie_id").agg(
        *(F.sum(name).alias(name) for name in ("movie_n", "movie_total"))
    )


class MovieEffectsTable:
    """Incrementally maintained movie biases that always match a full refit.

    The state is a count and a sum per movie. Each feed is reduced to its net changes, which are written atomically
    to a change log and then added to the totals. Replaying a feed makes no changes, so refreshes are idempotent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, penalty: float = Penalties().movie
    ):
        self.spark = spark
        self.penalty = penalty
        self.ratings = UpsertTable(
            spark, files.join(folder, "ratings"), RATINGS_SCHEMA, PAIR, latest_per_pair
        )
        self.totals = UpsertTable(
            spark,
            files.join(folder, "totals"),
            _MOVIE_TOTALS_SCHEMA,
            ["movie_id"],
            _sum_movie_totals,
        )
        self.changes = AppendTable(
            spark, files.join(folder, "changes"), f"{RATINGS_SCHEMA}, replaced double"
        )

    def begin_with(self, history: DataFrame) -> None:
        """Initialise the ratings and per-movie totals from a rating log. No-op if already initialised."""
        self.ratings.upsert(0, filter_valid_ratings(history))
        self.totals.upsert(0, sum_by_movie(self.ratings.read_first()))

    def refresh(self, feed: DataFrame) -> None:
        """Apply new and updated ratings, looking up only the stored ratings whose keys appear in the feed."""
        last_logged_batch = self.changes.batches.latest()
        if last_logged_batch is not None:
            self._apply_changes(last_logged_batch)
        incoming = store(get_latest_ratings(feed))
        existing = self.ratings.read_keys(incoming)
        version = struct("ts", "rating")
        changes = (
            incoming.join(
                existing.select(*PAIR, version.alias("stored")), list(PAIR), "left"
            )
            .filter(isnull("stored") | (version > col("stored")))
            .select(*RATING_COLUMNS, col("stored.rating").alias("replaced"))
        )
        batch = (last_logged_batch or 0) + 1
        self.changes.append(batch, changes)
        self._apply_changes(batch)

    def before_and_after(self) -> DataFrame:
        """Return each movie's rating count and bias in the initial fit and the current fit."""

        def compute_biases(totals: DataFrame, prefix: str) -> DataFrame:
            bias = movie_bias_expr(global_mean_rating(totals), self.penalty)
            return totals.select(
                "movie_id",
                col("movie_n").alias(f"{prefix}_n"),
                bias.alias(f"{prefix}_bias"),
            )

        old_biases = compute_biases(self.totals.read_first(), "old")
        new_biases = compute_biases(self.totals.read(), "new")
        return old_biases.join(new_biases, "movie_id", "right").fillna(0, ["old_n"])

    def _apply_changes(self, batch: int) -> None:
        changes = self.changes.read_batch(batch)
        deltas = changes.select(
            "movie_id",
            isnull("replaced").cast("int").alias("movie_n"),
            (col("rating") - null_to_zero("replaced")).alias("movie_total"),
        )
        run_concurrently(
            self.spark,
            lambda: self.ratings.upsert(batch, changes),
            lambda: self.totals.upsert(batch, deltas),
        )


def merge_ratings(
    spark: SparkSession, history: str, events: str, folder: str, batch: int
) -> DataFrame:
    """Upsert a batch of feed events, numbered from 1, into a ratings table initialised from the cleaned ``history``."""
    table = RatingsTable(spark, folder)
    table.begin_with(spark.read.schema(RATINGS_SCHEMA).parquet(history))
    table.merge(batch, spark.read.schema(FEED_SCHEMA).parquet(events))
    return table.current()


def merge_movies(
    spark: SparkSession, movies: str, updates: str, folder: str, batch: int
) -> DataFrame:
    """Upsert a batch of updates, numbered from 1, into a catalogue table initialised from ``movies``."""
    table = CatalogueTable(spark, folder)
    table.begin_with(spark.read.schema(MOVIES_SCHEMA).parquet(movies))
    table.merge(batch, spark.read.schema(MOVIE_UPDATES_SCHEMA).parquet(updates))
    return table.current()


def refresh_movie_biases(
    spark: SparkSession, history: str, feed: str, folder: str
) -> DataFrame:
    """Incrementally update the stored movie biases, initially fitted on ``history``, with new ratings."""
    table = MovieEffectsTable(spark, folder)
    table.begin_with(spark.read.schema(RATINGS_SCHEMA).parquet(history))
    table.refresh(spark.read.schema(RATINGS_SCHEMA).parquet(feed))
    return table.before_and_after()
