"""Refresh each user's top ten recommendations from new ratings and catalogue updates, and classify the changes."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from halfstar.jobs.merges import CatalogueTable
from halfstar.model.registry import ModelRegistry
from halfstar.model.series import TrainingSeries, with_first_version
from halfstar.operators.cleaning import PAIR
from halfstar.operators.joins import lookup_join
from halfstar.recommend.top_movies import VIEWING_YEAR, recommend_unrated_movies
from halfstar.runtime import fits_broadcast
from halfstar.sources import files
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.scratch import new_scratch_path, store
from halfstar.sources.tables import read_table, table_path

_INPUTS = ("ratings", "movies", "rating_feed", "movie_updates")


def explain_changes(
    old_recs: DataFrame, new_recs: DataFrame, catalogue: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Diff the recommendations, returning each entry's ``old_place``, ``new_place``, new ``pred`` and ``change`` type.

    Entries in the new list are 'kept', 'moved' or 'added'. A removed entry is 'withdrawn' if it is missing from
    the new ``catalogue``, otherwise 'rated' if it is in the new cleaned ``ratings``, otherwise 'outranked'.
    """
    # Recommendations usually cover few distinct movies, and only those need to be looked up.
    old_movie_ids = old_recs.select("movie_id").distinct()
    listing_status = store(
        old_movie_ids.join(
            catalogue.selectExpr("movie_id", "true AS listed"), "movie_id", "left"
        )
    )
    if fits_broadcast(listing_status):
        ratings = lookup_join(ratings, listing_status, "movie_id", "left_semi")
    old_with_flags = lookup_join(
        old_recs.selectExpr(*PAIR, "place AS old_place"), listing_status, "movie_id"
    )
    old_with_flags = old_with_flags.join(
        ratings.selectExpr(*PAIR, "true AS rated"), list(PAIR), "left"
    )
    joined = old_with_flags.join(
        new_recs.selectExpr(*PAIR, "place AS new_place", "pred"), list(PAIR), "full"
    )
    change_type = (
        when(isnull("old_place"), "added")
        .when(col("new_place") == col("old_place"), "kept")
        .when(isnotnull("new_place"), "moved")
        .when(isnull("listed"), "withdrawn")
        .when(col("rated"), "rated")
        .otherwise("outranked")
    )
    return joined.select(
        *PAIR, "old_place", "new_place", "pred", change_type.alias("change")
    )


def update_recommendations(
    spark: SparkSession, data_dir: str, output: str, year: int = VIEWING_YEAR
) -> DataFrame:
    """Refresh each user's top ten from a data directory's rating feed and catalogue updates, and return the changes.

    Writes ``old_lists``, ``catalogue``, ``model``, ``new_lists`` and ``changes`` in that order, each one
    atomically. A restarted job resumes after the last completed output.
    """
    rating_log, movies, feed, updates = (
        read_table(spark, data_dir, name) for name in _INPUTS
    )
    folder = OutputFolder(
        spark, output, [table_path(data_dir, name) for name in _INPUTS], year=year
    )

    @cache
    def get_updated_catalogue() -> DataFrame:
        table = CatalogueTable(spark, new_scratch_path(spark))
        table.begin_with(movies)
        table.merge(1, updates)
        return table.current()

    @cache
    def get_series() -> TrainingSeries:
        return TrainingSeries(
            with_first_version(0, rating_log).union(with_first_version(1, feed)),
            {0: movies, 1: get_updated_catalogue()},
        )

    def build_old_recs() -> DataFrame:
        return recommend_unrated_movies(
            get_series()[0].fit(read_once=True), get_series().ratings(0), movies, year
        )

    old_recs = folder.table("old_lists", build_old_recs)
    catalogue = folder.table("catalogue", get_updated_catalogue)
    registry = ModelRegistry(spark, files.join(output, "model"))
    model = registry.load_or_fit(lambda: get_series()[1].fit(read_once=True))
    new_recs = folder.table(
        "new_lists",
        lambda: recommend_unrated_movies(
            model, get_series().ratings(1), catalogue.drop("update_id"), year
        ),
    )
    return folder.table(
        "changes",
        lambda: explain_changes(old_recs, new_recs, catalogue, get_series().ratings(1)),
    )


def read_current_recommendations(spark: SparkSession, output: str) -> DataFrame:
    """Read the recommendations to serve: ``new_lists`` once ``changes`` is published, otherwise ``old_lists``."""
    is_published = files.exists(spark, files.join(output, "changes"))
    return spark.read.parquet(
        files.join(output, "new_lists" if is_published else "old_lists")
    )
