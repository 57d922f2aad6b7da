"""Build and write the tables for the analysis report."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from halfstar.jobs.snapshot import restore_snapshot
from halfstar.model.evaluation import showcase
from halfstar.model.inspection import sample_genre_biases
from halfstar.model.training import TrainingSet
from halfstar.model.tuning import Tuner
from halfstar.operators import profiles
from halfstar.operators.cleaning import get_latest_ratings, is_rating_in_range
from halfstar.operators.joins import stack
from halfstar.runtime import run_concurrently
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.tables import REPORT_TITLES_SCHEMA, table_path


def publish_report(
    spark: SparkSession, snapshot: str, output: str, titles: str | None = None
) -> DataFrame:
    """Write the nine report tables and return each ``dataset`` name with the ``n_rows`` read back from it.

    ``titles`` is the path of the table of titles to chart, and defaults to the snapshot's ``report_titles``. The
    model is fitted once for all tables. After an interruption, only the incomplete tables are recomputed.
    """
    data = restore_snapshot(spark, snapshot)
    titles = titles or table_path(snapshot, "report_titles")
    input_paths = [
        titles,
        *(
            table_path(snapshot, name)
            for name in ("ratings", "holdout_ratings", "movies")
        ),
    ]
    output_folder = OutputFolder(spark, output, input_paths)

    def write_rating_tables() -> dict[str, DataFrame]:
        ratings = data.ratings.filter(is_rating_in_range())
        chart_titles = spark.read.schema(REPORT_TITLES_SCHEMA).parquet(titles)
        averages_movies, ageing_movies = (
            profiles.filter_chart_movies(data.movies, chart_titles, chart)
            for chart in ("averages", "ageing")
        )
        tables = output_folder.tables(
            rating_summary=lambda: profiles.summarise_ratings(ratings),
            title_averages=lambda: profiles.title_averages(ratings, averages_movies),
            title_popularity=lambda: profiles.rank_titles(
                ratings, averages_movies, "n"
            ),
            age_profile=lambda: profiles.age_profile(ratings, data.movies),
            title_age_profile=lambda: profiles.title_age_profile(
                ratings, ageing_movies
            ),
        )
        trends = profiles.fit_trend_lines(
            tables["age_profile"], tables["title_age_profile"]
        )
        return tables | output_folder.tables(smoothed_trend=lambda: trends)

    def write_model_tables() -> dict[str, DataFrame]:
        get_training_set = cache(
            lambda: TrainingSet.from_log(data.ratings, data.movies)
        )
        holdout = get_latest_ratings(data.holdout_ratings)
        builders = {
            "tune_all": lambda: Tuner.on_seen_rows(get_training_set(), holdout)
            .tune()
            .picks,
            "genre_profile": lambda: sample_genre_biases(
                get_training_set(), data.movies, read_once=True
            ),
            "half_star_predictions": lambda: showcase(
                get_training_set().fit(read_once=True), holdout, data.movies
            ),
        }
        return {
            name: output_folder.table(name, build) for name, build in builders.items()
        }

    rating_tables, model_tables = run_concurrently(
        spark, write_rating_tables, write_model_tables
    )
    row_counts = [
        table.agg(lit(name).alias("dataset"), count("*").alias("n_rows"))
        for name, table in (rating_tables | model_tables).items()
    ]
    return stack(*row_counts)
