"""Query plans for the analysis report tables and additional exploratory analysis."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs.report import publish_report
from halfstar.model import inspection
from halfstar.operators import audience, profiles, statistics
from halfstar.operators.cleaning import get_latest_ratings, filter_valid_ratings
from halfstar.operators.components import rating_components
from halfstar.operators.features import with_age
from halfstar.operators.reshape import collect_genre_vocabulary, pivot_by_genre
from halfstar.plans.dataset import Dataset
from halfstar.sources.scratch import new_scratch_path

# Expected catalogue genres, in report column order.
USUAL_GENRES = (
    "Caper",
    "Courtroom",
    "Fable",
    "Farce",
    "Féerie",
    "Frontier",
    "Ghost Story",
    "Love Story",
    "Melodrama",
    "Nature",
    "Period",
    "Puppetry",
    "Road Trip",
    "Satire",
    "Song & Dance",
    "Space-Saga",
    "Spy",
    "Whodunit",
)


def publish_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all nine report tables in one run and return their row counts."""
    return publish_report(spark, data_dir, new_scratch_path(spark))


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating, record counts, and rating and timestamp ranges."""
    return profiles.summarise_ratings(Dataset(spark, data_dir).counted)


def title_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating of each selected title, ranked in ascending order."""
    data = Dataset(spark, data_dir)
    return profiles.title_averages(data.counted, data.charted("averages"))


def title_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and rating count of each selected title, ranked by count."""
    data = Dataset(spark, data_dir)
    return profiles.rank_titles(data.counted, data.charted("averages"), "n")


def extremes_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise movie means by popularity. Extreme means among rarely rated movies would justify regularisation."""
    return profiles.extremes_by_popularity(
        filter_valid_ratings(Dataset(spark, data_dir).log, ["movie_id"])
    )


def age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating by years since release."""
    data = Dataset(spark, data_dir)
    return profiles.age_profile(data.counted, data.movies)


def title_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating by years since release for each selected title."""
    data = Dataset(spark, data_dir)
    return profiles.title_age_profile(data.counted, data.charted("ageing"))


def smoothed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit LOESS trend lines to the overall age profile and to each selected title's age profile."""
    return profiles.fit_trend_lines(
        age_profile(spark, data_dir), title_age_profile(spark, data_dir)
    )


def movie_ageing_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS trend line to each movie's mean rating by age in years."""
    data = Dataset(spark, data_dir)
    return profiles.fit_ageing_curves(data.counted, data.movies)


def age_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between movie age and rating."""
    data = Dataset(spark, data_dir)
    return statistics.correlate_age_and_rating(with_age(data.counted, data.movies))


def movie_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-movie drift between historical and feed ratings. Drift suggests the model needs retraining."""
    data = Dataset(spark, data_dir)
    return statistics.compute_rating_drift(
        get_latest_ratings(data.log), get_latest_ratings(data.table("rating_feed"))
    )


def genre_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return five sampled ratings with the user's bias for each genre. Also write a pivoted copy."""
    data = Dataset(spark, data_dir)
    output_folder = data.output_folder(output, "ratings", "movies")
    profile_df = output_folder.table(
        "genre_profile",
        lambda: inspection.sample_genre_biases(data.training, data.movies),
    )
    genres = collect_genre_vocabulary(data.training.user_biases())
    output_folder.table(
        "genre_profile_wide", lambda: pivot_by_genre(profile_df, genres, "genre_bias")
    )
    return profile_df


def user_genre_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with a bias column for each of ``USUAL_GENRES`` and the mean of those biases."""
    return inspection.genre_matrix(
        Dataset(spark, data_dir).training.user_biases(), USUAL_GENRES
    )


def holdout_genre_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the holdout ratings with one bias column per holdout genre, and return the non-null cells."""
    data = Dataset(spark, data_dir)
    output_folder = data.output_folder(output, "ratings", "movies", "holdout_ratings")
    return inspection.write_wide_genre_table(data.training, data.holdout, output_folder)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie graph. Biases are not comparable across components."""
    return rating_components(filter_valid_ratings(Dataset(spark, data_dir).log))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters per genre and year."""
    data = Dataset(spark, data_dir)
    return audience.estimate_raters_by_genre_and_year(
        filter_valid_ratings(data.log, ["user_id"]), data.movies
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each pair of genres, the number of users who rated both."""
    data = Dataset(spark, data_dir)
    return audience.estimate_audience_overlap(
        audience.build_audience_sketches(data.counted, data.movies)
    )


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: movies that each account for more than 0.1% of the rows in the rating log."""
    return audience.find_frequent_movies(Dataset(spark, data_dir).log)
