"""Exploratory queries that expose the intermediate steps of the analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bround,
    col,
    concat_ws,
    count,
    explode_outer,
    isnotnull,
    lit,
    replace,
)

from halfstar.functions.dates import AGE_COLUMN, release_year, utc_year, year_suffix
from halfstar.functions.numbers import (
    argmin_by_score,
    half_stars,
    row_mean,
    shrunk_mean,
)
from halfstar.functions.parsing import SEPARATOR, split_fields, parse_field
from halfstar.model import inspection
from halfstar.model.biases import Penalties
from halfstar.model.evaluation import LARGE_ERROR_THRESHOLD
from halfstar.model.training import global_mean_rating, movie_bias_expr, sum_by_movie
from halfstar.model.tuning import (
    PENALTY_GRID,
    Tuner,
    cross_validate_movie_effect,
    explode_penalties,
)
from halfstar.operators import features
from halfstar.operators.cleaning import (
    PAIR,
    RATING_COLUMNS,
    get_latest_ratings,
    filter_valid_ratings,
)
from halfstar.operators.joins import (
    lookup_join,
    null_safe_lookup_join,
    natural_join,
    stack,
)
from halfstar.operators.profiles import chart_label, global_mean
from halfstar.operators.ranks import take_first_n
from halfstar.operators.sampling import sample_pairs, sample_with_titles
from halfstar.operators.splits import TUNING_ROWS, with_seen_flag
from halfstar.plans.dataset import Dataset
from halfstar.sources.archives import RATINGS_MEMBER, UnpackedArchives
from halfstar.sources.delimited import parse_movie_lines, parse_rating_lines, read_lines
from halfstar.sources.outputs import publish
from halfstar.sources.replay import stage_plain_text_files, stage_zip_files
from halfstar.sources.scratch import new_scratch_path, store
from halfstar.sources.tables import read_table

# Raw input files


def ratings_in_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw rating lines as '::'-delimited text files and parse them."""
    lines = read_lines(
        spark, stage_plain_text_files(read_table(spark, data_dir, "rating_lines"))
    )
    return parse_rating_lines(lines.select("line"))


def movies_in_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw movie lines as '::'-delimited text files and parse them."""
    lines = read_lines(
        spark, stage_plain_text_files(read_table(spark, data_dir, "movie_lines"))
    )
    return parse_movie_lines(lines.select("line"))


def archived_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw rating lines from the readable archives. Oversized lines are returned as null."""
    source_dir = stage_zip_files(read_table(spark, data_dir, "rating_archives"))
    return UnpackedArchives.of_folder(spark, source_dir).lines(RATINGS_MEMBER)


def tab_separated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the rating lines to tab-delimited, for tools that only support single-character delimiters."""
    lines = read_table(spark, data_dir, "rating_lines")
    return lines.withColumn("line", replace("line", lit(SEPARATOR), lit("\t")))


def movie_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each movie line into its three string fields, to debug IDs that fail to parse."""
    field_names = ("movie_id", "title", "genres")
    fields = [
        parse_field(split_fields("line", len(field_names)), i, "string").alias(name)
        for i, name in enumerate(field_names)
    ]
    return read_table(spark, data_dir, "movie_lines").select("line_id", *fields)


def typed_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each movie line into typed columns, keeping the source file name."""
    return parse_movie_lines(read_table(spark, data_dir, "movie_lines"))


# Movie catalogue


def title_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suffix of each title that is searched for the release year."""
    return read_table(spark, data_dir, "movies").select(
        "movie_id", year_suffix(col("title")).alias("suffix")
    )


def release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the release year from each title."""
    return read_table(spark, data_dir, "movies").select(
        "movie_id", release_year(col("title")).alias("release_year")
    )


def title_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each title as a chart axis label."""
    return read_table(spark, data_dir, "movies").select(
        "movie_id", chart_label("title").alias("label")
    )


# Ratings


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw ratings as (user, movie, rating) triples."""
    return read_table(spark, data_dir, "ratings").select(*PAIR, "rating")


def all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and holdout ratings for a final fit, keeping duplicates."""
    return stack(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "holdout_ratings"),
    )


def rating_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the UTC rating year to the raw ratings."""
    return read_table(spark, data_dir, "ratings").withColumn(
        "rating_year", utc_year(col("ts"))
    )


def titled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join title and genres onto the raw ratings; both are null for movies missing from the catalogue."""
    data = Dataset(spark, data_dir)
    return features.with_titles(data.log, data.movies)


def restored_titled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw ratings with titles and genres to a table and read them back."""
    return publish(titled_ratings(spark, data_dir), new_scratch_path(spark))


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add age buckets to the raw ratings and drop the columns they were derived from."""
    data = Dataset(spark, data_dir)
    return features.with_time_features(data.log, data.movies).drop(
        "title", "ts", "release_year", "rating_year"
    )


def charted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw ratings to the titles listed for the averages chart."""
    data = Dataset(spark, data_dir)
    chart_movies = data.charted("averages").drop("genres")
    return lookup_join(data.log, chart_movies, "movie_id", "inner").select(
        *RATING_COLUMNS, "title"
    )


def age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum age bucket, to help detect implausible years."""
    data = Dataset(spark, data_dir)
    return features.with_age(data.log, data.movies).agg(
        F.min(AGE_COLUMN).alias("least_age"), F.max(AGE_COLUMN).alias("greatest_age")
    )


def first_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first million clean ratings ordered by user and movie, the input for subset tuning."""
    return take_first_n(Dataset(spark, data_dir).clean, PAIR, TUNING_ROWS)


def example_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the five clean ratings used as examples in the report."""
    return sample_pairs(get_latest_ratings(read_table(spark, data_dir, "ratings")), 5)


def genre_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the report's five example ratings into one row per genre token."""
    data = Dataset(spark, data_dir)
    examples = sample_with_titles(get_latest_ratings(data.log), data.movies, 5)
    return features.explode_genre_tokens(examples, data.movies).select(
        *PAIR, "rating", "title", "genre"
    )


# Averages


def baseline_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global mean of the clean ratings, the baseline for every prediction."""
    return get_latest_ratings(read_table(spark, data_dir, "ratings")).agg(
        avg("rating").alias("mu")
    )


def baseline_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each in-range rating with the global mean and its residual from that mean."""
    in_range_ratings = Dataset(spark, data_dir).counted
    return in_range_ratings.withColumn("mu", global_mean(in_range_ratings)).withColumn(
        "residual", col("rating") - col("mu")
    )


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute and squared error of the global-mean baseline for each in-range rating."""
    error_columns = [
        F.abs("residual").alias("absolute_error"),
        F.pow("residual", 2).alias("squared_error"),
    ]
    return baseline_residuals(spark, data_dir).select(*PAIR, *error_columns)


def ratings_far_from_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings that differ from the global mean by more than one star."""
    return (
        baseline_residuals(spark, data_dir)
        .filter(F.abs("residual") > LARGE_ERROR_THRESHOLD)
        .select(*RATING_COLUMNS)
    )


def movie_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and mean of the in-range ratings for each movie."""
    grouped_by_movie = filter_valid_ratings(
        read_table(spark, data_dir, "ratings"), ["movie_id"]
    ).groupBy("movie_id")
    return grouped_by_movie.agg(
        count("*").alias("n"),
        F.sum("rating").alias("total"),
        avg("rating").alias("avg_rating"),
    )


def movies_worst_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count, sum and mean, sorted by ascending mean."""
    return movie_statistics(spark, data_dir).orderBy(
        asc_nulls_last("avg_rating"), "movie_id"
    )


def movie_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each movie's mean rating to the nearest half star."""
    return movie_statistics(spark, data_dir).select(
        "movie_id", half_stars(col("avg_rating")).alias("stars")
    )


def rounded_movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each movie's mean rating to three decimals using half-even rounding."""
    return movie_statistics(spark, data_dir).select(
        "movie_id", bround("avg_rating", 3).alias("avg_rating")
    )


def movie_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a caption from the title and rating count of each rated movie in the catalogue."""
    rated_movies = movie_statistics(spark, data_dir).join(
        read_table(spark, data_dir, "movies"), "movie_id"
    )
    return rated_movies.select(
        "movie_id", concat_ws(" ", "title", lit("ratings:"), "n").alias("caption")
    )


def user_genre_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per user and genre, without adjusting for any effect."""
    data = Dataset(spark, data_dir)
    ratings_with_features = lookup_join(
        filter_valid_ratings(data.log),
        features.extract_movie_features(data.movies),
        "movie_id",
    )
    grouped_by_user_genre = ratings_with_features.withColumn(
        "genre", explode_outer("genres")
    ).groupBy("user_id", "genre")
    return grouped_by_user_genre.agg(avg("rating").alias("avg_rating"))


def user_effect_alone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's regularised bias from the global mean, without first removing the movie effect."""
    residuals = baseline_residuals(spark, data_dir).filter(isnotnull("user_id"))
    return residuals.groupBy("user_id").agg(
        shrunk_mean(col("residual"), Penalties().user).alias("bias")
    )


# Overlap between training and holdout data


def pairs_held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each raw rating by whether its (user, movie) pair also appears in the holdout set."""
    data = Dataset(spark, data_dir)
    holdout_pairs = (
        data.table("holdout_ratings")
        .select(*PAIR)
        .dropna()
        .distinct()
        .withColumn("held_out", lit(True))
    )
    return null_safe_lookup_join(data.log, holdout_pairs, PAIR).fillna(
        False, ["held_out"]
    )


def holdout_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout rows that have exact duplicates in the raw training ratings, with the match count."""
    data = Dataset(spark, data_dir)
    row_counts = data.log.groupBy(*RATING_COLUMNS).agg(count("*").alias("copies"))
    return natural_join(data.table("holdout_ratings"), row_counts)


def holdout_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout rows that have no exact duplicate in the raw training ratings."""
    data = Dataset(spark, data_dir)
    return natural_join(data.table("holdout_ratings"), data.log.distinct(), "left_anti")


def holdout_of_known_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean holdout ratings whose user and movie both have a valid training rating."""
    data = Dataset(spark, data_dir)
    return (
        with_seen_flag(data.holdout, filter_valid_ratings(data.log))
        .filter("seen")
        .drop("seen")
    )


# Per-rating effects


def example_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the report's five example ratings with the movie effect alone, then with the user effect added."""
    data = Dataset(spark, data_dir)
    return inspection.predict_by_stage(
        data.plain_training, sample_with_titles(data.clean.drop("ts"), data.movies, 5)
    )


def holdout_movie_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join movie biases onto the clean holdout ratings, dropping ratings whose movie has no bias."""
    data = Dataset(spark, data_dir)
    matched_ratings = lookup_join(
        data.holdout, data.plain_training.movie_biases(), "movie_id", "inner"
    )
    return matched_ratings.select(*PAIR, "rating", "movie_bias")


def holdout_biases_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join movie and user biases onto all clean holdout ratings, filling missing biases with 0."""
    data = Dataset(spark, data_dir)
    bias_columns = ["movie_bias", "user_bias"]
    return (
        data.plain_training.with_biases(data.holdout)
        .select(*PAIR, "rating", *bias_columns)
        .fillna(0.0, bias_columns)
    )


def holdout_genre_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-genre bias per clean holdout rating and genre; null if the user has not rated that genre."""
    data = Dataset(spark, data_dir)
    return inspection.explode_genres_with_bias(data.training, data.holdout).select(
        *PAIR, "genre", "genre_bias"
    )


def training_genre_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-genre bias per training rating and genre."""
    data = Dataset(spark, data_dir)
    return inspection.explode_genres_with_bias(data.training, data.clean).select(
        *PAIR, "genre", "genre_bias"
    )


def wide_genre_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each training rating's user-genre biases to one column per genre; null where the movie lacks the genre."""
    data = Dataset(spark, data_dir)
    return inspection.pivot_genre_biases(data.training.with_biases(data.clean))[0]


def genre_column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training rating's genre term as the row-wise mean of the genre columns."""
    pivoted_biases = wide_genre_biases(spark, data_dir)
    return pivoted_biases.select(
        *PAIR, row_mean(pivoted_biases.drop(*PAIR).columns).alias("mean_bias")
    )


def holdout_genre_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre term used to score each clean holdout rating, in each genre mode."""
    data = Dataset(spark, data_dir)
    return inspection.genre_terms_by_mode(data.training, data.holdout)


# Regularisation penalties


def shrinkage_by_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum absolute movie bias for each penalty in the grid."""
    movie_totals = store(
        sum_by_movie(get_latest_ratings(read_table(spark, data_dir, "ratings")))
    )
    abs_bias = F.abs(movie_bias_expr(col("mu"), col("penalty")))
    totals_with_penalty = movie_totals.withColumn(
        "mu", global_mean_rating(movie_totals)
    ).withColumn("penalty", explode_penalties(PENALTY_GRID))
    return totals_with_penalty.groupBy("penalty").agg(
        avg(abs_bias).alias("mean_size"), F.max(abs_bias).alias("max_size")
    )


def best_penalty_per_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best movie penalty for each cross-validation fold, to check how stable the selection is."""
    rmse_curves = cross_validate_movie_effect(
        get_latest_ratings(read_table(spark, data_dir, "ratings"))
    )
    return rmse_curves.groupBy("fold").agg(
        argmin_by_score(col("penalty"), col("rmse")).alias("penalty")
    )


def tuning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each effect's best penalty and its RMSE to six decimals, for the tuning chart headings."""
    data = Dataset(spark, data_dir)
    best_penalties = Tuner.on_seen_rows(data.training, data.holdout).tune().picks
    return best_penalties.select("effect", "penalty", bround("rmse", 6).alias("rmse"))


def tuning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE curve for each of the four effects, with earlier effects fixed at their selected penalties."""
    data = Dataset(spark, data_dir)
    return Tuner.on_seen_rows(data.training, data.holdout).tune().curves
