"""Queries that clean, audit, enrich and split the raw ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from halfstar.jobs.ingest import clean_rating_log
from halfstar.operators import audit, features, splits
from halfstar.operators.cleaning import PAIR
from halfstar.operators.joins import stack
from halfstar.operators.sampling import sample_parquet_rows
from halfstar.plans.dataset import Dataset
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.tables import table_path


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw ratings, keeping the latest valid rating per user and movie."""
    return clean_rating_log(
        spark, table_path(data_dir, "ratings"), new_scratch_path(spark)
    )


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the raw ratings, to show what cleaning will and will not remove."""
    data = Dataset(spark, data_dir)
    return audit.count_defects(data.log, data.movies)


def holdout_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag holdout rows that also appear in the training data, since this leakage understates the RMSE."""
    data = Dataset(spark, data_dir)
    return audit.with_overlap(data.table("holdout_ratings"), data.log)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the title, release year, rating year and age bucket to each raw rating."""
    data = Dataset(spark, data_dir)
    return features.with_time_features(data.log, data.movies)


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each raw rating into one row per genre token."""
    data = Dataset(spark, data_dir)
    return features.explode_genre_tokens(data.log, data.movies)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 10% of each rating quartile to the holdout set."""
    split_label = when(col("selected"), "holdout").otherwise("train").alias("side")
    return splits.mark_stratified_sample(Dataset(spark, data_dir).clean).select(
        *PAIR, "rating", "stratum", split_label
    )


def holdout_with_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the clean ratings so that every holdout user and movie also appears in the training set."""
    return splits.split_holdout(Dataset(spark, data_dir).clean.drop("ts"))


def coverage_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the holdout ratings whose movie, user and age bucket all appear in the training set."""
    data = Dataset(spark, data_dir)
    return splits.filter_covered_rows(data.holdout, data.clean, data.movies)


def tuning_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the first million ratings into a training set and a coverage-filtered test set, for faster tuning."""
    data = Dataset(spark, data_dir)
    train, test = splits.split_for_tuning(
        data.clean, data.movies, subset_rows=splits.TUNING_ROWS
    )
    labelled_ratings = stack(
        train.withColumn("side", lit("train")), test.withColumn("side", lit("test"))
    )
    return features.with_age(labelled_ratings, data.movies).select(
        *PAIR, "rating", "years_since_release", "side"
    )


def sample_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 1,000 raw ratings for inspection."""
    return sample_parquet_rows(Dataset(spark, data_dir).log, 1000)
