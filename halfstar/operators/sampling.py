"""Small, deterministic, fixed-size samples for manual inspection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfstar.functions.draws import pair_hash, uniform
from halfstar.operators.cleaning import PAIR
from halfstar.operators.features import with_titles
from halfstar.sources.scratch import store

SAMPLE_SEED = 3


def sample_pairs(ratings: DataFrame, n: int, seed: int = SAMPLE_SEED) -> DataFrame:
    """Return the ``n`` rows with the lowest seeded hash. The input must be unique per user and movie."""
    return (
        ratings.withColumn("_draw", pair_hash(seed))
        .orderBy("_draw", *PAIR)
        .limit(n)
        .drop("_draw")
    )


def sample_with_titles(
    ratings: DataFrame, movies: DataFrame, n: int, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return ``sample_pairs`` with ``title`` added, materialized so that Spark has an accurate size estimate."""
    return store(
        with_titles(store(sample_pairs(ratings, n, seed)), movies).drop("genres")
    )


def sample_parquet_rows(scan: DataFrame, n: int, seed: int = SAMPLE_SEED) -> DataFrame:
    """Sample exactly ``n`` rows of a Parquet scan without replacement, or all rows if there are fewer.

    Each row's random value depends on its file name and row index, so duplicate rows are sampled
    independently and the result does not depend on how Spark splits the files.
    """
    random_value = uniform(
        seed, "_metadata.file_name", "_metadata.row_index", *scan.columns
    )
    randomized = scan.withColumn("_draw", random_value)
    # Pre-filter so that not every task returns n rows. The probability that fewer than n rows pass is below 1e-40.
    candidates = randomized.filter(col("_draw") < (2 * n + 100) / max(scan.count(), 1))
    return candidates.orderBy("_draw").limit(n).drop("_draw")
