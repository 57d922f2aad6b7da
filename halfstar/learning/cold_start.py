"""Estimate cold-start biases for unrated movies from their genres and release decade."""

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_sort,
    avg,
    col,
    concat_ws,
    count,
    floor,
    isnotnull,
    lit,
    stddev_pop,
)

from halfstar.functions.genres import to_genre_keys
from halfstar.functions.numbers import double
from halfstar.operators.features import extract_movie_features
from halfstar.sources.scratch import store

_MAX_VOCABULARY_SIZE = 2**31 - 1


def _movie_features() -> Column:
    """Return a movie's genres and decade. The leading separator prevents a decade from colliding with a genre name."""
    decade = concat_ws(" ", lit("|decade"), floor(col("release_year") / 10))
    return array_append(to_genre_keys("genres"), decade)


def estimate_prior_movie_biases(
    movies: DataFrame, movie_biases: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Return, for each movie in the catalogue, a ``rated`` flag and the ``prior_bias`` predicted from its features.

    Fits a ridge regression to the rated movies' biases, minimising the sum of squared errors
    plus ``penalty`` times the sum of squared weights. The intercept is not regularised.
    """
    features_df = extract_movie_features(movies).select(
        "movie_id", _movie_features().alias("traits")
    )
    catalogue = store(
        features_df.join(
            movie_biases.select("movie_id", "movie_bias"), "movie_id", "left"
        )
    )
    rated_df = catalogue.filter(isnotnull("movie_bias"))
    sorted_features = array_sort("traits")
    n, mean, stddev, features_vary = rated_df.agg(
        count("*"),
        avg("movie_bias"),
        stddev_pop("movie_bias"),
        F.min(sorted_features) != F.max(sorted_features),
    ).first()

    predictions = catalogue.withColumn("prior_bias", double(mean))
    if stddev and features_vary:
        # Drop features shared by all rated movies, since they are collinear with the intercept.
        encoder = CountVectorizer(
            inputCol="traits",
            outputCol="features",
            maxDF=float(n - 1),
            vocabSize=_MAX_VOCABULARY_SIZE,
        ).fit(rated_df)
        # Spark averages the errors and divides the penalty by the label standard deviation; rescale to undo both.
        ridge = LinearRegression(
            labelCol="movie_bias",
            predictionCol="prior_bias",
            regParam=penalty * stddev / n,
            standardization=False,
            maxIter=1000,
            tol=1e-14,
        )
        predictions = ridge.fit(encoder.transform(rated_df)).transform(
            encoder.transform(catalogue)
        )
    return predictions.select(
        "movie_id", isnotnull("movie_bias").alias("rated"), "prior_bias"
    )
