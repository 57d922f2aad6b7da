"""Second-stage models that use the four bias terms, their support counts and the movie's age as features.

Each training rating contributes to its own biases, which causes target leakage. Training features are
therefore computed leave-one-out, by subtracting the rating's contribution from the stored sums.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    greatest,
    least,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    when,
)

from halfstar.functions.dates import AGE_COLUMN
from halfstar.functions.genres import get_genre_value, to_genre_keys
from halfstar.functions.numbers import array_sum, double, null_to_zero
from halfstar.model.biases import BIAS_COLUMNS, BiasModel
from halfstar.model.training import residual
from halfstar.operators.cleaning import HIGHEST_RATING, LOWEST_RATING
from halfstar.operators.joins import null_safe_join
from halfstar.sources.scratch import store

LIKED_THRESHOLD = 4.0

_REGULARISATION = 1e-3
_MAX_PLAUSIBLE_AGE = 100
_MIN_PROBABILITY = 1e-6


def _leave_one_out_mean(
    bias: Column, n: Column, penalty: float, excluded: Column
) -> Column:
    """Return the regularised mean of ``n`` values with one value, ``excluded``, removed."""
    return when(n > 1, (bias * (n + penalty) - excluded) / (n - 1 + penalty))


def leave_one_out_terms(model: BiasModel, ratings: DataFrame) -> DataFrame:
    """Return the four bias terms and the support counts for each training rating, excluding its own contribution."""
    penalties = model.penalties
    user_bias = col("user_bias")
    df = null_safe_join(model.with_biases(ratings), broadcast(model.ages), [AGE_COLUMN])
    df = df.withColumn("own", residual(model.mu, "movie_bias"))
    df = df.withColumn(
        "rest_user",
        null_to_zero(
            _leave_one_out_mean(user_bias, col("user_n"), penalties.user, col("own"))
        ),
    )

    def leave_one_out_genre_bias(genre: Column) -> Column:
        n = get_genre_value("genre_counts", genre)
        excluded = col("own") - user_bias + (n - 1) * (col("rest_user") - user_bias)
        return _leave_one_out_mean(
            get_genre_value("genre_biases", genre), n, penalties.genre, excluded
        )

    df = df.withColumn(
        "rest_genres",
        array_compact(transform(to_genre_keys("genres"), leave_one_out_genre_bias)),
    )
    recency_residual = col("own") - user_bias - model.mode.training_term()
    terms = (
        _leave_one_out_mean(
            col("movie_bias"), col("movie_n"), penalties.movie, residual(model.mu)
        ),
        col("rest_user"),
        try_divide(array_sum("rest_genres"), size("rest_genres")),
        _leave_one_out_mean(
            col("recency_bias"), col("age_n"), penalties.recency, recency_residual
        ),
    )
    return df.select(
        *ratings.columns,
        AGE_COLUMN,
        *((col(count_col) - 1).alias(count_col) for count_col in ("movie_n", "user_n")),
        *(null_to_zero(term).alias(name) for name, term in zip(BIAS_COLUMNS, terms)),
    )


def _with_features(terms_df: DataFrame) -> DataFrame:
    inverse_sqrt_counts = [
        1 / sqrt(null_to_zero(count_col) + 1) for count_col in ("movie_n", "user_n")
    ]
    scaled_age = (
        least(greatest(null_to_zero(AGE_COLUMN), lit(0.0)), lit(_MAX_PLAUSIBLE_AGE))
        / _MAX_PLAUSIBLE_AGE
    )
    return terms_df.withColumn(
        "features",
        array_to_vector(array(*BIAS_COLUMNS, *inverse_sqrt_counts, scaled_age)),
    )


def _examples(model: BiasModel, ratings: DataFrame) -> DataFrame:
    """Return each training ``rating`` with its ``features``. Only the source columns are materialised, not the vectors."""
    return _with_features(
        store(
            leave_one_out_terms(model, ratings).select(
                "rating", AGE_COLUMN, "movie_n", "user_n", *BIAS_COLUMNS
            )
        )
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def predict_with_interactions(
    model: BiasModel, ratings: DataFrame, df: DataFrame, degree: int = 2
) -> DataFrame:
    """Add the additive model's prediction as ``base_pred`` and a polynomial model's prediction as ``pred``.

    The polynomial model is fitted to the bias model's training ``ratings`` by ridge regression, in a single pass.
    """
    scored_df = model.predict(df).withColumnRenamed("pred", "base_pred")
    if not model.n:
        return scored_df.select(
            *df.columns,
            "base_pred",
            double((LOWEST_RATING + HIGHEST_RATING) / 2).alias("pred"),
        )
    expansion = PolynomialExpansion(
        degree=degree, inputCol="features", outputCol="products"
    )
    ridge = LinearRegression(
        featuresCol="products",
        labelCol="rating",
        regParam=_REGULARISATION,
        solver="normal",
    )
    ridge_model = ridge.fit(expansion.transform(_examples(model, ratings)))
    predictions = ridge_model.transform(expansion.transform(_with_features(scored_df)))
    pred = _clamp(col("prediction"), LOWEST_RATING, HIGHEST_RATING)
    return predictions.select(*df.columns, "base_pred", pred.alias("pred"))


def is_liked() -> Column:
    """Return whether the rating is four stars or more."""
    return col("rating") >= LIKED_THRESHOLD


def predict_like_probability(
    model: BiasModel, ratings: DataFrame, df: DataFrame
) -> DataFrame:
    """Add the ``probability`` that the user likes the movie, using logistic regression on the training ``ratings``."""
    if not model.n:
        return df.withColumn("probability", lit(0.5))
    train_df = _examples(model, ratings).withColumn("label", is_liked().cast("double"))
    classifier = LogisticRegression(
        regParam=_REGULARISATION, tol=1e-4, family="binomial"
    ).fit(train_df)
    predictions = classifier.transform(_with_features(model.predict(df)))
    probability = _clamp(
        vector_to_array(col("probability"))[1], _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
    )
    return predictions.select(*df.columns, probability.alias("probability"))
