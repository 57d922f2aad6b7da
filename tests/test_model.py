"""Test the bias model on sixteen ratings against independently computed expected values."""

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import lit

from halfstar import GenreMode, ModelRegistry, Penalties, TrainingSet
from halfstar.model.biases import explode_genre_biases
from halfstar.model.estimator import BiasRegressor
from halfstar.model.evaluation import overall_error
from halfstar.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, create_small_table
from tests.support import assert_same_rows, rows_of

CATALOGUE = [
    (1, "Alpha (1995)", "Action|Comedy"),
    (2, "Beta, The (1972)", "Drama"),
    (3, "2001: Gamma (Cut 2) (1968)", "Action|Drama|Sci-Fi"),
    (4, "Delta (2003)", "Comedy"),
    (5, "Epsilon (1999)", "(no genres listed)"),
]
TRAIN = [
    (1, 1, 4.0, 820454400),
    (1, 2, 5.0, 820454400),
    (1, 3, 4.5, 946684799),
    (2, 1, 3.0, 946684800),
    (2, 4, 1.0, 1104537600),
    (3, 2, 4.0, 946684800),
    (3, 4, 2.5, 1199145600),
    (3, 5, 3.5, 946684800),
    (4, 1, 0.5, 1104537600),
    (4, 3, 2.0, 820454400),
]
# In order: all features seen in training, no genre seen, one genre seen, unseen age, unseen age and genre, unseen user.
HOLDOUT = [
    (1, 4, 3.0, 1104537600),
    (2, 2, 4.0, 820454400),
    (2, 3, 3.5, 946684800),
    (3, 1, 3.0, 1199145600),
    (4, 5, 2.0, 820454400),
    (9, 2, 4.5, 946684800),
]


def approx_six_decimals(values):
    return pytest.approx(values, abs=5e-7)


def last_column(df, *columns):
    return [row[-1] for row in rows_of(df.select(*columns))]


@pytest.fixture(scope="module")
def movies(spark):
    return create_small_table(spark, CATALOGUE, MOVIES_SCHEMA)


@pytest.fixture(scope="module")
def holdout(spark):
    return create_small_table(spark, HOLDOUT, RATINGS_SCHEMA)


@pytest.fixture(scope="module")
def training(spark, movies):
    return TrainingSet.from_log(
        create_small_table(spark, TRAIN * 2, RATINGS_SCHEMA), movies
    )


@pytest.fixture(scope="module")
def model(training):
    return training.fit()


def test_fits_movie_user_and_genre_biases(model):
    assert (model.mu, model.n) == (3.0, 10)
    movie_biases = last_column(model.movies, "movie_id", "movie_bias")
    assert movie_biases == approx_six_decimals(
        [-0.272727, 0.666667, 0.111111, -0.555556, 0.142857]
    )
    assert last_column(model.users, "user_id", "user_bias") == approx_six_decimals(
        [0.532660, -0.180264, 0.099471, -0.513598]
    )
    genre_biases = {
        (row.user_id, row.genre): row.genre_bias
        for row in explode_genre_biases(model.users).collect()
    }
    assert len(genre_biases) == 13
    sample_biases = [
        genre_biases[1, "Action"],
        genre_biases[2, "Action"],
        genre_biases[3, "Comedy"],
    ]
    assert sample_biases == approx_six_decimals([0.093900, 0.028312, -0.002745])


@pytest.mark.parametrize(
    ("mode", "recency", "preds", "rmse"),
    [
        (
            GenreMode.DOCUMENTED,
            [-0.013257, 0.019160, -0.075817, 0.033486, 0.020285],
            [3.010102, 3.519889, 2.979444, 2.823999, 2.629260, 3.686951],
            0.514714,
        ),
        (
            GenreMode.AS_CODED,
            [-0.018892, 0.019421, -0.069593, 0.023124, 0.018357],
            [2.971894, 3.532651, 2.972538, 2.823999, 2.629260, 3.703381],
            0.509733,
        ),
        (
            GenreMode.AS_CODED_TUNING,
            [-0.017572, 0.019550, -0.071149, 0.026578, 0.018988],
            [2.973873, 3.539559, 2.973486, 2.823999, 2.629260, 3.704644],
            0.508174,
        ),
    ],
)
def test_predictions_in_each_genre_mode(training, holdout, mode, recency, preds, rmse):
    model = training.fit(mode=mode)
    scored_df = model.predict(holdout)
    assert last_column(
        model.ages, "years_since_release", "recency_bias"
    ) == approx_six_decimals(recency)
    assert last_column(scored_df, "user_id", "movie_id", "pred") == approx_six_decimals(
        preds
    )
    assert overall_error(scored_df).first().rmse == approx_six_decimals(rmse)


def test_cold_start_rows_fall_back_to_global_mean(spark, model):
    cold_start_df = create_small_table(
        spark,
        [(None, None, None, None), (77, 88, None, 0), (77, 88, None, 0)],
        RATINGS_SCHEMA,
    )
    assert last_column(model.predict(cold_start_df), "pred") == [3.0] * 3


def test_zero_penalties_give_unregularized_means_and_unclamped_predictions(
    spark, movies
):
    ratings_df = create_small_table(
        spark, [(1, 1, 5.0, 0), (2, 2, 5.0, 0), (3, 2, 0.5, 0)], RATINGS_SCHEMA
    )
    model = TrainingSet(ratings_df, movies).fit(Penalties(0, 0, 0, 0))
    assert last_column(model.movies.dropna(), "movie_id", "movie_bias") == [1.5, -0.75]
    assert model.predict(
        create_small_table(spark, [(2, 1, None, 0)], RATINGS_SCHEMA)
    ).first().pred == pytest.approx(7.25)


def test_penalties_cannot_be_negative():
    with pytest.raises(ValueError, match="negative"):
        Penalties(user=-1)


def test_registry_round_trips_models_and_retains_older_versions(
    spark, training, model, holdout, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        registry.load()
    new_model = training.fit(Penalties(1, 2, 3, 4), GenreMode.AS_CODED)
    assert [registry.save(model), registry.save(new_model)] == [0, 1]
    assert (registry.load().penalties, registry.load().mode) == (
        new_model.penalties,
        GenreMode.AS_CODED,
    )
    assert_same_rows(
        registry.load().predict(holdout).drop("genres"),
        new_model.predict(holdout).drop("genres"),
    )
    assert_same_rows(registry.load(0).estimates(), model.estimates())


def test_estimator_supports_regression_evaluator_and_preserves_input_columns(
    spark, movies, holdout
):
    estimator = BiasRegressor(movies, predictionCol="stars")
    fitted_model = estimator.fit(
        create_small_table(spark, TRAIN, RATINGS_SCHEMA),
        {estimator.genreMode: "as_coded"},
    )
    scored_df = fitted_model.transform(holdout.withColumn("genres", lit("mine")))
    assert scored_df.columns == [*holdout.columns, "genres", "stars"]
    assert RegressionEvaluator(labelCol="rating", predictionCol="stars").evaluate(
        scored_df
    ) == approx_six_decimals(0.509733)


@pytest.mark.parametrize(
    ("extra", "complaint"),
    [((1, 1, 2.0, 0), "1 repeated"), ((8, 8, None, 0), "1 invalid")],
)
def test_estimator_rejects_duplicate_or_invalid_ratings(
    spark, movies, extra, complaint
):
    with pytest.raises(ValueError, match=complaint):
        BiasRegressor(movies).fit(
            create_small_table(spark, [*TRAIN, extra], RATINGS_SCHEMA)
        )
