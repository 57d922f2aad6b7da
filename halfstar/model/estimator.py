"""The bias model as a Spark ML estimator, for use with Spark's evaluators and model selection."""

from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from halfstar.model.biases import EFFECTS, BiasModel, GenreMode, Penalties
from halfstar.model.training import TrainingSet
from halfstar.operators.cleaning import PAIR, RATING_COLUMNS, require_clean_ratings
from halfstar.sources.scratch import store


def _penalty_param(effect: str) -> Param:
    return Param(
        Params._dummy(),
        f"{effect}Penalty",
        f"how hard the {effect} effect is shrunk",
        TypeConverters.toFloat,
    )


class BiasRegressionModel(Model, HasPredictionCol):
    """Adds a prediction column to rows with ``user_id``, ``movie_id`` and ``ts``. ``biases`` is the wrapped model."""

    def __init__(self, biases: BiasModel):
        super().__init__()
        self.biases = biases

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Nest the input columns in a struct to avoid name collisions with the model's columns.
        scored = self.biases.predict(
            dataset.select(*PAIR, "ts", struct("*").alias("given"))
        )
        return scored.select("given.*", col("pred").alias(self.getPredictionCol()))


class BiasRegressor(Estimator, HasPredictionCol):
    """Fits the four effects on cleaned ratings. Raises an error if the input fails validation."""

    moviePenalty = _penalty_param("movie")
    userPenalty = _penalty_param("user")
    genrePenalty = _penalty_param("genre")
    recencyPenalty = _penalty_param("recency")
    genreMode = Param(
        Params._dummy(),
        "genreMode",
        "how genre biases become one term",
        TypeConverters.toString,
    )

    def __init__(self, movies: DataFrame, **params: float | str):
        super().__init__()
        self.movies = movies
        defaults = {
            f"{effect}Penalty": penalty
            for effect, penalty in asdict(Penalties()).items()
        }
        self._setDefault(genreMode=GenreMode.DOCUMENTED.value, **defaults)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> BiasRegressionModel:
        ratings = store(dataset.select(*RATING_COLUMNS))
        require_clean_ratings(ratings)
        penalties = Penalties(
            *(self.getOrDefault(f"{effect}Penalty") for effect in EFFECTS)
        )
        bias_model = TrainingSet(ratings, self.movies).fit(
            penalties, GenreMode(self.getOrDefault(self.genreMode))
        )
        return self._copyValues(BiasRegressionModel(bias_model))
