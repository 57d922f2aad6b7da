"""Rating prediction and analysis on Spark, built around a regularised additive bias model."""

from halfstar.model.biases import BiasModel, GenreMode, Penalties
from halfstar.model.registry import ModelRegistry
from halfstar.model.training import TrainingSet
from halfstar.model.tuning import Tuner
from halfstar.session import get_session

__all__ = [
    "BiasModel",
    "GenreMode",
    "ModelRegistry",
    "Penalties",
    "TrainingSet",
    "Tuner",
    "get_session",
]
