"""Backfitting: alternately refit the movie and user biases instead of fitting each once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from halfstar.functions.numbers import shrunk_mean
from halfstar.model.biases import Penalties
from halfstar.model.training import TrainingSet, residual
from halfstar.operators.cleaning import PAIR
from halfstar.operators.joins import Lookup, stack
from halfstar.sources.scratch import store

# Passes in one query plan reuse the ratings shuffles; truncating the lineage limits recomputation after executor loss.
_PASSES_PER_PLAN = 3


def backfit(
    training: TrainingSet, penalties: Penalties = Penalties(), passes: int = 10
) -> DataFrame:
    """Return ``n``, the single-pass ``first_bias`` and the final ``bias`` for each movie and each user."""
    ratings = training.ratings.select(*PAIR, "rating")
    initial_biases = {
        "movie": training.movie_biases(penalties),
        "user": training.user_biases(penalties),
    }
    biases = {
        kind: df.select(f"{kind}_id", f"{kind}_bias")
        for kind, df in initial_biases.items()
    }
    lookups = {
        kind: Lookup.choose(ratings, df, f"{kind}_id") for kind, df in biases.items()
    }

    def refit(kind: str, fixed_kind: str) -> DataFrame:
        bias = shrunk_mean(
            residual(training.mu, f"{fixed_kind}_bias"), getattr(penalties, kind)
        )
        return (
            lookups[fixed_kind]
            .join(ratings, biases[fixed_kind])
            .groupBy(f"{kind}_id")
            .agg(bias.alias(f"{kind}_bias"))
        )

    for remaining in reversed(range(passes - 1)):
        biases["movie"] = refit("movie", "user")
        if remaining % _PASSES_PER_PLAN == 0:
            biases["movie"] = store(biases["movie"])
        biases["user"] = refit("user", "movie")

    def build_result(kind: str) -> DataFrame:
        initial = (
            initial_biases[kind]
            .select(f"{kind}_id", f"{kind}_n", f"{kind}_bias")
            .toDF("id", "n", "first_bias")
        )
        return initial.join(biases[kind].toDF("id", "bias"), "id").select(
            lit(kind).alias("kind"), "*"
        )

    return stack(build_result("movie"), build_result("user"))
