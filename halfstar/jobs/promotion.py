"""Retrain on new ratings and promote the challenger only if it outperforms the champion."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.numbers import RMSE_DECIMALS
from halfstar.model.evaluation import overall_error
from halfstar.model.registry import ModelRegistry
from halfstar.model.series import TrainingSeries, with_first_version
from halfstar.operators.cleaning import PAIR, get_latest_ratings, require_clean_ratings
from halfstar.sources import files
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.scratch import store
from halfstar.sources.tables import read_table, create_small_table, table_path

_INPUTS = ("ratings", "rating_feed", "movies", "holdout_ratings")
_COMPARISON = "model string, train_rows bigint, test_rows bigint, rmse double, meets_target boolean, released boolean"


def retrain_and_promote(
    spark: SparkSession, data_dir: str, model_folder: str, trial: str = "trial"
) -> DataFrame:
    """Retrain on the ratings and feed in ``data_dir``, and promote the new model if it has a lower RMSE.

    The champion is the production model; if there is none, one is first trained on the ratings. Both models
    are evaluated on the holdout pairs absent from the ratings and the feed. The challenger and the comparison
    are written to the ``trial`` subfolder. Promotion is the final step and is atomic, and reruns are idempotent.
    """
    ratings, feed, movies, holdout = (
        read_table(spark, data_dir, name) for name in _INPUTS
    )
    trial_folder = OutputFolder(
        spark,
        files.join(model_folder, trial),
        [table_path(data_dir, name) for name in _INPUTS],
    )
    production_registry = ModelRegistry(spark, model_folder)
    challenger_registry = ModelRegistry(
        spark, files.join(trial_folder.path, "challenger")
    )
    get_series = cache(
        lambda: TrainingSeries(
            with_first_version(0, ratings).union(with_first_version(1, feed)),
            {0: movies, 1: movies},
        )
    )
    if production_registry.versions.latest() is None:
        require_clean_ratings(get_series().ratings(0))
        production_registry.save(get_series()[0].fit(read_once=True))
    version_df = trial_folder.table(
        "champion",
        lambda: create_small_table(
            spark, [(production_registry.latest_version(),)], "version int"
        ),
    )
    champion_version = version_df.first().version
    champion = production_registry.load(champion_version)

    if challenger_registry.versions.latest() is None:
        challenger_registry.save(
            get_series()[1].fit(champion.penalties, champion.mode, read_once=True)
        )
    challenger = challenger_registry.load()

    def compare_models() -> DataFrame:
        test_df = store(
            get_latest_ratings(holdout).join(
                get_series().ratings(1), list(PAIR), "left_anti"
            )
        )
        old_metrics, new_metrics = (
            overall_error(model.predict(test_df)).first()
            for model in (champion, challenger)
        )
        improved = None not in (old_metrics.rmse, new_metrics.rmse) and round(
            new_metrics.rmse, RMSE_DECIMALS
        ) < round(old_metrics.rmse, RMSE_DECIMALS)
        rows = [
            ("champion", champion.n, *old_metrics, not improved),
            ("challenger", challenger.n, *new_metrics, improved),
        ]
        return create_small_table(spark, rows, _COMPARISON)

    comparison = trial_folder.table("comparison", compare_models)
    if comparison.filter(
        "released"
    ).first().model == "challenger" and not production_registry.versions.has(
        champion_version + 1
    ):
        production_registry.save(challenger, champion_version + 1)
    return comparison
