"""Predict and analyse movie ratings on Spark."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs import (
    bucketed,
    ingest,
    intervals,
    list_changes,
    merges,
    modelling,
    promotion,
    report,
    snapshot,
    streams,
)
from halfstar.model.biases import GenreMode, Penalties
from halfstar.model.tuning import penalty_grid
from halfstar.plans import recommendations, reports
from halfstar.plans.catalog import get_all_queries, describe_queries
from halfstar.session import get_session
from halfstar.sources import scratch
from halfstar.sources.outputs import publish


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query on a data directory, and write its result if an output path is given."""
    result = get_all_queries()[name](spark, data_dir)
    return result if output is None else publish(result, output)


# Each command maps to a function. Required parameters become positional arguments and the rest become options.
COMMANDS: dict[str, Callable] = {
    "ingest-ratings": ingest.load_rating_files,
    "ingest-movies": ingest.load_movie_files,
    "ingest-files": ingest.load_plain_files,
    "ingest-archives": ingest.load_archives,
    "clean": ingest.clean_rating_log,
    "snapshot": snapshot.prepare_snapshot,
    "bucket-snapshot": bucketed.bucket_snapshot,
    "score-snapshot": bucketed.score_snapshot,
    "validate-archives": modelling.validate_archives,
    "tune-archives": modelling.tune_on_archives,
    "tune": modelling.tune_penalties,
    "tune-refit": modelling.tune_and_refit,
    "retune": modelling.retune_penalties,
    "estimate-penalties": modelling.estimate_penalties,
    "train": modelling.train_model,
    "train-jointly": modelling.train_joint_model,
    "train-tuned": modelling.train_tuned_model,
    "promote": promotion.retrain_and_promote,
    "score": modelling.score_requests,
    "calibrate": intervals.calibrate_intervals,
    "score-intervals": intervals.score_with_intervals,
    "report": report.publish_report,
    "genre-profile": reports.genre_profile,
    "genre-matrix": reports.holdout_genre_matrix,
    "recommend": recommendations.recommend_unseen_movies,
    "update-recommendations": list_changes.update_recommendations,
    "segment": recommendations.cluster_users_by_taste,
    "factorise": recommendations.latent_factor_predictions,
    "merge-ratings": merges.merge_ratings,
    "merge-movies": merges.merge_movies,
    "refresh-movie-biases": merges.refresh_movie_biases,
    "stream-archives": streams.ingest_archives,
    "stream-ratings": streams.keep_ratings_current,
    "stream-movie-biases": streams.keep_movie_biases_current,
    "stream-trending": streams.track_trending_movies,
    "stream-sessions": streams.track_sessions,
    "stream-scores": streams.answer_requests,
    "stream-errors": streams.monitor_errors,
    "stream-outcomes": streams.match_outcomes,
    "stream-retrain": streams.retrain,
    "stream-silences": streams.watch_for_silence,
    "stream-deliveries": streams.follow_deliveries,
    "stream-versions": streams.serve_versions,
    "query": run_query,
}


def _penalties(text: str) -> Penalties:
    movie, user, genre, recency = map(float, text.split(","))
    return Penalties(movie, user, genre, recency)


def _grid(text: str) -> tuple[float, ...]:
    max_penalty, step = map(float, text.split(","))
    return penalty_grid(max_penalty, step)


# argparse settings for parameters that are not plain strings or integers.
_SPECIAL_ARGUMENTS = {
    "penalties": {"type": _penalties, "metavar": "MOVIE,USER,GENRE,RECENCY"},
    "start": {"type": _penalties, "metavar": "MOVIE,USER,GENRE,RECENCY"},
    "grid": {"type": _grid, "metavar": "HIGHEST,STEP"},
    "mode": {"type": GenreMode, "choices": list(GenreMode)},
    "once": {
        "action": "store_true",
        "help": "stop when all input that has arrived is processed",
    },
    "feed_ended": {
        "action": "store_true",
        "help": "like --once, and answer the requests that wait for the feed too",
    },
    "name": {
        "choices": list(get_all_queries()),
        "metavar": "name",
        "help": "one of the queries below",
    },
}
_EXCLUDED_PARAMETERS = ("spark", "read")


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name in _EXCLUDED_PARAMETERS:
            continue
        kwargs = _SPECIAL_ARGUMENTS.get(
            name, {"type": int if parameter.annotation is int else str}
        )
        if parameter.default is parameter.empty:
            parser.add_argument(name, **kwargs)
        else:
            parser.add_argument(
                f"--{name.replace('_', '-')}", default=parameter.default, **kwargs
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(prog="halfstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=describe_queries() if job is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show the first rows of its result if it returns a DataFrame."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    spark = get_session(f"halfstar {job.__name__}")
    with scratch.scope(spark):
        result = job(spark, **args)
        if isinstance(result, DataFrame):
            result.show(truncate=60)
