"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans import (
    evaluation,
    exploration,
    fitting,
    ingestion,
    preparation,
    recommendations,
    reports,
    streams,
    timelines,
    tuning,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    ingestion,
    preparation,
    fitting,
    tuning,
    evaluation,
    reports,
    recommendations,
    timelines,
    streams,
    exploration,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the topic modules, keyed by name, in definition order."""
    return {
        name: member
        for topic in TOPICS
        for name, member in vars(topic).items()
        if inspect.isfunction(member)
        and member.__module__ == topic.__name__
        and not name.startswith("_")
    }


def describe_queries() -> str:
    """Return a listing of each query's name and docstring, grouped by topic."""
    lines = []
    for topic, queries in groupby(get_all_queries().values(), inspect.getmodule):
        lines += [
            topic.__doc__,
            *(f"  {query.__name__}: {query.__doc__}" for query in queries),
            "",
        ]
    return "\n".join(lines)
