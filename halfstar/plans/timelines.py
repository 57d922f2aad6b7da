"""Query plans for as-of joins between requests and earlier or later events."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.deliveries import (
    get_catalogue_as_of_request,
    deduplicate_deliveries,
    get_ratings_as_of_request,
    get_next_ratings,
)
from halfstar.plans.dataset import Dataset


def ratings_known_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the user's latest rating and their rating of the requested movie, as of request time."""
    data = Dataset(spark, data_dir)
    return get_ratings_as_of_request(
        data.table("request_deliveries"),
        deduplicate_deliveries(data.table("feed_deliveries")),
    )


def next_rating_after_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the user's next rating, if it was delivered within a day."""
    data = Dataset(spark, data_dir)
    return get_next_ratings(
        data.table("request_deliveries"),
        deduplicate_deliveries(data.table("feed_deliveries")),
    )


def catalogue_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the movie's catalogue entry as of the request's delivery time."""
    data = Dataset(spark, data_dir)
    return get_catalogue_as_of_request(
        data.table("request_deliveries"), data.movies, data.table("movie_updates")
    )
