"""Point-in-time training features and labels, based on arrival time to prevent look-ahead leakage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, try_subtract, when

from halfstar.functions.dates import SECONDS_PER_DAY
from halfstar.operators.as_of import RunningAggregate, aggregate_as_of, as_of_join
from halfstar.operators.cleaning import PAIR, filter_valid_ratings
from halfstar.operators.joins import lookup_join
from halfstar.operators.ranks import top_k_per_group
from halfstar.sources.scratch import store

ARRIVAL_TIME_COL = "delivered_ts"
DELIVERY_ORDER = (ARRIVAL_TIME_COL, "delivery_id")


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Materialize the first delivery of each event if it is a valid rating. Redeliveries are always ignored."""
    return store(
        filter_valid_ratings(
            top_k_per_group(deliveries, ["event_id"], DELIVERY_ORDER, 1)
        ).drop("place", "received_ts")
    )


def get_ratings_as_of_request(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return the count (``n_known``) and the latest of the user's events delivered strictly before each request.

    ``idle_seconds`` is the time since that latest event. ``own_rating`` is the user's rating of the requested movie
    as of the request: the one with the latest ``ts`` (nulls sort lowest), with ties broken by the highest rating.
    """
    latest = struct(*DELIVERY_ORDER, "event_id", "movie_id", "rating")
    pair_aggs = {"own": RunningAggregate(struct("ts", "rating"), F.max)}
    user_aggs = {
        "n": RunningAggregate(lit(1), F.sum),
        "last": RunningAggregate(latest, F.max),
    }
    spine = requests.select("request_id", *PAIR, ARRIVAL_TIME_COL)
    spine = store(
        aggregate_as_of(
            spine, events, PAIR, ARRIVAL_TIME_COL, pair_aggs, inclusive=False
        ).drop("movie_id")
    )
    return aggregate_as_of(
        spine, events, ["user_id"], ARRIVAL_TIME_COL, user_aggs, inclusive=False
    ).select(
        "request_id",
        coalesce("n", lit(0)).alias("n_known"),
        *(
            col("last")[name].alias(f"last_{name}")
            for name in ("event_id", "movie_id", "rating")
        ),
        try_subtract(ARRIVAL_TIME_COL, col("last")[ARRIVAL_TIME_COL]).alias(
            "idle_seconds"
        ),
        col("own.rating").alias("own_rating"),
    )


def get_next_ratings(
    requests: DataFrame, events: DataFrame, within: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return the user's first event for any movie at or after each request, if it arrived ``within`` seconds."""
    spine = requests.select("request_id", "user_id", ARRIVAL_TIME_COL)
    ratings = events.select(*DELIVERY_ORDER, "event_id", *PAIR, "rating")
    joined = as_of_join(
        spine,
        ratings,
        ["user_id"],
        ARRIVAL_TIME_COL,
        ["delivery_id"],
        forward=True,
        within=within,
    )
    wait_seconds = (col("match")[ARRIVAL_TIME_COL] - col(ARRIVAL_TIME_COL)).alias(
        "wait_seconds"
    )
    return joined.select(
        "request_id", "match.event_id", "match.movie_id", "match.rating", wait_seconds
    )


def get_catalogue_as_of_request(
    requests: DataFrame, movies: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the requested movie's ``listed`` flag, title, genres and ``update_id`` as of each request's arrival.

    An update is effective from its ``changed_ts``. Before the first update, the entry in ``movies`` applies and
    ``update_id`` is null.
    """
    changes = updates.withColumnRenamed("changed_ts", ARRIVAL_TIME_COL)
    spine = requests.select("request_id", "movie_id", ARRIVAL_TIME_COL)
    with_updates = store(
        as_of_join(spine, changes, ["movie_id"], ARRIVAL_TIME_COL, ["update_id"])
    )
    joined = lookup_join(
        with_updates, movies.withColumn("withdrawn", lit(False)), "movie_id"
    )
    effective_values = {
        name: when(isnull("match"), col(name)).otherwise(col("match")[name])
        for name in ("withdrawn", "title", "genres")
    }
    is_listed = coalesce(~effective_values.pop("withdrawn"), lit(False))
    attribute_cols = (
        when(is_listed, value).alias(name) for name, value in effective_values.items()
    )
    return joined.select(
        "request_id", "match.update_id", is_listed.alias("listed"), *attribute_cols
    )
