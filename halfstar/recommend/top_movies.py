"""Top-k movies per genre, and top-k unseen movie recommendations per user.

Recommendation avoids scoring the full cross join of users and movies. A prediction is the sum of a
user-independent base score (the ``appeal`` column), the user's bias, and a genre term bounded by the
user's largest genre bias. The catalogue is therefore scanned by descending base score, stopping for each
user once no remaining movie could enter their top k (Fagin's threshold algorithm). The result is exact.

One broadcast page of the highest-scoring movies completes the top k for nearly all users. Each remaining
user is then joined only with the base score buckets that could still affect their result. Movies with the
same genres have the same relative order for all users, so a movie is also pruned when too many such movies
outrank it for the user to have rated enough of them. This keeps the work per user from growing with the catalogue.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    when,
)

from halfstar.arrow import flatten_lists
from halfstar.functions.dates import AGE_COLUMN, age_bucket
from halfstar.functions.genres import distinct_genres, to_genre_keys
from halfstar.functions.numbers import (
    RANKING_DECIMALS,
    rounded_desc,
    double,
    null_to_zero,
)
from halfstar.model.biases import BiasModel, Penalties
from halfstar.model.training import TrainingSet
from halfstar.operators.cleaning import PAIR
from halfstar.operators.joins import (
    null_safe_join,
    lookup_join,
    null_safe_lookup_join,
    stack,
)
from halfstar.operators.ranks import top_k_per_group
from halfstar.operators.tiles import TILE, in_tiles
from halfstar.runtime import register_pickle_by_value, estimate_num_tasks
from halfstar.sources.scratch import store

register_pickle_by_value(__name__)

# The year in which recommended movies are assumed to be watched.
VIEWING_YEAR = 2021

PAGE_SIZE = 4096

# The base score is a sum of three bounded terms, so there are at most a few thousand buckets.
_BUCKETS_PER_STAR = 16

# Tier t holds the movies that can only enter the top k of a user with at least 8 ** (t - 1) ratings.
_TIER_BITS = 3
_NUM_TIERS = 32
_LEVELS_PER_STAR = 4096

_INITIAL_STEP_SIZE = 64
_CELLS_PER_STEP = 1_000_000
_BASE_SCORE_ORDER = [("appeal", "descending")]
_EMPTY_SLOT_SCORE = -(2**40)
_TOP_K_SCHEMA = (
    "user_id bigint, movie_ids array<bigint>, preds array<double>, done boolean"
)


def top_movies_by_genre(
    training: TrainingSet,
    movies: DataFrame,
    k: int = 10,
    penalties: Penalties = Penalties(),
) -> DataFrame:
    """Return the top ``k`` rated movies per genre by ``score``, the regularised mean rating."""
    scores = training.movie_biases(penalties).select(
        "movie_id",
        col("movie_n").alias("n"),
        (double(training.mu) + col("movie_bias")).alias("score"),
    )
    genre_scores = (
        scores.dropna()
        .join(movies, "movie_id")
        .withColumn("genre", explode(distinct_genres("genres")))
    )
    ranked = top_k_per_group(
        genre_scores, ["genre"], [rounded_desc("score"), "movie_id"], k
    )
    return ranked.select("genre", "place", "movie_id", "title", "n", "score")


def _quantize_predictions(preds: np.ndarray) -> np.ndarray:
    """Convert predictions to fixed-point integers for comparison. Missing predictions rank last."""
    return np.rint(
        np.maximum(preds * 10**RANKING_DECIMALS, _EMPTY_SLOT_SCORE)
    ).astype(np.int64)


class _TopKBuffer:
    """The running top ``k`` movies for a batch of users, best first. Empty slots have a prediction of ``-inf``."""

    def __init__(self, num_users: int, k: int):
        self.movie_ids = np.zeros((num_users, k), np.int64)
        self.preds = np.full((num_users, k), -np.inf)

    def offer(
        self, user_idx: np.ndarray, movie_ids: np.ndarray, preds: np.ndarray
    ) -> None:
        """Merge a users-by-movies prediction matrix into the top ``k`` of the given users."""
        k = self.preds.shape[1]
        num_movies = len(movie_ids)
        sort_keys = (
            -_quantize_predictions(preds) * num_movies + movie_ids.argsort().argsort()
        )
        top_idx = np.argpartition(sort_keys, min(k, num_movies) - 1, axis=1)[:, :k]
        merged_ids = np.hstack([self.movie_ids[user_idx], movie_ids[top_idx]])
        merged_preds = np.hstack(
            [self.preds[user_idx], np.take_along_axis(preds, top_idx, 1)]
        )
        order = np.lexsort((merged_ids, -_quantize_predictions(merged_preds)))[:, :k]
        self.movie_ids[user_idx] = np.take_along_axis(merged_ids, order, 1)
        self.preds[user_idx] = np.take_along_axis(merged_preds, order, 1)

    def as_lists(self) -> dict[str, pa.ListArray]:
        is_filled = np.isfinite(self.preds)
        offsets = np.concatenate([[0], is_filled.sum(1).cumsum()])
        return {
            name: pa.ListArray.from_arrays(offsets, getattr(self, name)[is_filled])
            for name in ("movie_ids", "preds")
        }


def _mean_genre_biases(users: pa.RecordBatch, movie_genres: pa.ListArray) -> np.ndarray:
    """Return a users-by-movies matrix of the user's mean known bias over the movie's genres, or 0 if none is known."""
    movie_idx, genre_keys = flatten_lists(movie_genres)
    genres = genre_keys.dictionary_encode()
    membership = np.zeros((len(genres.dictionary) + 1, len(movie_genres)))
    membership[genres.indices.to_numpy(), movie_idx] = 1
    user_idx, rated_genres = flatten_lists(users["rated_genres"])
    genre_idx = (
        pc.index_in(rated_genres, genres.dictionary)
        .fill_null(len(genres.dictionary))
        .to_numpy()
    )
    bias, has_bias = np.zeros((2, len(users), len(membership)))
    bias[user_idx, genre_idx], has_bias[user_idx, genre_idx] = (
        pc.list_flatten(users["genre_biases"]),
        1,
    )
    return (bias @ membership) / np.maximum(has_bias @ membership, 1)


def _score_page(users: pa.RecordBatch, page: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Score a page of movies in chunks of increasing size, stopping early for each user whose top ``k`` is final."""
    top_k = _TopKBuffer(len(users), k)
    user_bias = users["user_bias"].to_numpy()
    max_bias = users["ceiling"].to_numpy()
    active_idx, start = np.arange(len(users)), 0
    while len(active_idx) and start < len(page):
        chunk = page.slice(
            start,
            max(_INITIAL_STEP_SIZE, min(start, _CELLS_PER_STEP // len(active_idx))),
        )
        active_users = users.take(active_idx)
        base_scores = chunk["appeal"].to_numpy()
        preds = (
            base_scores
            + user_bias[active_idx, None]
            + _mean_genre_biases(active_users, chunk["genres"])
        )
        user_idx, seen_ids = flatten_lists(active_users["seen"])
        movie_idx = pc.index_in(seen_ids, chunk["movie_id"]).fill_null(-1).to_numpy()
        preds[user_idx[movie_idx >= 0], movie_idx[movie_idx >= 0]] = -np.inf
        top_k.offer(active_idx, chunk["movie_id"].to_numpy(), preds)
        active_idx = active_idx[
            _quantize_predictions(top_k.preds[active_idx, -1])
            <= _quantize_predictions(base_scores[-1] + max_bias[active_idx]) + 1
        ]
        start += len(chunk)
    done = np.isin(np.arange(len(users)), active_idx, invert=True)
    return pa.RecordBatch.from_pydict(
        {"user_id": users["user_id"], **top_k.as_lists(), "done": done}
    )


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def _top_k_from_first_page(
    users: DataFrame, ratings: DataFrame, page: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` within one page of movies, with a ``done`` flag set if the result is final."""
    # Collect only the movies on the page, so that each user's seen list is bounded by the page size.
    page_ratings = ratings.join(broadcast(page), "movie_id", "left_semi")
    seen = page_ratings.groupBy("user_id").agg(collect_list("movie_id").alias("seen"))
    broadcast_page = users.sparkSession.sparkContext.broadcast(
        _to_record_batch(page.toArrow().sort_by(_BASE_SCORE_ORDER))
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_score_page(batch, broadcast_page.value, k) for batch in batches)

    partitioned_users = users.repartition(estimate_num_tasks(ratings), "user_id")
    return partitioned_users.join(seen, "user_id", "left").mapInArrow(
        score_batches, _TOP_K_SCHEMA
    )


def _rating_count_tier(num_ratings: Column) -> Column:
    return when(
        num_ratings > 0, ceil(length(F.bin(num_ratings)) / _TIER_BITS)
    ).otherwise(0)


def _add_tiers(catalogue: DataFrame, k: int) -> DataFrame:
    """Add each movie's ``tier``, based on how many movies with the same genres score at least two levels higher."""
    quantized = catalogue.withColumns(
        {"kind": sort_array("genres"), "level": floor(col("appeal") * _LEVELS_PER_STAR)}
    )
    higher_levels_window = (
        Window.partitionBy("kind")
        .orderBy(desc("level"))
        .rangeBetween(Window.unboundedPreceding, -2)
    )
    tier = _rating_count_tier(F.sum("count").over(higher_levels_window) - k + 1)
    tiers = (
        quantized.groupBy("kind", "level")
        .count()
        .select("kind", "level", tier.alias("tier"))
    )
    return store(
        null_safe_lookup_join(quantized, store(tiers), ["kind", "level"]).drop(
            "kind", "level"
        )
    )


def _top_k_from_buckets(
    users: DataFrame, ratings: DataFrame, movies: DataFrame, k: int, page_size: int
) -> DataFrame:
    """Return each user's top ``k`` from every page of the base score buckets at or above their ``least_appeal``."""
    bucket = floor(col("appeal") * _BUCKETS_PER_STAR)
    min_bucket, max_bucket = movies.agg(F.min(bucket), F.max(bucket)).first()
    first_bucket = greatest(
        floor(col("least_appeal") * _BUCKETS_PER_STAR), lit(min_bucket)
    )
    user_ratings = store(
        lookup_join(ratings, users.select("user_id"), "user_id", "left_semi")
    )
    user_cells = (
        store(
            users.filter(first_bucket <= max_bucket).join(
                user_ratings.groupBy("user_id").count(), "user_id", "left"
            )
        )
        .withColumn("band", explode(sequence(first_bucket, lit(max_bucket))))
        .withColumn("tier", explode(sequence(lit(0), _rating_count_tier(col("count")))))
        .withColumn("cell", col("band") * _NUM_TIERS + col("tier"))
    )
    user_cells, pages = in_tiles(
        user_cells,
        movies.withColumn("cell", bucket * _NUM_TIERS + col("tier")),
        PAIR,
        page_size,
    )

    page_lookup = store(
        pages.filter(col("row") == 0).select("movie_id", "cell", "column")
    )
    page_ratings = lookup_join(user_ratings, page_lookup, "movie_id", "inner")
    seen = page_ratings.groupBy("user_id", "cell", "column").agg(
        collect_list("movie_id").alias("seen")
    )

    def score_tile(page_users: pa.Table, page: pa.Table) -> pa.Table:
        return pa.table(
            _score_page(
                _to_record_batch(page_users),
                _to_record_batch(page.sort_by(_BASE_SCORE_ORDER)),
                k,
            )
        )

    user_cells = user_cells.join(seen, ["user_id", "cell", "column"], "left")
    return (
        user_cells.groupBy(*TILE)
        .cogroup(pages.groupBy(*TILE))
        .applyInArrow(score_tile, _TOP_K_SCHEMA)
    )


def _explode_top_k(top_k: DataFrame) -> DataFrame:
    exploded = top_k.select("user_id", posexplode(arrays_zip("movie_ids", "preds")))
    return exploded.select("user_id", col("pos") + 1, "col.*").toDF(
        "user_id", "place", "movie_id", "pred"
    )


def _compute_base_scores(model: BiasModel, movies: DataFrame, year: int) -> DataFrame:
    in_catalogue = model.movies.join(movies.select("movie_id"), "movie_id", "left_semi")
    with_age = in_catalogue.withColumn(
        AGE_COLUMN, age_bucket(lit(year), col("release_year"))
    )
    base_score = (
        double(model.mu) + null_to_zero("movie_bias") + null_to_zero("recency_bias")
    )
    return null_safe_join(with_age, broadcast(model.ages), [AGE_COLUMN], "left").select(
        "movie_id", base_score.alias("appeal"), to_genre_keys("genres").alias("genres")
    )


def recommend_unrated_movies(
    model: BiasModel,
    ratings: DataFrame,
    movies: DataFrame,
    year: int,
    k: int = 10,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return, for each user in the model, the top ``k`` catalogue movies by ``pred`` that they have not rated.

    ``year`` is the assumed viewing year. The genre term is the documented unweighted mean.
    """
    catalogue = store(_compute_base_scores(model, movies, year))
    first_page = store(catalogue.orderBy(desc("appeal"), "movie_id").limit(page_size))
    max_bias = col("user_bias") + greatest(array_max("genre_biases"), lit(0.0))
    users = model.users.select(
        "user_id",
        "user_bias",
        "rated_genres",
        "genre_biases",
        max_bias.alias("ceiling"),
    )
    ratings = ratings.select(*PAIR)

    top_k = store(_top_k_from_first_page(users, ratings, first_page, k))
    partial_top_k = top_k.filter(~col("done"))
    if partial_top_k.isEmpty() or catalogue.count() <= page_size:
        return _explode_top_k(top_k)

    # Null for users with fewer than k recommendations so far, who are therefore joined with every bucket.
    min_base_score = get("preds", k - 1) - col("ceiling") - 2 * 10.0**-RANKING_DECIMALS
    remaining_users = store(
        users.join(partial_top_k, "user_id").select(
            *users.columns, min_base_score.alias("least_appeal")
        )
    )
    remaining_movies = _add_tiers(catalogue, k).join(
        broadcast(first_page), "movie_id", "left_anti"
    )
    candidates = _explode_top_k(
        stack(
            partial_top_k,
            _top_k_from_buckets(
                remaining_users, ratings, remaining_movies, k, page_size
            ),
        )
    )
    merged_top_k = top_k_per_group(
        candidates, ["user_id"], [rounded_desc("pred"), "movie_id"], k
    )
    return stack(_explode_top_k(top_k.filter("done")), merged_top_k)
