"""Exact item-item cosine similarity on residual ratings, and neighbourhood predictions based on it.

The similarities are the sparse product of the user-by-movie matrix with itself, computed in partitions
called strips. Movies are partitioned into blocks, and each movie pair is owned by one of its two blocks.
A user emits one list per block they have rated in, holding the ratings to multiply there. The number of
lists is therefore bounded by the number of ratings, regardless of the block count, and each pair is
shuffled in one direction only. A task multiplies its strip in bounded chunks and emits only each movie's top k.

All lists from one user tile to one strip are shuffled as a single compressed record. They hold ratings,
which take a few bits, rather than residuals, which take eight bytes. The partner movie's bias and norm are
applied to the final sums: within the strip for the most rated movies, and through a join for all others.

If very heavy users would make the strips too large, the partner movies are further partitioned into bands,
and a user emits one list per block and band. Popular movies belong to no block. A pair of popular movies is
owned by the less rated one, whose raters are salted across tasks, and Spark aggregates the partial sums.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.functions.numbers import (
    RANKING_DECIMALS,
    rounded_desc,
    double,
    null_to_zero,
)
from halfstar.model.biases import Penalties
from halfstar.model.training import TrainingSet
from halfstar.operators.cleaning import PAIR
from halfstar.operators.joins import hot_keys, lookup_join, lookup_movie_and_user, stack
from halfstar.operators.ranks import top_k_per_group
from halfstar.recommend.rating_lists import (
    PACKED_LISTS_TYPE,
    RatingLists,
    concat_ranges,
)
from halfstar.recommend.residuals import Residuals, compute_residuals
from halfstar.runtime import run_concurrently, register_pickle_by_value
from halfstar.sources.buckets import joining_in_buckets
from halfstar.sources.scratch import store

register_pickle_by_value(__name__)

LEAST_COMMON_RATERS = 3
POPULAR_RATERS = 4096

# These sizes only tune partitioning and batching; they never affect the results.
_STRIP_RATINGS = 8_000_000
_LIGHT_USER_RATINGS = 4096
_HEAVY_USERS_PER_TILE = 4
_COPIES_PER_PIECE = 2**16
_RATERS_PER_PIECE = 2**14
_PRODUCTS_PER_STEP = 250_000
_UNRANKED_PAIRS = 500_000
_BROADCAST_MOVIES = 2**18

_PARCELS = pa.schema(
    {
        "strip": pa.int64(),
        "user_biases": pa.binary(),
        "own": PACKED_LISTS_TYPE,
        "partners": PACKED_LISTS_TYPE,
    }
)
_FOUND = pa.schema(
    dict.fromkeys(["movie_id", "other_movie_id", "movie", "n_common"], pa.int64())
    | dict.fromkeys(["similarity", "total", "weight"], pa.float64())
)


class _Overlaps(NamedTuple):
    """Movie pairs with their common rater count and similarity (the dot product of normalized residuals)."""

    movie_id: np.ndarray
    other_movie_id: np.ndarray
    n_common: np.ndarray
    similarity: np.ndarray

    @classmethod
    def joined(cls, parts: list["_Overlaps"]) -> "_Overlaps":
        empty = cls(*np.zeros((3, 0), np.int64), np.zeros(0))
        return cls(*map(np.concatenate, zip(empty, *parts)))

    def rows(self, selector: np.ndarray) -> "_Overlaps":
        return _Overlaps(*(column[selector] for column in self))

    def mirrored(self) -> "_Overlaps":
        return self._replace(movie_id=self.other_movie_id, other_movie_id=self.movie_id)

    def best(self, k: int) -> "_Overlaps":
        ranked = self.rows(
            np.lexsort(
                (
                    self.other_movie_id,
                    -self.similarity.round(RANKING_DECIMALS),
                    self.movie_id,
                )
            )
        )
        return ranked.rows(
            np.arange(len(ranked.movie_id))
            - np.searchsorted(ranked.movie_id, ranked.movie_id)
            < k
        )


class _Sums(NamedTuple):
    """Aggregates over the common raters of an owned movie (``one``) and a partner movie (``other``).

    ``total`` is the sum of products, and ``weight`` is the sum of the owned movie's values.
    """

    one: np.ndarray
    other: np.ndarray
    n_common: np.ndarray
    total: np.ndarray
    weight: np.ndarray

    def rows(self, mask: np.ndarray) -> "_Sums":
        indices = np.flatnonzero(mask)
        return _Sums(*(column[indices] for column in self))


class _Movies(NamedTuple):
    """Movie attributes sorted by movie index. ``scale`` normalizes residuals to unit length, unless all are 0."""

    movie: np.ndarray
    movie_id: np.ndarray
    movie_bias: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Movies":
        return cls(
            *(
                column.to_numpy()
                for column in table.select(cls._fields)
                .drop_null()
                .sort_by("movie")
                .columns
            )
        )


def _is_owner_block(
    block: Column | int, other_block: Column | np.ndarray, blocks: int
) -> Column | np.ndarray:
    # Ownership alternates by parity between the lower and the higher block, so each block owns half of its pairs.
    return (other_block >= blocks) | (
        ((block + other_block) % 2 == 0) == (block <= other_block)
    )


def _build_strip_batch(
    strip: int, user_biases: np.ndarray, own: RatingLists, partners: RatingLists
) -> pa.RecordBatch:
    row = {
        "strip": strip,
        "user_biases": user_biases.tobytes(),
        "own": own.packed(),
        "partners": partners.packed(),
    }
    return pa.RecordBatch.from_pylist([row], _PARCELS)


def _tile_to_strip_batches(
    tile: pa.Table, blocks: int, bands: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per strip, with the rating lists of the tile's users who have movie pairs in that strip."""
    tile = tile.sort_by([("user_id", "ascending"), ("movie", "ascending")])
    bias, movie, value, block = (
        tile[name].to_numpy() for name in ("user_bias", "movie", "value", "block")
    )
    _, user_idx, lengths = np.unique(
        tile["user_id"].to_numpy(), return_inverse=True, return_counts=True
    )
    ends = np.cumsum(lengths)
    block = np.minimum(block, blocks)
    row_band = movie // blocks % bands
    block_order = np.argsort(block, kind="stable")
    for owner_block, own_rows in enumerate(
        np.split(
            block_order, np.searchsorted(block[block_order], np.arange(blocks), "right")
        )[:-1]
    ):
        users, own_user_idx, own_lengths = np.unique(
            user_idx[own_rows], return_inverse=True, return_counts=True
        )
        user_rows = concat_ranges(ends[users], lengths[users])
        starts = np.cumsum(lengths[users]) - lengths[users]
        is_partner = _is_owner_block(owner_block, np.arange(blocks + 1), blocks)[
            block[user_rows]
        ]
        # Within a block the higher movie index owns the pair, so a user's last movie in it is never a partner.
        is_partner[
            starts + lengths[users] - ends[users] + own_rows[np.cumsum(own_lengths) - 1]
        ] = False
        for band in range(bands):
            partner_mask = (
                is_partner & (row_band[user_rows] == band) if bands > 1 else is_partner
            )
            if partner_mask.any():
                partner_counts = np.add.reduceat(partner_mask, starts, dtype=np.int64)
                has_partners = partner_counts > 0
                partner_rows = user_rows[np.flatnonzero(partner_mask)]
                yield _build_strip_batch(
                    owner_block * bands + band,
                    bias[ends[users[has_partners]] - 1],
                    RatingLists(
                        own_lengths[has_partners],
                        movie[own_rows[has_partners[own_user_idx]]] // blocks,
                        value[own_rows[has_partners[own_user_idx]]],
                    ),
                    RatingLists(
                        partner_counts[has_partners],
                        movie[partner_rows],
                        value[partner_rows],
                    ),
                )


def _rows_to_strip_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def to_rating_lists(ratings: pa.ListScalar) -> RatingLists:
        return RatingLists(
            np.array([len(ratings)]),
            *(field.to_numpy() for field in ratings.values.flatten()),
        )

    for batch in batches:
        for strip, user_bias, own, partners in zip(*batch.columns):
            if len(partners):
                yield _build_strip_batch(
                    strip.as_py(),
                    np.array([user_bias.as_py()]),
                    to_rating_lists(own),
                    to_rating_lists(partners),
                )


def _sum_products(
    own: RatingLists, partners: RatingLists, excluded_users: np.ndarray
) -> Iterator[_Sums]:
    """Yield the pair sums over all users except ``excluded_users``, one chunk of owned movies at a time."""
    num_partner_movies = int(partners.movie.max()) + 1
    user_idx = np.repeat(np.arange(len(own.lengths)), own.lengths)
    own_rows = np.flatnonzero(~np.isin(user_idx, excluded_users))
    own_rows = own_rows[np.argsort(own.movie[own_rows])]
    user_idx = user_idx[own_rows]
    movie = own.movie[own_rows]
    value = own.value[own_rows]
    counts = partners.lengths[user_idx]
    ends = np.cumsum(partners.lengths)[user_idx]
    chunk_by_movie = np.cumsum(np.bincount(movie, counts)) // _PRODUCTS_PER_STEP
    for chunk in np.split(
        np.arange(len(movie)), np.flatnonzero(np.diff(chunk_by_movie[movie])) + 1
    ):
        chunk_counts = counts[chunk]
        partner_rows = concat_ranges(ends[chunk], chunk_counts)
        pair_keys = (
            np.repeat(movie[chunk] * num_partner_movies, chunk_counts)
            + partners.movie[partner_rows]
        )
        key_order = np.argsort(pair_keys)
        pair_keys, weights = (
            pair_keys[key_order],
            np.repeat(value[chunk], chunk_counts)[key_order],
        )
        group_starts = np.flatnonzero(np.diff(pair_keys, prepend=-1))
        sums = (
            np.add.reduceat(terms, group_starts)
            for terms in (weights * partners.value[partner_rows][key_order], weights)
        )
        yield _Sums(
            *np.divmod(pair_keys[group_starts], num_partner_movies),
            np.diff(group_starts, append=len(pair_keys)),
            *sums,
        )


def _compute_pair_sums(
    own: RatingLists, partners: RatingLists, min_common_raters: int
) -> Iterator[_Sums]:
    """Yield the complete sums for a strip's pairs with at least ``min_common_raters`` common raters.

    Every such pair has a common rater outside the ``min_common_raters - 1`` heaviest users. Those users
    therefore generate no candidate pairs and only contribute to the pairs generated by others, which
    prevents quadratic work for an account that rates every movie.
    """
    heaviest_users = np.argsort(-own.lengths * partners.lengths)[
        : min_common_raters - 1
    ]
    dense_ratings = [
        (*own.by_movie(user_idx), *partners.by_movie(user_idx))
        for user_idx in heaviest_users
    ]
    for sums in _sum_products(own, partners, heaviest_users):
        own_idx, partner_idx, n_common, total, weight = sums
        for own_rated, own_values, partner_rated, partner_values in dense_ratings:
            co_rated = np.flatnonzero(own_rated[own_idx] & partner_rated[partner_idx])
            n_common[co_rated] += 1
            total[co_rated] += (
                own_values[own_idx[co_rated]] * partner_values[partner_idx[co_rated]]
            )
            weight[co_rated] += own_values[own_idx[co_rated]]
        yield sums.rows(n_common >= min_common_raters)


def _top_k_in_strip(
    strip: pa.Table,
    broadcast_movies: _Movies,
    blocks: int,
    min_common_raters: int,
    k: int,
) -> Iterator[dict[str, np.ndarray]]:
    """Yield each movie's top ``k`` pairs with a partner in ``broadcast_movies``, and raw sums for all other pairs."""
    own_movies = _Movies.of(strip)
    packed_rows = strip.select(["user_biases", "own", "partners"]).drop_null()
    if not len(packed_rows):
        return
    user_bias = np.frombuffer(b"".join(packed_rows["user_biases"].to_pylist()))
    own = RatingLists.unpacked(packed_rows["own"])
    partners = RatingLists.unpacked(packed_rows["partners"])
    local_idx = np.searchsorted(own_movies.movie // blocks, own.movie)
    normalized = (
        own.value - own_movies.movie_bias[local_idx] - np.repeat(user_bias, own.lengths)
    ) * own_movies.scale[local_idx]
    partners.value[:] -= np.repeat(user_bias, partners.lengths)

    candidates, num_unranked = [], 0
    for sums in _compute_pair_sums(
        RatingLists(own.lengths, local_idx, normalized), partners, min_common_raters
    ):
        # Deduplicate pairs within the same block, which can appear in both orders.
        sums = sums.rows(
            (sums.other < own_movies.movie[sums.one])
            | (sums.other % blocks != own_movies.movie[0] % blocks)
        )
        own_idx, partner_idx, n_common, total, weight = sums.rows(
            sums.other >= len(broadcast_movies.movie)
        )
        if len(own_idx):
            yield dict(
                movie_id=own_movies.movie_id[own_idx],
                n_common=n_common,
                movie=partner_idx,
                total=total,
                weight=weight,
            )
        own_idx, partner_idx, n_common, total, weight = sums.rows(
            sums.other < len(broadcast_movies.movie)
        )
        similarity = (
            total - weight * broadcast_movies.movie_bias[partner_idx]
        ) * broadcast_movies.scale[partner_idx]
        similar_pairs = _Overlaps(
            own_movies.movie_id[own_idx],
            broadcast_movies.movie_id[partner_idx],
            n_common,
            similarity,
        ).rows(similarity > 0)
        candidates += [similar_pairs, similar_pairs.mirrored()]
        num_unranked += len(similar_pairs.movie_id)
        if num_unranked > _UNRANKED_PAIRS:
            candidates = [_Overlaps.joined(candidates).best(k)]
            num_unranked = 0
    yield _Overlaps.joined(candidates).best(k)._asdict()


class StripPartitioner:
    """Partitions ratings into strips for multiplication. ``movies`` holds the movies that can have a neighbour.

    By default, ``blocks`` is sized so that the pairs of all but very heavy users fit in the strips.
    """

    def __init__(
        self,
        residuals: Residuals | DataFrame,
        min_common_raters: int = LEAST_COMMON_RATERS,
        popular_raters: int = POPULAR_RATERS,
        blocks: int | None = None,
    ):
        residuals = (
            residuals if isinstance(residuals, Residuals) else Residuals.of(residuals)
        )
        user_n = col("user_n").cast("double")
        movie_n = col("movie_n")
        rows = residuals.rows.where(movie_n >= min_common_raters)
        scale = null_to_zero(
            try_divide(lit(1.0), sqrt(F.sum(col("residual") * col("residual"))))
        )
        movies, user_histogram = run_concurrently(
            rows.sparkSession,
            lambda: store(
                rows.groupBy("movie")
                .agg(scale.alias("scale"))
                .join(residuals.movies, "movie")
            ),
            lambda: store(
                residuals.rows.groupBy("user_n").agg(
                    (F.count("*") / user_n).alias("users")
                )
            ),
        )

        def sum_over_users(per_user: Column) -> float:
            return user_histogram.agg(F.sum(per_user * col("users"))).first()[0] or 1

        self.tasks = residuals.tiles
        light_user_pairs = when(
            user_n <= _LIGHT_USER_RATINGS, user_n * user_n / 2
        ).otherwise(0)
        self.blocks = blocks or self.tasks * math.ceil(
            sum_over_users(user_n + light_user_pairs) / _STRIP_RATINGS / self.tasks
        )
        copies = user_n * least(user_n, lit(self.blocks))
        total_copies = sum_over_users(copies)
        self.bands = math.ceil(total_copies / 2 / self.blocks / _STRIP_RATINGS)
        max_copies = max(
            _COPIES_PER_PIECE, total_copies / self.tasks / _HEAVY_USERS_PER_TILE
        )
        self._is_heavy = (copies > max_copies) | col("user_id").isin(
            residuals.busy_users
        )

        # Popular movies get a block id beyond the regular range, offset by their rater count.
        block = when(movie_n > popular_raters, self.blocks + movie_n).otherwise(
            col("movie") % self.blocks
        )
        self.movies = movies.withColumns(
            {"block": block, "movie_id": col("movie_id").cast("long")}
        ).drop("movie_n")
        self._entries = rows.withColumns(
            {"block": block, "pieces": ceil(copies / _COPIES_PER_PIECE)}
        )

    def _with_partners(self, own_rows: DataFrame, entries: DataFrame) -> DataFrame:
        """Join each row of ``own_rows`` to every ``band`` of its user's entries, collected as ``partners``.

        Both sides of the join are salted for heavy users, to spread the replication across many tasks.
        """
        num_salts = col("pieces")

        def explode_salts(count: Column) -> Column:
            return explode(sequence(lit(0).cast("long"), count - 1))

        partner_lists = (
            entries.withColumn("band", expr(f"movie DIV {self.blocks} % {self.bands}"))
            .repartition("user_id", "band")
            .groupBy("user_id", "band", "pieces")
            .agg(
                sort_array(collect_list(struct("movie", "value", "block"))).alias(
                    "partners"
                )
            )
            .withColumns(
                {
                    "band_piece": col("band") % num_salts,
                    "home_piece": explode_salts(self._home_pieces()),
                }
            )
            .drop("pieces")
        )
        own_rows = own_rows.withColumn(
            "band_piece", explode_salts(least(num_salts, lit(self.bands)))
        )
        join_keys = ["user_id", "home_piece", "band_piece"]
        return own_rows.repartition(self.tasks, *join_keys).join(
            partner_lists.repartition(self.tasks, *join_keys).hint("merge"), join_keys
        )

    def _home_pieces(self) -> Column:
        return least("pieces", lit(self.blocks))

    def ordinary(self) -> DataFrame:
        """Return the ``own`` and ``partners`` ratings per ``strip`` for each user too heavy for a single tile task."""
        owner_block = col("block")
        entries = self._entries.where(self._is_heavy)
        own_lists = (
            entries.where(owner_block < self.blocks)
            .repartition("user_id", "block")
            .groupBy("user_id", "block", "pieces", "user_bias")
            .agg(
                collect_list(
                    struct(expr(f"movie DIV {self.blocks}").alias("movie"), "value")
                ).alias("own")
            )
            .withColumn("home_piece", owner_block % self._home_pieces())
        )
        block_partners = F.filter(
            "partners",
            lambda partner: _is_owner_block(owner_block, partner["block"], self.blocks),
        )
        rows = self._with_partners(own_lists, entries).withColumn(
            "kept", block_partners
        )
        partners = arrays_zip(
            *(col("kept")[name].alias(name) for name in ("movie", "value"))
        ).alias("partners")
        return rows.select(
            (owner_block * self.bands + col("band")).alias("strip"),
            "user_bias",
            "own",
            partners,
        )

    def contents(self) -> DataFrame:
        """Return the input rows of each ``strip``: all users' packed rating lists, and one row per owned movie."""
        blocks, bands = self.blocks, self.bands

        def pack_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _tile_to_strip_batches(
                pa.Table.from_batches(batches), blocks, bands
            )

        light_entries = self._entries.where(~self._is_heavy).select(
            "tile", "user_id", "user_bias", "movie", "value", "block"
        )
        first_strip = col("block") * bands
        strip_col = explode(sequence(first_strip, first_strip + bands - 1)).alias(
            "strip"
        )
        return stack(
            light_entries.groupBy("tile").applyInArrow(
                pack_tile, from_arrow_schema(_PARCELS)
            ),
            self.ordinary().mapInArrow(
                _rows_to_strip_batches, from_arrow_schema(_PARCELS)
            ),
            self.movies.where(col("block") < blocks).select(
                strip_col, *_Movies._fields
            ),
        )

    def among_popular(self) -> DataFrame:
        """Compute the common rater count and similarity for pairs of popular movies, once per unordered pair."""
        is_popular = col("block") >= self.blocks
        popular_entries = self._entries.where(is_popular).withColumn(
            "value", col("residual")
        )
        own_rows = popular_entries.withColumn(
            "home_piece", col("movie") % self._home_pieces()
        )
        more_popular_partners = F.filter(
            "partners", lambda partner: partner["movie"] < col("movie")
        )
        movies = self.movies.where(is_popular).select("movie", "movie_id", "scale")

        # Repartition by movie first so that its products are partially aggregated before they are shuffled.
        salt = pmod(
            xxhash64("user_id"), ceil((col("block") - self.blocks) / _RATERS_PER_PIECE)
        )
        return (
            self._with_partners(
                own_rows.where(col("movie") > 0),
                popular_entries.where(col("user_n") > 1),
            )
            .withColumns({"piece": salt, "kept": more_popular_partners})
            .repartition(self.tasks, "movie", "band", "piece")
            .select("movie", "value", explode("kept").alias("partner"))
            .groupBy("movie", col("partner.movie").alias("other"))
            .agg(
                F.count("*").alias("n_common"),
                F.sum(col("value") * col("partner.value")).alias("total"),
            )
            .join(movies, "movie")
            .join(movies.toDF("other", "other_movie_id", "other_scale"), "other")
            .selectExpr(
                "movie_id",
                "other_movie_id",
                "n_common",
                "total * scale * other_scale AS similarity",
            )
        )


def find_similar_movies(
    residuals: Residuals | DataFrame,
    k: int = 10,
    min_common_raters: int = LEAST_COMMON_RATERS,
    popular_raters: int = POPULAR_RATERS,
    blocks: int | None = None,
) -> DataFrame:
    """Return each movie's top ``k`` neighbours by positive cosine similarity, among pairs with enough common raters.

    ``residuals`` is the output of ``compute_residuals``, or a materialized DataFrame with a ``residual`` per user
    and movie. ``popular_raters`` and ``blocks`` only affect partitioning; see ``StripPartitioner``.
    """
    partitioner = StripPartitioner(residuals, min_common_raters, popular_raters, blocks)
    broadcast_movies, blocks = (
        _Movies.of(
            partitioner.movies.where(col("movie") < _BROADCAST_MOVIES).toArrow()
        ),
        partitioner.blocks,
    )

    def multiply_strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in _top_k_in_strip(
            pa.Table.from_batches(batches),
            broadcast_movies,
            blocks,
            min_common_raters,
            k,
        ):
            columns = [
                result.get(field.name, pa.nulls(len(result["movie_id"]), field.type))
                for field in _FOUND
            ]
            yield pa.record_batch(columns, schema=_FOUND)

    strip_inputs = partitioner.contents().withColumn(
        "task", (col("strip") % partitioner.tasks).cast("int")
    )
    by_strip = strip_inputs.repartitionById(partitioner.tasks, "task").groupBy(
        "task", "strip"
    )
    strip_results = store(
        by_strip.applyInArrow(multiply_strip, from_arrow_schema(_FOUND))
    )
    partner_movies = partitioner.movies.withColumnRenamed("movie_id", "other_movie_id")
    similarity = (col("total") - col("weight") * col("movie_bias")) * col("scale")
    raw_sums = strip_results.where(isnotnull("movie")).drop("other_movie_id")
    scored_pairs = lookup_join(raw_sums, partner_movies, "movie").withColumn(
        "similarity", similarity
    )
    symmetrize_expr = "stack(2, movie_id, other_movie_id, other_movie_id, movie_id) AS (movie_id, other_movie_id)"
    all_pairs = stack(
        strip_results.where(isnull("movie")).select(*_Overlaps._fields),
        stack(scored_pairs, partitioner.among_popular()).selectExpr(
            symmetrize_expr, "n_common", "similarity"
        ),
    )
    candidates = all_pairs.where(
        (col("n_common") >= min_common_raters)
        & (F.round("similarity", RANKING_DECIMALS) > 0)
    )
    ranked = top_k_per_group(
        candidates, ["movie_id"], [rounded_desc("similarity"), "other_movie_id"], k
    )
    return ranked.select(
        "movie_id", "place", "other_movie_id", "n_common", "similarity"
    )


def predict_with_neighbours(
    training: TrainingSet,
    rows: DataFrame,
    penalties: Penalties = Penalties(),
    damping: float = 1.0,
) -> DataFrame:
    """Add ``n_neighbours`` and ``pred`` to ``rows``, which must be materialized and unique per user and movie.

    The baseline from the movie and user biases is corrected by the user's residuals on the most similar movies.
    """
    residuals = compute_residuals(training, penalties)
    neighbours = store(
        find_similar_movies(residuals).select(
            "movie_id", "other_movie_id", "similarity"
        )
    )
    movie_indices = residuals.movies.select(
        "movie", col("movie_id").alias("other_movie_id")
    )
    neighbours = store(
        lookup_join(neighbours, movie_indices, "other_movie_id").drop("other_movie_id")
    )
    with_neighbours = lookup_join(rows.select(*PAIR), neighbours, "movie_id", "inner")
    correction = F.sum(col("similarity") * col("residual")) / (
        F.sum("similarity") + damping
    )
    with joining_in_buckets(rows.sparkSession):
        corrections = store(
            residuals.attach(
                with_neighbours, list(hot_keys(rows, "user_id").keys() - {None})
            )
            .groupBy(*PAIR)
            .agg(
                F.count("*").cast("int").alias("n_neighbours"),
                correction.alias("correction"),
            )
        )
    user_biases = store(residuals.rows.select("user_id", "user_bias").distinct())
    with_biases = lookup_movie_and_user(
        rows, residuals.movies.select("movie_id", "movie_bias"), user_biases
    )
    pred = (
        double(training.mu)
        + null_to_zero("movie_bias")
        + null_to_zero("user_bias")
        + null_to_zero("correction")
    )
    with_corrections = with_biases.join(corrections, list(PAIR), "left")
    n_neighbours = coalesce("n_neighbours", lit(0))
    return with_corrections.select(
        *rows.columns, n_neighbours.alias("n_neighbours"), pred.alias("pred")
    )
