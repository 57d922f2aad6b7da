"""Approximate nearest neighbour search with a permutation index.

Each vector is represented by the ranked list of its nearest pivots and added, with the rank, to each
pivot's posting list (Amato and Savino, "Approximate Similarity Search in Metric Spaces Using Inverted
Files", 2008). A query probes the posting lists of its own nearest pivots, ranks the candidates by
Spearman's footrule, and computes the exact distance only for the best of them.

Spark partitions the work by posting list. Each vector is replicated to a fixed number of lists, and each
query only to the lists it probes. The number of pivots grows with the data. Long or frequently probed
lists are split into tiles of bounded size, so duplicate vectors cannot cause task skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from halfstar.arrow import to_matrix
from halfstar.llm.buffers import as_lists, lengths_to_offsets, concat_ranges
from halfstar.llm.documents import array_literal
from halfstar.runtime import register_pickle_by_value
from halfstar.sources import files
from halfstar.sources.outputs import publishing
from halfstar.sources.scratch import store

register_pickle_by_value(__name__)

SHARD_VECTORS = 8192
BLOCK_QUERIES = 8192
FILES_PER_VECTOR = 8

_FEWEST_PIVOTS = 256
_MOST_PIVOTS = np.iinfo(np.int16).max
_DISTANCES_AT_ONCE = 2**20
_TRIAL_QUERIES = 200
_FOUND = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite, non-zero vector without nulls."""
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return df.select(col("vec_id").cast("long"), "embedding").filter(is_valid)


def _euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = vectors - query
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, length: int
) -> np.ndarray:
    """Return the indices of each vector's ``length`` nearest pivots, nearest first."""
    squared_norms = (pivots**2).sum(axis=1)
    nearest = []
    for chunk in np.array_split(
        vectors, len(vectors) * len(pivots) // _DISTANCES_AT_ONCE + 1
    ):
        distance_scores = squared_norms - 2 * chunk @ pivots.T
        top_indices = np.sort(
            np.argpartition(distance_scores, length - 1, axis=1)[:, :length], axis=1
        )
        order = np.argsort(
            np.take_along_axis(distance_scores, top_indices, axis=1),
            axis=1,
            kind="stable",
        )
        nearest.append(np.take_along_axis(top_indices, order, axis=1).astype(np.int16))
    return np.concatenate(nearest)


class InvertedIndex:
    """Maps each pivot to the rows whose permutation contains it, along with its rank in each."""

    def __init__(self, permutations: np.ndarray, n_pivots: int):
        self._n_rows, self._length = permutations.shape
        postings = np.argsort(permutations.ravel(), kind="stable")
        self._rows, self._places = postings // self._length, (
            postings % self._length
        ).astype(np.int16)
        self._sizes = np.bincount(permutations.ravel(), minlength=n_pivots)
        self._starts = lengths_to_offsets(self._sizes)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance to the query. Missing pivots rank one past the last position."""
        sizes = self._sizes[permutation]
        posting_indices = concat_ranges(self._starts[permutation], sizes)
        max_ranks = np.maximum(
            self._places[posting_indices],
            np.repeat(np.arange(self._length, dtype=np.int16), sizes),
        )
        overlap_scores = np.bincount(
            self._rows[posting_indices], self._length - max_ranks, self._n_rows
        ).astype(np.int64)
        return self._length * (self._length + 1) - 2 * overlap_scores


@dataclass(frozen=True)
class SearchLimits:
    """The number of posting lists a query probes, and the maximum footrule distance of candidates it re-ranks."""

    n_files: int
    footrule: int


def _search_tile(
    shard: pa.Table, block: pa.Table, k: int, n_pivots: int, reach: SearchLimits | None
) -> pa.Table:
    """Return the ``k`` nearest shard vectors within ``reach`` for each query in the block. None searches exhaustively."""
    if not (len(shard) and len(block)):
        return _FOUND.empty_table()
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    vectors = to_matrix(shard["embedding"]).astype(float)
    permutations = to_matrix(shard["permutation"])
    inverted_index = InvertedIndex(permutations, n_pivots)
    assigned_pivots = permutations[:, :FILES_PER_VECTOR]
    shard_pivot_ranks = (assigned_pivots == shard["pivot"][0].as_py()).argmax(axis=1)

    def get_candidate_mask(permutation: np.ndarray) -> np.ndarray:
        footrule = inverted_index.footrule(permutation[: permutations.shape[1]])
        is_probed = np.zeros(n_pivots, bool)
        is_probed[permutation[: reach.n_files]] = True
        # Score a query-vector pair only in the first posting list they share, to avoid duplicate work.
        return (footrule <= reach.footrule) & (
            is_probed[assigned_pivots].argmax(axis=1) == shard_pivot_ranks
        )

    results = []
    query_columns = (
        block["vec_id"].to_numpy(),
        to_matrix(block["embedding"]),
        to_matrix(block["permutation"]),
    )
    for query_id, vector, permutation in zip(*query_columns):
        rows = np.flatnonzero(
            (ids != query_id) & (reach is None or get_candidate_mask(permutation))
        )
        distances = _euclidean_distances(vectors[rows], vector)
        order = np.argsort(distances, kind="stable")
        nearest = order[np.sort(np.unique(ids[rows[order]], return_index=True)[1])[:k]]
        results.append(
            (np.full(len(nearest), query_id), ids[rows[nearest]], distances[nearest])
        )
    return pa.table([np.concatenate(column) for column in zip(*results)], _FOUND)


def _search_postings(
    postings: DataFrame,
    probes: DataFrame,
    k: int,
    n_pivots: int,
    reach: SearchLimits | None,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours among the vectors that share a ``pivot`` with it."""

    def count_splits(df: DataFrame, rows_per_split: int) -> Column:
        counts = dict(df.groupBy("pivot").count().collect())
        splits_per_pivot = [
            math.ceil(counts.get(pivot, 0) / rows_per_split)
            for pivot in range(n_pivots)
        ]
        return array_literal(splits_per_pivot, "int")[col("pivot").cast("int")]

    n_splits = {
        "shard": count_splits(postings, SHARD_VECTORS),
        "block": count_splits(probes, BLOCK_QUERIES),
    }

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        salt = pmod(xxhash64("vec_id"), n_splits[salt_col]).cast("int")
        replica_id = explode(
            when(n_splits[replica_col] > 0, sequence(lit(0), n_splits[replica_col] - 1))
        )
        salted = df.withColumn(salt_col, salt).withColumn(replica_col, replica_id)
        return salted.toDF(*salted.columns).groupBy("pivot", "shard", "block")

    tiles = group_by_tile(postings, "shard", "block").cogroup(
        group_by_tile(probes, "block", "shard")
    )
    tile_results = tiles.applyInArrow(
        lambda shard, block: _search_tile(shard, block, k, n_pivots, reach),
        "query_id bigint, vec_id bigint, score double",
    )
    min_scores = tile_results.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return min_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _explode_pivots(encoded_vectors: DataFrame, count: int) -> DataFrame:
    return encoded_vectors.withColumn(
        "pivot", explode(F.slice("permutation", 1, count))
    )


@dataclass(frozen=True)
class Pivots:
    """The pivot vectors and the permutation length (the number of nearest pivots that encode a vector)."""

    points: np.ndarray
    length: int

    def describe(self, df: DataFrame) -> DataFrame:
        """Return the valid vectors that match the pivots' dimension, with a ``permutation`` column added."""

        @arrow_udf("array<smallint>")
        def compute_permutation(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                nearest = find_nearest_pivots(
                    to_matrix(batch).astype(float), self.points, self.length
                )
                yield as_lists(nearest.ravel(), self.length * np.arange(len(batch) + 1))

        valid_vectors = filter_valid_vectors(df).filter(
            F.size("embedding") == self.points.shape[1]
        )
        return valid_vectors.withColumn("permutation", compute_permutation("embedding"))


@dataclass(frozen=True)
class PermutationIndex:
    """An index of all valid vectors and their permutations, together with its search limits.

    ``rerank_share`` is the estimated fraction of all vectors for which a query computes the exact distance.
    """

    pivots: Pivots
    entries: DataFrame
    reach: SearchLimits
    rerank_share: float = 1.0

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        n_pivots: int | None = None,
        length: int = 64,
        sample_size: int = SHARD_VECTORS,
        recall: float = 0.98,
        k: int = 10,
    ) -> "PermutationIndex":
        """Index every ``vec_id`` and ``embedding`` row that passes ``filter_valid_vectors``.

        A deterministic sample of at most ``sample_size`` rows supplies the pivots (by default four times
        the square root of the row count) and 200 calibration queries. The search limits are the smallest
        at which those queries achieve the target ``recall`` of their ``k`` nearest neighbours among all rows.
        Only vectors of the most common dimension are indexed; use ``find_nearest_neighbours`` for a table
        with mixed dimensions.
        """
        vectors = filter_valid_vectors(embeddings)
        dimension_counts = vectors.groupBy(
            F.size("embedding").alias("dimension")
        ).count()
        most_common = dimension_counts.orderBy(desc("count"), "dimension").first()
        if most_common is None:
            pivots = Pivots(np.zeros((1, 1)), 1)
            return cls(pivots, store(pivots.describe(embeddings)), SearchLimits(1, 0))
        dimension, n_rows = most_common
        n_pivots = min(
            n_pivots or max(_FEWEST_PIVOTS, 4 * math.isqrt(n_rows)), _MOST_PIVOTS
        )
        sample = (
            vectors.filter(F.size("embedding") == dimension)
            .orderBy(xxhash64("vec_id"))
            .limit(sample_size)
        )
        sample = sample.toArrow()
        sample_matrix = to_matrix(sample["embedding"]).astype(float)
        unique_indices = np.sort(np.unique(sample_matrix, axis=0, return_index=True)[1])
        points = sample_matrix[unique_indices[-n_pivots:]]
        pivots = Pivots(points, min(length, len(points)))
        max_limits = SearchLimits(len(points), pivots.length * (pivots.length + 1))
        return cls(pivots, store(pivots.describe(embeddings)), max_limits)._calibrated(
            sample, recall, k
        )

    def _calibrated(
        self, sample: pa.Table, recall: float, k: int
    ) -> "PermutationIndex":
        """Calibrate the search limits, splitting the allowed recall loss evenly between the probe and footrule limits."""
        queries = sample.take(
            np.unique(sample["vec_id"].to_numpy()[:_TRIAL_QUERIES], return_index=True)[
                1
            ]
        )
        ground_truth = self.search_exactly(
            self.entries.sparkSession.createDataFrame(queries).coalesce(1), k
        )
        pairs = self.entries.join(broadcast(ground_truth), "vec_id").groupBy(
            "query_id", "vec_id"
        )
        pairs = pairs.agg(F.min("permutation").alias("permutation")).toArrow()
        if not len(pairs):
            return self

        points = self.pivots.points
        length = self.pivots.length
        query_permutations = find_nearest_pivots(
            to_matrix(queries["embedding"]).astype(float), points, len(points)
        )
        pivot_ranks = np.argsort(query_permutations, axis=1)
        neighbour_permutations = to_matrix(pairs["permutation"])
        query_indices = np.searchsorted(
            queries["vec_id"].to_numpy(), pairs["query_id"].to_numpy()
        )

        def compute_required_limits(
            permutations: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            """Return the probe count and footrule limit needed for each query to re-rank each vector."""
            inverted_index = InvertedIndex(permutations, len(points))
            probe_counts = [
                ranks[permutations[:, :FILES_PER_VECTOR]].min(axis=1) + 1
                for ranks in pivot_ranks
            ]
            return np.array(probe_counts), np.array(
                [inverted_index.footrule(perm[:length]) for perm in query_permutations]
            )

        pair_limits = (
            limits[query_indices, np.arange(len(pairs))]
            for limits in compute_required_limits(neighbour_permutations)
        )
        reach = SearchLimits(
            *(
                int(np.quantile(limits, (1 + recall) / 2, method="higher"))
                for limits in pair_limits
            )
        )
        probe_counts, footrules = compute_required_limits(
            find_nearest_pivots(
                to_matrix(sample["embedding"]).astype(float), points, length
            )
        )
        rerank_share = np.mean(
            (probe_counts <= reach.n_files) & (footrules <= reach.footrule)
        )
        return replace(self, reach=reach, rerank_share=float(rerank_share))

    def extended(self, embeddings: DataFrame) -> "PermutationIndex":
        """Return an index with these rows appended, encoded with the same pivots. Existing entries are not reprocessed.

        Rows that ``build`` would drop are ignored. If the new vectors drift from the original distribution,
        use ``measure_recall`` to decide whether to rebuild. An empty index is rebuilt from scratch.
        """
        if self.entries.isEmpty():
            return self.build(embeddings)
        return replace(
            self,
            entries=self.entries.unionByName(store(self.pivots.describe(embeddings))),
        )

    def save(self, path: str) -> None:
        """Write the index atomically to a new directory."""
        spark = self.entries.sparkSession
        metadata = {
            "pivots": self.pivots.points.tolist(),
            "length": self.pivots.length,
            "share": self.rerank_share,
        }
        metadata["reach"] = vars(self.reach)
        with publishing(spark, path) as staging_path:
            self.entries.write.parquet(files.join(staging_path, "entries"))
            files.write_json(spark, files.join(staging_path, "pivots.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PermutationIndex":
        """Load an index written by ``save``."""
        metadata = files.read_json(spark, files.join(path, "pivots.json"))
        pivots = Pivots(np.array(metadata["pivots"], float), metadata["length"])
        return cls(
            pivots,
            spark.read.parquet(files.join(path, "entries")),
            SearchLimits(**metadata["reach"]),
            metadata["share"],
        )

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return each valid query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        The score is the exact Euclidean distance, and ties are broken by the smaller id. A query never matches
        its own id. Duplicate ids on either side are deduplicated by minimum distance. A query with fewer than
        ``k`` candidates within the search limits falls back to brute force. Other columns are ignored, so
        their names cannot conflict. The result is empty if there are no queries or no vectors.
        """
        query_pivots = replace(
            self.pivots, length=max(self.pivots.length, self.reach.n_files)
        )
        encoded_queries = store(query_pivots.describe(queries))
        postings = _explode_pivots(self.entries, FILES_PER_VECTOR)
        probes = _explode_pivots(encoded_queries, self.reach.n_files)
        results = store(
            _search_postings(postings, probes, k, len(self.pivots.points), self.reach)
        )
        complete_ids = results.filter(col("rank") == k).select("query_id")
        incomplete_queries = encoded_queries.join(
            complete_ids, col("vec_id") == col("query_id"), "left_anti"
        )
        if incomplete_queries.isEmpty():
            return results
        return results.join(complete_ids, "query_id", "left_semi").union(
            self._against_all(incomplete_queries, k)
        )

    def search_exactly(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Run a brute-force version of ``search`` that compares every block of queries with all vectors."""
        return self._against_all(store(self.pivots.describe(queries)), k)

    def _against_all(self, encoded_queries: DataFrame, k: int) -> DataFrame:
        single_pivot_dfs = (
            df.withColumn("pivot", lit(0)) for df in (self.entries, encoded_queries)
        )
        return _search_postings(*single_pivot_dfs, k, len(self.pivots.points), None)

    def measure_recall(self, queries: DataFrame, k: int = 10) -> float:
        """Return the recall@k of ``search`` against brute force, or 1 if the queries have no neighbours."""
        ground_truth = self.search_exactly(queries, k).select("query_id", "vec_id")
        joined = ground_truth.join(
            self.search(queries, k), ["query_id", "vec_id"], "left"
        )
        return joined.agg(
            coalesce(try_divide(F.count("rank"), F.count("*")), lit(1.0))
        ).first()[0]


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Build an index over the embeddings and ``search`` it.

    Distance is undefined between vectors of different dimensions, so a separate index is built per query dimension.
    """
    dimension = F.size("embedding")
    dimensions = [
        size
        for (size,) in filter_valid_vectors(queries)
        .select(dimension)
        .distinct()
        .collect()
    ] or [0]
    results = (
        PermutationIndex.build(embeddings.filter(dimension == size), k=k).search(
            queries, k
        )
        for size in dimensions
    )
    return reduce(lambda acc, df: acc.union(df), results)
