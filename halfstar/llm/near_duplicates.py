"""Near-duplicate detection: LSH on min-max signatures generates candidates, which are verified on full shingle sets.

Buckets are neither expanded into all pairs nor capped in size:

1. Documents with identical shingle sets are deduplicated.
2. Each bucket member is compared with the bucket's pivot (its smallest ``doc_id``), which connects
   a cluster of near duplicates of any size in linear work.
3. Members still in different connected components are compared exactly, in tiles of bounded size.
   A document is pruned only if it provably shares too few shingles with other components, for
   example when documents have only boilerplate in common.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from halfstar.llm.buffers import as_lists, list_view, sum_per_run, rebatch_by_text_bytes
from halfstar.llm.documents import (
    prefilter_by_keys,
    inner_join_lookup,
    text_bytes,
    without,
)
from halfstar.llm.graph import components, with_component_id
from halfstar.llm.minhash import Banding, hash_shingles
from halfstar.llm.words import mix64
from halfstar.operators.joins import lookup_join
from halfstar.runtime import register_pickle_by_value
from halfstar.sources.scratch import store, store_result

register_pickle_by_value(__name__)

# Target number of shingles per block (one side of a tile), and the per-document overhead in shingles.
BLOCK_SHINGLES = 2**17
_DOCUMENT_OVERHEAD = 128

_CHUNK_BYTES = 2**20


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], width: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_text_bytes(batches, _CHUNK_BYTES):
        shingles, offsets = hash_shingles(chunk["text"], width)
        buckets = banding.buckets(banding.signatures(shingles, offsets))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": sum_per_run(shingles, offsets).view(np.int64),
                "check": sum_per_run(mix64(shingles), offsets).view(np.int64),
                "buckets": as_lists(
                    buckets.ravel(), banding.bands * np.arange(len(offsets))
                ),
            }
        )


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_text_bytes(batches, _CHUNK_BYTES):
        shingles, offsets = hash_shingles(chunk["text"], width)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "shingles": as_lists(shingles.view(np.int64), offsets),
            }
        )


def _meets_jaccard_threshold(
    intersection_size: Column | np.ndarray, size_sum: Column | np.ndarray, percent: int
) -> Column | np.ndarray:
    return (100 + percent) * intersection_size >= percent * size_sum


def _find_tile_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Compare a tile's two blocks and return a minimal set of edges connecting the matching components."""
    tile = tile.sort_by("block")
    blocks = tile["block"].to_numpy()
    labels = tile["component"].to_numpy().copy()
    n_left = np.searchsorted(blocks, tile["low"][0].as_py(), "right")
    right_start = np.searchsorted(blocks, tile["high"][0].as_py())
    shingles, offsets = list_view(tile["shingles"])
    unique_shingles, codes = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    in_row = np.zeros(len(unique_shingles), bool)
    edges = []
    for row in range(n_left):
        row_codes = codes[offsets[row] : offsets[row + 1]]
        start = max(row + 1, right_start)
        in_row[row_codes] = True
        intersection_sizes = np.add.reduceat(
            in_row[codes[offsets[start] :]],
            offsets[start:-1] - offsets[start],
            dtype=np.int64,
        )
        in_row[row_codes] = False
        matched_labels = set(
            labels[start:][
                _meets_jaccard_threshold(
                    intersection_sizes, sizes[start:] + sizes[row], percent
                )
            ].tolist()
        ) - {labels[row]}
        edges += [(labels[row], label) for label in matched_labels]
        labels[np.isin(labels, list(matched_labels))] = labels[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Clusters documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Texts are tokenized on ASCII whitespace and never truncated. There are no false positives. A pair
    exactly at the threshold is missed with probability ``miss_rate``, and more similar pairs far less often.

    Null texts, texts with no words and rows with a null id never match. Rows that share an id are
    treated as one document and are kept or dropped together.
    """

    percent: int = 80
    width: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (0 < self.percent <= 100 and self.width > 0 and 0 < self.miss_rate < 1):
            raise ValueError(f"impossible settings: {self}")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row."""
        return store_result(docs.sparkSession, lambda: self._groups(docs))

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove near duplicates, keeping the smallest ``doc_id`` in each group."""
        duplicate_ids = self.groups(docs).filter(~col("kept")).select("doc_id")
        return without(docs, col("doc_id").cast("long"), duplicate_ids)

    def _groups(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
        schema = "doc_id bigint, n_shingles bigint, digest bigint, check bigint, buckets array<bigint>"
        banding = Banding.for_similarity(self.percent / 100, self.miss_rate)
        sketches = store(
            texts.mapInArrow(
                partial(_compute_sketches, width=self.width, banding=banding), schema
            )
        )
        digests = sketches.drop("buckets")
        valid_digests = digests.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
        representatives = store(
            valid_digests.groupBy("digest", "check").agg(
                F.min("doc_id").alias("doc_id")
            )
        )

        members = self._bucket_members(
            sketches.join(representatives, representatives.columns, "left_semi")
        )
        candidates = inner_join_lookup(
            texts, col("doc_id"), store(members.select("doc_id").distinct())
        )
        shingle_sets = store(
            candidates.mapInArrow(
                partial(_sets, width=self.width),
                "doc_id bigint, shingles array<bigint>",
            )
        )
        component_labels = components(self._links_to_pivots(members, shingle_sets))
        if (
            extra_edges := self._links_between_components(
                members, shingle_sets, component_labels
            )
        ) is not None:
            component_labels = components(component_labels.union(extra_edges))

        component_by_digest = store(
            with_component_id(representatives, component_labels, "component").drop(
                "doc_id"
            )
        )
        component = when(isnotnull("doc_id"), coalesce("component", "doc_id"))
        return lookup_join(
            digests, component_by_digest, "digest", also_on=["check"]
        ).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(col("doc_id")).alias("kept"),
        )

    def _bucket_members(self, sketches: DataFrame) -> DataFrame:
        """Return the members of each non-singleton ``bucket``, with the bucket's smallest ``doc_id`` as ``pivot``."""
        entries = sketches.select(
            "doc_id", "n_shingles", explode("buckets").alias("bucket")
        )
        buckets = entries.groupBy("bucket").agg(
            F.min("doc_id").alias("pivot"),
            min_by("n_shingles", "doc_id").alias("pivot_size"),
            count("*").alias("n"),
        )
        return store(
            lookup_join(
                entries,
                store(buckets.filter(col("n") > 1).drop("n")),
                "bucket",
                "inner",
            )
        )

    def _links_to_pivots(
        self, members: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        doc_size = col("n_shingles")
        pivot_size = col("pivot_size")
        size_filter = _meets_jaccard_threshold(
            least(doc_size, pivot_size), doc_size + pivot_size, self.percent
        )
        pairs = members.filter((col("doc_id") != col("pivot")) & size_filter).select(
            "doc_id", "pivot"
        )
        pairs = store(pairs.distinct())
        doc_sets, pivot_sets = (
            prefilter_by_keys(shingle_sets, col("doc_id"), pairs.select(key))
            for key in pairs.columns
        )
        joined = lookup_join(
            pairs, pivot_sets.toDF("pivot", "theirs"), "pivot", "inner"
        ).join(doc_sets, "doc_id")
        intersection_size = size(array_intersect("shingles", "theirs")).cast("long")
        size_sum = size("shingles").cast("long") + size("theirs")
        return joined.filter(
            _meets_jaccard_threshold(intersection_size, size_sum, self.percent)
        ).select("doc_id", "pivot")

    def _links_between_components(
        self, members: DataFrame, shingle_sets: DataFrame, component_labels: DataFrame
    ) -> DataFrame | None:
        """Return edges between bucket members not already connected via pivots, or None if there are no candidates."""
        non_pivots = members.filter(col("doc_id") != col("pivot")).select(
            "doc_id", "bucket"
        )
        non_pivots = store(with_component_id(non_pivots, component_labels, "component"))
        mixed_buckets = (
            non_pivots.groupBy("bucket")
            .agg((F.min("component") < F.max("component")).alias("mixed"))
            .filter("mixed")
        )
        unresolved_members = store(
            lookup_join(
                non_pivots, store(mixed_buckets.select("bucket")), "bucket", "left_semi"
            )
        )
        if unresolved_members.isEmpty():
            return None
        unresolved_docs = store(
            unresolved_members.select("doc_id", "component").distinct()
        )
        candidates = store(
            self._sharing_enough(
                store(inner_join_lookup(shingle_sets, col("doc_id"), unresolved_docs))
            )
        )
        if candidates.isEmpty():
            return None
        # A document belongs to many buckets. Merge overlapping buckets into pools so each pair is compared only once.
        pools = components(
            unresolved_members.join(
                candidates.select("doc_id"), "doc_id", "left_semi"
            ).select("doc_id", "bucket")
        )
        tiles = _tiles(store(with_component_id(candidates, pools, "pool"))).groupBy(
            "pool", "low", "high"
        )
        percent = self.percent
        return tiles.applyInArrow(
            lambda tile: _find_tile_edges(tile, percent), "a bigint, b bigint"
        )

    def _sharing_enough(self, shingle_sets: DataFrame) -> DataFrame:
        """Keep documents whose component shares enough shingles with other components for a match to be possible."""
        component_shingles = shingle_sets.select(
            "component", explode("shingles").alias("shingle")
        ).distinct()
        shingle_counts = component_shingles.groupBy("shingle").agg(
            F.min("component").alias("component"), count("*").alias("n")
        )
        exclusive_shingles = shingle_counts.filter(col("n") == 1)
        count_deltas = component_shingles.select("component", lit(1).alias("n")).union(
            exclusive_shingles.select("component", lit(-1))
        )
        shared_counts = store(
            count_deltas.groupBy("component").agg(F.sum("n").alias("shared"))
        )
        has_enough_overlap = 100 * col("shared") >= self.percent * size(
            "shingles"
        ).cast("long")
        return (
            lookup_join(shingle_sets, shared_counts, "component", "inner")
            .filter(has_enough_overlap)
            .drop("shared")
        )


def _tiles(docs: DataFrame) -> DataFrame:
    """Hash-partition each pool into blocks and replicate each document to every tile (block pair) containing its block.

    The pool's largest component gets dedicated blocks, which do not need to be compared with each other.
    """
    weights = docs.groupBy("pool", "component").agg(
        F.sum(size("shingles") + _DOCUMENT_OVERHEAD).alias("weight")
    )
    layouts = weights.groupBy("pool").agg(
        max_by("component", "weight").alias("largest"),
        ceil(F.max("weight") / BLOCK_SHINGLES).alias("largest_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / BLOCK_SHINGLES).alias(
            "other_blocks"
        ),
    )
    largest_blocks = col("largest_blocks")
    other_blocks = col("other_blocks")
    block = col("block")
    doc_hash = xxhash64("doc_id")
    in_largest = col("component") == col("largest")
    partitioned = lookup_join(
        docs, store(layouts.filter(other_blocks > 0)), "pool", "inner"
    ).withColumn(
        "block",
        when(in_largest, other_blocks + pmod(doc_hash, largest_blocks)).otherwise(
            pmod(doc_hash, other_blocks)
        ),
    )
    n_partner_blocks = other_blocks + when(in_largest, 0).otherwise(largest_blocks)
    replicated = partitioned.withColumn(
        "partner", explode(sequence(lit(0), n_partner_blocks - 1))
    )
    low = least(block, "partner").alias("low")
    high = greatest(block, "partner").alias("high")
    return replicated.select("pool", low, high, "block", "component", "shingles")
