"""Align two tokenizers over a corpus, to support transferring embeddings or logits between vocabularies.

An A token and a B token that end at the same byte offset close a *group* and form a *link*. Most groups
have one token on each side with identical bytes. These are detected with an identity map precomputed from the
vocabularies and counted in one dense vector per task. Only the remaining groups are shuffled as id pairs.
Texts and token sequences are never shuffled or persisted.
"""

from collections.abc import Iterator
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    isnotnull,
    isnull,
    lit,
    split,
    split_part,
    struct,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.arrow import to_matrix
from halfstar.llm.buffers import as_lists, list_view, sum_per_run, rebatch_by_text_bytes
from halfstar.llm.piece_model import SPACE_MARKER
from halfstar.llm.tokenizer_pair import (
    AlignmentGroups,
    SegmentCache,
    load_tokenizers,
    split_segments,
)
from halfstar.runtime import register_pickle_by_value
from halfstar.sources.scratch import store, store_result

register_pickle_by_value(__name__)

_CHUNK_BYTES = 2 * 2**20
_METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_best", "count_sum")

# Count vectors are shuffled in slices of this many ids to spread the aggregation across tasks.
_IDS_PER_SLICE = 256
# Each row holds either an id pair with its count, or a count vector slice starting at ``a_id``.
_PAIR_COUNTS_SCHEMA = pa.schema(
    {
        "a_id": pa.int32(),
        "b_id": pa.int32(),
        "n": pa.int64(),
        "slice": pa.list_(pa.int64()),
    }
)


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _extract_segment_links(
    groups: AlignmentGroups, twins: np.ndarray
) -> pa.RecordBatch:
    """Return, per segment, the A ids of its one-to-one groups and the packed id pairs linking its other groups."""
    # Tokens with identical bytes and the same end offset also share a start offset, so they form the entire group.
    a_ids, b_ids = groups.links()
    is_identical = twins[a_ids] == b_ids
    identical_offsets = np.searchsorted(np.flatnonzero(is_identical), groups.offsets)
    irregular_pairs = as_lists(
        _pack_id_pairs(a_ids[~is_identical], b_ids[~is_identical]),
        groups.offsets - identical_offsets,
    )
    return pa.record_batch(
        {
            "same": as_lists(a_ids[is_identical], identical_offsets),
            "irregular": irregular_pairs,
        }
    )


def _count_token_pairs(
    batches: Iterator[pa.RecordBatch], settings: Broadcast[SimpleNamespace]
) -> Iterator[pa.RecordBatch]:
    tokenizers = settings.value
    segment_cache = SegmentCache(
        tokenizers, partial(_extract_segment_links, twins=tokenizers.twins)
    )
    identity_counts = np.zeros(
        (len(tokenizers.twins) // _IDS_PER_SLICE + 1, _IDS_PER_SLICE), np.int64
    )
    pairs = pa.table({"code": np.zeros(0, np.int64), "n": np.zeros(0, np.int64)})
    for chunk in rebatch_by_text_bytes(batches, _CHUNK_BYTES):
        links, row_indices = segment_cache.look_up(
            split_segments(tokenizers, chunk["text"])[0]
        )
        segment_counts = np.bincount(row_indices, minlength=len(links))
        a_ids, offsets = list_view(links["same"])
        np.add.at(
            identity_counts.ravel(), a_ids, np.repeat(segment_counts, np.diff(offsets))
        )
        codes, offsets = list_view(links["irregular"])
        pairs = pa.concat_tables(
            [
                pairs,
                pa.table(
                    {"code": codes, "n": np.repeat(segment_counts, np.diff(offsets))}
                ),
            ]
        )
        pairs = (
            pairs.group_by("code", use_threads=False)
            .aggregate([("n", "sum")])
            .rename_columns({"n_sum": "n"})
        )

    codes = pairs["code"].to_numpy()
    nonzero_slices = np.flatnonzero(identity_counts.any(axis=1))
    yield pa.record_batch(
        [*np.divmod(codes, 2**32), pairs["n"].to_numpy(), [None] * len(codes)],
        _PAIR_COUNTS_SCHEMA,
    )
    yield pa.record_batch(
        [
            nonzero_slices * _IDS_PER_SLICE,
            [None] * len(nonzero_slices),
            [None] * len(nonzero_slices),
            list(identity_counts[nonzero_slices]),
        ],
        _PAIR_COUNTS_SCHEMA,
    )


def _compute_segment_metrics(
    groups: AlignmentGroups, codes: np.ndarray, counts: np.ndarray, is_best: np.ndarray
) -> pa.RecordBatch:
    """Return each segment's contribution to the document metrics. ``codes`` must be sorted and end in a zero-count sentinel."""
    link_codes = _pack_id_pairs(*groups.links())
    indices = np.searchsorted(codes, link_codes)
    indices[codes[indices] != link_codes] = -1
    token_counts = [
        np.diff(token_offsets)
        for token_offsets in (
            groups.a_offsets[groups.offsets],
            groups.b_offsets[groups.offsets],
        )
    ]
    sums = [
        sum_per_run(values[indices], groups.offsets) for values in (is_best, counts)
    ]
    return pa.record_batch(
        [*token_counts, np.diff(groups.offsets), *sums, groups.written_out()],
        [*_METRIC_COLUMNS, "groups"],
    )


def _align_batches(
    batches: Iterator[pa.RecordBatch],
    settings: Broadcast[SimpleNamespace],
    pairs: Broadcast[dict],
) -> Iterator[pa.RecordBatch]:
    segment_cache = SegmentCache(
        settings.value, partial(_compute_segment_metrics, **pairs.value)
    )
    for chunk in rebatch_by_text_bytes(batches, _CHUNK_BYTES):
        segments, offsets = split_segments(settings.value, chunk["text"])
        metrics, row_indices = segment_cache.look_up(segments)
        sums = [
            sum_per_run(metrics[name].to_numpy()[row_indices], offsets)
            for name in _METRIC_COLUMNS
        ]
        groups = pc.binary_join(
            as_lists(metrics["groups"].take(row_indices), offsets), ";"
        )
        yield pa.record_batch(
            [chunk["doc_id"], *sums, groups], ["doc_id", *_METRIC_COLUMNS, "groups"]
        )


def _alignable_text() -> Column:
    """Return the text if it round-trips through both tokenizers, else null. B decodes its space marker as a space."""
    text = try_validate_utf8(col("text").cast("string"))
    return when(~text.contains(SPACE_MARKER), text).alias("text")


def parse_group_ids(groups: Column | str) -> Column:
    """Parse serialised ``groups`` into an array of structs with the array fields ``a_ids`` and ``b_ids``."""

    def parse_ids(group: Column, part_number: int, name: str) -> Column:
        return (
            split(split_part(group, lit("|"), lit(part_number)), ",")
            .cast("array<int>")
            .alias(name)
        )

    group_strings = array_remove(split(groups, ";"), "")
    return transform(
        group_strings,
        lambda group: struct(
            parse_ids(group, 1, "a_ids"), parse_ids(group, 2, "b_ids")
        ),
    )


class TokenAligner:
    """Aligns a byte-level BPE tokenizer (A) with a SentencePiece model (B), both loaded from paths on the driver.

    A space is prepended to A's input to match the one B adds itself. Special token strings are treated as plain text.
    A text yields no tokens if it is null or empty, or if it would not round-trip through a tokenizer because it is
    invalid UTF-8 or contains U+2581. Other texts are aligned in full, so memory grows with text length. Only
    ``doc_id`` and ``text`` are read, so other columns may have any name. Null and duplicate ids are allowed.
    """

    def __init__(
        self, spark: SparkSession, byte_level_path: str, sentencepiece_path: str
    ):
        tokenizers = load_tokenizers(byte_level_path, sentencepiece_path)
        self._settings = spark.sparkContext.broadcast(tokenizers)
        # In a linked pair one token is a suffix of the other, and at most two ids per vocabulary share the same bytes.
        self.most_pairs = 2 * (
            tokenizers.a_bytes.total_values_length
            + tokenizers.b_bytes.total_values_length
        )

    def tallies(self, docs: DataFrame) -> DataFrame:
        """Return per-task partial counts: rows of non-identical pairs, and rows with a ``slice`` of the identity count vector."""
        count_pairs = partial(_count_token_pairs, settings=self._settings)
        return docs.select(_alignable_text()).mapInArrow(
            count_pairs, from_arrow_schema(_PAIR_COUNTS_SCHEMA)
        )

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return the link count ``n`` per ``a_id`` and ``b_id``, with ``is_best`` marking the highest count for each B id.

        All pairs tied for the highest count are marked best. Duplicate rows are counted again; empty input yields no pairs.
        """
        settings = self._settings

        def sum_slices(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            total = sum(to_matrix(batch["slice"]).sum(axis=0) for batch in batches)
            a_ids = (key[0].as_py() + np.flatnonzero(total)).astype(np.int32)
            yield pa.record_batch(
                {
                    "a_id": a_ids,
                    "b_id": settings.value.twins[a_ids],
                    "n": total[total > 0],
                }
            )

        def aggregate_counts() -> DataFrame:
            partial_counts = store(self.tallies(docs))
            grouped_slices = (
                partial_counts.where(isnull("b_id"))
                .select("a_id", "slice")
                .groupBy("a_id")
            )
            irregular_counts = (
                partial_counts.where(isnotnull("b_id"))
                .groupBy("a_id", "b_id")
                .agg(F.sum("n").alias("n"))
            )
            pairs = irregular_counts.union(
                grouped_slices.applyInArrow(sum_slices, "a_id int, b_id int, n bigint")
            )
            return pairs.withColumn(
                "is_best", col("n") == F.max("n").over(Window.partitionBy("b_id"))
            )

        return store_result(docs.sparkSession, aggregate_counts)

    def align(self, docs: DataFrame, link_counts: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_best``, ``count_sum`` and ``groups`` for each input row.

        ``groups`` serialises the A ids and B ids as ``1,2|3;4|5,6``, and is empty if there are no tokens. Each group has
        one link. ``n_best`` is the number of best links and ``count_sum`` sums the counts of all links. Counts come from
        ``link_counts``, computed from ``docs`` by default; missing links count as 0. Empty input yields no rows.
        """
        pairs = self._broadcast(
            self.link_counts(docs) if link_counts is None else link_counts
        )
        metrics_schema = ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS)
        return docs.select(col("doc_id").cast("long"), _alignable_text()).mapInArrow(
            partial(_align_batches, settings=self._settings, pairs=pairs),
            f"doc_id bigint, {metrics_schema}, groups string",
        )

    def _broadcast(self, link_counts: DataFrame) -> Broadcast[dict]:
        """Collect and broadcast the link counts. Their size is bounded by the vocabularies, regardless of corpus size."""
        if link_counts.count() > self.most_pairs:
            raise ValueError(
                "these link counts hold more pairs than the two vocabularies can link"
            )
        table = link_counts.toArrow().sort_by(
            [("a_id", "ascending"), ("b_id", "ascending")]
        )
        a_ids, b_ids, counts, is_best = (
            table[name].to_numpy() for name in ("a_id", "b_id", "n", "is_best")
        )
        codes = np.append(_pack_id_pairs(a_ids, b_ids), np.iinfo(np.int64).max)
        pairs = {
            "codes": codes,
            "counts": np.append(counts, 0),
            "is_best": np.append(is_best, False),
        }
        return link_counts.sparkSession.sparkContext.broadcast(pairs)
