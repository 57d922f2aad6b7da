"""Detect benchmark contamination in training documents using word-level suffix arrays.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it for
the suffixes of the benchmark items. A hash prefilter first discards items that cannot match the
shard; the remaining candidates are verified on the actual words. The documents are scanned once and not
shuffled. Spark writes the benchmark to the shared scratch directory in blocks of bounded size, and each
task reads one block at a time, reusing it across many shards.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    coalesce,
    col,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from halfstar.llm.buffers import (
    as_lists,
    to_struct_array,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    find_run_indices,
    rebatch_by_text_bytes,
)
from halfstar.llm.documents import ROW_KEY_TYPE, row_key, text_bytes, without
from halfstar.llm.suffix_array import (
    SuffixSearch,
    compute_match_lengths,
    build_suffix_array,
)
from halfstar.llm.window_sieve import WindowHashFilter
from halfstar.llm.words import NON_ALPHANUMERIC_BYTES, TokenizedTexts
from halfstar.runtime import register_pickle_by_value
from halfstar.sources import files
from halfstar.sources.scratch import new_scratch_path, store

register_pickle_by_value(__name__)

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

SHARD_BYTES = 2 * 2**20
BLOCK_BYTES = 8 * 2**20

# Bytes of training text processed per pass over the benchmark.
PASS_BYTES = 32 * 2**20

_ITEM_OVERHEAD = 32
_OVERLAPS = (
    f"doc {ROW_KEY_TYPE}, doc_id bigint, n_words bigint,"
    " spans array<struct<start: bigint, end: bigint>>, item_ids array<string>,"
    " longest_words bigint, longest_start bigint"
)
_LONGEST = (
    "item_id string, n_matched bigint, doc_id bigint, doc_word bigint, item_word bigint"
)
_ITEMS = pa.schema({"item_id": pa.string(), "text": pa.binary()})


def _join_with_separators(
    codes: np.ndarray, counts: np.ndarray, separators: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a separator after each text's word codes, and return the result with each text's offset in it."""
    return np.insert(
        codes.astype(np.int64), counts.cumsum(), separators
    ), lengths_to_offsets(counts + 1)


def _read_item_block(uri: str) -> pa.Table:
    filesystem, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return pq.read_table(
        path, schema=_ITEMS, filesystem=filesystem, partitioning=None, use_threads=False
    )


class _ItemBlock:
    """A block of benchmark items, tokenized into words."""

    def __init__(self, table: pa.Table):
        words = TokenizedTexts(table["text"].combine_chunks(), NON_ALPHANUMERIC_BYTES)
        self.ids = table["item_id"].combine_chunks()
        self.counts = words.counts
        self.words = words.strings().dictionary_encode()


@dataclass(frozen=True)
class _SievedBlock:
    """A block of benchmark items with a hash prefilter over their word windows."""

    items: pa.Table
    sieve: WindowHashFilter

    @classmethod
    def read(cls, uri: str, window: int) -> "_SievedBlock":
        items = _read_item_block(uri)
        words = TokenizedTexts(items["text"].combine_chunks(), NON_ALPHANUMERIC_BYTES)
        return cls(items, WindowHashFilter(words.hashes(), words.counts, window))


class _DocumentShard:
    """A shard of documents indexed by a suffix array. Matches never cross document or item boundaries."""

    def __init__(self, docs: pa.RecordBatch):
        words = TokenizedTexts(docs["text"], NON_ALPHANUMERIC_BYTES)
        encoded = words.strings().dictionary_encode()
        separators = len(encoded.dictionary) + np.arange(len(docs))
        self.text, self.doc_offsets = _join_with_separators(
            encoded.indices.to_numpy(), words.counts, separators
        )
        self.docs, self.dictionary, self.order = (
            docs,
            encoded.dictionary,
            build_suffix_array(self.text),
        )

    def _pattern(self, block: _ItemBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the items encoded with the shard's dictionary, the item index at each position, and item offsets."""
        block_codes = (
            pc.index_in(self.dictionary, block.words.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        shard_codes = np.full(len(block.words.dictionary), -1)
        shard_codes[block_codes[block_codes >= 0]] = np.flatnonzero(block_codes >= 0)
        pattern, item_offsets = _join_with_separators(
            shard_codes[block.words.indices.to_numpy()], block.counts, -1
        )
        position_to_item = np.repeat(np.arange(len(block.ids)), block.counts + 1)
        return pattern, position_to_item, item_offsets

    def _windows(
        self, block: _ItemBlock, window: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the longest match of at least a full window at each position, and the matching row and item indices."""
        pattern, position_to_item, _ = self._pattern(block)
        search = SuffixSearch(self.text, self.order, pattern)
        lengths = np.zeros(len(self.text), np.int64)
        min_lengths = np.minimum(block.counts, window)
        n_items = len(block.ids)
        pairs = [np.zeros(0, np.int64)]
        while search.depth < window and search.deepen():
            items = position_to_item[search.starts]
            is_complete = min_lengths[items] == search.depth
            low, high, items = np.unique(
                [search.low[is_complete], search.high[is_complete], items[is_complete]],
                axis=1,
            )
            positions = search.order[concat_ranges(low, high - low)]
            lengths[positions] = search.depth
            pairs.append(
                np.unique(
                    find_run_indices(positions, self.doc_offsets) * n_items
                    + np.repeat(items, high - low)
                )
            )

        # Any longer match consists of full windows, so only extend matches within the ranges they cover.
        starts, ends = _merge_match_ranges(lengths * (lengths == window))
        positions = concat_ranges(starts, ends - starts + 1)
        covered_codes = self.text[positions]
        covered_codes[lengths_to_offsets(ends - starts + 1)[1:] - 1] = -1
        lengths[positions] = np.where(
            lengths[positions] == window,
            compute_match_lengths(covered_codes, pattern),
            lengths[positions],
        )
        return lengths, *np.divmod(np.unique(np.concatenate(pairs)), n_items)

    def overlaps(self, block: _ItemBlock, window: int) -> pa.RecordBatch:
        """Return each document's matched word spans, matching item ids and longest match."""
        lengths, rows, items = self._windows(block, window)
        starts, ends = _merge_match_ranges(np.minimum(lengths, window))
        base_offsets = self.doc_offsets[find_run_indices(starts, self.doc_offsets)]
        spans = to_struct_array(start=starts - base_offsets, end=ends - base_offsets)
        size = len(lengths)
        doc_starts = self.doc_offsets[:-1]
        neg_lengths, positions = np.divmod(
            np.minimum.reduceat(np.arange(size) - lengths * size, doc_starts), size
        )
        return pa.record_batch(
            {
                "doc": self.docs["doc"],
                "doc_id": self.docs["doc_id"],
                "n_words": np.diff(self.doc_offsets) - 1,
                "spans": as_lists(spans, np.searchsorted(starts, self.doc_offsets)),
                "item_ids": as_lists(
                    block.ids.take(items),
                    np.searchsorted(rows, np.arange(len(self.docs) + 1)),
                ),
                "longest_words": -neg_lengths,
                "longest_start": pa.array(
                    positions - doc_starts, mask=neg_lengths == 0
                ),
            }
        )

    def longest(self, block: _ItemBlock) -> pa.RecordBatch:
        """Return each matching item's longest match, breaking ties by earliest position in the item, then the shard."""
        pattern, position_to_item, item_offsets = self._pattern(block)
        search = SuffixSearch(self.text, self.order, pattern)
        depth, start, low, high = np.zeros((4, len(block.ids)), np.int64)
        while search.deepen():
            items, first_indices = np.unique(
                position_to_item[search.starts], return_index=True
            )
            depth[items], start[items] = search.depth, search.starts[first_indices]
            low[items], high[items] = (
                search.low[first_indices],
                search.high[first_indices],
            )
        items = np.flatnonzero(depth)
        sizes = high[items] - low[items]
        positions = np.minimum.reduceat(
            search.order[concat_ranges(low[items], sizes)],
            lengths_to_offsets(sizes)[:-1],
        )
        doc_indices = find_run_indices(positions, self.doc_offsets)
        return pa.record_batch(
            {
                "item_id": block.ids.take(items),
                "n_matched": depth[items],
                "doc_id": self.docs["doc_id"].take(doc_indices),
                "doc_word": positions - self.doc_offsets[doc_indices],
                "item_word": start[items] - item_offsets[items],
            }
        )


def _merge_match_ranges(lengths: np.ndarray) -> np.ndarray:
    """Merge per-position match lengths into maximal covered ranges, and return their starts and ends."""
    positions = np.arange(len(lengths))
    is_covered = np.maximum.accumulate(positions + lengths) > positions
    return np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T


def _group_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Yield consecutive shard-sized batches in groups of about ``PASS_BYTES``."""
    buffered, buffered_bytes = [], 0
    for chunk in rebatch_by_text_bytes(batches, SHARD_BYTES):
        buffered.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= PASS_BYTES:
            yield buffered
            buffered, buffered_bytes = [], 0
    if buffered:
        yield buffered


def _find_overlaps(
    batches: Iterator[pa.RecordBatch], uris: list[str], window: int
) -> Iterator[pa.RecordBatch]:
    # Cache the last block so that a single-block benchmark is read only once per task.
    read_block = lru_cache(maxsize=1)(_SievedBlock.read)
    for chunks in _group_shards(batches):
        hashes = [
            TokenizedTexts(chunk["text"], NON_ALPHANUMERIC_BYTES).hashes()
            for chunk in chunks
        ]
        # Store candidate items once per pass; each shard only tracks the indices of its own candidates.
        candidates, shard_indices = _ITEMS.empty_table(), [np.zeros(0, np.int64)] * len(
            chunks
        )
        for uri in uris:
            block = read_block(uri, window)
            block_indices = [
                block.sieve.candidates(word_hashes) for word_hashes in hashes
            ]
            unique_indices = np.unique(np.concatenate(block_indices))
            shard_indices = [
                np.append(old, len(candidates) + np.searchsorted(unique_indices, new))
                for old, new in zip(shard_indices, block_indices)
            ]
            candidates = pa.concat_tables(
                [candidates, block.items.take(unique_indices)]
            )
        del hashes
        candidates = candidates.combine_chunks()
        for chunk, indices in zip(chunks, shard_indices):
            yield _DocumentShard(chunk).overlaps(
                _ItemBlock(candidates.take(indices)), window
            )
        chunks.clear()
    release_memory()


def _find_longest_matches(
    batches: Iterator[pa.RecordBatch], uris: list[str]
) -> Iterator[pa.RecordBatch]:
    for chunks in _group_shards(batches):
        shards = [
            _DocumentShard(chunk.sort_by("doc_id", null_placement="at_start"))
            for chunk in chunks
        ]
        for uri in uris:
            block = _ItemBlock(_read_item_block(uri))
            yield from (shard.longest(block) for shard in shards)


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        row_key().alias("doc"), col("doc_id").cast("long"), text_bytes().alias("text")
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of the spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        return struct(
            (acc["n"] + end - greatest(acc["end"], span["start"])).alias("n"),
            end.alias("end"),
        )

    zero = lit(0).cast("long")
    return aggregate(
        sort_array(spans), struct(zero.alias("n"), zero.alias("end")), merge_span
    )["n"]


class Benchmark:
    """Benchmark items to search for in training documents, built from a DataFrame of ``item_id`` and ``text``.

    Items without words match nothing. Rows that share an id count as one item. An item with a null id still
    matches but is omitted from ``item_ids``. Documents and items are never truncated.

    The items are written to a scratch table, so ``spark.checkpoint.dir`` must be accessible to PyArrow.
    """

    def __init__(self, items: DataFrame):
        items = items.select(
            col("item_id").cast("string"), text_bytes().alias("text")
        ).distinct()
        size = F.sum(
            length("text").cast("long")
            + coalesce(length("item_id"), lit(0))
            + _ITEM_OVERHEAD
        )
        n_blocks = math.ceil((items.agg(size).first()[0] or 1) / BLOCK_BYTES)
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        spark = items.sparkSession
        scratch_path = new_scratch_path(items.sparkSession)
        items.withColumn("block", block_id).repartition(
            n_blocks, "block"
        ).write.partitionBy("block").parquet(scratch_path)
        root = files.qualify_path(spark, scratch_path)
        self._blocks = [
            f"{root}/{name}"
            for name in files.list_names(spark, scratch_path)
            if name.startswith("block=")
        ]

    def _overlaps(self, docs: DataFrame, window: int, percent: int) -> DataFrame:
        overlaps_df = _select_keyed_texts(docs).mapInArrow(
            partial(_find_overlaps, uris=self._blocks, window=window), _OVERLAPS
        )
        item_ids = sort_array(array_distinct(array_compact("item_ids"))).alias(
            "item_ids"
        )
        hit_cols = (
            _count_covered_words(col("spans")).alias("n_hit"),
            "spans",
            item_ids,
            "longest_words",
            "longest_start",
        )
        hits_df = overlaps_df.select("doc", "doc_id", "n_words", *hit_cols)
        n_hit = col("n_hit")
        return hits_df.withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= percent * col("n_words"))
        )

    def overlaps(
        self,
        docs: DataFrame,
        window: int = WINDOW_WORDS,
        percent: int = CONTAMINATED_PERCENT,
        longest: bool = False,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit``, matched word ``spans``, ``item_ids`` and ``contaminated`` per row.

        A word is a hit if it is part of a match of ``window`` consecutive words of an item, or of an entire
        shorter item. A document is contaminated if it has hits and they make up at least ``percent`` percent of
        its words. Null and empty texts are never contaminated. Duplicate rows and null ids each get an output row,
        and empty input gives empty output. Other columns are not read, so they may have any name.

        ``longest`` adds ``longest_words`` and ``longest_start`` for the longest verbatim match with a single item
        that counts as a hit, taking the earliest on ties. They are 0 and null if there are no hits.
        """
        overlaps_df = self._overlaps(docs, window, percent).drop("doc")
        return (
            overlaps_df
            if longest
            else overlaps_df.drop("longest_words", "longest_start")
        )

    def remove(
        self,
        docs: DataFrame,
        window: int = WINDOW_WORDS,
        percent: int = CONTAMINATED_PERCENT,
    ) -> DataFrame:
        """Filter out contaminated documents."""
        return without(
            docs,
            row_key(),
            store(
                self._overlaps(docs, window, percent)
                .filter("contaminated")
                .select("doc")
            ),
        )

    def longest_matches(self, docs: DataFrame) -> DataFrame:
        """Return the longest verbatim match for each item that shares a word with the corpus.

        The match is ``n_matched`` words long and starts at zero-based word ``item_word`` of the item and ``doc_word``
        of ``doc_id``. Ties are broken by ``item_word``, then ``doc_id``, then ``doc_word``. Single-word matches
        count here, so items cannot be prefiltered: the cost scales with corpus size times benchmark size.
        """
        candidates_df = _select_keyed_texts(docs).mapInArrow(
            partial(_find_longest_matches, uris=self._blocks), _LONGEST
        )
        match = struct("n_matched", "item_word", "doc_id", "doc_word")
        best_match = min_by(
            match, struct(-col("n_matched"), "item_word", "doc_id", "doc_word")
        )
        return (
            candidates_df.groupBy("item_id")
            .agg(best_match.alias("best"))
            .select("item_id", "best.*")
        )
