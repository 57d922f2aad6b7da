"""Group rare spelling variants under much more frequent words at edit distance 1.

Two neighbouring words are identical except at the edit. The possible edit positions are therefore split
into ranges, and words that are identical outside a range form a *block*. Oversized blocks are split by
bisecting their range, which loses no pairs. Spark sorts each block by the substring in the range, and
``edit_scan`` scans the sorted list. Pairs are never shuffled: tasks emit only a count and a best neighbour per word.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    isnotnull,
    left,
    lit,
    lower,
    make_valid_utf8,
    min_by,
    octet_length,
    regexp_extract_all,
    right,
    shiftright,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from halfstar.llm.buffers import changes
from halfstar.llm.documents import to_valid_utf8
from halfstar.llm.edit_scan import SortedLists
from halfstar.operators.joins import lookup_join, stack
from halfstar.runtime import register_pickle_by_value, shuffle_partitions
from halfstar.sources.scratch import store, store_result

register_pickle_by_value(__name__)

# ASCII letters and the upper quarter of Latin-1 (U+00C0 to U+00FF).
LETTERS = r"A-Za-zÀ-ÿ"

MIN_LENGTH = 7
MIN_COUNT = 2
FORM_RATIO = 10
BLOCK_WORDS = 4096

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SCANNED_BYTES = 4 * 2**20
_NEIGHBOURS = "word string, n bigint, n_near bigint, best string, best_n bigint"


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lowercasing A-Z.

    Texts are never truncated. Null and empty texts produce no rows, and duplicate rows are not removed.
    Only ``doc_id`` (nullable) and ``text`` are read, so other column names cannot conflict.
    """
    runs = regexp_extract_all(
        to_valid_utf8(), lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    run = col("run")
    is_ascii = octet_length(run) == F.length(run)
    word = when(is_ascii, lower(run)).otherwise(
        translate(run, _CAPITALS, _CAPITALS.lower())
    )
    return docs.select("doc_id", explode(runs).alias("run")).select(
        "doc_id", word.alias("word")
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each distinct non-null ``word`` that meets the length and count thresholds, with its row count ``n``."""
    counts = occurrences.groupBy(make_valid_utf8("word").alias("word")).agg(
        count("*").alias("n")
    )
    return counts.filter((col("n") >= min_count) & (F.length("word") >= min_length))


def _blocking_key() -> Column:
    """Build the blocking key from the shorter word length ``size``, the edit range and the letters outside it."""
    prefix_and_suffix = concat(
        left("word", "low"), right("word", col("size") - col("high"))
    )
    return concat_ws(" ", "size", "low", "high", prefix_and_suffix)


def _bisect_blocks(entries: DataFrame) -> DataFrame:
    low, high = col("low"), col("high")
    middle = shiftright(low + high, 1)
    halves = array(
        *(
            struct(a.alias("low"), b.alias("high"))
            for a, b in ((low, middle), (middle, high))
        )
    )
    return entries.select("word", "n", "size", inline(halves)).filter(low < high)


def partition_into_blocks(
    vocabulary: DataFrame, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Assign the materialised vocabulary to blocks, returning one row per word and ``block``.

    A block covers the pairs whose shorter word has ``size`` letters and whose first difference is in ``[low, high)``.
    It can exceed ``block_words`` only if that range is a single position, where the alphabet size bounds it.
    """
    length = F.length("word")
    with_size = vocabulary.select(
        "word", "n", explode(array(length, length - 1)).alias("size")
    )
    to_split = with_size.withColumns({"low": lit(0), "high": col("size") + 1})
    finalised = []
    while True:
        entries = _bisect_blocks(to_split).withColumn("key", xxhash64(_blocking_key()))
        block_sizes = (
            entries.filter(col("high") - col("low") > 1).groupBy("key").count()
        )
        oversized_keys = store(
            block_sizes.filter(col("count") > block_words).select("key")
        )
        if oversized_keys.isEmpty():
            return (
                stack(*finalised, entries)
                .drop("key")
                .withColumn("block", _blocking_key())
            )
        finalised.append(lookup_join(entries, oversized_keys, "key", "left_anti"))
        to_split = store(lookup_join(entries, oversized_keys, "key", "left_semi"))


def _is_block_start(entries: pa.RecordBatch) -> np.ndarray:
    return changes(entries["block"].dictionary_encode().indices.to_numpy())


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of a few megabytes without splitting a block across batches."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered[1:]) >= _SCANNED_BYTES:
            entries = pa.concat_batches(buffered)
            if last_block_start := np.flatnonzero(_is_block_start(entries))[-1]:
                yield entries[:last_block_start]
            buffered = [entries[last_block_start:]]
    if buffered:
        yield pa.concat_batches(buffered)


def _find_neighbours_within_blocks(entries: pa.RecordBatch) -> pa.RecordBatch:
    sorted_lists = SortedLists(entries["stretch"], _is_block_start(entries))
    size, low, high = (entries[name].to_numpy() for name in ("size", "low", "high"))
    is_shorter = pc.utf8_length(entries["word"]).to_numpy() == size
    frequency_order = pc.sort_indices(
        entries, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    rank = np.argsort(frequency_order)

    n_near = np.zeros(len(entries), np.int64)
    best_rank = np.full(len(entries), len(entries) - 1)
    for query, other in sorted_lists.near_pairs(np.flatnonzero(is_shorter)):
        # Equal-length pairs are found twice. An insertion just after the range belongs to the next block, if any.
        in_next_block = (high[query] <= size[query]) & sorted_lists.extends(
            other, query
        )
        keep = np.where(is_shorter[other], query < other, ~in_next_block)
        for word, neighbour in ((query[keep], other[keep]), (other[keep], query[keep])):
            np.add.at(n_near, word, 1)
            np.minimum.at(best_rank, word, rank[neighbour])

    # One block always emits each word, so words without neighbours are retained.
    output_rows = np.flatnonzero((n_near > 0) | (is_shorter & (low == 0)))
    words = entries.select(["word", "n"])
    best = words.take(
        pa.array(frequency_order[best_rank[output_rows]], mask=n_near[output_rows] == 0)
    )
    columns = [
        *words.take(output_rows).columns,
        pa.array(n_near[output_rows]),
        *best.columns,
    ]
    return pa.record_batch(columns, ["word", "n", "n_near", "best", "best_n"])


def _find_neighbours(vocabulary: DataFrame, block_words: int) -> DataFrame:
    """Return each word's neighbour count ``n_near`` and most frequent neighbour ``best``, with its count ``best_n``."""
    num_partitions = shuffle_partitions(vocabulary.sparkSession)
    entries = partition_into_blocks(vocabulary, block_words).repartition(
        num_partitions, "block"
    )
    width = F.length("word") - col("size") + col("high") - col("low")
    with_substring = entries.withColumn(
        "stretch", substring("word", col("low") + 1, width)
    )
    block_results = with_substring.sortWithinPartitions("block", "stretch").mapInArrow(
        lambda batches: map(_find_neighbours_within_blocks, _rebatch_by_block(batches)),
        _NEIGHBOURS,
    )
    best = min_by("best", when(col("n_near") > 0, struct(-col("best_n"), "best")))
    return block_results.groupBy("word", "n").agg(
        F.sum("n_near").alias("n_near"),
        best.alias("best"),
        F.max("best_n").alias("best_n"),
    )


def _with_roots(words: DataFrame, ratio: float) -> DataFrame:
    """Add ``root`` by propagating from forms to variants, so only one word's neighbours share a join key."""

    def propagate_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
        joined = df.join(roots.toDF("form", "root"), "form", "left")
        return joined.withColumn("root", coalesce("root", "form", "word"))

    edges = words.filter(isnotnull("form"))
    intermediate_words = store(
        edges.join(edges.select(col("form").alias("word")), "word", "left_semi")
    )
    # Each hop multiplies the count by at least `ratio`, which bounds the chain length.
    max_count_ratio = (
        intermediate_words.agg(F.max("form_n") / F.min("form_n")).first()[0] or 1
    )
    roots = intermediate_words.select("word", "form")
    for _ in range(math.ceil(math.log(max_count_ratio, ratio))):
        roots = store(propagate_roots(intermediate_words, roots).select("word", "root"))
    return propagate_roots(words, roots)


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    ratio: float = FORM_RATIO,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word from ``count_words``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. ``form`` is the
    most frequent neighbour (ties go to the lexicographically smallest) if it is at least ``ratio`` times as
    frequent, and null otherwise. ``root`` is the last word in the chain of forms. Word length is unlimited.
    Only the ``word`` column is read, duplicate rows are counted, and empty input gives empty output.
    ``block_words`` affects only the partitioning, not the result.
    """
    if ratio <= 1:
        raise ValueError(
            "ratio must be above 1, or two words could be each other's form"
        )

    def compute_forms() -> DataFrame:
        neighbours = _find_neighbours(
            store(count_words(occurrences, min_length, min_count)), block_words
        )
        is_form = col("best_n") >= col("n") * ratio
        form_columns = {
            "form": when(is_form, col("best")),
            "form_n": when(is_form, col("best_n")),
        }
        return neighbours.withColumns(form_columns).drop("best", "best_n")

    words = _with_roots(store_result(occurrences.sparkSession, compute_forms), ratio)
    return words.select("word", "form", "root", "n", "n_near", "form_n")
