"""Exact substring deduplication, based on the matches from a suffix index.

The index sorts suffixes by a short prefix only. This module fetches the context around tied suffixes
and sorts them fully, both forwards and backwards. The longest common prefixes (LCP) of neighbours in
the two orders determine exactly which windows are equal. Only document sections that contain a match
are shuffled, so row and group sizes do not grow with text length.

Passages that meet the word threshold but are too short for the index are matched by digest.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_128_digest

from halfstar.llm.buffers import (
    to_binary_array,
    as_lists,
    to_struct_array,
    byte_view,
    changes,
    slice_by_size,
    lengths_to_offsets,
    concat_ranges,
    find_run_indices,
    rebatch_by_text_bytes,
)
from halfstar.llm.documents import (
    ROW_KEY_TYPE,
    inner_join_lookup,
    row_key,
    text_bytes,
    unique_column_name,
    left_join_lookup,
)
from halfstar.llm.suffix_index import MIN_BYTES, SuffixIndex
from halfstar.llm.words import NON_ALPHANUMERIC_BYTES, WHITESPACE_BYTES, TokenizedTexts
from halfstar.operators.joins import lookup_join, null_safe_lookup_join, stack
from halfstar.runtime import register_pickle_by_value, shuffle_partitions
from halfstar.sources.replay import compute_batch_boundaries, split_into_batches
from halfstar.sources.scratch import new_scratch_path, store, store_result

register_pickle_by_value(__name__)

BATCHES = 3

# Matches are compared in groups sized as matches per shuffle partition, clamped to these bounds.
# Seeds with more matches than that are salted across groups.
GROUP_MATCHES = (256, 16_384)

_SECTION_BYTES = 2**13
_CONTEXT_BYTES = 2**19
_PLACES = f"places array<struct<doc: {ROW_KEY_TYPE}, start: int>>"
_CONTEXTS = (
    f"seed bigint, pieces bigint, before int, after int, context binary, {_PLACES}"
)
_FINDINGS = f"rule int, {_PLACES}, extent int, low int, high int, witnesses array<struct<skip: int, digest: binary>>"
_WINDOWS = f"doc {ROW_KEY_TYPE}, start int, end int, digest binary"


class RepeatThreshold(NamedTuple):
    """Minimum size of a repeat: ``min_bytes`` bytes or, if set, ``min_words`` whitespace-separated words."""

    min_bytes: int
    min_words: int | None = None


# More than 50 words, or a byte length that nearly all such passages reach.
PASSAGE = RepeatThreshold(240, 51)


def _extract_contexts(
    batches: Iterator[pa.RecordBatch], extra: int
) -> Iterator[pa.RecordBatch]:
    """Yield the context around each match, extended by ``extra`` bytes.

    Identical contexts in a chunk are merged into one row, with their positions listed in ``places``.
    """
    for batch in batches:
        data, offsets = byte_view(batch["text"])
        rows = pc.list_parent_indices(batch["matches"]).to_numpy()
        matches = pa.RecordBatch.from_struct_array(pc.list_flatten(batch["matches"]))
        position, before, after = (
            matches[name].to_numpy() for name in ("position", "before", "after")
        )
        starts = position - before
        buffer_starts = (offsets[:-1] - batch["origin"].to_numpy())[rows] + starts
        sizes = np.minimum(before + after + extra, offsets[rows + 1] - buffer_starts)
        for chunk in slice_by_size(sizes, _CONTEXT_BYTES):
            contexts = to_binary_array(
                data[concat_ranges(buffer_starts[chunk], sizes[chunk])],
                lengths_to_offsets(sizes[chunk]),
            ).dictionary_encode()
            codes = contexts.indices.to_numpy()
            order = chunk.start + np.argsort(codes, kind="stable")
            group_offsets = lengths_to_offsets(np.bincount(codes))
            occurrences = as_lists(
                to_struct_array(
                    doc=batch["doc"].take(rows[order]), start=starts[order]
                ),
                group_offsets,
            )
            first_matches = matches.select(["seed", "pieces", "before", "after"]).take(
                order[group_offsets[:-1]]
            )
            yield first_matches.append_column(
                "context", contexts.dictionary.cast(pa.binary())
            ).append_column("places", occurrences)


def _sort_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's sort rank and the LCP array (common prefix length with the previous rank)."""
    width = int(lengths.max()) + 1
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    rows[np.arange(width) >= lengths[:, None]] = 0
    order = np.lexsort([lengths, rows.view(f"S{width}").ravel()])
    rows, lengths = rows[order], lengths[order]
    differs = rows[1:] != rows[:-1]
    differs[:, -1] = True
    lcp = np.minimum(differs.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return np.argsort(order), np.insert(lcp, 0, 0)


def _rank_positions(doc_keys: pa.StructArray, offsets: np.ndarray) -> np.ndarray:
    """Dense-rank positions by document and offset. Duplicate rows have the same positions, so they share ranks."""
    sort_keys = np.array([offsets, *reversed(doc_keys.flatten())])
    order = np.lexsort(sort_keys)
    ranks = np.empty(len(offsets), np.int64)
    ranks[order] = np.cumsum(np.diff(sort_keys[:, order], prepend=0).any(axis=0))
    return ranks


def _select_repeated_windows(
    rows: np.ndarray, is_first: np.ndarray, ranks: np.ndarray, keep_first: bool
) -> np.ndarray:
    """Return the windows that count as repeats. ``rows`` must be grouped by content, then sorted by position."""
    if keep_first:
        return rows[ranks[rows] > ranks[rows[is_first]][np.cumsum(is_first) - 1]]
    return rows[~(is_first & np.roll(is_first, -1))]


class _ContextGroup:
    """Contexts ordered by first occurrence, with forward and backward suffix sorts from each match position."""

    def __init__(self, table: pa.Table, min_bytes: int):
        first_occurrences = pc.list_element(table["places"], 0).combine_chunks()
        ranks = _rank_positions(
            first_occurrences.field("doc"),
            first_occurrences.field("start").to_numpy() + table["before"].to_numpy(),
        )
        table = table.take(np.argsort(ranks))
        self._ranks = np.sort(ranks)
        self._places = table["places"]
        self._is_split = table["pieces"].to_numpy() > 1
        self._data, self._offsets = data, offsets = byte_view(
            table["context"].combine_chunks()
        )
        # The windows that selected this suffix start between ``_least_lead`` and ``_before`` bytes before it.
        self._before = table["before"].to_numpy()
        self._least_lead = min_bytes - table["after"].to_numpy()
        self._anchors, self._after = (
            offsets[:-1] + self._before,
            np.diff(offsets) - self._before,
        )
        self._forward = _sort_suffixes(data, self._anchors, self._after)
        self._backward = _sort_suffixes(
            data[::-1], len(data) - self._anchors, self._before
        )

    def _equal_windows(self, lead: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Group contexts by their ``width``-byte window that starts ``lead`` bytes before the anchor.

        Return the indices of the contexts that have this window, and a mask of the first row in each group.
        """
        (forward_rank, forward_lcp), (backward_rank, backward_lcp) = (
            self._forward,
            self._backward,
        )
        rows = np.flatnonzero(
            (self._before >= lead)
            & (self._least_lead <= lead)
            & (self._after >= width - lead)
        )
        prefix_ids = np.cumsum(backward_lcp < lead)[backward_rank[rows]]
        suffix_ids = np.cumsum(forward_lcp < width - lead)[forward_rank[rows]]
        base = len(self._before) + 1
        window_ids, rows = np.divmod(
            np.sort((prefix_ids * base + suffix_ids) * base + rows), base
        )
        return rows, changes(window_ids)

    def findings(self, rule: int, width: int, keep_first: bool) -> pa.Table:
        """Return the byte range covered by repeated windows in each context.

        The range is ``low`` to ``high`` for the first occurrence, and 0 to ``extent`` for the others.
        A salted seed spans several groups, so each of its distinct windows also emits a digest in
        ``witnesses`` for comparison across groups.
        """
        before = self._before
        sizes = np.diff(self._offsets)
        extent = np.where(
            sizes >= width, np.minimum(sizes, before - self._least_lead + width), 0
        )
        has_duplicate = pc.list_value_length(self._places).to_numpy() > 1
        is_fully_repeated = has_duplicate & (not keep_first)
        low = np.where(is_fully_repeated, 0, sizes)
        high = np.where(is_fully_repeated, extent, 0)
        needs_digest = np.zeros(len(self._data), bool)
        for lead in range(int(before.max()) + 1):
            rows, is_first = self._equal_windows(lead, width)
            repeated = _select_repeated_windows(rows, is_first, self._ranks, keep_first)
            low[repeated] = np.minimum(low[repeated], before[repeated] - lead)
            high[repeated] = np.maximum(high[repeated], before[repeated] - lead + width)
            needs_digest[
                self._anchors[rows[is_first & self._is_split[rows]]] - lead
            ] = True

        starts = np.flatnonzero(needs_digest)
        text = memoryview(self._data)
        digest_offsets = np.searchsorted(starts, self._offsets)
        window_digests = to_struct_array(
            skip=(
                starts - np.repeat(self._offsets[:-1], np.diff(digest_offsets))
            ).astype(np.int32),
            digest=pa.array(
                (xxh3_128_digest(text[start : start + width]) for start in starts),
                pa.binary(),
                size=len(starts),
            ),
        )
        rule_ids, extent, low, high = np.array(
            [np.full(len(sizes), rule), extent, low, high], np.int32
        )
        columns = {
            "rule": rule_ids,
            "places": self._places,
            "extent": extent,
            "low": low,
            "high": high,
        }
        may_have_repeats = (low < high) | has_duplicate | self._is_split
        return pa.table(
            columns | {"witnesses": as_lists(window_digests, digest_offsets)}
        ).filter(may_have_repeats)


def _find_word_windows(texts: pa.Array, min_words: int, min_bytes: int) -> np.ndarray:
    """Return the start and end offsets of all windows of ``min_words`` words shorter than ``min_bytes``.

    Each window is also returned without the punctuation, and any text it attaches, on its first and
    last words, such as enclosing brackets.
    """
    words = TokenizedTexts(texts, WHITESPACE_BYTES)
    starts, ends = words.byte_ranges()
    first_words = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - min_words + 1, 0)
    )
    first_words = first_words[
        starts[first_words + min_words - 1] - ends[first_words] < min_bytes
    ]
    last_words = first_words + min_words - 1
    untrimmed = np.array([starts[first_words], ends[last_words]])

    token_starts, token_ends = TokenizedTexts(
        texts, NON_ALPHANUMERIC_BYTES
    ).byte_ranges()
    trimmed_starts = np.append(0, token_starts)[
        np.searchsorted(token_starts, ends[first_words])
    ]
    trimmed_ends = np.append(token_ends, ends[-1:])[
        np.searchsorted(token_ends, starts[last_words], "right")
    ]
    trimmed = np.array(
        [
            np.maximum(untrimmed[0], trimmed_starts),
            np.minimum(untrimmed[1], trimmed_ends),
        ]
    )
    windows = np.hstack(
        [
            untrimmed,
            trimmed[:, (trimmed != untrimmed).any(axis=0) & (trimmed[0] < trimmed[1])],
        ]
    )
    return windows[:, windows[1] - windows[0] < min_bytes]


def _digest_windows(
    batches: Iterator[pa.RecordBatch], rule: RepeatThreshold, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """For each chunk, yield its local repeats with a null ``digest``, then the first window for each digest."""
    for chunk in rebatch_by_text_bytes(batches, _CONTEXT_BYTES):
        data, offsets = byte_view(chunk["text"])
        windows, text = _find_word_windows(
            chunk["text"], rule.min_words, rule.min_bytes
        ), memoryview(data)
        rows = find_run_indices(windows[0], offsets)
        digests = pa.array(
            (xxh3_128_digest(text[start:end]) for start, end in zip(*windows)),
            pa.binary(),
        )
        starts, ends = (windows - offsets[rows]).astype(np.int32)
        window_batch = pa.record_batch(
            {"doc": chunk["doc"].take(rows), "start": starts, "end": ends}
        )

        digest_ids = digests.dictionary_encode().indices.to_numpy()
        ranks = _rank_positions(window_batch["doc"], starts)
        order = np.lexsort([ranks, digest_ids])
        is_first = changes(digest_ids[order])
        local_repeats = window_batch.take(
            _select_repeated_windows(order, is_first, ranks, keep_first)
        )
        yield local_repeats.append_column(
            "digest", pa.nulls(len(local_repeats), pa.binary())
        )
        yield window_batch.append_column("digest", digests).take(order[is_first])


def _occurrence_aggregates() -> dict[str, Column]:
    """Return the per-digest aggregates: the window count ``n`` and the ``first`` position."""
    return {"n": count("*"), "first": F.min(struct("doc", "start"))}


def _find_short_repeats(
    docs: DataFrame, rule: RepeatThreshold, keep_first: bool
) -> DataFrame:
    """Return ``doc``, ``start`` and ``end`` for repeats of ``rule.min_words`` words shorter than ``rule.min_bytes``."""
    texts = docs.select(row_key().alias("doc"), text_bytes().alias("text"))
    windows = store(
        texts.mapInArrow(
            partial(_digest_windows, rule=rule, keep_first=keep_first), _WINDOWS
        )
    )
    local_repeats = windows.filter(isnull("digest"))
    hashed_windows = windows.filter(isnotnull("digest"))
    digest_stats = hashed_windows.groupBy("digest").agg(
        *(agg.alias(name) for name, agg in _occurrence_aggregates().items())
    )
    duplicate_digests = store(
        digest_stats.filter(col("n") > 1).select("digest", "first.*")
    )
    repeats = null_safe_lookup_join(
        hashed_windows, duplicate_digests.select("digest"), ["digest"], "left_semi"
    )
    if keep_first:
        repeats = repeats.join(
            duplicate_digests, duplicate_digests.columns, "left_anti"
        )
    return stack(local_repeats, repeats).drop("digest")


def _merge_spans(spans: DataFrame, rule_names: Sequence[str]) -> DataFrame:
    window_spec = Window.partitionBy("doc", "rule").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = spans.repartition("doc").withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    with_run_ids = with_run_starts.withColumn(
        "run", count_if("opens").over(window_spec)
    )
    merged = with_run_ids.groupBy("doc", "rule", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    spans_by_rule = [
        when(col("rule") == rule_id, struct("start", "end"))
        for rule_id in range(len(rule_names))
    ]
    return (
        merged.groupBy("doc")
        .agg(*(sort_array(collect_list(span)) for span in spans_by_rule))
        .toDF("doc", *rule_names)
    )


def _extract_matched_sections(
    docs: DataFrame, matches: DataFrame, margin: int
) -> DataFrame:
    """Return each ``doc`` section that has ``matches``. Its ``text`` includes margins and starts at byte ``origin``."""
    join_key = struct("doc", "section")
    match = struct("seed", "pieces", "position", "before", "after")
    with_section = matches.withColumn(
        "section", (col("position") / _SECTION_BYTES).cast("int")
    )
    matches_by_section = store(
        with_section.groupBy(join_key.alias("key")).agg(
            sort_array(collect_set(match)).alias("matches")
        )
    )

    texts = docs.select(row_key().alias("doc"), text_bytes().alias("text"))
    section_ids = explode(
        sequence(lit(0), (length("text") / _SECTION_BYTES).cast("int"))
    )
    origin = greatest(col("section") * _SECTION_BYTES - margin, lit(0))
    section_columns = {
        "origin": origin,
        "text": substring("text", origin + 1, _SECTION_BYTES + 2 * margin),
    }
    return inner_join_lookup(
        texts.withColumn("section", section_ids).withColumns(section_columns),
        join_key,
        matches_by_section,
    )


def _find_long_repeats(
    index: SuffixIndex, docs: DataFrame, widths: Sequence[int], keep_first: bool
) -> DataFrame:
    """Return ``doc``, ``start`` and ``end`` of the ranges covering repeats, per ``rule`` (an index into ``widths``)."""
    matches = index.matches()
    min_bytes = index.min_bytes
    n_matches = matches.count()
    group_size = int(
        np.clip(n_matches // shuffle_partitions(index.spark), *GROUP_MATCHES)
    )
    salt_counts = matches.groupBy("seed").agg(
        ceil(count("*") / group_size).alias("pieces")
    )
    matches = lookup_join(
        matches, store(salt_counts.filter(col("pieces") > 1)), "seed"
    ).fillna({"pieces": 1})

    def compare_contexts(contexts: pa.Table) -> pa.Table:
        group = _ContextGroup(contexts, min_bytes)
        return pa.concat_tables(
            group.findings(rule, width, keep_first) for rule, width in enumerate(widths)
        )

    sections = _extract_matched_sections(docs, matches, index.max_bytes)
    contexts = sections.mapInArrow(
        partial(_extract_contexts, extra=max(widths) - min_bytes), _CONTEXTS
    )
    if keep_first:
        contexts = contexts.withColumn("places", sort_array("places"))
    first_occurrence = col("places")[0]
    salt = pmod(xxhash64(first_occurrence), col("pieces"))
    group_id = pmod(
        xxhash64("seed", salt), lit(4 * math.ceil(n_matches / group_size) + 1)
    )
    findings = store(
        contexts.withColumn("group", group_id)
        .groupBy("group")
        .applyInArrow(compare_contexts, _FINDINGS)
    )

    occurrence = col("place")
    width = lit(list(widths))[col("rule")]
    is_first = occurrence == col("first")
    low = when(is_first, col("low")).otherwise(0)
    high = when(is_first, col("high")).otherwise(col("extent"))
    within_groups = findings.select(
        "*", first_occurrence.alias("first"), explode("places").alias("place")
    ).select(
        "rule",
        "place.doc",
        (occurrence["start"] + low).alias("start"),
        (occurrence["start"] + high).alias("end"),
    )
    window_digests = findings.select(
        "rule", first_occurrence.alias("place"), inline("witnesses")
    )
    window_digests = window_digests.select(
        "rule",
        "digest",
        "place.doc",
        (occurrence["start"] + col("skip")).alias("start"),
    )
    # Each group emits a digest at most once, so partitioning by digest is not skewed.
    digest_stats = {
        name: agg.over(Window.partitionBy("digest"))
        for name, agg in _occurrence_aggregates().items()
    }
    is_repeat = struct("doc", "start") > col("first") if keep_first else col("n") > 1
    with_stats = window_digests.withColumns(
        {"end": col("start") + width, **digest_stats}
    )
    across_groups = with_stats.filter(is_repeat).select(within_groups.columns)
    periodic = index.periodic_stretches().withColumn(
        "rule", explode(lit(list(range(len(widths)))))
    )
    if keep_first:
        periodic = periodic.withColumn("start", col("start") + col("period"))
    return stack(
        within_groups.filter("start < end"), across_groups, periodic.drop("period")
    )


def find_repeated_spans(
    index: SuffixIndex,
    docs: DataFrame,
    rules: Mapping[str, RepeatThreshold] | None = None,
    keep_first: bool = False,
) -> DataFrame:
    """Return the maximal repeated byte ranges of each ``doc`` that has repeats, with one column per named rule.

    ``docs`` must be the full set of indexed documents. The default rule is named ``spans`` and uses the
    index's ``min_bytes``. Rules must have distinct ``min_bytes`` values.
    """
    rules = rules or {"spans": RepeatThreshold(index.min_bytes)}
    widths = [rule.min_bytes for rule in rules.values()]
    if (
        len(set(widths)) < len(widths)
        or min(widths) < index.min_bytes
        or max(widths) > index.max_bytes
    ):
        raise ValueError(
            f"the rules need different lengths from {index.min_bytes} to {index.max_bytes} bytes"
        )
    short_repeats = [
        _find_short_repeats(docs, rule, keep_first).withColumn("rule", lit(rule_id))
        for rule_id, rule in enumerate(rules.values())
        if rule.min_words
    ]
    return _merge_spans(
        stack(_find_long_repeats(index, docs, widths, keep_first), *short_repeats),
        list(rules),
    )


def _find_spans(
    docs: DataFrame,
    rules: Mapping[str, RepeatThreshold],
    batches: int,
    keep_first: bool,
) -> DataFrame:
    def compute_spans() -> DataFrame:
        widths = [rule.min_bytes for rule in rules.values()]
        index = SuffixIndex(
            docs.sparkSession,
            new_scratch_path(docs.sparkSession),
            min(widths),
            max_bytes=max(widths),
        )
        for batch in split_into_batches(
            docs, "doc_id", compute_batch_boundaries(docs, "doc_id", batches)
        ):
            index.add(batch)
        return find_repeated_spans(index, docs, rules, keep_first)

    return store_result(docs.sparkSession, compute_spans)


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside all spans, as a string that may not be valid UTF-8."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(content))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "")


def _snap_to_character_boundary(
    content: Column, offset: Column, direction: int
) -> Column:
    """Move ``offset`` in ``direction`` to the nearest UTF-8 character boundary."""
    candidates = [offset + direction * step for step in range(4)]
    return coalesce(
        *(
            when(~substring(content, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
            for pos in candidates
        ),
        offset,
    )


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    batches: int = BATCHES,
    also: Mapping[str, RepeatThreshold] | None = None,
    keep_first: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, repeated byte ranges (``spans``) and remaining bytes (``kept``).

    A byte is repeated if it lies in a substring of ``min_bytes`` bytes that also occurs at another
    position, in the same document or any other. All occurrences count, so duplicate rows are repeats of
    each other. With ``keep_first``, the occurrence with the lowest id and offset is excluded, and
    duplicate rows are treated as one. ``also`` maps column names to additional rules, which are
    evaluated against the same index.

    Texts of any length are searched in full. Null, empty and too-short texts have no spans, and ids may
    be null or non-unique. Other columns are not read, and empty input gives empty output. Documents are
    added to a new index in ``batches`` id ranges, which does not affect the result.
    """
    spans_by_doc = _find_spans(
        docs, {"spans": RepeatThreshold(min_bytes), **(also or {})}, batches, keep_first
    )
    with_spans = left_join_lookup(
        docs.select("doc_id", "text"), row_key(), spans_by_doc
    )
    content, spans = col("content"), col("spans")
    return with_spans.withColumn("content", text_bytes()).select(
        "doc_id",
        length(content).cast("long").alias("n_bytes"),
        coalesce(spans, array()).alias("spans"),
        when(spans.isNull(), content)
        .otherwise(_remove_spans(content, spans).cast("binary"))
        .alias("kept"),
        *(coalesce(name, array()).alias(name) for name in also or ()),
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    batches: int = BATCHES,
    min_words: int | None = None,
    keep_first: bool = False,
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, and update ``n_chars`` if present.

    With ``min_words``, repeats of that many whitespace-separated words are removed even if shorter than
    ``min_bytes``. Partially repeated multi-byte characters are preserved. Documents that become empty
    are dropped; those that were already null or empty pass through unchanged. Other columns are
    preserved regardless of their names.
    """
    spans_col = unique_column_name(docs, "spans")
    content_col = unique_column_name(docs, "content")
    with_spans = left_join_lookup(
        docs,
        row_key(),
        _find_spans(
            docs,
            {spans_col: RepeatThreshold(min_bytes, min_words)},
            batches,
            keep_first,
        ),
    )
    aligned_spans = transform(
        spans_col,
        lambda span: struct(
            _snap_to_character_boundary(col(content_col), span["start"], 1).alias(
                "start"
            ),
            _snap_to_character_boundary(col(content_col), span["end"], -1).alias("end"),
        ),
    )
    with_aligned_spans = with_spans.withColumn(content_col, text_bytes()).withColumn(
        spans_col, F.filter(aligned_spans, lambda span: span["start"] < span["end"])
    )
    has_no_repeats = isnull(spans_col)
    deduplicated = with_aligned_spans.withColumn(
        "text",
        when(has_no_repeats, col("text")).otherwise(
            _remove_spans(col(content_col), col(spans_col))
        ),
    )
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        deduplicated = deduplicated.withColumn(
            "n_chars", when(has_no_repeats, col("n_chars")).otherwise(n_chars)
        )
    first_span = get(spans_col, 0)
    is_fully_removed = (first_span["start"] == 0) & (
        first_span["end"] == length(content_col)
    )
    return deduplicated.filter(~coalesce(is_fully_removed, lit(False))).drop(
        spans_col, content_col
    )
