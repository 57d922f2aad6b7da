"""Format conversations for training using vectorized byte operations.

A turn consists of five segments: three markers, its role and its text. Their lengths and cumulative offsets
are computed for a whole Arrow batch at once, and all bytes are then scattered into one preallocated
buffer that becomes the output column. No intermediate Python strings are created.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.buffers import (
    to_binary_array,
    as_lists,
    to_struct_array,
    byte_view,
    slice_by_size,
    lengths_to_offsets,
    concat_ranges,
)
from halfstar.llm.documents import to_valid_utf8
from halfstar.operators.joins import lookup_join
from halfstar.runtime import register_pickle_by_value
from halfstar.sources.scratch import store

register_pickle_by_value(__name__)

# Conversations larger than WHOLE_BYTES are split into parts of up to PART_TURNS turns and formatted in parallel.
WHOLE_BYTES = 4 * 2**20
PART_TURNS = 256

_TURN_OVERHEAD = 64
_SCATTER_BYTES = 2**20
_DIGEST_ROWS = 4096
_DIGESTS = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def _constant_segment(
    marker: str, rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes, per-turn start offsets and per-turn lengths of a segment that is the same in every turn."""
    data = np.frombuffer(marker.encode(), np.uint8)
    return data, np.zeros(rows, np.int64), np.full(rows, len(data))


def _column_segment(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = byte_view(texts)
    return data, offsets[:-1], np.diff(offsets)


def render_conversations(
    conversations: pa.Array, turn_start: str, role_end: str, turn_end: str
) -> pa.Array:
    """Render each list of escaped turns as a struct of ``text`` and ``loss_spans`` (byte ranges)."""
    roles, texts, is_trained = pc.list_flatten(conversations).flatten()
    turn_offsets = lengths_to_offsets(pc.list_value_length(conversations).to_numpy())
    segments = [
        _constant_segment(turn_start, len(roles)),
        _column_segment(roles),
        _constant_segment(role_end, len(roles)),
    ]
    segments += [_column_segment(texts), _constant_segment(turn_end, len(roles))]

    offsets = lengths_to_offsets(
        np.column_stack([lengths for _, _, lengths in segments]).ravel()
    )
    segment_starts = offsets[:-1].reshape(-1, len(segments))
    output = np.frombuffer(pa.allocate_buffer(offsets[-1]), np.uint8)
    for (data, starts, lengths), dest_starts in zip(segments, segment_starts.T):
        for rows in slice_by_size(lengths, _SCATTER_BYTES):
            output[concat_ranges(dest_starts[rows], lengths[rows])] = data[
                concat_ranges(starts[rows], lengths[rows])
            ]

    text_offsets = offsets[turn_offsets * len(segments)]
    trained_indices = np.flatnonzero(is_trained.to_numpy(zero_copy_only=False))
    spans = (
        segment_starts[:, -2:]
        - np.repeat(text_offsets[:-1], np.diff(turn_offsets))[:, None]
    )[trained_indices]
    loss_spans = as_lists(
        to_struct_array(start=spans[:, 0], end=spans[:, 1]),
        np.searchsorted(trained_indices, turn_offsets),
    )
    return to_struct_array(
        text=to_binary_array(output, text_offsets).cast(pa.string()),
        loss_spans=loss_spans,
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders each turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    The loss mask covers the texts of ``trained_role``. The markers and ``reserved`` strings are escaped
    inside roles and texts: a backslash is inserted after their first character, and existing backslashes
    are doubled. ``unescape`` reverses both.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self):
        first_chars = {control[:1] for control in self._controls()}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self._controls()
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and first characters that never recur"
            )

    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in the text."""
        replacements = [
            ("\\", "\\\\"),
            *(
                (control, f"{control[0]}\\{control[1:]}")
                for control in self._controls()
            ),
        ]
        return reduce(
            lambda acc, replacement: replace(acc, *map(lit, replacement)),
            replacements,
            text,
        )

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to recover the original text."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def format(self, turns: DataFrame) -> DataFrame:
        """Format (``conv_id``, ``turn``, ``role``, ``text``) rows as (``conv_id``, ``part``, ``text``, ``loss_spans``).

        Turns are sorted by number (nulls last), then by role and text; duplicates are kept. A null role or text
        is treated as empty, and rows with a null ``conv_id`` are dropped. Each conversation yields one row
        with a null ``part``. An oversized one yields several rows, to be concatenated in ``part`` order.
        """
        turns_df = turns.select(
            "conv_id",
            "turn",
            to_valid_utf8("role").alias("role"),
            to_valid_utf8().alias("text"),
        )
        turns_df = turns_df.where(isnotnull("conv_id")).withColumn(
            "unnumbered", isnull("turn")
        )
        size = F.sum(
            octet_length("text").cast("long") + octet_length("role") + _TURN_OVERHEAD
        )
        oversized_ids_df = store(
            turns_df.groupBy("conv_id")
            .agg(size.alias("size"))
            .where(col("size") > WHOLE_BYTES)
            .drop("size")
        )

        sort_cols = ["unnumbered", "turn", "role", "text"]
        parts_df = lookup_join(
            turns_df, oversized_ids_df, "conv_id", "left_anti"
        ).withColumn("part", lit(None).cast("long"))
        oversized_df = lookup_join(
            turns_df, oversized_ids_df, "conv_id", "left_semi"
        ).repartitionByRange("conv_id", *sort_cols, spark_partition_id())
        part_id = monotonically_increasing_id().bitwiseAND(-PART_TURNS)
        if not oversized_ids_df.isEmpty():
            parts_df = parts_df.union(
                store(
                    oversized_df.sortWithinPartitions("conv_id", *sort_cols).withColumn(
                        "part", part_id
                    )
                )
            )

        markers = self.turn_start, self.role_end, self.turn_end

        @arrow_udf("text string, loss_spans array<struct<start: bigint, end: bigint>>")
        def render_udf(conversations: pa.Array) -> pa.Array:
            return render_conversations(conversations, *markers)

        def escape_turn(turn: Column) -> Column:
            role = self.escape(turn["role"]).alias("role")
            text = self.escape(turn["text"]).alias("text")
            return struct(
                role, text, (turn["role"] == self.trained_role).alias("trained")
            )

        grouped_df = parts_df.groupBy("conv_id", "part").agg(
            sort_array(collect_list(struct(*sort_cols))).alias("turns")
        )
        rendered_df = grouped_df.select(
            "conv_id",
            "part",
            render_udf(transform("turns", escape_turn)).alias("assembled"),
        )
        return rendered_df.select("conv_id", "part", "assembled.*")

    def read_back(self, formatted_df: DataFrame) -> DataFrame:
        """Parse the output of ``format``, adding the ``turns`` and the unescaped ``loss_text`` as columns."""
        pattern = "(?s){}(.*?){}(.*?){}".format(
            *map(re.escape, (self.turn_start, self.role_end, self.turn_end))
        )
        roles, texts = (
            regexp_extract_all("text", lit(pattern), group) for group in (1, 2)
        )
        turns = zip_with(
            roles,
            texts,
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )
        binary_text = col("text").cast("binary")
        span_texts = transform(
            "loss_spans",
            lambda span: substring(
                binary_text, span["start"] + 1, span["end"] - span["start"]
            ).cast("string"),
        )
        return formatted_df.withColumns(
            {"turns": turns, "loss_text": self.unescape(array_join(span_texts, ""))}
        )

    def audit(self, formatted_df: DataFrame) -> DataFrame:
        """Compute per-conversation counts and SHA-256 digests of the parsed output, to validate against the source.

        ``turns_sha256`` covers the role, a newline, the text and a newline for every turn. Partial digests cannot
        be merged, so the parts of an oversized conversation are streamed through a single task at the end.
        """
        lines = transform(
            "turns",
            lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
        )
        parts_df = self.read_back(formatted_df).select(
            col("conv_id").cast("long"),
            "part",
            F.size("turns").alias("n_turns"),
            array_join(lines, "").cast("binary").alias("transcript"),
            length("loss_text").alias("loss_chars"),
            col("loss_text").cast("binary"),
            length("text").alias("formatted_chars"),
        )
        sorted_parts_df = (
            parts_df.where(isnotnull("part"))
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "part")
        )
        return (
            parts_df.where(isnull("part"))
            .union(sorted_parts_df)
            .mapInArrow(_digest_batches, from_arrow_schema(_DIGESTS))
        )


def _digest_conversation(conv_id: int, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
    for part in parts:
        turns_hash.update(part["transcript"])
        loss_hash.update(part["loss_text"])
        totals = {name: total + part[name] for name, total in totals.items()}
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(*group)
        for group in groupby(parts, lambda part: part["conv_id"])
    )
    for rows in batched(digests, _DIGEST_ROWS):
        yield pa.RecordBatch.from_pylist(rows, _DIGESTS)
