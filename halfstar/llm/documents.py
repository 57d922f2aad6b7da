"""Join per-document results back to the corpus without shuffling all of its text.

A hash bitmap of the lookup table's keys is broadcast as a prefilter. Its size is bounded regardless of
the number of keys. Rows that miss the bitmap skip the shuffle, and only the rest take part in the join.
With very many keys the bitmap saturates, and the plan degrades to an ordinary join.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

ROW_KEY_TYPE = "struct<id: bigint, check: int>"

_BITMAP_WORDS = 2**21
_WORD_BITS = 64


def text_bytes(column: str = "text") -> Column:
    """Return the column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def to_valid_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, treating null as empty."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def row_key() -> Column:
    """Build a join key from the document id and a text checksum, so that null and duplicate ids are safe."""
    return struct(
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id"),
        F.hash(xxhash64("text")).alias("check"),
    )


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal of any length as a single expression, which Spark constant-folds during planning."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def _split_by_key_filter(
    rows: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key is definitely not in the first column of ``keys_df``, and possible matches."""

    def get_bit_position(value: Column) -> tuple[Column, Column]:
        hashed = xxhash64(value)
        return pmod(shiftright(hashed, 6), lit(_BITMAP_WORDS)), pmod(
            hashed, lit(_WORD_BITS)
        ).cast("int")

    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    build_word, build_bit = get_bit_position(keys_df[0])
    bit_mask = call_function("shiftleft", lit(1).cast("long"), build_bit)
    bitmap_df = keys_df.groupBy(build_word.alias(word_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )

    probe_word, probe_bit = get_bit_position(key)
    probed_df = rows.join(broadcast(bitmap_df), probe_word == col(word_col), "left")
    is_candidate = bit_get(coalesce(bits_col, lit(0)), probe_bit) == 1
    return probed_df.filter(~is_candidate).drop(word_col, bits_col), probed_df.filter(
        is_candidate
    ).drop(word_col, bits_col)


def _join_on_key(
    rows: DataFrame, key: Column, lookup_df: DataFrame, how: str
) -> DataFrame:
    key_col = unique_column_name(rows, "noted_key")
    return rows.join(
        lookup_df.toDF(key_col, *lookup_df.columns[1:]), key == col(key_col), how
    ).drop(key_col)


def prefilter_by_keys(rows: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Prefilter rows for a join, keeping those whose key is in the first column of ``keys_df`` plus false positives."""
    return _split_by_key_filter(rows, key, keys_df)[1]


def inner_join_lookup(rows: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Inner join to ``lookup_df``, which must be materialized and start with a unique key of the same type as ``key``."""
    return _join_on_key(
        prefilter_by_keys(rows, key, lookup_df), key, lookup_df, "inner"
    )


def left_join_lookup(rows: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Like ``inner_join_lookup``, but keep unmatched rows with nulls in the lookup columns."""
    unmatched_df, candidates_df = _split_by_key_filter(rows, key, lookup_df)
    null_cols = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in lookup_df.schema[1:]
    ]
    return unmatched_df.select("*", *null_cols).union(
        _join_on_key(candidates_df, key, lookup_df, "left")
    )


def without(rows: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Anti join against ``keys_df``, which must be a materialized single-column DataFrame."""
    unmatched_df, candidates_df = _split_by_key_filter(rows, key, keys_df)
    return unmatched_df.union(_join_on_key(candidates_df, key, keys_df, "left_anti"))
