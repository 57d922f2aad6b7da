"""An incremental suffix index over a corpus, stored as a logarithmic number of suffix arrays.

Each new batch of documents gets its own suffix array, which is merge-scanned against the existing
levels for suffixes with the same prefix. Levels with equal batch counts are then merged, like carries in
a binary counter (Bentley and Saxe, 1980), so n batches occupy at most log2(n) + 1 levels and no
suffix is rewritten more than that many times.

The arrays are sparse (Grabowski and Raniszewski, "Sampling the Suffix Array with Minimizers", 2015).
Every window of ``min_bytes`` selects one suffix based only on its content, so equal windows select equal
suffixes and no repeat is missed, while the index stays a fraction of the text's size. Each level is a
Parquet table bucketed and sorted by suffix prefix, so scans and merges need no shuffle.

In periodic text, such as a long run of one character, nearly every window would select a different suffix.
Such a range is recorded once as periodic, and only the suffixes at its ends are indexed.
"""

import contextlib
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from halfstar.llm.buffers import (
    to_binary_array,
    byte_view,
    changes,
    sliding_uint64,
    find_run_indices,
    rebatch_by_text_bytes,
)
from halfstar.llm.documents import ROW_KEY_TYPE, row_key, text_bytes
from halfstar.llm.words import GOLDEN_GAMMA
from halfstar.operators.joins import stack
from halfstar.runtime import register_pickle_by_value, shuffle_partitions
from halfstar.sources import files, scratch
from halfstar.sources.outputs import NumberedFolders, OutputFolder, publishing
from halfstar.sources.tables import create_small_table

register_pickle_by_value(__name__)

MIN_BYTES = 400

# A suffix starts at ``position``. The windows that selected it span ``before`` bytes back and ``after`` bytes forward.
_PLACE = f"doc {ROW_KEY_TYPE}, position int, before int, after int"
_PLACE_COLUMNS = ("doc", "position", "before", "after")
_LEVEL = f"prefix binary, {_PLACE}"
_RUNS = f"{_LEVEL}, period int, periodic_end int, leads boolean, tied boolean"
_MATCHES = f"seed bigint, {_PLACE}"
_STRETCHES = f"doc {ROW_KEY_TYPE}, start int, end int, period int"

_PREFIX_BYTES = 48
_SAMPLED_BYTES = 2**18
_SORTED_SUFFIXES = 2**17


def _equals_previous_range(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Return whether each range has the same bytes as the previous one, comparing only where ``is_candidate``."""
    candidates = 1 + np.flatnonzero(is_candidate & (np.diff(starts) == np.diff(ends)))
    periods = starts[candidates] - starts[candidates - 1]
    is_repeat = np.zeros(len(starts), bool)
    for period in np.unique(periods):
        indices = candidates[periods == period]
        mismatches = period + np.flatnonzero(data[period:] != data[:-period])
        is_repeat[indices] = np.searchsorted(
            mismatches, starts[indices]
        ) == np.searchsorted(mismatches, ends[indices])
    return is_repeat


def _sample(chunk: pa.RecordBatch, min_bytes: int, max_bytes: int) -> pa.RecordBatch:
    """Sample suffixes by minimizer: each window selects the leftmost suffix whose leading bytes hash lowest.

    Text that repeats with ``period`` from a suffix's first window up to ``periodic_end`` yields no further suffixes.
    """
    data, offsets = byte_view(chunk["text"])
    prefix_len = min(_PREFIX_BYTES, (min_bytes + 1) // 2)
    padded = np.concatenate([data, np.zeros(min_bytes, np.uint8)])
    hashes = (sliding_uint64(padded) << 8 * max(0, 8 - prefix_len)) * GOLDEN_GAMMA
    minimizers = (hashes & np.uint64(0xFFFFFFFF << 32)) | np.arange(
        len(padded), dtype=np.uint64
    )
    span = 1
    num_candidates = min_bytes - prefix_len + 1
    while step := min(span, num_candidates - span):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step

    is_run_start = changes(minimizers[: len(data) + 1])
    is_run_start[offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    rows = find_run_indices(run_offsets[:-1], offsets)
    ends = np.minimum(run_offsets[1:] - 1 + min_bytes, offsets[rows + 1])
    has_full_window = ends - run_offsets[:-1] >= min_bytes
    starts = run_offsets[:-1][has_full_window]
    ends = ends[has_full_window]
    rows = rows[has_full_window]
    positions = minimizers[starts].astype(np.uint32).astype(np.int64)
    max_ends = ends + max_bytes - min_bytes
    is_candidate = (
        (np.diff(rows) == 0)
        & (np.diff(hashes[positions]) == 0)
        & (max_ends <= offsets[rows + 1])[1:]
    )
    is_repeat = _equals_previous_range(data, starts, max_ends, is_candidate)
    first = np.flatnonzero(~is_repeat)
    last = np.flatnonzero(~np.roll(is_repeat, -1))
    doc_starts = offsets[rows[first]]
    int_columns = {
        "position": positions[first] - doc_starts,
        "before": positions[first] - starts[first],
        "after": ends[first] - positions[first],
        "period": starts[np.minimum(first + 1, last)] - starts[first],
        "periodic_end": max_ends[last] - doc_starts,
    }
    prefixes = to_binary_array(
        sliding_window_view(padded, prefix_len)[positions[first]].ravel(),
        prefix_len * np.arange(len(first) + 1),
    )
    int32_columns = {
        name: values.astype(np.int32) for name, values in int_columns.items()
    }
    return pa.record_batch(
        {"prefix": prefixes, "doc": chunk["doc"].take(rows[first]), **int32_columns}
    )


def _build_sorted_run(samples: list[pa.RecordBatch]) -> pa.RecordBatch:
    run = pa.concat_batches(samples).sort_by("prefix")
    same_prefix = pc.equal(run["prefix"][1:], run["prefix"][:-1]).to_numpy(
        zero_copy_only=False
    )
    equals_prev = np.insert(same_prefix, 0, False)
    equals_next = np.append(same_prefix, False)
    run = run.set_column(0, "prefix", run["prefix"].cast(pa.binary()))
    return run.append_column("leads", pa.array(~equals_prev)).append_column(
        "tied", pa.array(equals_prev | equals_next)
    )


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], min_bytes: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a task's suffixes in sorted runs. ``tied`` flags duplicate prefixes, ``leads`` one row per prefix."""
    samples, count = [], 0
    for chunk in rebatch_by_text_bytes(batches, _SAMPLED_BYTES):
        samples.append(_sample(chunk, min_bytes, max_bytes))
        count += len(samples[-1])
        if count >= _SORTED_SUFFIXES:
            yield from pa.table(_build_sorted_run(samples)).to_batches(
                2 * _SORTED_SUFFIXES
            )
            samples, count = [], 0
    if count:
        yield _build_sorted_run(samples)


def get_level_ranges(batches: int) -> list[range]:
    """Return the range of batch numbers in each level, oldest first, after ``batches`` batches have been added."""
    sizes = [
        2**bit for bit in reversed(range(batches.bit_length())) if batches >> bit & 1
    ]
    return [
        range(batches - batches % (2 * size), batches - batches % size)
        for size in sizes
    ]


@contextlib.contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, as Spark reads bucketing only from the catalog. Dropping it keeps the files."""
    name = f"halfstar_suffixes_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class SuffixIndex:
    """A suffix index stored in a shared folder. Batches are added atomically, by one writer at a time.

    It finds repeated windows of any length from ``min_bytes`` to ``max_bytes``, which defaults to ``min_bytes``.
    Reopen it with the same lengths and ``buckets``. ``buckets`` defaults to the number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_bytes: int = MIN_BYTES,
        buckets: int | None = None,
        max_bytes: int = 0,
    ):
        if min_bytes < 1:
            raise ValueError("min_bytes must be positive")
        self.spark = spark
        self.min_bytes = min_bytes
        self.max_bytes = max(min_bytes, max_bytes)
        self.buckets = buckets or shuffle_partitions(spark)
        path = OutputFolder(
            spark,
            folder,
            min_bytes=min_bytes,
            max_bytes=self.max_bytes,
            buckets=self.buckets,
        ).path
        self._batches = NumberedFolders(spark, path, "batch")
        self._own_batches: set[int] = set()

    def levels(self) -> list[range]:
        """Return the range of batch numbers in each current level."""
        return get_level_ranges(self._batches.next_number())

    def add(self, docs: DataFrame) -> None:
        """Index the next batch, recording matches within it and against all earlier batches."""
        batch_id = self._batches.next_number()
        existing_levels = {
            level: self._read(self._path(level[-1], "level"))
            for level in get_level_ranges(batch_id)
        }
        levels_to_merge = [
            level
            for level in existing_levels
            if level not in get_level_ranges(batch_id + 1)
        ]
        texts = docs.select(row_key().alias("doc"), text_bytes().alias("text"))
        build_runs = partial(
            _build_sorted_runs, min_bytes=self.min_bytes, max_bytes=self.max_bytes
        )

        with scratch.scope(self.spark), publishing(
            self.spark, self._batches.folder(batch_id)
        ) as staging_dir:
            runs = scratch.store(texts.mapInArrow(build_runs, _RUNS))
            periodic_ranges = runs.filter("period > 0").selectExpr(
                "doc", "position - before", "periodic_end", "period"
            )
            periodic_ranges.toDF("doc", "start", "end", "period").write.parquet(
                files.join(staging_dir, "periodic")
            )
            runs = runs.drop("period", "periodic_end")
            # Ties within a run are already matches, so a frequent passage shuffles only one row per run to its bucket.
            representatives = (
                runs.filter("leads")
                .drop("leads", "tied")
                .repartition(self.buckets, "prefix")
            )
            new_level = self._write(
                representatives,
                (
                    scratch.new_scratch_path(self.spark)
                    if levels_to_merge
                    else files.join(staging_dir, "level")
                ),
            )
            matches = stack(
                runs.filter("tied"), merge_scan(new_level, *existing_levels.values())
            )
            hashed_matches = matches.select(
                xxhash64("prefix").alias("seed"), *_PLACE_COLUMNS
            )
            hashed_matches.write.parquet(files.join(staging_dir, "matches"))
            if levels_to_merge:
                self._write(
                    merge_levels(
                        new_level,
                        *(existing_levels[level] for level in levels_to_merge),
                    ),
                    files.join(staging_dir, "level"),
                )

        self._own_batches.add(batch_id)
        for last_batch_id in self._own_batches.intersection(
            level[-1] for level in levels_to_merge
        ):
            fs, hadoop_path = files.resolve_hadoop_path(
                self.spark, self._path(last_batch_id, "level")
            )
            fs.delete(hadoop_path, True)

    def matches(self) -> DataFrame:
        """Return each indexed suffix that shares its prefix with another, at least once. ``seed`` hashes the prefix."""
        return self._of_all_batches("matches", _MATCHES)

    def periodic_stretches(self) -> DataFrame:
        """Return the ``start`` to ``end`` ranges of each ``doc`` where every window repeats after ``period`` bytes."""
        return self._of_all_batches("periodic", _STRETCHES)

    def _of_all_batches(self, name: str, schema: str) -> DataFrame:
        folders = [self._path(batch_id, name) for batch_id in self._batches.numbers()]
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_small_table(self.spark, [], schema)
        )

    def _path(self, batch_id: int, name: str) -> str:
        return files.join(self._batches.folder(batch_id), name)

    def _write(self, suffixes: DataFrame, path: str) -> DataFrame:
        with _temporary_table_name(self.spark) as name:
            writer = (
                suffixes.write.format("parquet")
                .bucketBy(self.buckets, "prefix")
                .sortBy("prefix")
            )
            writer.options(path=self._absolute(path), compression="zstd").saveAsTable(
                name
            )
        return self._read(path)

    def _read(self, path: str) -> DataFrame:
        bucket_spec = (
            f"CLUSTERED BY (prefix) SORTED BY (prefix) INTO {self.buckets} BUCKETS"
        )
        with _temporary_table_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({_LEVEL}) USING parquet {bucket_spec} LOCATION ?",
                [self._absolute(path)],
            )
            return self.spark.table(name)

    def _absolute(self, path: str) -> str:
        fs, hadoop_path = files.resolve_hadoop_path(self.spark, path)
        return fs.makeQualified(hadoop_path).toString()


def _union_levels(*levels: DataFrame) -> DataFrame:
    """Union the levels, tagging each row with its ``level``. Aliasing ``prefix`` to ``key`` preserves bucketing."""
    return stack(
        *(
            df.selectExpr("prefix AS key", f"{i} AS level", *_PLACE_COLUMNS)
            for i, df in enumerate(levels)
        )
    )


def merge_scan(new_level: DataFrame, *levels: DataFrame) -> DataFrame:
    """Scan the sorted arrays together, bucket by bucket, and return both sides of every match with a new suffix."""
    prefix_window = Window.partitionBy("key")
    is_match = (F.count("*").over(prefix_window) > 1) & (
        F.min("level").over(prefix_window) == 0
    )
    flagged = _union_levels(new_level, *levels).withColumn("matched", is_match)
    return flagged.filter("matched").selectExpr("key AS prefix", *_PLACE_COLUMNS)


def merge_levels(*levels: DataFrame) -> DataFrame:
    """Merge levels and deduplicate by prefix. Matches are already recorded, so one suffix per prefix is enough."""
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy("doc", "position")
    )
    merged = _union_levels(*levels).withColumn("place", row_number)
    return merged.filter(col("place") == 1).selectExpr("key AS prefix", *_PLACE_COLUMNS)
