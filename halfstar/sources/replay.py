"""Replay retained input so that the ingestion jobs can reprocess it.

The rows are not modified. They are only restored to their original delivery format: zip files,
text files or a sequence of batches.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from halfstar.runtime import (
    estimated_bytes,
    micro_batch_bytes,
    register_pickle_by_value,
    estimate_num_tasks,
)
from halfstar.sources import files, scratch
from halfstar.sources.archives import archive_file_name
from halfstar.sources.delimited import write_numbered_lines

register_pickle_by_value(__name__)

DEFAULT_NUM_BATCHES = 3


def stage_zip_files(archives_df: DataFrame) -> str:
    """Write each archive as a file from the executors, and return the new scratch folder."""
    spark = archives_df.sparkSession
    folder = scratch.new_scratch_path(spark)
    files.make_folder(spark, folder)
    uri = files.arrow_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for archive_id, content in zip(batch["archive_id"], batch["content"]):
                with fs.open_output_stream(
                    f"{root}/{archive_file_name(archive_id.as_py())}"
                ) as file:
                    file.write(content.as_buffer())
            yield batch.select(["archive_id"])

    partitioned_df = archives_df.select("archive_id", "content").repartition(
        estimate_num_tasks(archives_df), "archive_id"
    )
    partitioned_df.mapInArrow(write_partition, "archive_id bigint").count()
    return folder


def stage_numbered_text_files(lines_df: DataFrame) -> str:
    """Write the lines to text files, prefixed with their line IDs, and return the new scratch folder."""
    spark = lines_df.sparkSession
    folder = scratch.new_scratch_path(spark)
    write_numbered_lines(lines_df, folder)
    return folder


def stage_plain_text_files(lines_df: DataFrame) -> str:
    """Write the raw lines to text files whose names sort in line order, and return the new scratch folder."""
    folder = scratch.new_scratch_path(lines_df.sparkSession)
    lines_df.orderBy("line_id").select("line").write.text(folder)
    return folder


def compute_batch_boundaries(
    df: DataFrame, column: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[int]:
    """Return approximate quantiles of ``column`` that split the rows into batches of roughly equal size."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.agg(percentile_approx(column, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    return sorted(set(boundaries or []))


def split_into_batches(
    df: DataFrame, column: str, boundaries: Sequence[int] | None = None
) -> list[DataFrame]:
    """Split all rows into consecutive ranges of ``column``. Rows with a null value go in the first batch."""
    boundaries = (
        compute_batch_boundaries(df, column) if boundaries is None else boundaries
    )
    if not boundaries:
        return [df]
    value = col(column)
    middle_batches = [
        df.filter((value > low) & (value <= high)) for low, high in pairwise(boundaries)
    ]
    return [
        df.filter(value.isNull() | (value <= boundaries[0])),
        *middle_batches,
        df.filter(value > boundaries[-1]),
    ]


def split_by_delivery_time(*dfs: DataFrame) -> list[list[DataFrame]]:
    """Split each DataFrame at the same ``delivered_ts`` boundaries, into batches of up to roughly micro-batch size."""
    largest_df = max(dfs, key=estimated_bytes)
    num_batches = max(
        DEFAULT_NUM_BATCHES,
        estimated_bytes(largest_df) // micro_batch_bytes(largest_df.sparkSession),
    )
    boundaries = compute_batch_boundaries(largest_df, "delivered_ts", num_batches)
    return [split_into_batches(df, "delivered_ts", boundaries) for df in dfs]
