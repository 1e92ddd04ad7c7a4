"""Read and write CSV files as numbered lines.

Files are read as plain text because the quarantine must include the blank and malformed lines that
a CSV reader would skip. Large files are read as parallel input splits.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from gaugeworks.operators.frames import cached
from gaugeworks.operators.joins import join_side

# Longer files are written in multiple parts to spread the write across tasks.
LINES_PER_PART = 250_000
_PART_PATH_PATTERN = r"/first_line=(\d+)/[^/]+$"


def scan_lines(reader: DataFrameReader | DataStreamReader, location: str) -> DataFrame:
    """Return ``file``, ``first_line``, ``split`` and ``line`` for each LF- or CRLF-terminated line.

    A large file may be stored in parts, as ``FILE/first_line=N/ANY_NAME``, read as one ``FILE``.
    """
    text_df = reader.text(location, lineSep="\n", recursiveFileLookup=True)
    value = col("value")
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    path = col("_metadata.file_path")
    first_line = regexp_extract(path, _PART_PATH_PATTERN, 1).try_cast("bigint")
    return text_df.select(
        regexp_replace(path, _PART_PATH_PATTERN, "").alias("file"),
        coalesce(first_line, lit(1)).alias("first_line"),
        col("_metadata.file_block_start").alias("split"),
        line.alias("line"),
    )


@contextmanager
def numbered_lines(
    scanned: DataFrame, prepare: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Yield the output of ``scan_lines`` with a 1-based ``line_no`` per file.

    Only one row per split is sorted, never the lines themselves. The lines are cached until the
    context exits because a second scan might split the files differently. ``prepare`` is a
    row-wise transformation applied before caching, so it runs only once.
    """
    indexed_lines = scanned.withColumn("_position", monotonically_increasing_id())
    with cached(prepare(indexed_lines)) as lines:
        split_keys = ["file", "first_line", "split"]
        split_stats = lines.groupBy(*split_keys).agg(
            count("*").alias("lines"), F.max("_position").alias("last")
        )
        running_count = F.sum("lines").over(
            Window.partitionBy("file", "first_line").orderBy("split")
        )
        offset = (col("first_line") - 1 + running_count - col("last")).alias("_shift")
        with join_side(split_stats.select(*split_keys, offset)) as split_offsets:
            yield (
                lines.join(split_offsets, split_keys)
                .withColumn("line_no", col("_position") + col("_shift"))
                .drop("first_line", "split", "_position", "_shift")
            )


def write_csv_files(lines: DataFrame, folder: str) -> None:
    """Rebuild CSV files from ``file_id``, ``line_no`` and ``line`` and append them to a folder."""
    part_window = Window.partitionBy(
        "file_id", expr(f"(line_no - 1) div {LINES_PER_PART}")
    )
    (
        lines.withColumn("first_line", F.min("line_no").over(part_window))
        .sortWithinPartitions("file_id", "first_line", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy("file_id", "first_line")
        .text(folder, lineSep="\r\n")
    )


def extract_file_id(file_column: str) -> Column:
    """Extract ``file_id`` from the ``scan_lines`` path of a file written by ``write_csv_files``."""
    return regexp_extract(file_column, r"/file_id=(-?\d+)$", 1).cast("bigint")
