"""Text file I/O with line numbering; large files are read in parallel."""

import os
from collections.abc import Iterator
from dataclasses import replace
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from dipscope.scale.joins import lookup_join
from dipscope.scale.ordering import SortKeys, with_running_total
from dipscope.scale.pinning import checkpoint, checkpoint_with_metrics
from dipscope.sources.files import Location


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Recursively read each ``line``, minus its LF or CRLF, with its ``path`` and ``split``."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory of ordered part files, as ``line_no`` and ``line``."""
    lines_df = scan_lines(spark.read, str(Location(spark, path).require("text")))
    part_order = [F.length("path"), "path", "split"]
    return number_in_file_order(lines_df, part_order, "line_no").select(
        "line_no", "line"
    )


def number_in_file_order(
    df: DataFrame, order_by: SortKeys, output_col: str
) -> DataFrame:
    """Number the rows of a file scan 1..N, ordering its ``path`` and ``split`` by ``order_by``.

    A task reads each split sequentially, so per-split row counts are enough to derive every row
    number without sorting the rows.
    """
    indexed_df = checkpoint(df.withColumn(output_col, F.monotonically_increasing_id()))
    split_stats = checkpoint_with_metrics(
        indexed_df.groupBy("path", "split").agg(
            F.count("*").alias("count"), F.max(output_col).alias("last")
        )
    )
    offsets_df = with_running_total(split_stats, "count", order_by).select(
        "path", "split", (F.col("running_total") - F.col("last")).alias("_shift")
    )
    return (
        lookup_join(
            indexed_df,
            replace(split_stats, frame=offsets_df),
            ["path", "split"],
            key_counts=split_stats.frame,
        )
        .withColumn(output_col, F.col(output_col) + F.col("_shift"))
        .drop("path", "split", "_shift")
    )


def write_mounted_files(lines_df: DataFrame, output_dir: str) -> None:
    """Write each ``line`` plus CRLF to a file named by its URL-encoded ``name`` in a new directory.

    A file's lines must be contiguous within one partition, and the directory must be mounted on
    every executor. This bypasses Spark's writer, which on a mounted file system creates a directory
    per file, spawns a process to set permissions on each, and moves them serially on the driver.
    A ``_SUCCESS`` marker is written on completion.

    Raises:
        FileExistsError: if ``output_dir`` already exists.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_name, offset = None, 0
        for batch in batches:
            name_runs = pc.run_end_encode(batch["name"])
            lines_by_file = pa.ListArray.from_arrays(
                [0, *name_runs.run_ends.to_pylist()], batch["text"]
            )
            chunks = pc.binary_join(lines_by_file.cast(pa.list_(pa.binary())), b"")
            for name, chunk in zip(name_runs.values.to_pylist(), chunks):
                if name != current_name:
                    current_name, offset = name, 0
                # Files are never truncated, so task retries are idempotent.
                path = f"{output_dir}/{quote(name, safe='=')}"
                with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
                    file.seek(offset)
                    offset += file.write(chunk.as_buffer())
        yield from ()

    os.makedirs(output_dir)
    line_with_crlf = F.concat_ws("", "line", F.lit("\r\n"))
    binary_df = lines_df.select(
        F.col("name").cast("binary"), line_with_crlf.cast("binary").alias("text")
    )
    binary_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
    Location(lines_df.sparkSession, f"file:{output_dir}/_SUCCESS").publish(
        [], replace=False
    )
