"""Range-partition large, wide DataFrames by shuffling compressed columnar blocks.

In a row-based shuffle, rows with repetitive strings take several times their size in Parquet.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipscope.scale.pinning import get_single_task_row_limit
from dipscope.session import ship_package

# A task can sort a partition of this many rows without spilling.
_ROWS_PER_RANGE = 1_000_000

# Together these cap the number of keys sampled to the driver to compute range boundaries.
_MOST_RANGES, _KEYS_PER_RANGE = 2048, 100

# Bytes a task buffers before packing, so that blocks are large enough to compress well.
_BATCH_BUFFER_BYTES = 64 * 1024 * 1024

# Below this multiple of the single-task row limit, packing costs more than it saves.
_MIN_TASKS = 10


def should_use_packed_shuffle(df: DataFrame, row_count: int) -> bool:
    """Return whether ``row_count`` is large enough to justify ``repartition_by_range_packed``."""
    return row_count > _MIN_TASKS * get_single_task_row_limit(df.sparkSession)


def sort_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort like ``orderBy``, using a packed shuffle if large. ``df`` should be cheap to count."""
    row_count = df.count()
    if not should_use_packed_shuffle(df, row_count):
        return df.orderBy(*order_by)
    return repartition_by_range_packed(df, order_by, row_count).sortWithinPartitions(
        *order_by
    )


def repartition_by_range_packed(
    df: DataFrame, order_by: Sequence[str], row_count: int
) -> DataFrame:
    """Like ``repartition_by_range``, for about ``row_count`` rows and non-floating-point keys."""
    spark = df.sparkSession
    ship_package(spark)
    num_partitions = max(
        math.ceil(row_count / _ROWS_PER_RANGE), spark.sparkContext.defaultParallelism
    )
    num_partitions = min(num_partitions, _MOST_RANGES)
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    fraction = min(num_partitions * _KEYS_PER_RANGE / row_count, 1.0)
    sampled_keys = (
        tagged_df.select(*order_by, "_origin").sample(fraction, seed=0).toArrow()
    )
    buckets = np.array_split(_sort_indices(sampled_keys), num_partitions)
    bounds = sampled_keys.take(
        np.array([bucket[0] for bucket in buckets[1:] if len(bucket)], np.int64)
    )
    return (
        tagged_df.mapInArrow(partial(_pack_batches, bounds), "range int, block binary")
        .repartitionById(num_partitions, "range")
        .mapInArrow(_unpack_batches, df.schema)
    )


def _sort_indices(keys: pa.Table) -> np.ndarray:
    sort_keys = [(name, "ascending") for name in keys.column_names]
    return pc.sort_indices(
        keys.combine_chunks(), sort_keys, null_placement="at_start"
    ).to_numpy()


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BATCH_BUFFER_BYTES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _pack_batches(
    bounds: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort the row keys together with the bounds, and serialize each range as a Parquet block."""
    for table in _coalesce_batches(batches):
        keys = table.select(bounds.column_names)
        order = _sort_indices(pa.concat_tables([keys, bounds.cast(keys.schema)]))
        for range_id, indices in enumerate(
            np.split(order, np.flatnonzero(order >= len(table)))
        ):
            if len(row_indices := np.sort(indices[indices < len(table)])):
                sink = pa.BufferOutputStream()
                block = table.drop_columns("_origin").take(row_indices)
                pq.write_table(block, sink, compression="zstd", write_statistics=False)
                columns = [
                    pa.array([range_id], pa.int32()),
                    [sink.getvalue().to_pybytes()],
                ]
                yield pa.record_batch(columns, names=["range", "block"])
    # The Python worker is reused, and would otherwise retain this memory through later stages.
    pa.default_memory_pool().release_unused()


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["block"]:
            parquet_file = pq.ParquetFile(pa.BufferReader(block.as_buffer()))
            yield from parquet_file.iter_batches(use_threads=False)
