"""Process text as flat Arrow and NumPy arrays, in slices that bound per-task memory usage."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dipscope.session import ship_package

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and limit the Arrow batch size, unless already configured."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)


def slices(*columns: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of string or list columns, each at most ``max_bytes`` in size.

    A row that exceeds the limit gets its own slice.
    """
    offsets = sizes_to_offsets(sum(map(_row_bytes, columns)))
    start = 0
    while start < len(offsets) - 1:
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of non-null text columns."""
    prepare_workers(spark)

    @F.arrow_udf(return_type)
    def apply_in_slices(*texts: pa.Array) -> pa.Array:
        row_slices = slices(*texts, max_bytes=max_bytes)
        return pa.concat_arrays(
            [func(*[column[rows] for column in texts]) for rows in row_slices]
        )

    return apply_in_slices


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields each batch's columns in schema order."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused across tasks and would otherwise hold this memory in later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        return cls(
            lists.flatten().to_numpy(),
            sizes_to_offsets(lists.value_lengths().to_numpy()),
        )

    @classmethod
    def from_bytes(cls, strings: pa.BinaryArray) -> "Ragged":
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets.astype(np.int64) - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> "Ragged":
        return Ragged.from_arrow(self.to_arrow().take(indices))

    def sorted_sets(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = run_starts(sorted_rows.values)
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return Ragged(
            sorted_rows.values[is_first], sizes_to_offsets(is_first)[self.offsets]
        )

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values and their counts. Values must fit in 32 bits."""
        keys = np.sort(self.owners << 32 | self.values)
        starts = np.flatnonzero(run_starts(keys))
        distinct = keys[starts]
        offsets = np.searchsorted(distinct, np.arange(len(self) + 1) << 32)
        return Ragged(distinct & 0xFFFFFFFF, offsets), np.diff(starts, append=len(keys))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.BinaryArray:
        """Return each row's values as raw bytes in their in-memory layout."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


@dataclass(frozen=True)
class Terms:
    """Texts as rows of dictionary-encoded terms, so each distinct term is processed only once."""

    distinct: pa.StringArray
    codes: Ragged

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Terms":
        encoded = lists.flatten().dictionary_encode()
        offsets = sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
        return cls(encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets))

    @classmethod
    def words(cls, texts: pa.Array) -> "Terms":
        """Split texts into words on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(texts)
        empty_as_null = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        return cls.of_lists(pc.ascii_split_whitespace(empty_as_null))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct term, deterministic across machines."""
        terms = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, with the total size as the last element."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    """Return one row of consecutive integers for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return Ragged(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def _row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return (
            column.value_lengths().fill_null(0).to_numpy()
            * column.type.value_type.byte_width
        )
    return pc.binary_length(column).to_numpy()
