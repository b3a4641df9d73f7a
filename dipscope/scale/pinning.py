"""Checkpoint a DataFrame to shared storage and measure its actual size in the same pass.

The size determines whether to use a cheap plan (a broadcast, a single window) or a scalable one.
Two session settings control the thresholds; neither affects results.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from dipscope.functions.names import quoted
from dipscope.session import default_settings, shared_folder

BROADCAST_BYTES_SETTING = "spark.dipscope.broadcastBytes"
TASK_ROWS_SETTING = "spark.dipscope.singleTaskRows"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_DEFAULT_TASK_ROWS = 100_000
_MAX_SIZE_ESTIMATE = 10**60
_FIELD_BYTES = 16
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

# A DataFrame created under this setting deletes its shuffle files as soon as its action completes.
_SHUFFLE_CLEANUP_DEFAULTS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class CheckpointedFrame:
    """A checkpointed DataFrame that survives executor loss, with metrics observed on write."""

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: Mapping[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        """Whether the size is within the broadcast threshold."""
        threshold = self.frame.sparkSession.conf.get(BROADCAST_BYTES_SETTING, None)
        return self.size_bytes <= int(threshold or _DEFAULT_BROADCAST_BYTES)

    @property
    def fits_one_task(self) -> bool:
        """Whether the row count is small enough that one task is about as fast as many."""
        return self.rows <= get_single_task_row_limit(self.frame.sparkSession)

    @property
    def gathered(self) -> DataFrame:
        """The DataFrame, coalesced to one partition if it fits one task to avoid later shuffles."""
        return self.frame.coalesce(1) if self.fits_one_task else self.frame


def get_single_task_row_limit(spark: SparkSession) -> int:
    """Return the row count up to which a step is not worth parallelizing."""
    return int(spark.conf.get(TASK_ROWS_SETTING, None) or _DEFAULT_TASK_ROWS)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory and return the checkpointed copy.

    Upstream shuffle files are deleted immediately. Spark would keep them until the next garbage
    collection, so a multi-step job could need disk space for all of its shuffles at once.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop their
    digit count grows exponentially until planning stalls, so an oversized estimate is reset.
    """
    spark = frame.sparkSession
    shared_folder(spark)
    with default_settings(spark, _SHUFFLE_CLEANUP_DEFAULTS):
        cleanup_enabled_df = frame.select("*")
    checkpointed_df = cleanup_enabled_df.checkpoint()
    if (
        checkpointed_df._jdf.queryExecution().analyzed().stats().sizeInBytes()
        < _MAX_SIZE_ESTIMATE
    ):
        return checkpointed_df
    jrdd = checkpointed_df._jdf.rdd()
    jschema = checkpointed_df._jdf.schema()
    return DataFrame(spark._jsparkSession.createDataFrame(jrdd, jschema), spark)


def checkpoint_with_metrics(frame: DataFrame, **metrics: Column) -> CheckpointedFrame:
    """Checkpoint a DataFrame, measuring its size and the given aggregates in the same pass."""
    observation = Observation()
    observed_df = frame.observe(
        observation,
        F.count("*").alias("_rows"),
        F.sum(_estimate_row_bytes(frame.schema)).alias("_bytes"),
        *[aggregate.alias(name) for name, aggregate in metrics.items()],
    )
    checkpointed_df = checkpoint(observed_df)
    stats = dict(observation.get)
    return CheckpointedFrame(
        checkpointed_df, stats.pop("_rows"), stats.pop("_bytes") or 0, stats
    )


def ensure_checkpointed(frame: DataFrame | CheckpointedFrame) -> CheckpointedFrame:
    """Checkpoint the input unless it is already a ``CheckpointedFrame``."""
    return (
        frame
        if isinstance(frame, CheckpointedFrame)
        else checkpoint_with_metrics(frame)
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size. Nested values are sized by their string representation."""
    variable_width_cols = [
        F.col(quoted(field.name)).cast("string")
        for field in schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    return F.octet_length(F.concat_ws("", *variable_width_cols)) + _FIELD_BYTES * len(
        schema
    )
