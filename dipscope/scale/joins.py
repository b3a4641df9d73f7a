"""Lookup joins that use broadcasting or salting to handle any table size and key skew."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipscope.functions.names import quoted
from dipscope.scale.pinning import (
    CheckpointedFrame,
    ensure_checkpointed,
    checkpoint_with_metrics,
    get_single_task_row_limit,
)
from dipscope.session import shuffle_partitions

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Salted keys may hash to the same task, so use several smaller buckets per task to balance load.
_SALT_BUCKETS_PER_TASK = 8


def lookup_join(
    left: DataFrame,
    right: DataFrame | CheckpointedFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``left`` to the lookup table ``right``, which has one or a few rows per join key.

    ``right`` is measured first and broadcast if it is small, to avoid shuffling ``left``.
    Otherwise both sides are shuffled, and hot keys are salted across several tasks. Detecting
    hot keys requires a scan of ``left``, unless ``key_counts`` provides each key's ``count``.
    The columns of ``left`` come first, in their original order.
    """
    right = ensure_checkpointed(right)
    if right.fits_broadcast:
        joined = left.join(F.broadcast(right.frame), list(on), how)
    else:
        counts = (
            left.withColumn("count", F.lit(1)) if key_counts is None else key_counts
        )
        joined = _salted_join(left, right.frame, on, how, _find_hot_keys(counts, on))
    return _select_left_columns_first(joined, left)


def join_one_to_one(
    left: DataFrame,
    right: DataFrame | CheckpointedFrame,
    on: Sequence[str],
    how: JoinType = "inner",
) -> DataFrame:
    """Join like ``lookup_join`` without salting, for when ``left`` has one or two rows per key."""
    right = ensure_checkpointed(right)
    right_df = F.broadcast(right.frame) if right.fits_broadcast else right.frame
    return _select_left_columns_first(left.join(right_df, list(on), how), left)


def _select_left_columns_first(joined: DataFrame, left: DataFrame) -> DataFrame:
    left_cols = left.columns
    ordered_cols = [
        *left_cols,
        *[name for name in joined.columns if name not in left_cols],
    ]
    return joined.select(*map(quoted, ordered_cols))


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: JoinType,
    hot_keys: DataFrame,
) -> DataFrame:
    """Join by salting hot keys in ``left`` by partition ID and replicating their ``right`` rows.

    Unlike a random salt, the input partition ID is stable across task retries; unlike
    a row hash, it can also separate duplicate rows.
    """
    broadcast_hot_keys = F.broadcast(hot_keys)
    num_buckets = F.coalesce("_ways", F.lit(1))

    def add_bucket_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_hash", F.xxhash64(*on))
            .join(broadcast_hot_keys, "_hash", "left")
            .drop("_hash")
        )

    salted_left = add_bucket_count(
        left.withColumn("_salt", F.spark_partition_id())
    ).withColumn("_salt", F.pmod("_salt", num_buckets))
    salted_right = add_bucket_count(right).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        salted_left.drop("_ways")
        .join(salted_right.drop("_ways"), [*on, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(counts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hash and salt bucket count of each key with too many rows for one task.

    The skewed keys' rows are divided among a fixed number of buckets. Only keys larger than one
    bucket are returned, which bounds the broadcast size.
    """
    spark = counts.sparkSession
    hash_counts = counts.groupBy(F.xxhash64(*on).alias("_hash")).agg(
        F.sum("count").alias("count")
    )
    skewed_keys = checkpoint_with_metrics(
        hash_counts.where(F.col("count") > get_single_task_row_limit(spark)),
        total=F.sum("count"),
    )
    total_buckets = _SALT_BUCKETS_PER_TASK * shuffle_partitions(spark)
    rows_per_bucket = max(
        (skewed_keys.metrics["total"] or 0) / total_buckets,
        get_single_task_row_limit(spark),
        1,
    )
    return skewed_keys.frame.where(F.col("count") > rows_per_bucket).select(
        "_hash", F.ceil(F.col("count") / rows_per_bucket).cast("int").alias("_ways")
    )
