"""Row numbers, ranks, running totals and exact quantiles over groups of any size.

A window function processes each group in a single task. These helpers range-partition the rows
instead, process each partition independently, and offset it by the totals of preceding partitions.
A plain window is used only when the measured row count is small.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipscope.scale.joins import lookup_join
from dipscope.scale.pinning import (
    CheckpointedFrame,
    ensure_checkpointed,
    checkpoint,
    checkpoint_with_metrics,
)

SortKeys = Sequence[Column | str]


def with_row_number(
    df: DataFrame | CheckpointedFrame, order_by: SortKeys, output_col: str
) -> DataFrame:
    """Add a consecutive row number, 1..N, in the given sort order."""
    if isinstance(df, CheckpointedFrame):
        if df.fits_one_task:
            row_number = F.row_number().over(Window.orderBy(*order_by))
            return df.gathered.withColumn(output_col, row_number.cast("bigint"))
        df = df.frame

    partitioned_df = checkpoint(
        repartition_by_range(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    # One row per shuffle partition, which bounds the size of both the window and the broadcast.
    stats_df = partitioned_df.groupBy("_range").agg(
        F.count("*").alias("rows"), F.max(output_col).alias("last")
    )
    cumulative_count = F.sum("rows").over(Window.orderBy("_range"))
    offsets_df = stats_df.select(
        "_range", (cumulative_count - F.col("last")).alias("_shift")
    )
    return partitioned_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, (F.col(output_col) + F.col("_shift")).alias(output_col)
    )


def with_rank(
    df: DataFrame,
    score: Column,
    output_col: str,
    *,
    within: Sequence[str] = (),
    nulls_first: bool = False,
    position: str | None = None,
    ties_by: SortKeys = (),
) -> DataFrame:
    """Add a rank: 1 plus the number of rows in the ``within`` group with a strictly lower score.

    Null scores tie and rank last unless ``nulls_first`` is set. If ``position`` is given, the same
    sort adds a column of that name numbering all rows 1..N by group, score and ``ties_by``.
    """
    scored = checkpoint_with_metrics(df.withColumn("_score", score))
    score_order = (
        F.asc_nulls_first("_score") if nulls_first else F.asc_nulls_last("_score")
    )
    numbered_df = with_row_number(scored, [*within, score_order, *ties_by], "_position")
    if scored.fits_one_task:
        rank = F.rank().over(Window.partitionBy(*within).orderBy(score_order))
        ranked_df = numbered_df.withColumn(output_col, rank.cast("bigint"))
    else:
        ranked_df = _rank_from_positions(numbered_df, within, output_col)
    position_cols = [F.col("_position").alias(position)] if position else []
    return ranked_df.select(*df.columns, output_col, *position_cols)


def with_running_total(
    df: DataFrame | CheckpointedFrame,
    weight_col: str,
    order_by: SortKeys,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_total`` (including the current row) and ``group_total`` of ``weight_col``."""
    checkpointed = ensure_checkpointed(df)

    def cumulative_sum(partition_cols: Sequence[str], sort_keys: SortKeys) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_keys)
        return F.sum(weight_col).over(window.rowsBetween(Window.unboundedPreceding, 0))

    group_total = (
        F.sum(weight_col).over(Window.partitionBy(*within)).alias("group_total")
    )
    if checkpointed.fits_one_task:
        return checkpointed.gathered.select(
            "*", cumulative_sum(within, order_by).alias("running_total"), group_total
        )

    # _run identifies one group within one partition. Using a struct makes the join key null-safe.
    partitioned_df = checkpoint(
        repartition_by_range(checkpointed.frame, [*within, *order_by]).withColumn(
            "_run", F.struct(F.spark_partition_id().alias("_range"), *within)
        )
    )
    subtotals_df = partitioned_df.groupBy("_run", *within).agg(
        F.sum(weight_col).alias(weight_col)
    )
    preceding_total = cumulative_sum(within, ["_run._range"]) - F.col(weight_col)
    offsets_df = subtotals_df.select(
        "_run", preceding_total.alias("_earlier"), group_total
    )
    return lookup_join(partitioned_df, offsets_df, ["_run"]).select(
        *checkpointed.frame.columns,
        (F.col("_earlier") + cumulative_sum(["_run"], order_by)).alias("running_total"),
        "group_total",
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    within: Sequence[str],
    probabilities: Mapping[str, float],
    *,
    interpolate: bool,
) -> DataFrame:
    """Return one row per group with ``value_count`` and a quantile column per named probability.

    A quantile is the value at sorted position ``1 + probability * (n - 1)``. Fractional positions
    use linear interpolation if ``interpolate`` is set, and the lower value otherwise. Duplicate
    values are aggregated into counts before the shuffle, and nulls are ignored.
    """
    histogram_df = df.where(F.isnotnull(value_col)).groupBy(*within, value_col).count()
    cumulative_df = with_running_total(histogram_df, "count", [value_col], within)

    def quantile(probability: float) -> Column:
        index = (F.col("group_total") - 1) * probability
        low, high = (
            F.min(F.when(F.col("running_total") > rounded_index, F.col(value_col)))
            for rounded_index in (F.floor(index), F.ceil(index))
        )
        return (
            low + F.max(index - F.floor(index)) * (high - low) if interpolate else low
        )

    return cumulative_df.groupBy(*within).agg(
        F.sum("count").alias("value_count"),
        *[
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ],
    )


def repartition_by_range(df: DataFrame, order_by: SortKeys) -> DataFrame:
    """Range-partition evenly, using the source partition ID to split skewed keys."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
    )


def _rank_from_positions(
    numbered_df: DataFrame, within: Sequence[str], output_col: str
) -> DataFrame:
    """Rank tied rows by their first position, as a 1-based offset from the start of their group."""
    keyed_df = numbered_df.withColumn("_tie", F.struct(*within, "_score"))
    ranks_df = keyed_df.groupBy("_tie").agg(F.min("_position").alias(output_col))
    if within:
        group_key = F.struct(*[f"_tie.{key}" for key in within])
        ties_df = checkpoint(ranks_df.withColumn("_group", group_key))
        group_starts_df = ties_df.groupBy("_group").agg(
            F.min(output_col).alias("_start")
        )
        ranks_df = lookup_join(ties_df, group_starts_df, ["_group"]).select(
            "_tie", (F.col(output_col) - F.col("_start") + 1).alias(output_col)
        )
    return lookup_join(keyed_df, ranks_df, ["_tie"])
