"""Maintain sales totals and rankings from a stream, including late and out-of-order data.

Duplicate messages are counted once; see ``deduplicate_messages`` for ``repeats``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipscope.functions.money import money_sum
from dipscope.functions.periods import DAYS_PER_WEEK
from dipscope.functions.predicates import all_not_null
from dipscope.operators.comparison import (
    REVENUE_AND_UNITS,
    Periods,
    compare,
    drop_rank,
    overall_kpi,
)
from dipscope.operators.preparation import price_till_counts
from dipscope.schema import SEGMENT, TILL_COUNT_SCHEMA
from dipscope.sources.table import Table
from dipscope.streaming.ingest import deduplicate_messages
from dipscope.streaming.job import StreamJob

# Week labels are free text, so the totals are partitioned by a hash of the label.
_WEEK_PARTITIONS = 16


def keep_weekly_kpi(job: StreamJob, feed: DataFrame, *, repeats: bool = True) -> Table:
    """Maintain a table of each store's revenue, units and message count per week label.

    Each batch emits only the updated totals, and only the affected partitions are rewritten.
    """
    keys = ["week", "store_id"]
    bucket = F.pmod(F.xxhash64("week"), F.lit(_WEEK_PARTITIONS))
    table = job.table("totals", partition_by=bucket, sort_by=keys)
    totals_df = overall_kpi(deduplicate_messages(feed, repeats), keys)
    job.for_each_batch(
        "totals", totals_df, lambda batch_df, _: table.upsert(batch_df, keys), "update"
    )
    return table


def maintain_segment_ranking(
    job: StreamJob, feed: DataFrame, periods: Periods, *, repeats: bool = True
) -> Table:
    """Maintain a table of all segments ranked by revenue change, overwritten after each batch."""
    table = job.table("ranking")
    messages_df = deduplicate_messages(feed.where(all_not_null(SEGMENT)), repeats)
    changes_df = compare(messages_df, SEGMENT, REVENUE_AND_UNITS, periods)

    def write_ranking(batch_df: DataFrame, _batch_id: int) -> None:
        table.replace(drop_rank(batch_df))

    job.for_each_batch("ranking", changes_df, write_ranking, "complete")
    return table


def maintain_rolling_revenue(
    job: StreamJob,
    till_counts_df: DataFrame,
    stores_df: DataFrame,
    products_df: DataFrame,
    window_days: int = DAYS_PER_WEEK,
) -> Table:
    """Maintain a table of segment totals for each non-empty rolling window of ``window_days`` days.

    Each batch is priced and pre-aggregated by day, then exploded into its windows and added to the
    stored totals. The batch id is committed atomically with the totals, so replays are idempotent.
    Till counts that cannot be dated or priced go to the job's ``unusable_counts`` table.
    """
    table = job.table("windows")
    quarantine_table = job.table("unusable_counts", partition_by="batch")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            return
        priced_df = price_till_counts(
            batch_df, stores_df, products_df, required=["date", "units_sold"]
        )
        is_valid = F.isnull("reason")
        rejected_df = priced_df.where(~is_valid).select(
            *TILL_COUNT_SCHEMA.names, "reason"
        )
        quarantine_table.replace_partitions(
            rejected_df.withColumn("batch", F.lit(batch_id)), [batch_id]
        )
        windowed_df = _explode_rolling_windows(priced_df.where(is_valid), window_days)
        if table.exists():
            windowed_df = windowed_df.unionByName(table.read())
        totals_df = windowed_df.groupBy(*SEGMENT, "first_date", "last_date").agg(
            *_window_sum_exprs()
        )
        table.replace(totals_df, batch_id=batch_id)

    job.for_each_batch("windows", till_counts_df, merge_batch, "append")
    return table


def _explode_rolling_windows(sales_df: DataFrame, window_days: int) -> DataFrame:
    """Return each segment's daily totals, with one row per rolling window containing that day."""
    window_starts = F.array(
        *[F.date_sub("date", offset) for offset in range(window_days)]
    )
    return (
        overall_kpi(sales_df, [*SEGMENT, "date"])
        .withColumn("first_date", F.explode(window_starts))
        .withColumn("last_date", F.date_add("first_date", window_days - 1))
        .withColumnRenamed("transaction_count", "row_count")
        .drop("date")
    )


def _window_sum_exprs() -> list[Column]:
    return [
        F.sum("row_count").alias("row_count"),
        F.sum("total_units").alias("total_units"),
        money_sum("total_revenue").alias("total_revenue"),
    ]
