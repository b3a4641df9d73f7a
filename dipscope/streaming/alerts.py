"""Raise alerts from the live feed and retract those invalidated by later messages."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dipscope.functions.change import is_below_threshold, percent_change
from dipscope.functions.money import money_sum
from dipscope.functions.periods import DAYS_PER_WEEK
from dipscope.functions.predicates import all_not_null
from dipscope.operators.reconciliation import filter_to_matching_dates
from dipscope.scale.pinning import checkpoint
from dipscope.schema import ALERT_THRESHOLD_PCT, SEGMENT
from dipscope.sources.table import Table
from dipscope.streaming.ingest import deduplicate_messages
from dipscope.streaming.job import StreamJob


def maintain_drop_alerts(
    job: StreamJob,
    feed: DataFrame,
    history_df: DataFrame,
    start_date: date,
    threshold: float = ALERT_THRESHOLD_PCT,
    *,
    repeats: bool = True,
) -> Table:
    """Maintain a table of week-over-week drops in daily segment revenue from ``start_date`` on.

    Daily revenue combines ``history_df`` with the messages sent by the end of the day after the
    sale. Incomplete and late messages go to the job's ``uncounted_messages`` directory.
    All alerts are recomputed from the daily totals after each batch. See ``deduplicate_messages``
    for ``repeats``.
    """
    table = job.table("alerts")
    baseline_start = start_date - timedelta(days=DAYS_PER_WEEK)
    daily_history_df = checkpoint(
        _daily_revenue(history_df.where(F.col("date") >= baseline_start))
    )
    rejection_reason = F.when(
        ~all_not_null([*SEGMENT, "date", "revenue"]), "incomplete"
    ).when(F.datediff(F.to_date("sent_at"), "date") > 1, "sent_too_late")

    def write_alerts(batch_df: DataFrame, _batch_id: int) -> None:
        totals_df = checkpoint(batch_df)
        monitored_df = totals_df.where(F.col("date") >= start_date)
        table.replace(
            filter_to_matching_dates(
                _detect_daily_drops(daily_history_df.unionByName(totals_df), threshold),
                monitored_df,
            )
        )

    labelled_df = feed.withColumn("reason", rejection_reason)
    rejected_df = deduplicate_messages(
        labelled_df.where(F.isnotnull("reason")), repeats
    )
    valid_df = deduplicate_messages(labelled_df.where(F.isnull("reason")), repeats)
    job.append("uncounted_messages", rejected_df)
    job.for_each_batch("alerts", _daily_revenue(valid_df), write_alerts, "complete")
    return table


def keep_silences(
    job: StreamJob, feed: DataFrame, gap_threshold: timedelta = timedelta(hours=24)
) -> Table:
    """Maintain a table of inactivity gaps per store; ``resumed_at`` is null for an ongoing gap.

    The job persists each store's activity intervals, which stay small at about one row per gap.
    Each batch is merged in as an interval union: a late message shortens, splits or closes
    a gap, and the merge is idempotent.
    """
    intervals_table, gaps_table = (job.table(name) for name in ("spells", "silences"))

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        intervals_df = _activity_intervals(batch_df, gap_threshold)
        if intervals_table.exists():
            intervals_df = intervals_df.unionByName(intervals_table.read())
        intervals_table.replace(_merge_intervals(intervals_df, gap_threshold))
        gaps_table.replace(_find_inactivity_gaps(intervals_table.read(), gap_threshold))

    job.for_each_batch(
        "silences", feed.select("store_id", "sent_at"), merge_batch, "append"
    )
    return gaps_table


def _daily_revenue(sales_df: DataFrame) -> DataFrame:
    return sales_df.groupBy(*SEGMENT, "date").agg(money_sum("revenue").alias("revenue"))


def _detect_daily_drops(daily_df: DataFrame, threshold: float) -> DataFrame:
    """Find revenue drops, using each total for its own date and as the baseline a week later."""
    offset_days = F.col("ahead")
    baseline = F.col("baseline_revenue")
    revenue = F.col("revenue")
    return (
        daily_df.withColumn("ahead", F.explode(F.lit([0, DAYS_PER_WEEK])))
        .withColumn("date", F.date_add("date", offset_days))
        .groupBy(*SEGMENT, "date")
        .agg(
            money_sum(F.when(offset_days > 0, revenue)).alias("baseline_revenue"),
            money_sum(F.when(offset_days == 0, revenue)).alias("revenue"),
        )
        .withColumn("revenue_pct_change", percent_change(baseline, revenue))
        .where(
            (baseline > 0) & is_below_threshold(F.col("revenue_pct_change"), threshold)
        )
    )


def _activity_intervals(messages_df: DataFrame, gap_threshold: timedelta) -> DataFrame:
    """Return each store's first and last message time per time bucket.

    Buckets are ``gap_threshold`` wide, so none can contain a reportable gap.
    """
    epoch_seconds = (F.col("sent_at") - F.lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(24,6)"
    )
    return (
        messages_df.groupBy(
            "store_id", F.floor(epoch_seconds / gap_threshold.total_seconds())
        )
        .agg(F.min("sent_at").alias("first"), F.max("sent_at").alias("last"))
        .select("store_id", "first", "last")
    )


def _merge_intervals(intervals_df: DataFrame, gap_threshold: timedelta) -> DataFrame:
    """Merge each store's intervals that overlap or are at most ``gap_threshold`` apart."""
    store_window = Window.partitionBy("store_id").orderBy("first", "last")
    max_previous_end = F.max("last").over(
        store_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "opens", F.col("first") - max_previous_end > F.lit(gap_threshold)
        )
        .withColumn("spell", F.count_if("opens").over(store_window))
        .groupBy("store_id", "spell")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("spell")
    )


def _find_inactivity_gaps(
    intervals_df: DataFrame, gap_threshold: timedelta
) -> DataFrame:
    """Return gaps over ``gap_threshold``. A store's last gap runs to the feed's latest event time.

    Messages with a null ``store_id`` produce no gaps, but still advance the latest event time.
    """
    next_start = F.lead("first").over(Window.partitionBy("store_id").orderBy("first"))
    gap_duration = F.coalesce(
        "resumed_at", intervals_df.agg(F.max("last")).scalar()
    ) - F.col("silent_from")
    return (
        intervals_df.select(
            "store_id",
            F.col("last").alias("silent_from"),
            next_start.alias("resumed_at"),
        )
        .where(F.isnotnull("store_id") & (gap_duration > F.lit(gap_threshold)))
        .withColumn("silent_seconds", gap_duration.cast("bigint"))
    )
