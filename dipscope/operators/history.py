"""Week-over-week comparisons across the full sales history.

Week numbers are derived from the date rather than the label, so mislabeled rows are counted in the
correct week. Each window partition holds one key's weekly totals, so it is bounded by week count.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipscope.functions.change import (
    is_below_threshold,
    change_ratio,
    drop_exceeds_threshold,
    percent_change,
)
from dipscope.functions.money import money_sum
from dipscope.functions.periods import period_number
from dipscope.operators.comparison import (
    Periods,
    compare,
    drop_rank,
    flag_anomalies,
    period_totals,
    period_columns,
)
from dipscope.operators.drilldown import explode_drill_levels
from dipscope.scale.joins import lookup_join
from dipscope.scale.pinning import checkpoint, checkpoint_with_metrics
from dipscope.schema import (
    ALERT_THRESHOLD_PCT,
    CALENDAR_START,
    DRILL_LEVELS,
    SEGMENT,
    STORE_CATEGORY,
)

_PREVIOUS_AND_CURRENT = Periods("weeks_back", baseline=1, current=0)
_TREND_COLUMN_RENAMES = {"w1_revenue": "previous_revenue", "w2_revenue": "revenue"}


def weekly_changes(
    sales: DataFrame, keys: Sequence[str] = SEGMENT, start: date = CALENDAR_START
) -> DataFrame:
    """Return week-over-week revenue change per key and ``week_no``, excluding the first week."""
    weekly, first_week, last_week = _weekly_revenue(sales, keys, start)
    exploded = _explode_comparison_weeks(weekly).where(
        F.col("week_no").between(first_week + 1, last_week)
    )
    return compare(exploded, [*keys, "week_no"], periods=_PREVIOUS_AND_CURRENT)


def weekly_trend(
    sales: DataFrame,
    keys: Sequence[str] = SEGMENT,
    start: date = CALENDAR_START,
    threshold: float = ALERT_THRESHOLD_PCT,
) -> DataFrame:
    """Return week-over-week changes with an anomaly flag and a rank within each week."""
    changes = weekly_changes(sales, keys, start)
    ranked = drop_rank(flag_anomalies(changes, threshold), within=["week_no"])
    return ranked.withColumnsRenamed(_TREND_COLUMN_RENAMES)


def worst_segment_by_week(
    sales: DataFrame,
    start: date = CALENDAR_START,
    min_share: Decimal = Decimal("0.005"),
) -> DataFrame:
    """Return each week's worst segment and its store and product with the largest revenue loss.

    Segments below ``min_share`` of the previous week's revenue are excluded, so that a
    misspelled key with a single sale is not reported as the worst segment.
    """
    worst = checkpoint(_worst_segments(sales, start, min_share))
    worst_keys = worst.select(*SEGMENT, "week_no")
    exploded = _explode_comparison_weeks(
        sales.withColumn("week_no", period_number("date", start))
    )
    members = period_totals(
        explode_drill_levels(
            lookup_join(exploded, worst_keys, worst_keys.columns, "left_semi")
        ),
        ["week_no", "level", "member"],
        periods=_PREVIOUS_AND_CURRENT,
    )
    baseline, current = period_columns()
    candidate = F.struct((current - baseline).alias("gain"), "member")
    agg_exprs = []
    for level, key in DRILL_LEVELS.items():
        worst_member = F.min(F.when(F.col("level") == level, candidate))
        agg_exprs += [
            worst_member["member"].alias(key),
            (-worst_member["gain"]).alias(f"{level}_loss"),
        ]
    worst_members = members.groupBy("week_no").agg(*agg_exprs)
    return worst.join(worst_members, "week_no").withColumnsRenamed(
        _TREND_COLUMN_RENAMES
    )


def custom_period_change(
    sales: DataFrame,
    keys: Sequence[str],
    measure: str,
    start: date,
    days: int,
    rank_within: Sequence[str] = (),
) -> DataFrame:
    """Rank keys by change in ``measure`` over the first two ``days``-day periods from ``start``."""
    with_period = sales.withColumn("period_no", period_number("date", start, days))
    changes = compare(with_period, keys, {measure: measure}, Periods("period_no", 1, 2))
    return drop_rank(changes, rank_within, measure).withColumnsRenamed(
        {f"w1_{measure}": f"baseline_{measure}", f"w2_{measure}": f"current_{measure}"}
    )


def trailing_baseline_alerts(
    sales: DataFrame,
    keys: Sequence[str] = STORE_CATEGORY,
    weeks: int = 4,
    start: date = CALENDAR_START,
    threshold: float = ALERT_THRESHOLD_PCT,
) -> DataFrame:
    """Return weeks whose change from the key's trailing ``weeks``-week mean is below the threshold.

    Each run of consecutive weeks with sales looks ahead to the following week, so a key that
    stops selling entirely is still detected even though it has no row for that week.
    """
    weekly, _, last_week = _weekly_revenue(sales, keys, start)
    key_window = Window.partitionBy(*keys).orderBy("week_no")
    trailing_window = key_window.rangeBetween(1 - weeks, 0)
    trailing_stats = weekly.select(
        *keys,
        (F.col("week_no") + 1).alias("next_week"),
        F.count("*").over(trailing_window).alias("weeks_sold"),
        F.sum("revenue").over(trailing_window).alias("total"),
        F.coalesce(
            F.sum("revenue").over(key_window.rangeBetween(1, 1)), F.lit(0)
        ).alias("next"),
    )
    total = F.col("total")
    change = percent_change(total, F.col("next") * weeks)
    is_eligible = (
        (F.col("weeks_sold") == weeks) & (total > 0) & (F.col("next_week") <= last_week)
    )
    return trailing_stats.where(
        is_eligible & is_below_threshold(change, threshold)
    ).select(
        *keys,
        F.col("next_week").alias("week_no"),
        (total.cast("double") / weeks).alias("baseline_revenue"),
        F.col("next").alias("revenue"),
        change.alias("revenue_pct_change"),
    )


def drop_recovery(
    sales: DataFrame,
    keys: Sequence[str] = STORE_CATEGORY,
    start: date = CALENDAR_START,
    threshold: float = ALERT_THRESHOLD_PCT,
) -> DataFrame:
    """Return the recovery week and cumulative loss for each key that dropped from week 1 to week 2.

    Week 1 begins at ``start``. The recovery week is the first week after week 2 in which the
    drop from week 1 no longer exceeds the threshold.
    """
    weekly, _, last_week = _weekly_revenue(sales, keys, start)
    week = F.col("week_no")
    revenue = F.col("revenue")
    baseline = F.col("baseline_revenue")
    key_window = Window.partitionBy(*keys)

    def get_revenue(week_no: int) -> Column:
        return F.coalesce(
            F.max(F.when(week == week_no, revenue)).over(key_window), F.lit(0)
        )

    is_recovered = (week > 2) & ~drop_exceeds_threshold(baseline, revenue, threshold)
    drops = (
        weekly.withColumns(
            {"baseline_revenue": get_revenue(1), "drop_revenue": get_revenue(2)}
        )
        .where(drop_exceeds_threshold(baseline, F.col("drop_revenue"), threshold))
        .withColumn("recovery_week", F.min(F.when(is_recovered, week)).over(key_window))
    )
    last_drop_week = F.greatest(
        F.coalesce(F.col("recovery_week") - 1, last_week), F.lit(2)
    )
    actual_revenue = money_sum(F.when(week.between(2, last_drop_week), revenue))
    return (
        drops.withColumn("weeks_down", last_drop_week - 1)
        .groupBy(
            *keys, "baseline_revenue", "drop_revenue", "recovery_week", "weeks_down"
        )
        .agg((baseline * F.col("weeks_down") - actual_revenue).alias("lost_revenue"))
    )


def _weekly_revenue(
    sales: DataFrame, keys: Sequence[str], start: date
) -> tuple[DataFrame, Column, Column]:
    """Return revenue per key and ``week_no``, plus the table's first and last week as literals."""
    weekly = checkpoint_with_metrics(
        sales.groupBy(*keys, period_number("date", start).alias("week_no")).agg(
            money_sum("revenue").alias("revenue")
        ),
        first=F.min("week_no"),
        last=F.max("week_no"),
    )
    first, last = (
        F.lit(weekly.metrics[metric]).cast("bigint") for metric in ("first", "last")
    )
    return weekly.frame, first, last


def _explode_comparison_weeks(df: DataFrame) -> DataFrame:
    """Emit each row twice: once for its own ``week_no`` and once as the next week's baseline."""
    return df.withColumn("weeks_back", F.explode(F.lit([0, 1]))).withColumn(
        "week_no", F.col("week_no") + F.col("weeks_back")
    )


def _worst_segments(sales: DataFrame, start: date, min_share: Decimal) -> DataFrame:
    weekly, _, last_week = _weekly_revenue(sales, SEGMENT, start)
    exploded = _explode_comparison_weeks(weekly).where(F.col("week_no") <= last_week)
    changes = compare(exploded, ["week_no", *SEGMENT], periods=_PREVIOUS_AND_CURRENT)
    min_baselines = weekly.groupBy((F.col("week_no") + 1).alias("week_no")).agg(
        (money_sum("revenue") * min_share).alias("floor")
    )
    baseline, current = period_columns()
    output_cols = [name for name in changes.columns if name != "week_no"]
    return (
        lookup_join(changes, min_baselines, ["week_no"])
        .where((baseline > 0) & (baseline >= F.col("floor")))
        .groupBy("week_no")
        .agg(
            F.min(F.struct(change_ratio(baseline, current), *output_cols)).alias(
                "worst"
            )
        )
        .select("week_no", *[f"worst.{name}" for name in output_cols])
    )
