"""Validate alerts against data quality issues, reporting gaps and manager reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipscope.functions.change import is_below_threshold
from dipscope.functions.periods import iso_weekday, format_week_label
from dipscope.operators.attribution import like_for_like_change
from dipscope.operators.cleaning import conform_keys, dedupe_sales
from dipscope.operators.comparison import FIRST_TWO_WEEKS, Periods, compare
from dipscope.operators.history import weekly_changes
from dipscope.operators.preparation import label_periods
from dipscope.schema import ALERT_THRESHOLD_PCT, SEGMENT, STORE_CATEGORY


def cleaned_wow_change(
    sales: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    threshold: float = ALERT_THRESHOLD_PCT,
    periods: Periods = FIRST_TWO_WEEKS,
) -> DataFrame:
    """Return each segment's change before and after relabeling, conforming and deduplication.

    ``status`` is ``confirmed`` if both changes are below the threshold, ``artefact`` if only the
    raw (booked) change is, ``hidden`` if only the cleaned change is, and ``steady`` otherwise.
    """
    relabeled = label_periods(sales).where(periods.either())
    cleaned = compare(
        dedupe_sales(conform_keys(relabeled, stores, products)), periods=periods
    )
    raw = compare(sales.where(periods.either()), periods=periods).select(
        *SEGMENT, F.col("revenue_pct_change").alias("booked_pct_change")
    )
    is_raw_alert = is_below_threshold(F.col("booked_pct_change"), threshold)
    is_cleaned_alert = is_below_threshold(F.col("revenue_pct_change"), threshold)
    status = (
        F.when(is_raw_alert & is_cleaned_alert, "confirmed")
        .when(is_raw_alert, "artefact")
        .when(is_cleaned_alert, "hidden")
        .otherwise("steady")
    )
    joined = cleaned.join(raw, list(SEGMENT), "full").fillna(
        0, ["w1_revenue", "w2_revenue"]
    )
    return joined.withColumn("status", status)


def reporting_gap_change(
    sales: DataFrame, periods: Periods = FIRST_TWO_WEEKS
) -> DataFrame:
    """Return each segment's change over the (store, weekday, shift) keys reported in both weeks.

    ``unreported_revenue`` is the baseline revenue of shifts missing from the current week.
    ``newly_reported_revenue`` is the current revenue of shifts missing from the baseline week.
    """
    period_sales = sales.where(periods.either()).withColumn(
        "weekday", iso_weekday("date")
    )
    matched = like_for_like_change(
        period_sales, periods, outlet=["store_id", "weekday", "shift"]
    )
    return matched.withColumnsRenamed(
        {
            "closed_revenue": "unreported_revenue",
            "opened_revenue": "newly_reported_revenue",
        }
    )


def alert_threshold_backtest(
    sales: DataFrame, reviews: DataFrame, thresholds: Sequence[float] = range(-50, 0, 5)
) -> DataFrame:
    """Backtest each alert threshold's precision and recall over all store categories and weeks.

    ``alerts`` is the total alert volume. Among cases labeled by managers, ``caught``, ``missed``
    and ``false_alarms`` count true positives, false negatives and false positives. A case is a
    real fault if at least half of its non-null review causes differ from ``no_fault``. A case
    with sales in neither week counts as not alerted.
    """
    case_keys = [*STORE_CATEGORY, "week"]
    is_fault = F.col("fault")
    ground_truth = (
        reviews.dropna(subset="cause")
        .groupBy(*case_keys)
        .agg(
            (2 * F.count_if(F.col("cause") != "no_fault") >= F.count("*")).alias(
                "fault"
            )
        )
    )
    changes = weekly_changes(sales, STORE_CATEGORY).withColumn(
        "week", format_week_label("week_no")
    )
    is_alert = is_below_threshold(F.col("revenue_pct_change"), F.col("threshold_pct"))
    true_positives = F.col("caught")
    return (
        changes.join(ground_truth, case_keys, "full")
        .withColumn("threshold_pct", F.explode(F.lit(list(map(float, thresholds)))))
        .groupBy("threshold_pct")
        .agg(
            F.count_if(is_alert).alias("alerts"),
            F.count_if(is_alert & is_fault).alias("caught"),
            F.count_if(~is_alert & is_fault).alias("missed"),
            F.count_if(is_alert & ~is_fault).alias("false_alarms"),
        )
        .withColumn(
            "precision",
            F.try_divide(true_positives, true_positives + F.col("false_alarms")),
        )
        .withColumn(
            "recall", F.try_divide(true_positives, true_positives + F.col("missed"))
        )
        .orderBy("threshold_pct")
    )
