"""Period-over-period change metrics and threshold checks."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from dipscope.functions.money import rounded_quotient
from dipscope.schema import ALERT_THRESHOLD_PCT

_HUNDRED = Decimal(100)


def percent_change(baseline: Column, current: Column) -> Column:
    """Return the percent change rounded to two decimals (HALF_UP), or null for a zero baseline."""
    return rounded_quotient((current - baseline) * _HUNDRED, baseline).cast("double")


def change_ratio(baseline: Column, current: Column) -> Column:
    """Return the unrounded relative change, or null for a zero baseline.

    Both operands are scaled to integers before the cast to double, so equal ratios such as
    0.10 to 0.07 and 100 to 70 produce identical values and tie in a ranking.
    """
    difference = ((current - baseline) * _HUNDRED).cast("double")
    return F.try_divide(difference, (baseline * _HUNDRED).cast("double")) + 0.0


def is_below_threshold(
    pct_change: Column, threshold: float | Column = ALERT_THRESHOLD_PCT
) -> Column:
    """Check whether a percent change is strictly below the threshold; false if it is null."""
    return F.coalesce(pct_change < threshold, F.lit(False))


def drop_exceeds_threshold(
    baseline: Column, current: Column, threshold: float = ALERT_THRESHOLD_PCT
) -> Column:
    """Check whether the unrounded drop from a positive baseline strictly exceeds the threshold."""
    threshold_ratio = 1 + Decimal(str(threshold)) / _HUNDRED
    return (baseline > 0) & (current < baseline * threshold_ratio)
