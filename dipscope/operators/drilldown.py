"""Drill down into segments by store, product, weekday and shift, or to individual sales rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dipscope.functions.change import is_below_threshold, change_ratio
from dipscope.functions.periods import iso_weekday
from dipscope.functions.predicates import matches_values
from dipscope.operators.comparison import (
    FIRST_TWO_WEEKS,
    REVENUE,
    REVENUE_AND_UNITS,
    Periods,
    compare,
    order_results,
    overall_kpi,
    pct_change,
    period_totals,
    period_columns,
    revenue_sum_exprs,
)
from dipscope.scale.joins import lookup_join
from dipscope.scale.pinning import checkpoint, checkpoint_with_metrics
from dipscope.schema import ALERT_THRESHOLD_PCT, DRILL_LEVELS, SEGMENT

Segment = Mapping[str, object]


def segment_filter(sales: DataFrame, segment: Segment) -> DataFrame:
    """Filter to rows matching the given key values. The predicate is pushed down to the scan."""
    return sales.where(matches_values(segment))


def segment_semi_join(
    sales: DataFrame, segments: DataFrame, keys: Sequence[str] = SEGMENT
) -> DataFrame:
    """Return the sales rows whose keys appear in ``segments``, which may be of any size."""
    return lookup_join(sales, segments.select(*keys).distinct(), keys, "left_semi")


def segment_totals(
    sales: DataFrame, segment: Segment, period: str = "week"
) -> DataFrame:
    """Return a segment's revenue and units for each period in which it has rows."""
    totals = overall_kpi(segment_filter(sales, segment), [period])
    return totals.drop("transaction_count").orderBy(period)


def drilldown(
    sales: DataFrame, segment: Segment, by: str, periods: Periods = FIRST_TWO_WEEKS
) -> DataFrame:
    """Return a segment's change in revenue and units per value of ``by``, worst first."""
    changes = compare(segment_filter(sales, segment), [by], REVENUE_AND_UNITS, periods)
    return order_results(changes, [by])


def store_drilldown(
    sales: DataFrame, segment: Segment, periods: Periods = FIRST_TWO_WEEKS
) -> DataFrame:
    """Break down a segment by store to distinguish local drops from regional ones."""
    return drilldown(sales, segment, "store_id", periods)


def product_drilldown(
    sales: DataFrame, segment: Segment, periods: Periods = FIRST_TWO_WEEKS
) -> DataFrame:
    """Break down a segment by product to distinguish product-level from category-wide drops."""
    return drilldown(sales, segment, "product_name", periods)


def explode_drill_levels(
    sales: DataFrame, levels: Mapping[str, str] = DRILL_LEVELS
) -> DataFrame:
    """Emit each row once per level with ``level`` and ``member``, so one scan covers all levels."""
    member_cols = [F.col(column).alias(level) for level, column in levels.items()]
    return sales.unpivot(sales.columns, member_cols, "level", "member")


def member_changes(
    sales: DataFrame,
    keys: Sequence[str] = SEGMENT,
    measures: Mapping[str, str] = REVENUE,
    periods: Periods = FIRST_TWO_WEEKS,
    levels: Mapping[str, str] = DRILL_LEVELS,
) -> DataFrame:
    """Compare periods at all drill levels, returning one row per key, ``level`` and ``member``."""
    return compare(
        explode_drill_levels(sales, levels),
        [*keys, "level", "member"],
        measures,
        periods,
    )


def worst_stores_per_segment(
    sales: DataFrame, count: int = 3, periods: Periods = FIRST_TWO_WEEKS
) -> DataFrame:
    """Return each segment's stores with a ``drop_rank`` of at most ``count``, including ties.

    Each task shuffles only its ``count`` lowest changes per segment to the window. The ranks are
    then joined back to the stores on the change ratio, so even a very large tie is never sorted.
    """
    changes = compare(
        sales.where(periods.either()), [*SEGMENT, "store_id"], periods=periods
    )
    stores = checkpoint(
        changes.where(F.col("w1_revenue") != 0).withColumn(
            "ratio", change_ratio(*period_columns())
        )
    )
    row_num = F.row_number().over(Window.partitionBy(*SEGMENT).orderBy("ratio"))
    ranks = (
        stores.withColumn("place", row_num)
        .where(F.col("place") <= count)
        .groupBy(*SEGMENT, "ratio")
        .agg(F.min("place").cast("bigint").alias("drop_rank"))
    )
    return lookup_join(stores, ranks, [*SEGMENT, "ratio"]).drop("ratio")


def flagged_segment_rows(
    sales: DataFrame,
    threshold: float = ALERT_THRESHOLD_PCT,
    periods: Periods = FIRST_TWO_WEEKS,
) -> DataFrame:
    """Return rows from all periods for segments below the threshold, with the segment's change."""
    segments = compare(sales.where(periods.either()), periods=periods)
    change = F.col("revenue_pct_change")
    flagged = segments.where(is_below_threshold(change, threshold))
    return lookup_join(
        sales, flagged.select(*SEGMENT, change.alias("segment_pct_change")), SEGMENT
    )


def weekday_shift_drilldown(
    sales: DataFrame,
    threshold: float = ALERT_THRESHOLD_PCT,
    periods: Periods = FIRST_TWO_WEEKS,
) -> DataFrame:
    """Return the revenue change by weekday and shift for segments below the threshold."""
    period_sales = sales.where(periods.either()).withColumn(
        "weekday", iso_weekday("date")
    )
    shift_totals = checkpoint(
        period_totals(period_sales, [*SEGMENT, "weekday", "shift"], periods=periods)
    )
    segments = pct_change(shift_totals.groupBy(*SEGMENT).agg(*revenue_sum_exprs()))
    flagged = segments.where(is_below_threshold(F.col("revenue_pct_change"), threshold))
    return pct_change(segment_semi_join(shift_totals, flagged))


def hierarchy_rollup(sales: DataFrame, periods: Periods = FIRST_TWO_WEEKS) -> DataFrame:
    """Compare revenue at every drill level, from the grand total down to stores and products.

    ``contribution_points`` is a row's contribution to the overall change, in percentage points.
    ``sales`` is scanned once for the two finest levels; the others roll up from product totals.
    """
    level, (baseline, current) = F.col("level"), period_columns()
    members = checkpoint_with_metrics(
        period_totals(
            explode_drill_levels(sales), [*SEGMENT, "level", "member"], periods=periods
        ),
        chain_baseline=F.sum(F.when(level == "product", baseline)).cast("double"),
    )
    details = members.frame.select(
        F.concat(F.lit("segment_"), level).alias("level"),
        *SEGMENT,
        *[
            F.when(level == name, F.col("member")).alias(key)
            for name, key in DRILL_LEVELS.items()
        ],
        baseline,
        current,
    )
    level_by_grouping_id = F.lit(["segment", "region", "category", "total"])
    rollups = (
        members.frame.where(level == "product")
        .cube(*SEGMENT)
        .agg(level_by_grouping_id[F.grouping_id()].alias("level"), *revenue_sum_exprs())
    )
    contribution = F.try_divide(
        ((current - baseline) * 100).cast("double"),
        F.lit(members.metrics["chain_baseline"]),
    )
    all_levels = details.unionByName(rollups, allowMissingColumns=True)
    return pct_change(all_levels).withColumn("contribution_points", contribution + 0.0)
