"""Classify a drop as segment-wide, store-specific or product-specific.

A verdict describes the scope of the drop. It does not identify a business cause.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipscope.functions.change import is_below_threshold, percent_change
from dipscope.functions.money import money_sum
from dipscope.operators.analysis import Analysis
from dipscope.operators.comparison import (
    FIRST_TWO_WEEKS,
    Periods,
    pct_change,
    period_columns,
)
from dipscope.operators.drilldown import member_changes
from dipscope.schema import ALERT_THRESHOLD_PCT, BROAD_SHARE, SEGMENT

VERDICT_MEANINGS = {
    "no_anomaly": "no segment is past the alert threshold",
    "segment_wide": "the drop runs through most of its stores and products",
    "store_specific": "the drop sits in some of its stores",
    "product_specific": "the drop sits in some of its products",
    "mixed": "the drop sits in some products of some stores",
}


def drop_spread(
    members: DataFrame, threshold: float = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Aggregate ``member_changes`` by segment and level into decline counts and min/max change."""
    change = F.col("revenue_pct_change")
    return members.groupBy("level", *SEGMENT).agg(
        F.count("*").alias("members"),
        F.count(change).alias("members_with_change"),
        F.count_if(change < 0).alias("members_down"),
        F.count_if(change < threshold).alias("members_breaching"),
        F.min(change).alias("min_pct_change"),
        F.max(change).alias("max_pct_change"),
    )


def segment_verdicts(
    members: DataFrame,
    threshold: float = ALERT_THRESHOLD_PCT,
    broad_share: float = BROAD_SHARE,
) -> DataFrame:
    """Return one verdict per segment of ``member_changes``, with the supporting counts.

    When a few stores stop selling, every product declines, so a drop that is broad across
    products but not across stores is store-specific, and vice versa.
    """
    segments = members.groupBy(*SEGMENT).agg(
        percent_change(*_level_revenue("store")).alias("revenue_pct_change"),
        *_breach_counts("store", threshold),
        *_breach_counts("product", threshold),
    )
    broad_across_stores = _is_broad_drop("store", broad_share)
    broad_across_products = _is_broad_drop("product", broad_share)
    verdict = (
        F.when(
            ~is_below_threshold(F.col("revenue_pct_change"), threshold), "no_anomaly"
        )
        .when(broad_across_stores & broad_across_products, "segment_wide")
        .when(broad_across_products, "store_specific")
        .when(broad_across_stores, "product_specific")
        .otherwise("mixed")
    )
    return segments.withColumn("verdict", verdict)


def findings(
    analysis: Analysis,
    threshold: float = ALERT_THRESHOLD_PCT,
    broad_share: float = BROAD_SHARE,
) -> DataFrame:
    """Return the executive summary as a single row, or no rows if the sales table is empty."""
    overall_change = analysis.overall_change().select("revenue_pct_change").scalar()
    summary = segment_verdicts(analysis.members, threshold, broad_share).select(
        F.lit(analysis.records).cast("bigint").alias("records_analysed"),
        overall_change.alias("overall_pct_change"),
        *SEGMENT,
        "revenue_pct_change",
        "verdict",
    )
    verdict_descriptions = F.create_map(
        *[F.lit(text) for item in VERDICT_MEANINGS.items() for text in item]
    )
    headline = F.format_string(
        f"{analysis.records:,} records analysed. Overall revenue change: %s. "
        "Weakest segment: %s / %s (%s); %s.",
        _format_pct_change("overall_pct_change"),
        *SEGMENT,
        _format_pct_change("revenue_pct_change"),
        verdict_descriptions[F.col("verdict")],
    )
    return summary.withColumn("headline", headline)


def chain_wide_product_drops(
    sales: DataFrame,
    threshold: float = ALERT_THRESHOLD_PCT,
    broad_share: float = BROAD_SHARE,
    periods: Periods = FIRST_TWO_WEEKS,
) -> DataFrame:
    """Return products that breach the threshold, flagging those that do so in most regions.

    A chain-wide drop suggests a recall or a quality problem, which segment totals hide.
    """
    location_changes = member_changes(
        sales.where(periods.either()),
        ["product_name"],
        periods=periods,
        levels={"region": "region", "store": "store_id"},
    )
    baseline, current = period_columns()
    stopped_selling = (F.col("level") == "store") & (baseline > 0) & (current <= 0)
    total_baseline, total_current = _level_revenue("region")
    products = location_changes.groupBy("product_name").agg(
        total_baseline.alias("w1_revenue"),
        total_current.alias("w2_revenue"),
        *_breach_counts("region", threshold),
        F.count_if(stopped_selling).alias("stores_stopped"),
    )
    return (
        pct_change(products)
        .where(is_below_threshold(F.col("revenue_pct_change"), threshold))
        .withColumn("chain_wide", _is_broad_drop("region", broad_share, at_least=2))
    )


def _level_revenue(level: str) -> list[Column]:
    """Sum each period's revenue over a single level, so that each sale is counted exactly once."""
    return [
        money_sum(F.when(F.col("level") == level, revenue))
        for revenue in period_columns()
    ]


def _breach_counts(level: str, threshold: float) -> list[Column]:
    change = F.when(F.col("level") == level, F.col("revenue_pct_change"))
    return [
        F.count(change).alias(f"{level}s_with_change"),
        F.count_if(change < threshold).alias(f"{level}s_breaching"),
    ]


def _is_broad_drop(level: str, min_share: float, at_least: int = 1) -> Column:
    breach_count = F.col(f"{level}s_breaching")
    return (breach_count >= at_least) & (
        breach_count >= min_share * F.col(f"{level}s_with_change")
    )


def _format_pct_change(col_name: str) -> Column:
    return F.when(F.isnull(col_name), "no baseline").otherwise(
        F.format_string("%+.2f%%", col_name)
    )
