"""Sketches and samples of the sales table for fast approximate queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipscope.functions.change import change_ratio
from dipscope.functions.draws import uniform
from dipscope.operators.comparison import (
    FIRST_TWO_WEEKS,
    Periods,
    period_totals,
    period_columns,
    revenue_sum_exprs,
)
from dipscope.schema import SEGMENT, STORE_PRODUCT

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Spark falls back to sort-based aggregation at 128 groups per task. 2048 groups use at most 64 MB.
SKETCH_DEFAULTS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"}


def assortment_sketches(sales: DataFrame) -> DataFrame:
    """Build HLL sketches of active stores and store-product pairs per date, week and segment."""
    return (
        sales.where(F.col("units_sold") > 0)
        .groupBy("date", "week", *SEGMENT)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("store_id"), _HLL_LG_CONFIG_K).alias("stores"),
            F.hll_sketch_agg(F.xxhash64(*STORE_PRODUCT), _HLL_LG_CONFIG_K).alias(
                "pairs"
            ),
        )
    )


def active_assortment(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate weekly distinct stores and pairs by segment, region and total."""
    level = (
        F.when(F.grouping("region") == 1, "total")
        .when(F.grouping("category") == 1, "region")
        .otherwise("segment")
    )
    keys = ["week", *SEGMENT]
    estimates = sketches.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.alias("level"),
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("stores")).alias("active_stores"),
        F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("active_pairs"),
    )
    return estimates.select(
        "level", *keys, "row_count", "active_stores", "active_pairs"
    )


def sample_panel(sales: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Sample a fraction of the store-product pairs, keeping all their rows in every week."""
    return sales.where(uniform(STORE_PRODUCT, seed, "panel") < fraction)


def panel_change(
    panel: DataFrame,
    segments: DataFrame,
    fraction: float,
    periods: Periods = FIRST_TWO_WEEKS,
) -> DataFrame:
    """Estimate the revenue of ``segments`` in both periods from a panel sampled at ``fraction``."""
    sample_totals = (
        period_totals(panel, [*SEGMENT, *STORE_PRODUCT], periods=periods)
        .groupBy(*SEGMENT)
        .agg(F.count("*").alias("sampled_pairs"), *revenue_sum_exprs())
    )
    baseline, current = (F.coalesce(column, F.lit(0)) for column in period_columns())
    return segments.join(sample_totals, list(SEGMENT), "left").select(
        *SEGMENT,
        F.coalesce("sampled_pairs", F.lit(0)).alias("sampled_pairs"),
        (baseline * (1 / fraction)).alias("w1_estimate"),
        (current * (1 / fraction)).alias("w2_estimate"),
        (change_ratio(baseline, current) * 100).alias("pct_change_estimate"),
    )
