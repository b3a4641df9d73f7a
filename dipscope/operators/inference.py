"""Per-segment statistics: significance tests, outliers, quantiles and confidence intervals."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipscope.functions.change import change_ratio
from dipscope.functions.distributions import student_t_cdf
from dipscope.functions.money import to_cents, money_sum
from dipscope.operators.comparison import (
    FIRST_TWO_WEEKS,
    Periods,
    period_totals,
    period_columns,
    revenue_sum_exprs,
)
from dipscope.scale.joins import lookup_join
from dipscope.scale.ordering import exact_quantiles, with_running_total
from dipscope.scale.pinning import checkpoint, checkpoint_with_metrics
from dipscope.schema import SEGMENT
from dipscope.session import ship_package, shuffle_partitions

_MIN_MEMBERS_FOR_QUARTILES = 4


def drop_significance(
    sales: DataFrame, alpha: float = 0.05, periods: Periods = FIRST_TWO_WEEKS
) -> DataFrame:
    """Run a one-sided paired t-test of each segment's revenue decline across its stores.

    ``significant`` applies the Bonferroni correction for the number of segments tested. A
    segment whose stores all changed by the same amount, or that has one store, is not tested.
    """
    baseline, current = period_columns()
    difference = current - baseline
    store_count = F.count("*")
    mean = money_sum(difference).cast("double") / store_count
    stddev = F.when(F.min(difference) < F.max(difference), F.stddev_samp(difference))
    segment_stats = checkpoint_with_metrics(
        _store_totals(sales, periods)
        .groupBy(*SEGMENT)
        .agg(
            store_count.alias("store_count"),
            mean.alias("mean_difference"),
            F.try_divide(mean * F.sqrt(store_count), stddev).alias("t_statistic"),
        ),
        tested=F.count("t_statistic"),
    )
    adjusted_alpha = alpha / max(segment_stats.metrics["tested"], 1)
    p_value = F.col("p_value")
    return segment_stats.frame.withColumn(
        "p_value", student_t_cdf(F.col("t_statistic"), F.col("store_count") - 1)
    ).withColumns(
        {
            "p_value": F.round(p_value, 6),
            "significant": F.coalesce(p_value < adjusted_alpha, F.lit(False)),
        }
    )


def member_outliers(members: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return the ``member_changes`` rows outside Tukey's fences for their segment and level.

    Changes are rounded to whole basis points so that the quartiles and fences are exact and a
    member lying exactly on a fence is never reported.
    """
    group_keys = [*SEGMENT, "level"]
    change = F.col("revenue_pct_change")
    changes = checkpoint(
        members.where(F.col("w1_revenue") != 0).select(*group_keys, "member", change)
    ).withColumn("points", F.rint(change * 100))
    quartiles = exact_quantiles(
        changes, "points", group_keys, {"q1": 0.25, "q3": 0.75}, interpolate=True
    ).where(F.col("value_count") >= _MIN_MEMBERS_FOR_QUARTILES)
    change_bps = F.col("points")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = (q3 - q1) * iqr_multiplier
    side = F.when(change_bps < q1 - margin, "low").when(
        change_bps > q3 + margin, "high"
    )
    return (
        lookup_join(changes, quartiles, group_keys)
        .withColumns({"q1": q1 / 100, "q3": q3 / 100, "side": side})
        .where(F.isnotnull("side"))
        .select(*group_keys, "member", change, "q1", "q3", "side")
    )


def approx_change_quantiles(
    sales: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    rank_error: float = 0.001,
    periods: Periods = FIRST_TWO_WEEKS,
) -> DataFrame:
    """Estimate quantiles of the revenue change across each segment's store-product pairs.

    The quantiles come from mergeable sketches, so no task holds a whole segment in memory.
    """
    pairs = period_totals(
        sales.where(periods.either()),
        [*SEGMENT, "store_id", "product_name"],
        periods=periods,
    )
    estimates = F.percentile_approx(
        change_ratio(*period_columns()) * 100,
        [pct / 100 for pct in percentiles],
        round(1 / rank_error),
    )
    return (
        pairs.where(F.col("w1_revenue") > 0)
        .groupBy(*SEGMENT)
        .agg(
            F.count("*").alias("pair_count"),
            *[estimates[i].alias(f"p{pct:02d}") for i, pct in enumerate(percentiles)],
        )
    )


def bootstrap_change_interval(
    sales: DataFrame,
    *,
    confidence: float = 0.95,
    num_resamples: int = 4000,
    min_stores: int = 10,
    stratum_stores: int = 1000,
    seed: int = 42,
    periods: Periods = FIRST_TWO_WEEKS,
) -> DataFrame:
    """Compute a bootstrap percentile interval for each segment's revenue change.

    Each resample draws stores from the whole segment. To parallelize the work, stores are split
    into strata of ``stratum_stores``, and one multinomial draw sets each stratum's sample size.
    Stores without a positive baseline are excluded; segments under ``min_stores`` get no interval.
    """
    totals = _store_totals(sales, periods).where(F.col("w1_revenue") > 0)
    stores = checkpoint_with_metrics(totals.withColumn("one", F.lit(1)))
    segments = (
        stores.frame.groupBy(*SEGMENT)
        .agg(F.count("*").alias("store_count"), *revenue_sum_exprs())
        .select(
            *SEGMENT,
            "store_count",
            (change_ratio(*period_columns()) * 100).alias("revenue_pct_change"),
        )
    )
    stratified_stores = (
        with_running_total(stores, "one", ["store_id"], SEGMENT)
        .where(F.col("group_total") >= min_stores)
        .select(
            *SEGMENT,
            F.xxhash64(F.lit(seed), *SEGMENT).alias("seed"),
            "group_total",
            F.floor((F.col("running_total") - 1) / stratum_stores).alias("stratum"),
            "running_total",
            to_cents("w1_revenue").cast("double").alias("w1"),
            to_cents("w2_revenue").cast("double").alias("w2"),
        )
    )
    tail_prob = (1 - confidence) / 2
    bounds = F.percentile("change", [tail_prob, 1 - tail_prob])
    intervals = (
        _bootstrap_stratum_sums(stratified_stores, num_resamples, stratum_stores)
        .groupBy(*SEGMENT, "redraw")
        .agg(((F.sum("w2") - F.sum("w1")) / F.sum("w1") * 100).alias("change"))
        .groupBy(*SEGMENT)
        .agg(bounds[0].alias("lower_pct"), bounds[1].alias("upper_pct"))
    )
    return segments.join(intervals, list(SEGMENT), "left")


def sample_stratum_indices(
    seed: int, num_stores: int, stratum: int, stratum_size: int, num_resamples: int
) -> np.ndarray:
    """Return how many of each resample's ``num_stores`` draws fall into the given stratum.

    The range of strata is bisected repeatedly, with a binomial draw splitting the counts between
    the halves. Each draw is seeded by its range, so all strata see the same multinomial sample.
    """
    counts = np.full(num_resamples, num_stores)
    low = 0
    high = -(-num_stores // stratum_size)
    while high - low > 1:
        mid = (low + high) // 2
        left_prob = (
            (mid - low)
            * stratum_size
            / (min(high * stratum_size, num_stores) - low * stratum_size)
        )
        left = np.random.default_rng([seed, low, high]).binomial(counts, left_prob)
        counts, low, high = (
            (left, low, mid) if stratum < mid else (counts - left, mid, high)
        )
    return counts


def _bootstrap_stratum_sums(
    stores: DataFrame, num_resamples: int, stratum_stores: int
) -> DataFrame:
    """Sum both periods' revenue, in cents, for each stratum and bootstrap resample."""

    def resample_stratum(key: tuple, stratum_pdf: pd.DataFrame) -> pd.DataFrame:
        region, category, seed, num_stores, stratum = key
        seed = int(seed) % 2**64
        counts = sample_stratum_indices(
            seed, num_stores, stratum, stratum_stores, num_resamples
        )
        rng = np.random.default_rng([seed, stratum, stratum + 1])
        indices = rng.integers(len(stratum_pdf), size=counts.sum())
        resample_ids = np.repeat(np.arange(num_resamples), counts)
        sorted_pdf = stratum_pdf.sort_values("running_total")
        sums = {
            period: np.bincount(
                resample_ids, sorted_pdf[period].to_numpy()[indices], num_resamples
            )
            for period in ("w1", "w2")
        }
        labels = {
            "region": region,
            "category": category,
            "redraw": np.arange(num_resamples),
        }
        return pd.DataFrame(labels | sums)

    ship_package(stores.sparkSession)
    # Resampling is CPU-heavy for its input size, so AQE must not coalesce the partitions.
    return (
        stores.repartition(shuffle_partitions(stores.sparkSession), *SEGMENT, "stratum")
        .groupBy(*SEGMENT, "seed", "group_total", "stratum")
        .applyInPandas(
            resample_stratum,
            "region string, category string, redraw long, w1 double, w2 double",
        )
    )


def _store_totals(sales: DataFrame, periods: Periods) -> DataFrame:
    return period_totals(
        sales.where(periods.either()), [*SEGMENT, "store_id"], periods=periods
    )
