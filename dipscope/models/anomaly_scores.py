"""Unsupervised multivariate anomaly scoring per store and day, with no fixed threshold."""

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipscope.functions.money import money_sum
from dipscope.operators.quality import median_prices
from dipscope.scale.joins import lookup_join
from dipscope.scale.ordering import with_rank
from dipscope.scale.pinning import checkpoint_with_metrics

SIGNALS = ("revenue", "units", "price", "mix")

# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_DEVIATION = 1.4826
# Floor on the standard deviation, so that noise in a low-variance store is not scored as anomalous.
_MIN_DEVIATION = 0.03
# Clip z-scores to this magnitude when estimating correlations, to limit the influence of outliers.
_CORRELATION_Z_CUTOFF = 3.0
# Shrink correlations by this fraction, because revenue and units are nearly collinear.
_SHRINKAGE = 0.05


def store_day_anomaly_scores(sales: DataFrame) -> DataFrame:
    """Return one row per store and date with four z-scores, an ``anomaly_score`` and its rank.

    The signals are revenue, units, price relative to the product's median, and the distance
    between the day's category mix and the store's. Each is standardised using per-store medians.
    The score is their Mahalanobis distance, so it is also high when normally correlated signals
    diverge. ``main_signal`` is the signal with the largest absolute z-score.
    """
    z_scores = [F.col(f"{signal}_z") for signal in SIGNALS]
    pairs = {f"{i}_{j}": (i, j) for i, j in combinations(range(len(SIGNALS)), 2)}
    store_days = checkpoint_with_metrics(
        _standardise_signals(_compute_store_day_signals(sales)),
        **{
            name: _correlation(z_scores[i], z_scores[j])
            for name, (i, j) in pairs.items()
        },
    )
    correlations = np.eye(len(SIGNALS))
    for name, (i, j) in pairs.items():
        correlations[i, j] = correlations[j, i] = (store_days.metrics[name] or 0.0) * (
            1 - _SHRINKAGE
        )
    whitening = np.linalg.inv(np.linalg.cholesky(correlations)).tolist()
    distance = F.sqrt(
        sum(sum(z * w for z, w in zip(z_scores, row)) ** 2 for row in whitening)
    )
    abs_z_scores = F.array(*map(F.abs, z_scores))
    main_signal = F.element_at(
        F.lit(list(SIGNALS)),
        F.array_position(abs_z_scores, F.array_max(abs_z_scores)).cast("int"),
    )
    scored = store_days.frame.withColumns(
        {"main_signal": main_signal, "anomaly_score": F.round(distance, 4)}
    )
    return with_rank(scored, -F.col("anomaly_score"), "anomaly_rank")


def _compute_store_day_signals(sales: DataFrame) -> DataFrame:
    """Compute the raw signals, pre-aggregating to one row per store, date and category."""
    markup = (
        F.col("unit_price").cast("double") / F.col("usual_price").cast("double") - 1
    )
    category_totals = (
        lookup_join(sales, median_prices(sales), ["product_name"], "left")
        .groupBy("store_id", "date", "category")
        .agg(
            money_sum("revenue").alias("revenue"),
            F.sum("units_sold").alias("units"),
            F.sum(markup).alias("markup"),
            F.count("*").alias("rows"),
        )
        .repartition("store_id")
        .withColumn("taken", F.greatest(F.col("revenue").cast("double"), F.lit(0.0)))
    )
    baseline_share = F.try_divide(
        F.sum("taken").over(Window.partitionBy("store_id", "category")),
        F.sum("taken").over(Window.partitionBy("store_id")),
    )
    overlap = F.try_divide(
        F.sum(F.sqrt(F.col("taken") * F.col("share"))), F.sqrt(F.sum("taken"))
    )
    hellinger = F.sqrt(F.greatest(1 - F.coalesce(overlap, F.lit(0.0)), F.lit(0.0)))
    # asinh acts like a log transform but handles zero and negative totals caused by returns.
    return (
        category_totals.withColumn("share", baseline_share)
        .groupBy("store_id", "date")
        .agg(
            money_sum("revenue").alias("total_revenue"),
            F.sum("units").alias("total_units"),
            F.asinh(money_sum("revenue")).alias("revenue_z"),
            F.asinh(F.sum("units")).alias("units_z"),
            F.coalesce(F.sum("markup") / F.sum("rows"), F.lit(0.0)).alias("price_z"),
            hellinger.alias("mix_z"),
        )
    )


def _standardise_signals(store_days: DataFrame) -> DataFrame:
    """Compute robust z-scores from each store's weekday median and store-wide MAD."""
    store_window = Window.partitionBy("store_id")
    weekday_window = Window.partitionBy("store_id", F.weekday("date"))
    z_cols = [f"{signal}_z" for signal in SIGNALS]

    def scale_by_mad(name: str) -> Column:
        robust_std = F.median(F.abs(name)).over(store_window) * _MAD_TO_DEVIATION
        return F.round(F.col(name) / F.greatest(robust_std, F.lit(_MIN_DEVIATION)), 4)

    centred = {
        name: F.col(name) - F.median(name).over(weekday_window) for name in z_cols
    }
    return store_days.withColumns(centred).withColumns(
        {name: scale_by_mad(name) for name in z_cols}
    )


def _correlation(left: Column, right: Column) -> Column:
    a, b = (
        F.greatest(
            F.least(score, F.lit(_CORRELATION_Z_CUTOFF)), F.lit(-_CORRELATION_Z_CUTOFF)
        )
        for score in (left, right)
    )
    return F.try_divide(F.sum(a * b), F.sqrt(F.sum(a * a) * F.sum(b * b)))
