"""Detect change points in daily revenue without requiring a baseline week."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipscope.functions.money import to_cents, money_sum
from dipscope.functions.periods import distinct_dates
from dipscope.scale.pinning import checkpoint
from dipscope.session import ship_package

_INTERVALS_SCHEMA = "array<struct<first: int, days: bigint, mean_cents: double>>"

# Maximum matrix size (series x days) per segmentation batch.
_MAX_MATRIX_CELLS = 1 << 20


def revenue_change_points(
    sales: DataFrame,
    keys: Sequence[str] = ("region", "product_name"),
    min_days: int = 7,
    min_shift_pct: int = 20,
) -> DataFrame:
    """Split each key's daily revenue into intervals with a stable mean, by binary segmentation.

    Each series has one value per distinct date in ``sales``. An interval is split at the point
    that minimizes squared error while leaving at least ``min_days`` on each side, provided that
    the mean shifts by more than ``min_shift_pct`` percent at that point.
    """
    ship_package(sales.sparkSession)
    daily = checkpoint(
        sales.groupBy(*keys, "date").agg(to_cents(money_sum("revenue")).alias("cents"))
    )
    series = (
        daily.groupBy(*keys)
        .agg(
            F.collect_list(F.struct(F.unix_date("date").alias("day"), "cents")).alias(
                "sold"
            )
        )
        .withColumn("calendar", distinct_dates(daily))
    )

    @F.pandas_udf(_INTERVALS_SCHEMA)
    def find_intervals(
        calendars: pd.Series, days: pd.Series, amounts: pd.Series
    ) -> pd.Series:
        calendar, intervals = calendars.iloc[0], []
        batch_size = max(1, _MAX_MATRIX_CELLS // len(calendar))
        for offset in range(0, len(days), batch_size):
            batch = slice(offset, offset + batch_size)
            matrix = _build_series_matrix(
                calendar, days.to_numpy()[batch], amounts.to_numpy()[batch]
            )
            intervals += binary_segmentation(matrix, min_days, min_shift_pct)
        return pd.Series(intervals)

    epoch_days = F.transform("calendar", lambda day: F.unix_date(day))
    intervals = find_intervals(epoch_days, "sold.day", "sold.cents")
    start_idx, days = F.col("first"), F.col("days")
    return series.select(*keys, "calendar", F.inline(intervals)).select(
        *keys,
        F.get("calendar", start_idx).alias("start_date"),
        F.get("calendar", (start_idx + days - 1).cast("int")).alias("end_date"),
        days,
        (F.col("mean_cents") / 100).alias("mean_revenue"),
    )


def binary_segmentation(
    series: np.ndarray, min_length: int, min_shift_pct: int
) -> list[list[tuple[int, int, float]]]:
    """Split each row of an integer matrix into (start index, length, mean) intervals.

    Splitting is vectorized over the pending intervals of all rows. Floating-point scores only
    select candidates: near ties use exact arithmetic, so the earliest split wins a true tie.
    """
    num_series, length = series.shape
    cumsum = np.insert(series.cumsum(axis=1), 0, 0, axis=1)
    positions = np.arange(length + 1)
    intervals = [[] for _ in range(num_series)]
    rows, low, high = (
        np.arange(num_series),
        np.zeros(num_series, int),
        np.full(num_series, length),
    )
    while len(rows):
        total, left_sum = (
            cumsum[rows, high] - cumsum[rows, low],
            cumsum[rows] - cumsum[rows, low][:, None],
        )
        left_len = positions - low[:, None]
        right_len = high[:, None] - positions
        # Equivalent to (right mean - left mean) * left_len * right_len.
        contrast = (total[:, None] - left_sum) * left_len - left_sum * right_len
        is_valid = np.minimum(left_len, right_len) >= min_length
        splits = _find_best_splits(contrast, left_len * right_len, is_valid)

        best_idx = np.arange(len(rows)), splits
        scaled_left_mean = left_sum[best_idx] * right_len[best_idx]
        exceeds_min_shift = (
            100 * abs(contrast[best_idx]) > min_shift_pct * scaled_left_mean
        )
        should_split = is_valid[best_idx] & (scaled_left_mean > 0) & exceeds_min_shift
        completed = (
            values[~should_split].tolist() for values in (rows, low, high - low, total)
        )
        for row, start_idx, days, amount in zip(*completed):
            intervals[row].append((start_idx, days, amount / days))
        rows, splits = np.tile(rows[should_split], 2), splits[should_split]
        low, high = np.append(low[should_split], splits), np.append(
            splits, high[should_split]
        )
    return [sorted(row_intervals) for row_intervals in intervals]


def _find_best_splits(
    contrast: np.ndarray, weight: np.ndarray, is_valid: np.ndarray
) -> np.ndarray:
    """Return the first valid index in each row that maximizes ``contrast ** 2 / weight``."""
    gain = np.where(is_valid, contrast.astype(float) ** 2 / weight.clip(min=1), -1)
    splits = gain.argmax(axis=1)
    is_near_max = (gain > 0) & (gain >= gain.max(axis=1, keepdims=True) * (1 - 1e-12))
    for row in np.flatnonzero(is_near_max.sum(axis=1) > 1):
        candidates = np.flatnonzero(is_near_max[row])
        exact_gain = [
            Fraction(int(contrast[row, i]) ** 2, int(weight[row, i]))
            for i in candidates
        ]
        splits[row] = candidates[exact_gain.index(max(exact_gain))]
    return splits


def _build_series_matrix(
    calendar: np.ndarray, days: np.ndarray, amounts: np.ndarray
) -> np.ndarray:
    """Build a series-by-date matrix of int64, or Python ints if multiplication could overflow."""
    values = np.frompyfunc(int, 1, 1)(np.concatenate(amounts))
    fits_int64 = 1000 * len(calendar) ** 2 * abs(values).max() < 2**63
    matrix = np.zeros((len(days), len(calendar)), np.int64 if fits_int64 else object)
    rows = np.repeat(np.arange(len(days)), list(map(len, days)))
    matrix[rows, np.searchsorted(calendar, np.concatenate(days))] = values
    return matrix
