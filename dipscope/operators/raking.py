"""Separate store-wide and category-wide effects from drops specific to a store-category pair."""

from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipscope.operators.comparison import (
    FIRST_TWO_WEEKS,
    Periods,
    period_totals,
    period_columns,
)
from dipscope.scale.joins import join_one_to_one, lookup_join
from dipscope.scale.pinning import (
    CheckpointedFrame,
    checkpoint,
    checkpoint_with_metrics,
)

# Maximum number of past residual differences used by Anderson acceleration.
_ANDERSON_HISTORY_SIZE = 10


def raked_expected_revenue(
    sales: DataFrame,
    periods: Periods = FIRST_TWO_WEEKS,
    tolerance: float = 1e-11,
    max_sweeps: int = 1000,
) -> DataFrame:
    """Compute each store-category pair's expected revenue from the store and category totals.

    The baseline revenue is scaled by one factor per store and one per category until it sums
    to the current revenue of every store and every category (iterative proportional fitting).
    An ``actual_to_expected`` well below 1 indicates a drop that neither effect explains. Only
    pairs with positive revenue in both periods are included.

    Raises:
        RuntimeError: if a category's residual exceeds ``tolerance`` after ``max_sweeps``.
    """
    baseline, current = period_columns()
    keys = ["store_id", "category"]
    # Partition by store and cache, so that each sweep only shuffles partial sums per category.
    cells = (
        period_totals(sales.where(periods.either()), keys, periods=periods)
        .where((baseline > 0) & (current > 0))
        .select(*keys, baseline.cast("double"), current.cast("double"))
        .repartition("store_id")
        .sortWithinPartitions("store_id")
        .persist()
    )
    try:
        fitted = checkpoint(_fit(cells, tolerance, max_sweeps))
    finally:
        cells.unpersist()
    expected = F.col("expected_revenue")
    return fitted.select(
        *cells.columns, expected, (current / expected).alias("actual_to_expected")
    )


class _AndersonAccelerator:
    """Accelerates a fixed-point iteration by extrapolating from recent iterates (Anderson, 1965).

    Plain sweeps converge slowly when groups of stores share few categories. Each category's
    history stays in the factors DataFrame, newest first, and only the small Gram matrix of the
    residuals is collected. To ensure convergence, an extrapolation that increases the loss is
    rolled back and the step size limit is reduced.
    """

    _MAX_REACH = 2.0
    _NOISE = 1e-9

    def __init__(self) -> None:
        self._depth = 0
        self._loss = np.inf
        self._reach = self._MAX_REACH

    def gram(self) -> Column:
        """Build the flattened Gram matrix of the latest residual and past residual differences."""
        vectors = [
            "steps[0]",
            *[f"(steps[{i}] - steps[{i + 1}])" for i in range(self._depth)],
        ]
        dot_products = ", ".join(
            f"sum({left} * {right})" for left in vectors for right in vectors
        )
        return F.expr(f"array({dot_products})")

    def propose(self, sweep_result: CheckpointedFrame) -> CheckpointedFrame:
        """Return the next factors, given a plain sweep with its ``loss`` and ``gram`` metrics."""
        loss = sweep_result.metrics["loss"]
        depth = self._depth
        iterates = F.col("points")
        if depth > 1 and loss > self._loss + self._NOISE * (1 + abs(self._loss)):
            self._depth, self._reach = 0, self._reach / 4
            return _update_factors(sweep_result, iterates[1])
        self._loss, self._depth = loss, min(depth + 1, _ANDERSON_HISTORY_SIZE)
        if not depth:
            return _update_factors(sweep_result, iterates[0])

        weights = _least_squares(
            np.reshape(sweep_result.metrics["gram"], (depth + 1, depth + 1))
        )
        delta = sum(
            (iterates[i + 1] - iterates[i]) * weight for i, weight in enumerate(weights)
        )
        deltas = checkpoint_with_metrics(
            sweep_result.frame.withColumn("jump", delta), longest=F.max(F.abs("jump"))
        )
        damping = self._reach / max(deltas.metrics["longest"], self._reach)
        self._reach = min(2 * self._reach, self._MAX_REACH)
        return _update_factors(deltas, iterates[0] + F.col("jump") * damping)


def _update_factors(
    factors: CheckpointedFrame, log_factor: Column
) -> CheckpointedFrame:
    updated = factors.frame.select(
        "category", log_factor.alias("log_factor"), "points", "steps"
    )
    return replace(factors, frame=updated)


def _least_squares(gram: np.ndarray) -> list[float]:
    """Return least-squares weights that fit a Gram matrix's first vector using the others."""
    norms = np.sqrt(np.diag(gram)[1:]).clip(min=1e-100)
    normalized = gram[1:, 1:] / np.outer(norms, norms)
    return (
        np.linalg.lstsq(normalized, gram[1:, 0] / norms, rcond=1e-13)[0] / norms
    ).tolist()


def _fit(cells: DataFrame, tolerance: float, max_sweeps: int) -> DataFrame:
    """Run Anderson-accelerated raking sweeps until the category totals converge."""
    empty_history = F.array().cast("array<double>")
    initial_state = {
        "log_factor": F.lit(0.0),
        "points": empty_history,
        "steps": empty_history,
    }
    factors = checkpoint_with_metrics(
        cells.select("category").distinct().withColumns(initial_state)
    )
    accelerator = _AndersonAccelerator()
    for _ in range(max_sweeps):
        fitted = _scale_to_store_totals(cells, factors)
        sweep_result = checkpoint_with_metrics(
            _compute_category_factors(fitted, factors),
            gap=F.max(F.abs(F.col("steps")[0])),
            loss=F.sum("deviance"),
            gram=accelerator.gram(),
        )
        if (sweep_result.metrics["gap"] or 0.0) <= tolerance:
            return fitted
        factors = accelerator.propose(sweep_result)
    raise RuntimeError(f"raking did not converge within {max_sweeps} sweeps")


def _scale_to_store_totals(cells: DataFrame, factors: CheckpointedFrame) -> DataFrame:
    """Apply the category factors, then scale each store to its current revenue."""
    baseline, current = period_columns()
    weight = baseline * F.exp("log_factor")
    store_window = Window.partitionBy("store_id")
    expected = (
        weight / F.sum(weight).over(store_window) * F.sum(current).over(store_window)
    )
    return lookup_join(cells, factors, ["category"]).select(
        *cells.columns, "log_factor", expected.alias("expected_revenue")
    )


def _compute_category_factors(
    fitted: DataFrame, factors: CheckpointedFrame
) -> DataFrame:
    """Compute each category's corrected log factor and residual and prepend them to its history."""
    current = F.col("w2_revenue")
    expected = F.col("expected_revenue")
    category_stats = fitted.groupBy("category").agg(
        F.log(F.sum(current) / F.sum(expected)).alias("step"),
        F.sum(current * F.log(current / expected)).alias("deviance"),
    )

    def prepend_to_history(column: str, latest: Column) -> Column:
        return F.slice(
            F.array_prepend(column, latest), 1, _ANDERSON_HISTORY_SIZE + 1
        ).alias(column)

    return join_one_to_one(category_stats, factors, ["category"]).select(
        "category",
        "deviance",
        prepend_to_history("points", F.col("log_factor") + F.col("step")),
        prepend_to_history("steps", F.col("step")),
    )
