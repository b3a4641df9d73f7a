"""Estimate expected units sold per store, product and shift.

The model is additive in log units: an intercept per store and product, shift and weekday effects
per store, and a price elasticity per product. All parameters are derived from sufficient
statistics aggregated per store and product in one pass. The parameter count grows with the retail
chain, so parameters are stored in tables and joined rather than collected to the driver.
"""

import math
from dataclasses import dataclass, fields
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipscope.functions.money import sum_or_zero
from dipscope.functions.periods import WEEKDAYS
from dipscope.scale.joins import lookup_join
from dipscope.scale.pinning import checkpoint
from dipscope.schema import SHIFTS, STORE_PRODUCT
from dipscope.session import run_concurrently
from dipscope.sources.table import Table

# Shrink effects towards 0 by adding this many zero-effect pseudo-observations.
_PRIOR_ROWS = 5
# Equivalent shrinkage for price elasticity, as a sum of squared log-price deviations.
_PRIOR_PRICE_VARIATION = 0.5
# Log-price differences this large are treated as pricing errors, which carry no demand signal.
_LOG_PRICE_OUTLIER_THRESHOLD = math.log(2)


@dataclass(frozen=True)
class UnitsModel:
    """Fitted parameters at store-product, store, product and overall level."""

    pairs: DataFrame
    stores: DataFrame
    products: DataFrame
    overall: DataFrame

    @classmethod
    def fit(cls, sales: DataFrame) -> Self:
        """Fit the model. Returns and unpriced rows contribute only to the mean-units baselines."""
        pair_stats = checkpoint(_regression_sums_by_pair(sales))
        level = F.try_divide(F.sum("y"), F.sum("n"))
        mean_units = F.sum("units") / F.sum("rows")
        return cls(
            pairs=pair_stats.where(F.col("n") > 0).select(
                *STORE_PRODUCT,
                _mean("y").alias("pair_level"),
                _mean("x").alias("pair_price"),
            ),
            stores=pair_stats.groupBy("store_id").agg(
                *map(_slot_effect, _time_effect_conditions())
            ),
            products=pair_stats.groupBy("product_name").agg(
                level.alias("product_level"),
                _price_elasticity_slope().alias("price_response"),
                mean_units.alias("product_mean_units"),
            ),
            overall=pair_stats.agg(
                level.alias("level"), mean_units.alias("mean_units")
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved model from ``folder``."""
        return cls(
            *[Table(spark, f"{folder}/{field.name}").read() for field in fields(cls)]
        )

    def save(self, folder: str) -> None:
        """Write each set of parameters as a table under ``folder``."""
        spark = self.pairs.sparkSession
        writes = [
            partial(
                Table(spark, f"{folder}/{field.name}").replace,
                getattr(self, field.name),
            )
            for field in fields(self)
        ]
        run_concurrently(spark, writes)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``expected_units`` prediction and the ``product_mean_units`` baseline.

        Unseen store-product pairs fall back to the product level, and unseen products to the
        overall level. A model fitted on empty input returns an empty DataFrame.
        """
        overall = self.overall.first()
        joined = lookup_join(df, self.pairs, STORE_PRODUCT, "left")
        joined = lookup_join(joined, self.stores, ["store_id"], "left")
        joined = lookup_join(joined, self.products, ["product_name"], "left")
        markup = F.log("unit_price") - F.col("pair_price")
        terms = [
            F.coalesce("pair_level", "product_level", F.lit(overall["level"])),
            F.when(
                F.abs(markup) < _LOG_PRICE_OUTLIER_THRESHOLD,
                markup * F.col("price_response"),
            ),
            *[
                F.when(condition, F.col(f"{slot}_effect"))
                for slot, condition in _time_effect_conditions().items()
            ],
        ]
        baseline = F.coalesce("product_mean_units", F.lit(overall["mean_units"]))
        return joined.where(F.lit(overall["mean_units"] is not None)).select(
            *df.columns,
            baseline.alias("product_mean_units"),
            F.exp(sum(F.coalesce(term, F.lit(0.0)) for term in terms)).alias(
                "expected_units"
            ),
        )


def _time_effect_conditions() -> dict[str, Column]:
    """Map each shift and weekday to the predicate that selects its rows."""
    shifts = {shift.lower(): F.col("shift") == shift for shift in SHIFTS}
    return shifts | {
        name: F.weekday("date") == day for day, name in enumerate(WEEKDAYS)
    }


def _regression_sums_by_pair(sales: DataFrame) -> DataFrame:
    """Aggregate per-pair sums of log units (y) and log price (x) where both are defined."""
    is_valid = (F.col("units_sold") > 0) & (F.col("unit_price") > 0)
    x, y = F.col("x"), F.col("y")
    slot_aggs = [
        agg_func(F.when(condition, y)).alias(f"{slot}_{name}")
        for slot, condition in _time_effect_conditions().items()
        for name, agg_func in (("n", F.count), ("y", sum_or_zero))
    ]
    log_cols = {
        "x": F.when(is_valid, F.log("unit_price")),
        "y": F.when(is_valid, F.log("units_sold")),
    }
    return (
        sales.withColumns(log_cols)
        .groupBy(*STORE_PRODUCT)
        .agg(
            F.count("*").alias("rows"),
            F.sum("units_sold").alias("units"),
            F.count(y).alias("n"),
            F.sum(x).alias("x"),
            F.sum(y).alias("y"),
            F.sum(x * x).alias("xx"),
            F.sum(x * y).alias("xy"),
            (F.max(x) - F.min(x)).alias("price_span"),
            *slot_aggs,
        )
    )


def _mean(sum_col: str) -> Column:
    return F.try_divide(sum_col, "n")


def _slot_effect(slot: str) -> Column:
    """Estimate a store's shift or weekday effect as the shrunk mean residual from pair levels."""
    residual_sum = F.col(f"{slot}_y") - F.col(f"{slot}_n") * _mean("y")
    return (F.sum(residual_sum) / (F.sum(f"{slot}_n") + _PRIOR_ROWS)).alias(
        f"{slot}_effect"
    )


def _price_elasticity_slope() -> Column:
    """Return the within-pair slope of log units on log price, excluding price-outlier pairs."""

    def sum_centred_products(cross_product_col: str, variable_col: str) -> Column:
        centred = F.col(cross_product_col) - F.col("x") * _mean(variable_col)
        return F.sum(
            F.when(F.col("price_span") < _LOG_PRICE_OUTLIER_THRESHOLD, centred)
        )

    return sum_centred_products("xy", "y") / (
        sum_centred_products("xx", "x") + _PRIOR_PRICE_VARIATION
    )
