"""Classify the cause of a sales drop in a store category, using managers' findings as labels."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipscope.functions.money import to_cents, sum_or_zero
from dipscope.models.evaluation import repartition_deterministically
from dipscope.scale.joins import lookup_join
from dipscope.scale.pinning import checkpoint, checkpoint_with_metrics

_log = logging.getLogger(__name__)

CASE_KEYS = ("store_id", "category", "week")

# Features compare the case's week with a baseline. The values are defaults for cases with no sales.
_FEATURES = {
    "rows_ratio": 0.0,
    "units_ratio": 0.0,
    "units_per_row_ratio": 1.0,
    "least_product_presence": 0.0,
    "vanished_share": 1.0,
    "lowest_price_ratio": 1.0,
    "highest_price_ratio": 1.0,
    "store_days_ratio": 0.0,
    "store_rows_ratio": 0.0,
}

# Minimum number of weeks with sales for a product to count as part of a store's assortment.
_REGULAR_WEEKS = 3


def add_case_features(cases: DataFrame, sales: DataFrame) -> DataFrame:
    """Add feature columns for each row's store, category and week.

    The features distinguish the causes: a shortage reduces units per row, an outage reduces
    trading days, a withdrawal removes individual products, and a pricing error changes
    individual prices.
    """
    distinct_cases = checkpoint(cases.select(*CASE_KEYS).distinct())
    weekly_sales = checkpoint(
        lookup_join(
            sales,
            distinct_cases.select("store_id").distinct(),
            ["store_id"],
            "left_semi",
        )
        .groupBy(*CASE_KEYS, "product_name")
        .agg(
            F.count("*").alias("rows"),
            F.sum("units_sold").alias("units"),
            F.avg(to_cents("unit_price").cast("bigint")).alias("price"),
            F.bit_or(F.expr("shiftleft(1, weekday(date))")).alias("weekdays"),
        )
    )
    features = lookup_join(
        cases, _product_features(distinct_cases, weekly_sales), CASE_KEYS, "left"
    )
    features = lookup_join(
        features, _store_features(weekly_sales), ["store_id", "week"], "left"
    )
    # Round so that floating-point summation order cannot move a case across a tree split.
    return features.fillna(_FEATURES).withColumns(
        {name: F.round(name, 6) for name in _FEATURES}
    )


def fit_cause_model(labelled_cases: DataFrame, seed: int = 42) -> PipelineModel | None:
    """Fit a random forest on case features labelled with ``cause``; return None for empty input.

    Duplicate findings for a case are aggregated into a sample weight to avoid data skew.
    """
    examples = checkpoint_with_metrics(
        labelled_cases.groupBy(*CASE_KEYS, "cause", *_FEATURES).count()
    )
    if examples.rows == 0:
        return None
    indexer = StringIndexer(
        inputCol="cause", outputCol="label", stringOrderType="alphabetAsc"
    )
    forest = RandomForestClassifier(
        numTrees=60, maxDepth=5, minInstancesPerNode=2, weightCol="count", seed=seed
    )
    training = checkpoint(
        _with_feature_vector(
            repartition_deterministically(examples, *CASE_KEYS, "cause")
        )
    )
    return Pipeline(stages=[indexer, forest]).fit(training)


def predict_causes(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Replace the features with ``predicted_cause`` and ``confidence`` (null without a model)."""
    if model is None:
        scored = features
        cause = F.lit(None)
        confidence = F.lit(None)
    else:
        scored = model.stages[-1].transform(_with_feature_vector(features))
        cause = F.lit(list(model.stages[0].labelsArray[0]))[
            F.col("prediction").cast("int")
        ]
        confidence = F.array_max(vector_to_array(F.col("probability")))
    return scored.select(
        *[name for name in features.columns if name not in _FEATURES],
        cause.cast("string").alias("predicted_cause"),
        confidence.cast("double").alias("confidence"),
    )


def report_accuracy(predictions: DataFrame, max_causes: int = 100) -> dict[str, float]:
    """Log and return per-class accuracy for the ``max_causes`` most frequent causes."""
    is_correct = (F.col("predicted_cause") == F.col("cause")).cast("double")
    labelled = predictions.dropna(subset="cause")
    by_cause = labelled.groupBy("cause").agg(
        F.avg(is_correct), F.count("*").alias("cases")
    )
    accuracy = dict(
        by_cause.orderBy(F.desc("cases"), "cause").drop("cases").take(max_causes)
    )
    _log.info("held-out accuracy per cause: %s", accuracy)
    return accuracy


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*_FEATURES)))


def _product_features(cases: DataFrame, weekly_sales: DataFrame) -> DataFrame:
    """Compare each regular product in the case's store and category with its weekly baseline."""
    baselines = (
        weekly_sales.groupBy("store_id", "category", "product_name")
        .agg(
            F.count("*").alias("weeks"),
            *[
                _trimmed_mean(name).alias(f"usual_{name}")
                for name in ("rows", "units", "price")
            ],
        )
        .where(F.col("weeks") >= _REGULAR_WEEKS)
    )
    rows = F.col("rows")
    usual_rows = F.col("usual_rows")
    usual_units = F.col("usual_units")
    price_ratio = F.try_divide("price", "usual_price")

    def ratio(numerator: Column, denominator: Column) -> Column:
        return F.try_divide(sum_or_zero(numerator), F.sum(denominator))

    return (
        cases.join(baselines, ["store_id", "category"])
        .join(weekly_sales, [*CASE_KEYS, "product_name"], "left")
        .groupBy(*CASE_KEYS)
        .agg(
            ratio(rows, usual_rows).alias("rows_ratio"),
            ratio(F.col("units"), usual_units).alias("units_ratio"),
            ratio(F.col("units"), rows * usual_units / usual_rows).alias(
                "units_per_row_ratio"
            ),
            F.min(F.coalesce(rows, F.lit(0)) / usual_rows).alias(
                "least_product_presence"
            ),
            ratio(F.when(rows.isNull(), usual_rows), usual_rows).alias(
                "vanished_share"
            ),
            F.min(price_ratio).alias("lowest_price_ratio"),
            F.max(price_ratio).alias("highest_price_ratio"),
        )
    )


def _trimmed_mean(name: str) -> Column:
    """Return the mean excluding the highest and lowest weeks, one of which may be the drop."""
    return F.try_divide(F.sum(name) - F.max(name) - F.min(name), F.count(name) - 2)


def _store_features(weekly_sales: DataFrame) -> DataFrame:
    """Compute each store's weekly trading days and row count relative to its medians."""
    store_weeks = weekly_sales.groupBy("store_id", "week").agg(
        F.bit_count(F.bit_or("weekdays")).alias("days"), F.sum("rows").alias("rows")
    )
    store_window = Window.partitionBy("store_id")
    ratios = [
        (F.col(name) / F.median(name).over(store_window)).alias(f"store_{name}_ratio")
        for name in ("days", "rows")
    ]
    return store_weeks.select("store_id", "week", *ratios)
