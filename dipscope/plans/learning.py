"""Queries that fit a model to the sales and return its scores."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipscope.models import (
    anomaly_scores,
    drop_causes,
    drop_rules,
    elasticity,
    forecast,
    nowcast,
    peer_groups,
)
from dipscope.models.evaluation import report_errors
from dipscope.models.expected_units import UnitsModel
from dipscope.plans.inputs import (
    HOLDOUT_START,
    create_output_table,
    cast_decimals_to_double,
    read,
    read_sales,
)
from dipscope.scale.pinning import checkpoint
from dipscope.session import output_folder

_HOLDOUT_WEEKS = ("Week_7", "Week_8")


def forecast_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each store's daily revenue forecasts and actuals for the holdout week."""
    stores = read(spark, data_dir, "stores")
    table = create_output_table(spark, "forecasts")
    daily = forecast.daily_store_revenue(read_sales(spark, data_dir), stores)
    table.replace(
        forecast.add_actual_revenue(forecast.forecast_week(daily, HOLDOUT_START), daily)
    )
    forecasts = table.read()
    report_errors(
        forecasts, "actual_revenue", ["forecast_revenue", "last_week_revenue"]
    )
    return cast_decimals_to_double(forecasts)


def expected_units_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on earlier sales, then predict units for each holdout sale."""
    sales = read_sales(spark, data_dir)
    model_dir = output_folder(spark, "units_model")
    is_holdout = F.col("date") >= HOLDOUT_START
    UnitsModel.fit(sales.where(~is_holdout)).save(model_dir)
    prediction_cols = ["product_mean_units", "expected_units"]
    predictions = UnitsModel.load(spark, model_dir).score(sales.where(is_holdout))
    predictions = checkpoint(predictions.select("id", "units_sold", *prediction_cols))
    report_errors(predictions, "units_sold", prediction_cols)
    return predictions


def store_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four peer groups by sales timing, and write the group profiles."""
    stores = read(spark, data_dir, "stores")
    profiles = peer_groups.build_store_profiles(read_sales(spark, data_dir), stores)
    assignments, group_profiles = peer_groups.store_peer_groups(profiles)
    create_output_table(spark, "peer_groups").replace(group_profiles)
    return cast_decimals_to_double(assignments)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    products = read(spark, data_dir, "products")
    return elasticity.price_elasticity(read_sales(spark, data_dir), products)


def drop_cause_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a cause classifier on labeled drops, then score unlabeled and holdout ones."""
    cases = read(spark, data_dir, "drop_reviews").select(
        "review_id", *drop_causes.CASE_KEYS, "cause"
    )
    features = checkpoint(
        drop_causes.add_case_features(cases, read_sales(spark, data_dir))
    )
    is_training = F.isnotnull("cause") & ~F.col("week").isin(*_HOLDOUT_WEEKS)
    if model := drop_causes.fit_cause_model(features.where(is_training)):
        model_dir = output_folder(spark, "cause_model")
        model.save(model_dir)
        model = PipelineModel.load(model_dir)
    predictions = drop_causes.predict_causes(model, features.where(~is_training))
    drop_causes.report_accuracy(predictions)
    return predictions


def drop_rule_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a few interpretable rules that separate declining sales from stable sales."""
    return cast_decimals_to_double(
        drop_rules.drop_rule_discovery(read_sales(spark, data_dir))
    )


def store_day_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each store-day for anomalies in revenue, units, prices and category mix."""
    return cast_decimals_to_double(
        anomaly_scores.store_day_anomaly_scores(read_sales(spark, data_dir))
    )


def late_sales_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's final revenue for the last seven days, allowing for late data."""
    return cast_decimals_to_double(
        nowcast.late_sales_nowcast(read(spark, data_dir, "sales_feed"))
    )
