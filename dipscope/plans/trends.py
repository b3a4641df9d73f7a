"""Queries that track drops across the full sales history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipscope.operators import change_points, episodes, history, stockouts
from dipscope.plans.inputs import cast_decimals_to_double, read_sales
from dipscope.schema import CALENDAR_START


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare, rank and flag segments for every week of the history."""
    return cast_decimals_to_double(history.weekly_trend(read_sales(spark, data_dir)))


def worst_segment_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's worst segment, and its store and product with the largest losses."""
    return cast_decimals_to_double(
        history.worst_segment_by_week(read_sales(spark, data_dir))
    )


def custom_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores within each shift by gross profit change between consecutive 28-day periods."""
    sales = read_sales(spark, data_dir).withColumn(
        "profit", F.col("revenue") - F.col("cost")
    )
    changes = history.custom_period_change(
        sales,
        ["store_id", "shift"],
        "profit",
        CALENDAR_START,
        days=28,
        rank_within=["shift"],
    )
    return cast_decimals_to_double(changes)


def trailing_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store categories that fell well below their trailing four-week average."""
    return cast_decimals_to_double(
        history.trailing_baseline_alerts(read_sales(spark, data_dir))
    )


def drop_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each store category recovered from a drop, and its cumulative loss until then."""
    return cast_decimals_to_double(history.drop_recovery(read_sales(spark, data_dir)))


def drop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, duration and loss of each segment's drop episodes."""
    return cast_decimals_to_double(
        episodes.drop_episodes(episodes.find_drop_days(read_sales(spark, data_dir)))
    )


def drop_incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster segment drop days into incidents by adjacent dates and shared region or category."""
    drop_days = episodes.find_drop_days(read_sales(spark, data_dir))
    return cast_decimals_to_double(episodes.drop_incident_clusters(drop_days))


def stockout_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which an active store had no sales of a product it previously sold."""
    return stockouts.stockout_runs(read_sales(spark, data_dir))


def revenue_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the daily revenue series of each product and region at its change points."""
    return change_points.revenue_change_points(read_sales(spark, data_dir))
