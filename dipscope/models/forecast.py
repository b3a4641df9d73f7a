"""Forecast each store's daily revenue as a recent level multiplied by weekday seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dipscope.functions.money import money_sum
from dipscope.functions.periods import DAYS_PER_WEEK
from dipscope.scale.pinning import checkpoint
from dipscope.schema import STORE_DAY

# Half-life of the recency weights used to estimate the level.
_HALF_LIFE_DAYS = 7
# Weight of the chain-wide prior, in days. Kept low because seasonality varies widely by store.
_PRIOR_DAYS = 0.25
# A store with no positive revenue for this many days is considered closed.
_CLOSED_AFTER_DAYS = 3


def daily_store_revenue(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return daily revenue for the given stores, checkpointed for reuse in fitting and scoring."""
    daily_revenue = sales.groupBy("store_id", "date").agg(
        money_sum("revenue").alias("revenue")
    )
    return checkpoint(daily_revenue.join(stores, "store_id", "left_semi"))


def forecast_week(daily_revenue: DataFrame, start_date: date) -> DataFrame:
    """Return ``forecast_revenue`` for the seven days from ``start_date``, using only earlier data.

    On the log scale, a store's weekday effect is its mean deviation on that weekday, shrunk
    towards the chain-wide effect. Its level is the recency-weighted median of the deseasonalised
    values, which tracks level shifts but is robust to short dips. The forecast is 0 for closed
    stores and for weekdays on which an established store has never traded.
    """
    history = daily_revenue.where(F.col("date") < start_date)
    age = F.datediff(F.lit(start_date), "date")
    trading_days = history.where(F.col("revenue") > 0).select(
        "store_id",
        age.alias("age"),
        F.weekday("date").alias("day"),
        F.log("revenue").alias("y"),
    )
    store_window = Window.partitionBy("store_id")
    centred = checkpoint(
        trading_days.withColumn("deviation", F.col("y") - F.avg("y").over(store_window))
    )
    by_weekday = dict(centred.groupBy("day").agg(F.avg("deviation")).collect())
    chain_effects = F.lit([by_weekday.get(day, 0.0) for day in range(DAYS_PER_WEEK)])

    weekday = F.weekday("date")
    fallback_effect = F.when(F.col("oldest") < DAYS_PER_WEEK, chain_effects[weekday])
    estimate = F.exp(
        F.col("level") + F.coalesce(F.col("pattern")[weekday], fallback_effect)
    )
    forecast = F.when(F.col("newest") <= _CLOSED_AFTER_DAYS, F.round(estimate, 2))
    forecast_dates = [
        start_date + timedelta(days=offset) for offset in range(DAYS_PER_WEEK)
    ]
    models = _fit_store_models(centred.withColumn("prior", chain_effects[F.col("day")]))
    return (
        history.select("store_id")
        .distinct()
        .join(models, "store_id", "left")
        .withColumn("date", F.explode(F.lit(forecast_dates)))
        .select(
            "store_id",
            "date",
            F.coalesce(forecast, F.lit(0.0)).alias("forecast_revenue"),
        )
    )


def add_actual_revenue(forecasts: DataFrame, daily_revenue: DataFrame) -> DataFrame:
    """Join ``actual_revenue`` and ``last_week_revenue`` to each forecast, defaulting to 0."""
    keys = list(STORE_DAY)
    for name, lag_days in (("actual_revenue", 0), ("last_week_revenue", DAYS_PER_WEEK)):
        lagged = daily_revenue.select(
            "store_id", F.date_add("date", lag_days), "revenue"
        ).toDF(*keys, name)
        forecasts = forecasts.join(lagged, keys, "left").fillna(0, name)
    return forecasts.select(
        *keys, "actual_revenue", "last_week_revenue", "forecast_revenue"
    )


def _fit_store_models(trading_days: DataFrame) -> DataFrame:
    """Fit each store's level and weekday effects. Windows hold only one row per trading day."""
    store_window = Window.partitionBy("store_id")
    weekday_window = Window.partitionBy("store_id", "day")
    weekday_effect = (
        F.sum("deviation").over(weekday_window) + _PRIOR_DAYS * F.col("prior")
    ) / (F.count("*").over(weekday_window) + _PRIOR_DAYS)
    weight = F.pow(0.5, F.col("age") / _HALF_LIFE_DAYS)
    is_upper_half = 2 * F.sum(weight).over(store_window.orderBy("adjusted")) >= F.sum(
        weight
    ).over(store_window)
    effect_aggs = [
        F.max(F.when(F.col("day") == day, F.col("pattern")))
        for day in range(DAYS_PER_WEEK)
    ]
    return (
        trading_days.repartition("store_id")
        .withColumn("pattern", weekday_effect)
        .withColumn("adjusted", F.col("y") - F.col("pattern"))
        .withColumn("upper_half", is_upper_half)
        .groupBy("store_id")
        .agg(
            F.min(F.when(F.col("upper_half"), F.col("adjusted"))).alias("level"),
            F.array(*effect_aggs).alias("pattern"),
            F.min("age").alias("newest"),
            F.max("age").alias("oldest"),
        )
    )
