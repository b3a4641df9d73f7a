"""Cluster stores into comparable peer groups by their revenue shares per shift and weekday."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dipscope.functions.money import money_sum
from dipscope.functions.periods import WEEKDAYS
from dipscope.models.evaluation import repartition_deterministically
from dipscope.scale.joins import lookup_join
from dipscope.scale.pinning import (
    CheckpointedFrame,
    checkpoint,
    checkpoint_with_metrics,
)
from dipscope.schema import SHIFTS
from dipscope.session import run_concurrently

SHARE_COLUMNS = tuple(f"{slot.lower()}_share" for slot in (*SHIFTS, *WEEKDAYS))


def build_store_profiles(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return total positive revenue and its shift and weekday shares for each given store."""
    conditions = [F.col("shift") == shift for shift in SHIFTS]
    conditions += [F.weekday("date") == day for day in range(len(WEEKDAYS))]
    total = money_sum("revenue")
    shares = [
        (money_sum(F.when(condition, F.col("revenue"))) / total.cast("double")).alias(
            name
        )
        for name, condition in zip(SHARE_COLUMNS, conditions)
    ]
    return (
        sales.where((F.col("revenue") > 0) & F.col("shift").isin(*SHIFTS))
        .groupBy("store_id")
        .agg(total.alias("total_revenue"), *shares)
        .join(stores, "store_id", "left_semi")
    )


def store_peer_groups(
    profiles: DataFrame, num_groups: int = 4, restarts: int = 3, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Cluster ``build_store_profiles`` output with k-means, keeping the lowest-cost restart.

    Returns the stores, with their ``peer_group`` and ``distance`` from its centroid, and the
    groups, with their size and centroid. Groups are numbered in order of minimum ``store_id``.
    """
    clustered = checkpoint(
        _assign_clusters(checkpoint_with_metrics(profiles), num_groups, restarts, seed)
    )
    # One row per cluster, so the unpartitioned window holds at most ``num_groups`` rows.
    centroids = checkpoint_with_metrics(
        clustered.groupBy("cluster")
        .agg(
            F.min("store_id").alias("least_store"),
            F.count("*").alias("stores"),
            F.array(*map(F.avg, SHARE_COLUMNS)).alias("centre"),
        )
        .withColumn(
            "peer_group",
            F.row_number().over(Window.orderBy("least_store")).cast("bigint"),
        )
    )
    means = {name: F.col("centre")[index] for index, name in enumerate(SHARE_COLUMNS)}
    distance = F.sqrt(sum((F.col(name) - mean) ** 2 for name, mean in means.items()))
    members = lookup_join(clustered, centroids, ["cluster"]).select(
        "store_id", "total_revenue", "peer_group", distance.alias("distance")
    )
    return members, centroids.frame.withColumns(means).select(
        "peer_group", "stores", *SHARE_COLUMNS
    )


def _assign_clusters(
    profiles: CheckpointedFrame, k: int, restarts: int, seed: int
) -> DataFrame:
    # MLlib fails if k exceeds the number of distinct points.
    k = profiles.frame.select(*SHARE_COLUMNS).distinct().limit(k).count()
    if k < 2:
        return profiles.frame.withColumn("cluster", F.lit(0))
    points = checkpoint(
        repartition_deterministically(profiles, "store_id").withColumn(
            "features", array_to_vector(F.array(*SHARE_COLUMNS))
        )
    )
    params = {"k": k, "initSteps": k, "maxIter": 100, "predictionCol": "cluster"}
    estimators = [KMeans(**params, seed=seed + restart) for restart in range(restarts)]
    models = run_concurrently(
        points.sparkSession,
        [partial(estimator.fit, points) for estimator in estimators],
    )
    # Round costs so that floating-point noise from task completion order cannot break ties.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9e}")
    )
    return best_model.transform(points).drop("features")
