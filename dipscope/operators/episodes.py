"""Group consecutive drop days into per-segment episodes and cross-segment incidents.

Arrays and windows here hold at most one entry per date, regardless of a key's sales volume.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipscope.functions.change import drop_exceeds_threshold
from dipscope.functions.money import money_sum
from dipscope.functions.periods import DAYS_PER_WEEK, distinct_dates
from dipscope.scale.components import connected_components
from dipscope.scale.joins import lookup_join
from dipscope.scale.ordering import with_row_number
from dipscope.scale.pinning import checkpoint, checkpoint_with_metrics
from dipscope.schema import ALERT_THRESHOLD_PCT, CALENDAR_START, SEGMENT


def find_drop_days(
    sales: DataFrame,
    start: date = CALENDAR_START,
    threshold: float = ALERT_THRESHOLD_PCT,
) -> DataFrame:
    """Find days when a segment's drop from the same baseline weekday exceeds the threshold.

    The baseline week begins at ``start``. Every later date present in ``sales`` is checked, so a
    segment with no sales that day counts as a drop. ``start_date`` is the first day of the run
    of consecutive drop days, and ``latest`` flags the last date in the table.
    """
    daily = checkpoint(
        sales.groupBy(*SEGMENT, "date").agg(money_sum("revenue").alias("revenue"))
    )

    def is_later_same_weekday(day: Column) -> Column:
        return (day > F.col("date")) & (F.datediff(day, "date") % DAYS_PER_WEEK == 0)

    daily_baselines = (
        daily.where(
            F.col("date").between(start, start + timedelta(days=DAYS_PER_WEEK - 1))
        )
        .withColumn("calendar", distinct_dates(daily))
        .withColumn("day", F.explode(F.filter("calendar", is_later_same_weekday)))
        .select(
            *SEGMENT,
            F.col("day").alias("date"),
            F.col("revenue").alias("baseline"),
            (F.col("day") == F.element_at("calendar", -1)).alias("latest"),
        )
    )
    baseline = F.col("baseline")
    revenue = F.coalesce("revenue", F.lit(0))
    date_window = Window.partitionBy(*SEGMENT).orderBy("date")
    is_consecutive = F.datediff("date", F.lag("date").over(date_window)).eqNullSafe(1)
    return (
        daily_baselines.join(daily, [*SEGMENT, "date"], "left")
        .where(drop_exceeds_threshold(baseline, revenue, threshold))
        .withColumn("opening", F.when(~is_consecutive, F.col("date")))
        .select(
            *SEGMENT,
            "date",
            (baseline - revenue).alias("shortfall"),
            F.max("opening").over(date_window).alias("start_date"),
            "latest",
        )
    )


def drop_episodes(drop_days: DataFrame, min_days: int = 2) -> DataFrame:
    """Aggregate ``find_drop_days`` output into episodes with a date range and revenue shortfall."""
    episodes = drop_days.groupBy(*SEGMENT, "start_date").agg(
        F.max("date").alias("end_date"),
        F.count("*").alias("days"),
        money_sum("shortfall").alias("shortfall"),
        F.bool_or("latest").alias("ongoing"),
    )
    return episodes.where(F.col("days") >= min_days)


def drop_incident_clusters(drop_days: DataFrame) -> DataFrame:
    """Cluster ``find_drop_days`` output into numbered incidents to avoid duplicate investigations.

    Two drop days are adjacent if they share a region or a category and are at most a day apart.
    Each incident is a connected component of the resulting graph.
    """
    days = checkpoint(drop_days.withColumn("node", F.struct("start_date", *SEGMENT)))
    labeled = lookup_join(
        days, connected_components(_build_adjacency_edges(days)), ["node"], "left"
    )
    labeled = labeled.withColumn("incident", F.coalesce("parent", "node"))
    sizes = checkpoint_with_metrics(
        labeled.groupBy("incident").agg(F.count("*").alias("incident_size"))
    )
    incidents = with_row_number(sizes, ["incident"], "incident_no")
    return lookup_join(labeled, incidents, ["incident"]).select(
        *SEGMENT, "date", "shortfall", "incident_no", "incident_size"
    )


def _build_adjacency_edges(drop_days: DataFrame) -> DataFrame:
    """Build four edges per drop day, connecting the same episodes as the full pairwise graph.

    Drop days in the same region or category on two consecutive dates form a clique, so linking
    each one to the clique's minimum node preserves connectivity.
    """
    blocking_keys = [
        F.struct(
            F.lit(key).alias("key"),
            F.col(key).alias("value"),
            F.date_sub("date", lag).alias("day"),
        )
        for key in SEGMENT
        for lag in (0, 1)
    ]
    memberships = drop_days.select(
        "node", F.explode(F.array(*blocking_keys)).alias("meeting")
    )
    min_nodes = memberships.groupBy("meeting").agg(F.min("node").alias("least"))
    return lookup_join(memberships, min_nodes, ["meeting"]).select("node", "least")
