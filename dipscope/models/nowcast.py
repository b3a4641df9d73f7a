"""Nowcast final revenue for recent days, so that late-arriving data is not mistaken for a drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipscope.functions.money import money_sum
from dipscope.functions.predicates import all_not_null
from dipscope.scale.pinning import checkpoint
from dipscope.schema import SEGMENT


def late_sales_nowcast(feed: DataFrame, settled_after_days: int = 7) -> DataFrame:
    """Return reported and estimated final revenue for each segment's unsettled days.

    Age is measured from the date of the feed's latest message. ``arrived_share`` is the fraction
    of settled days' revenue that had been sent by the same age; it is null unless both sums are
    positive. Dates before the feed began are excluded because their on-time messages are missing.
    """
    sent_date = F.to_date("sent_at")
    date_range = feed.agg(
        F.struct(F.min(sent_date).alias("first"), F.max(sent_date).alias("today"))
    ).scalar()
    revenue_by_delay = checkpoint(
        feed.where(all_not_null([*SEGMENT, "revenue"]))
        .select(
            "message_id",
            *SEGMENT,
            "date",
            "revenue",
            F.datediff(sent_date, "date").alias("delay")
        )
        .distinct()
        .groupBy(*SEGMENT, "date", "delay")
        .agg(money_sum("revenue").alias("revenue"))
        .withColumn("span", date_range)
        .where("date between span.first and span.today")
        .withColumn("age_days", F.datediff("span.today", "date").cast("bigint"))
    )

    is_settled = F.col("age_days") >= settled_after_days
    total = money_sum("revenue")
    shares = []
    for age in range(settled_after_days):
        arrived = money_sum(F.when(F.col("delay") <= age, F.col("revenue")))
        shares.append(
            F.when((arrived > 0) & (total > 0), arrived / total.cast("double"))
        )
    share_by_age = revenue_by_delay.where(is_settled).agg(F.array(*shares)).scalar()
    return (
        revenue_by_delay.where(~is_settled)
        .groupBy(*SEGMENT, "date", "age_days")
        .agg(money_sum("revenue").alias("reported_revenue"))
        .withColumn("arrived_share", F.get(share_by_age, F.col("age_days").cast("int")))
        .withColumn(
            "estimated_revenue", F.col("reported_revenue") / F.col("arrived_share")
        )
    )
