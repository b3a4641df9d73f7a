"""Product relationships within a store: substitution effects and co-occurring revenue drops.

Week numbers are derived from ``date`` rather than from the ``week`` label.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipscope.functions.change import drop_exceeds_threshold
from dipscope.functions.money import money_sum
from dipscope.functions.periods import period_number
from dipscope.operators.comparison import Periods, period_totals, period_columns
from dipscope.scale.joins import lookup_join
from dipscope.scale.ordering import with_row_number
from dipscope.scale.pinning import checkpoint, checkpoint_with_metrics
from dipscope.schema import ALERT_THRESHOLD_PCT, STORE_CATEGORY

_STORE_WEEK = ("store_id", "week_no")


def substitution_offsets(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Measure the revenue recovered within a store's category when known products stop selling.

    A product counts as vanished if its revenue was positive in the previous week but not in this
    one. ``offset_revenue`` is the other products' growth, clamped between 0 and the lost revenue.
    """
    categories = products.select("product_name", "category")
    weekly_revenue = _with_previous_week_revenue(
        lookup_join(sales.drop("category"), categories, ["product_name"]),
        "category",
        "product_name",
    )
    previous, current = period_columns()
    stopped_selling = (previous > 0) & (current <= 0)
    lost_revenue = F.col("lost_revenue")
    growth = F.col("rest_revenue") - F.col("rest_previous_revenue")
    return (
        weekly_revenue.groupBy(*STORE_CATEGORY, "week_no")
        .agg(
            F.count_if(stopped_selling).alias("vanished_products"),
            money_sum(F.when(stopped_selling, previous - current)).alias(
                "lost_revenue"
            ),
            money_sum(F.when(~stopped_selling, previous)).alias(
                "rest_previous_revenue"
            ),
            money_sum(F.when(~stopped_selling, current)).alias("rest_revenue"),
        )
        .where("vanished_products > 0")
        .withColumn(
            "offset_revenue", F.least(F.greatest(growth, F.lit(0)), lost_revenue)
        )
        .withColumn(
            "offset_share", F.col("offset_revenue") / lost_revenue.cast("double")
        )
    )


def co_dropping_products(
    sales: DataFrame, min_joint_drops: int = 5, threshold: float = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Find product pairs whose revenue repeatedly drops in the same store and week.

    Counts cover the store-weeks in which both had revenue the previous week. A ``lift`` above 1
    means that they drop together more often than independent products would. Pairs are generated
    per store-week from integer product codes and partially aggregated before the shuffle.
    """
    previous, current = period_columns()
    observations = checkpoint(
        _with_previous_week_revenue(sales, "product_name")
        .where(previous > 0)
        .withColumn("drops", drop_exceeds_threshold(previous, current, threshold))
    )
    candidates = observations.where("drops").groupBy("product_name").count()
    candidates = checkpoint_with_metrics(
        candidates.where(F.col("count") >= min_joint_drops).drop("count")
    )
    codes = checkpoint_with_metrics(
        with_row_number(candidates, ["product_name"], "code")
    )

    assortments = (
        lookup_join(observations, codes, ["product_name"])
        .groupBy(*_STORE_WEEK)
        .agg(F.sort_array(F.collect_list(F.struct("code", "drops"))).alias("range"))
    )
    pairs = (
        assortments.select("range", F.posexplode("range").alias("earlier", "b"))
        .select("b", F.explode(F.slice("range", 1, F.col("earlier"))).alias("a"))
        .groupBy(F.col("a.code").alias("code_a"), F.col("b.code").alias("code_b"))
        .agg(
            F.count("*").alias("case_count"),
            F.count_if("a.drops").alias("a_drops"),
            F.count_if("b.drops").alias("b_drops"),
            F.count_if(F.col("a.drops") & F.col("b.drops")).alias("joint_drops"),
        )
        .where(F.col("joint_drops") >= min_joint_drops)
    )
    decoded = pairs
    for side in "ab":
        decoded = decoded.join(
            codes.frame.toDF(f"product_{side}", f"code_{side}"), f"code_{side}"
        )
    lift = F.expr("joint_drops / a_drops * case_count / b_drops").alias("lift")
    return decoded.select("product_a", "product_b", *pairs.columns[2:], lift)


def _with_previous_week_revenue(sales: DataFrame, *keys: str) -> DataFrame:
    """Return each key's current and previous week's revenue, for store-weeks that have sales."""
    weekly = checkpoint(
        sales.groupBy("store_id", period_number("date").alias("week_no"), *keys).agg(
            money_sum("revenue").alias("revenue")
        )
    )
    exploded = weekly.withColumn("ahead", F.explode(F.lit([0, 1]))).withColumn(
        "week_no", F.col("week_no") + F.col("ahead")
    )
    totals = period_totals(
        exploded, [*_STORE_WEEK, *keys], periods=Periods("ahead", 1, 0)
    )
    return totals.join(
        weekly.select(*_STORE_WEEK).distinct(), list(_STORE_WEEK), "left_semi"
    )
