"""Run the segment ranking on a normalised warehouse of order lines, parts and suppliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipscope.functions.money import money_sum
from dipscope.operators.comparison import REVENUE, Periods, wow_change
from dipscope.scale.joins import lookup_join
from dipscope.scale.pinning import checkpoint
from dipscope.schema import SEGMENT


def order_line_sales(
    lineitem: DataFrame,
    part: DataFrame,
    supplier: DataFrame,
    nation: DataFrame,
    region: DataFrame,
) -> DataFrame:
    """Sum order line revenue by supplier, ``category`` and ``year``, with the supplier's region.

    The category is the part type. No lines are dropped: an unmatched foreign key yields a null
    dimension, and non-finite prices are excluded from the sum. Lines are aggregated before the
    supplier join, so only one join processes the full fact table.
    """
    regions = region.select("r_regionkey", "r_name").toDF("n_regionkey", "region")
    nations = nation.join(regions, "n_regionkey", "left").select(
        F.col("n_nationkey").alias("s_nationkey"), "region"
    )
    suppliers = lookup_join(supplier, nations, ["s_nationkey"]).select(
        F.col("s_suppkey").alias("l_suppkey"), "region"
    )
    parts = part.select("p_partkey", "p_type").toDF("l_partkey", "category")
    order_lines = lineitem.select(
        "l_partkey",
        "l_suppkey",
        F.year("l_shipdate").alias("year"),
        F.col("l_extendedprice").try_cast("decimal(18,2)").alias("revenue"),
    )
    totals = checkpoint(
        lookup_join(order_lines, parts, ["l_partkey"], "left")
        .groupBy("l_suppkey", "category", "year")
        .agg(money_sum("revenue").alias("revenue"))
    )
    return lookup_join(totals, suppliers, ["l_suppkey"], "left")


def year_over_year_change(
    sales: DataFrame, baseline_year: int, current_year: int
) -> DataFrame:
    """Rank the segments of ``order_line_sales`` by their revenue change between two years."""
    ranking = wow_change(
        sales, SEGMENT, REVENUE, Periods("year", baseline_year, current_year)
    )
    return ranking.withColumnsRenamed(
        {"w1_revenue": "baseline_revenue", "w2_revenue": "current_revenue"}
    )
