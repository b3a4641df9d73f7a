"""Detect likely stock-outs from gaps between a product's sales in a store.

Sale dates are encoded as bitmasks, so two months of a store-product pair's sales are shuffled as
one integer. A store's trading-day array has one entry per date, regardless of sales volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipscope.scale.joins import lookup_join
from dipscope.scale.pinning import checkpoint
from dipscope.schema import STORE_PRODUCT

# Bits in a 64-bit integer, excluding the sign bit.
_DAYS_PER_MASK = 63


def stockout_runs(sales: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least ``min_days`` trading days in which a store did not sell a product.

    Days on which the store had no sales at all neither count towards a gap nor end it. An ongoing
    gap has a null ``next_sale_date``.
    """
    sale_masks = checkpoint(
        sales.where(F.col("units_sold") > 0)
        .withColumn("bit", F.pmod(F.unix_date("date"), F.lit(_DAYS_PER_MASK)))
        .groupBy(*STORE_PRODUCT, F.date_sub("date", "bit").alias("origin"))
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("days"))
    )
    trading_days = (
        _explode_date_bitmasks(
            sale_masks.groupBy("store_id", "origin").agg(F.bit_or("days").alias("days"))
        )
        .groupBy("store_id")
        .agg(F.collect_list("date").alias("trading_days"))
    )
    last_sale = F.col("last_sale_date")
    next_sale = F.col("next_sale_date")
    # Trading days cannot exceed calendar days, so most gaps can be filtered out before the join.
    gaps = _consecutive_sale_dates(sale_masks).where(
        next_sale.isNull() | (F.datediff(next_sale, last_sale) > min_days)
    )
    missed_dates = F.filter(
        "trading_days",
        lambda day: (day > last_sale) & (next_sale.isNull() | (day < next_sale)),
    )
    return (
        lookup_join(gaps, trading_days, ["store_id"])
        .select(*gaps.columns, F.size(missed_dates).cast("bigint").alias("missed_days"))
        .where(F.col("missed_days") >= min_days)
    )


def _explode_date_bitmasks(masks: DataFrame) -> DataFrame:
    """Explode ``days`` into one row per set ``bit``, with ``date`` = ``origin`` + ``bit`` days."""
    return (
        masks.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_MASK - 1)))
        )
        .where(F.getbit("days", "bit") == 1)
        .withColumn("date", F.date_add("origin", "bit"))
    )


def _consecutive_sale_dates(masks: DataFrame) -> DataFrame:
    """Pair each store-product sale date with the next one, from the same or the following mask."""

    def first_sale_date(origin: Column, mask: Column) -> Column:
        trailing_zeros = F.bit_count(mask.bitwiseAND(-mask) - 1)
        return F.when(mask > 0, F.date_add(origin, trailing_zeros))

    window = Window.partitionBy(*STORE_PRODUCT).orderBy("origin")
    masks_with_next = masks.withColumn(
        "beyond", F.lead(first_sale_date(F.col("origin"), F.col("days"))).over(window)
    )
    next_in_mask = first_sale_date(
        F.date_add("date", 1), F.expr("shiftright(days, bit + 1)")
    )
    return _explode_date_bitmasks(masks_with_next).select(
        *STORE_PRODUCT,
        F.col("date").alias("last_sale_date"),
        F.coalesce(next_in_mask, "beyond").alias("next_sale_date"),
    )
