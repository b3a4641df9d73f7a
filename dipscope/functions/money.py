"""Exact decimal arithmetic for monetary amounts, so results do not depend on partitioning."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from dipscope.schema import COST_RATIO


def to_cents(amount: Column | str) -> Column:
    """Convert a two-decimal amount to whole cents, using a wide decimal to avoid overflow."""
    return ((F.col(amount) if isinstance(amount, str) else amount) * 100).cast(
        "decimal(30,0)"
    )


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of two-decimal amounts, or 0 for empty or all-null input.

    The result type is fixed, so stored totals can be re-aggregated without a schema change.
    """
    return sum_or_zero(amount).cast("decimal(28,2)")


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide and round to two decimals (HALF_UP); return null for a zero denominator.

    Spark rounds a quotient of wide decimals to six places, and double rounding can be off by
    a cent. Subtracting the remainder first truncates the quotient exactly at three places.
    """
    scaled = numerator * Decimal(1000)
    thousandths = (scaled - F.try_mod(scaled, denominator)) / denominator
    return F.round(thousandths / 1000, 2)


def compute_cost(revenue: Column, ratio: Decimal = COST_RATIO) -> Column:
    """Compute cost as a fraction of revenue, rounded to cents (HALF_UP)."""
    return F.round(revenue * ratio, 2)
