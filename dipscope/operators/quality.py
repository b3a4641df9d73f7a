"""Data quality checks. Each returns counts or invalid rows for the caller to act on."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipscope.functions.change import change_ratio
from dipscope.functions.money import compute_cost, money_sum
from dipscope.functions.periods import distinct_dates, week_label
from dipscope.functions.predicates import all_of, matches_values
from dipscope.operators.comparison import period_columns
from dipscope.operators.drilldown import Segment, explode_drill_levels
from dipscope.scale.joins import lookup_join
from dipscope.scale.ordering import exact_quantiles
from dipscope.scale.pinning import checkpoint
from dipscope.schema import CALENDAR_START, COST_RATIO, SALES_COLUMNS, SEGMENT, SHIFTS
from dipscope.sources.literals import literal_frame

Band = tuple[float, float]


@dataclass(frozen=True)
class RangeRule:
    """A lower bound that every value of a column must meet."""

    name: str
    column: str
    bound: int | Decimal
    inclusive: bool

    def is_met(self) -> Column:
        value = F.col(self.column)
        return value >= self.bound if self.inclusive else value > self.bound


SALES_RULES = (
    RangeRule("units_at_least_1", "units_sold", 1, inclusive=True),
    RangeRule("revenue_positive", "revenue", 0, inclusive=False),
)


def dataset_profile(sales: DataFrame) -> DataFrame:
    """Return a one-row summary with the row, store and day counts and the date range."""
    store_days = sales.groupBy("store_id", "date").count()
    return store_days.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
        F.count_distinct("store_id").alias("store_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("day_count"),
    )


def check_completeness(
    df: DataFrame, expected: Sequence[str] = SALES_COLUMNS
) -> DataFrame:
    """Label each expected or actual column ``missing``, ``unexpected``, ``has_nulls`` or ``ok``."""
    actual = df.columns
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.map_from_arrays(F.lit(actual), F.array(*map(F.count, actual))).alias(
            "filled"
        ),
    )
    name = F.col("column_name")
    null_count = F.col("row_count") - F.col("filled")[name]
    status = (
        F.when(~name.isin(*actual), "missing")
        .when(~name.isin(*expected), "unexpected")
        .when(null_count > 0, "has_nulls")
        .otherwise("ok")
    )
    all_columns = list(dict.fromkeys([*expected, *actual]))
    return counts.withColumn("column_name", F.explode(F.lit(all_columns))).select(
        name, status.alias("status"), "row_count", null_count.alias("null_count")
    )


def check_domain(
    df: DataFrame, expected: Mapping[str, DataFrame | Sequence[str]]
) -> DataFrame:
    """Report ``missing`` and ``unexpected`` values in string columns.

    A column's expected values are given as a list or as a DataFrame with a column of that name.
    """
    observed = explode_drill_levels(df, {name: name for name in expected}).select(
        "level", "member"
    )
    parts = [observed.withColumn("listed", F.lit(False))]
    for name, values in expected.items():
        if not isinstance(values, DataFrame):
            values = literal_frame(df.sparkSession, zip(values), f"`{name}` string")
        parts.append(values.select(F.lit(name), name, F.lit(True)))
    value_counts = (
        reduce(DataFrame.union, parts)
        .groupBy(F.col("level").alias("column_name"), F.col("member").alias("value"))
        .agg(
            F.bool_or("listed").alias("wanted"),
            F.count_if(~F.col("listed")).alias("row_count"),
        )
    )
    problem = F.when(~F.col("wanted"), "unexpected").when(
        F.col("row_count") == 0, "missing"
    )
    return value_counts.where(problem.isNotNull()).select(
        "column_name", "value", problem.alias("problem"), "row_count"
    )


def check_ranges(df: DataFrame, rules: Sequence[RangeRule] = SALES_RULES) -> DataFrame:
    """Return one row per rule with its violation count. Nulls count as violations."""
    row_count = F.count("*")
    rule_results = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            row_count.alias("rows_checked"),
            (row_count - F.count_if(rule.is_met())).alias("violations"),
            (row_count - F.count(rule.column)).alias("null_values"),
            F.min(rule.column).cast("double").alias("lowest_value"),
        )
        for rule in rules
    ]
    return (
        df.agg(F.array(*rule_results).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("passed", F.col("violations") == 0)
    )


def check_stability(
    changes: DataFrame,
    band: Band = (-15, 15),
    overrides: Sequence[tuple[Segment, Band]] = (),
    keys: Sequence[str] = SEGMENT,
) -> DataFrame:
    """Check that each unrounded revenue change is strictly within its tolerance band (in percent).

    ``overrides`` sets custom bands for segments with a known change.
    """
    lower, upper = (F.lit(float(bound)) for bound in band)
    for segment, (low, high) in overrides:
        lower = F.when(matches_values(segment), float(low)).otherwise(lower)
        upper = F.when(matches_values(segment), float(high)).otherwise(upper)
    ratio = change_ratio(*period_columns())
    return changes.select(
        *keys,
        "revenue_pct_change",
        lower.alias("lower_pct"),
        upper.alias("upper_pct"),
        F.coalesce((ratio > lower / 100) & (ratio < upper / 100), F.lit(False)).alias(
            "passed"
        ),
    )


def check_derived_columns(
    sales: DataFrame, start: date = CALENDAR_START, cost_ratio: Decimal = COST_RATIO
) -> DataFrame:
    """Return rows whose revenue, cost or week label differs from its recomputed value."""
    expected = {
        "revenue": F.col("units_sold") * F.col("unit_price"),
        "cost": compute_cost(F.col("revenue"), cost_ratio),
        "week": week_label("date", start),
    }
    checks = {name: F.col(name).eqNullSafe(value) for name, value in expected.items()}
    return sales.where(~all_of(checks.values())).select(
        "id",
        *[value.alias(f"expected_{name}") for name, value in expected.items()],
        *[check.alias(f"{name}_ok") for name, check in checks.items()],
    )


def check_hierarchy(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarize sales that reference an unknown store or product, or a wrong region or category."""
    join_keys = ["level", "member"]
    is_store = F.col("level") == "store"
    actual_parent = F.when(is_store, F.col("region")).otherwise(F.col("category"))
    member_totals = (
        explode_drill_levels(sales)
        .groupBy(*join_keys, actual_parent.alias("booked_under"))
        .agg(
            F.count("*").alias("row_count"), money_sum("revenue").alias("total_revenue")
        )
    )
    hierarchy = (
        stores.select(F.lit("store"), "store_id", "region")
        .union(products.select(F.lit("product"), "product_name", "category"))
        .toDF(*join_keys, "listed_under")
    )
    parent = F.col("listed_under")
    problem = (
        F.when(parent.isNull(), F.concat(F.lit("unknown_"), "level"))
        .when(is_store, "wrong_region")
        .otherwise("wrong_category")
    )
    return (
        member_totals.join(hierarchy, join_keys, "left")
        .where(parent.isNull() | ~parent.eqNullSafe(F.col("booked_under")))
        .select(
            problem.alias("problem"),
            "member",
            "booked_under",
            parent,
            "row_count",
            "total_revenue",
        )
    )


def missing_shift_reports(
    sales: DataFrame, stores: DataFrame, shifts: Sequence[str] = SHIFTS
) -> DataFrame:
    """Find the shifts that a known store did not report, on dates when any store had sales.

    Gaps are derived from one array per store of dates and their reported-shift bitmasks, which
    avoids shuffling the full cross product of stores, dates and shifts.
    """
    shift_bits = F.map_from_arrays(
        F.lit(list(shifts)), F.lit([1 << i for i in range(len(shifts))])
    )
    store_days = checkpoint(
        sales.groupBy("store_id", "date").agg(
            F.bit_or(F.coalesce(shift_bits[F.col("shift")], F.lit(0))).alias("mask")
        )
    )
    reported = store_days.groupBy("store_id").agg(
        F.collect_list(F.struct("date", "mask")).alias("days"),
        F.min("date").alias("first_sale"),
        F.max("date").alias("last_sale"),
    )
    day, mask = F.col("date"), F.col("mask")
    gap_kind = (
        F.when(F.isnull("first_sale"), "never_sold")
        .when(day < F.col("first_sale"), "before_first_sale")
        .when(day > F.col("last_sale"), "after_last_sale")
        .when(mask.isNull(), "whole_day")
        .otherwise("single_shift")
    )
    days = F.coalesce("days", F.array())
    missing_dates = F.array_except("calendar", days["date"])
    return (
        stores.join(reported, "store_id", "left")
        .withColumn("calendar", distinct_dates(store_days))
        .withColumns(
            {"dates": F.concat(days["date"], missing_dates), "masks": days["mask"]}
        )
        .select("*", F.inline(F.arrays_zip("dates", "masks")).alias("date", "mask"))
        .select("*", F.explode(shift_bits).alias("shift", "bit"))
        .where(mask.isNull() | (mask.bitwiseAND(F.col("bit")) == 0))
        .select("store_id", "date", "shift", "region", gap_kind.alias("kind"))
    )


def median_prices(sales: DataFrame) -> DataFrame:
    """Compute each product's ``usual_price`` as the lower median of its positive unit prices."""
    priced = sales.where(F.col("unit_price") > 0)
    return exact_quantiles(
        priced, "unit_price", ["product_name"], {"usual_price": 0.5}, interpolate=False
    ).drop("value_count")


def price_outliers(sales: DataFrame, factor: int | Decimal = 2) -> DataFrame:
    """Find likely pricing errors: prices over ``factor`` times above or below a product's median."""
    price = F.col("unit_price")
    median_price = F.col("usual_price")
    revenue_effect = (F.col("units_sold") * (price - median_price)).alias(
        "revenue_effect"
    )
    return (
        lookup_join(sales, median_prices(sales), ["product_name"])
        .where((price * factor < median_price) | (price > median_price * factor))
        .select(
            "id",
            "date",
            "store_id",
            "product_name",
            price,
            median_price,
            revenue_effect,
        )
    )
