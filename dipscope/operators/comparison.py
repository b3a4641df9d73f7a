"""Compare measures between two periods for any keys, then rank, order and flag the changes.

Comparison DataFrames hold ``w1_<measure>`` for the baseline and ``w2_<measure>`` for the current
period. Both come from one conditional aggregation, so only partial aggregates are shuffled.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dipscope.functions.change import is_below_threshold, change_ratio, percent_change
from dipscope.functions.money import money_sum, sum_or_zero
from dipscope.scale.ordering import with_rank
from dipscope.schema import ALERT_THRESHOLD_PCT, SEGMENT

# Measures map the name used in result columns to the source column to sum.
REVENUE = {"revenue": "revenue"}
REVENUE_AND_UNITS = {"revenue": "revenue", "units": "units_sold"}


@dataclass(frozen=True)
class Periods:
    """The period column and the baseline and current labels to compare."""

    column: str = "week"
    baseline: str | int = "Week_1"
    current: str | int = "Week_2"

    @property
    def labels(self) -> tuple[str | int, str | int]:
        return self.baseline, self.current

    def either(self) -> Column:
        """Return a predicate matching rows in the baseline or current period."""
        return F.col(self.column).isin(*self.labels)


FIRST_TWO_WEEKS = Periods()


def period_columns(measure: str = "revenue") -> tuple[Column, Column]:
    """Return a measure's baseline and current columns in a comparison DataFrame."""
    return F.col(f"w1_{measure}"), F.col(f"w2_{measure}")


def revenue_sum_exprs() -> list[Column]:
    """Return aggregate expressions that roll up baseline and current revenue to a coarser grain."""
    return [money_sum(name).alias(name) for name in ("w1_revenue", "w2_revenue")]


def period_totals(
    sales: DataFrame,
    keys: Sequence[str] = SEGMENT,
    measures: Mapping[str, str] = REVENUE,
    periods: Periods = FIRST_TWO_WEEKS,
) -> DataFrame:
    """Return baseline and current totals as columns, for every key present in any period.

    A period with no rows totals 0, so a key missing from the current period shows a 100% drop.
    """
    agg_exprs = []
    for name, column in measures.items():
        dtype = sales.schema[column].dataType
        sum_fn = (
            money_sum
            if isinstance(dtype, DecimalType) and dtype.scale == 2
            else sum_or_zero
        )
        for prefix, label in zip(("w1", "w2"), periods.labels):
            period_value = F.when(F.col(periods.column) == label, F.col(column))
            agg_exprs.append(sum_fn(period_value).alias(f"{prefix}_{name}"))
    return sales.groupBy(*keys).agg(*agg_exprs)


def pct_change(totals: DataFrame, measures: Iterable[str] = ("revenue",)) -> DataFrame:
    """Insert ``<measure>_pct_change`` after each measure's baseline and current totals."""
    columns: list[Column | str] = []
    measure_by_current_col = {f"w2_{measure}": measure for measure in measures}
    for name in totals.columns:
        columns.append(name)
        if measure := measure_by_current_col.get(name):
            columns.append(
                percent_change(*period_columns(measure)).alias(f"{measure}_pct_change")
            )
    return totals.select(*columns)


def compare(
    sales: DataFrame,
    keys: Sequence[str] = SEGMENT,
    measures: Mapping[str, str] = REVENUE,
    periods: Periods = FIRST_TWO_WEEKS,
) -> DataFrame:
    """Return baseline and current totals and the percent change for each key."""
    return pct_change(period_totals(sales, keys, measures, periods), measures)


def drop_rank(
    totals: DataFrame,
    within: Sequence[str] = (),
    measure: str = "revenue",
    *,
    nulls_first: bool = False,
    position_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``drop_rank``: 1 for the lowest unrounded change, with gaps after ties.

    Keys without a baseline have a null change. Unless ``nulls_first`` is set, they share the last
    rank so that a new segment is not mistaken for the worst drop. If ``position_by`` is given,
    also add a ``position`` row number that uses those columns as tiebreakers.
    """
    return with_rank(
        totals,
        change_ratio(*period_columns(measure)),
        "drop_rank",
        within=within,
        nulls_first=nulls_first,
        position="position" if position_by else None,
        ties_by=position_by,
    )


def change_sort_keys(
    keys: Sequence[str] = SEGMENT,
    measure: str = "revenue",
    *,
    nulls_first: bool = False,
) -> list[Column]:
    """Return sort expressions for ascending unrounded change, with ``keys`` as tiebreakers."""
    ratio = change_ratio(*period_columns(measure))
    change_order = ratio.asc_nulls_first() if nulls_first else ratio.asc_nulls_last()
    return [change_order, *map(F.col, keys)]


def order_results(
    totals: DataFrame,
    keys: Sequence[str] = SEGMENT,
    measure: str = "revenue",
    *,
    nulls_first: bool = False,
) -> DataFrame:
    """Sort a comparison DataFrame with the largest percentage drop first."""
    return totals.orderBy(*change_sort_keys(keys, measure, nulls_first=nulls_first))


def overall_kpi(sales: DataFrame, keys: Sequence[str] = ("week",)) -> DataFrame:
    """Aggregate revenue, units and row count per key (per week label by default)."""
    return sales.groupBy(*keys).agg(
        money_sum("revenue").alias("total_revenue"),
        sum_or_zero("units_sold").alias("total_units"),
        F.count("*").alias("transaction_count"),
    )


def overall_change(sales: DataFrame, periods: Periods = FIRST_TWO_WEEKS) -> DataFrame:
    """Return a single row with the overall change in revenue and units."""
    return compare(sales, (), REVENUE_AND_UNITS, periods)


def weekly_summary(
    sales: DataFrame,
    keys: Sequence[str] = SEGMENT,
    measures: Mapping[str, str] = REVENUE_AND_UNITS,
    periods: Periods = FIRST_TWO_WEEKS,
) -> DataFrame:
    """Return period totals as ``week1_<measure>`` and ``week2_<measure>``, sorted by key."""
    renames = {
        f"w{week}_{name}": f"week{week}_{name}" for name in measures for week in (1, 2)
    }
    return (
        period_totals(sales, keys, measures, periods)
        .withColumnsRenamed(renames)
        .orderBy(*keys)
    )


def wow_change(
    sales: DataFrame,
    keys: Sequence[str] = SEGMENT,
    measures: Mapping[str, str] = REVENUE_AND_UNITS,
    periods: Periods = FIRST_TWO_WEEKS,
    *,
    nulls_first: bool = False,
) -> DataFrame:
    """Rank all keys by the change in the first measure, worst first."""
    changes = compare(sales, keys, measures, periods)
    ranked = drop_rank(changes, measure=next(iter(measures)), nulls_first=nulls_first)
    return ranked.orderBy("drop_rank", *keys)


def top_drops(
    changes: DataFrame, count: int = 5, keys: Sequence[str] = SEGMENT
) -> DataFrame:
    """Return the bottom ``count`` keys by revenue change, with ``position`` and ``drop_rank``.

    Ranking after the limit is safe because every key that outranks a returned key is returned too.
    """
    sort_keys = change_sort_keys(keys)
    position = F.row_number().over(Window.orderBy(*sort_keys)).cast("bigint")
    rank = F.rank().over(Window.orderBy(sort_keys[0])).cast("bigint")
    worst = changes.orderBy(*sort_keys).limit(count)
    return worst.select(position.alias("position"), "*").withColumn("drop_rank", rank)


def anomaly_segment(changes: DataFrame, keys: Sequence[str] = SEGMENT) -> DataFrame:
    """Return the key with the lowest revenue change, even if that change is positive."""
    return order_results(changes, keys).limit(1).select(*keys, "revenue_pct_change")


def flag_anomalies(
    changes: DataFrame, threshold: float = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Add ``is_anomaly``: whether the rounded revenue change is strictly below the threshold."""
    return changes.withColumn(
        "is_anomaly", is_below_threshold(F.col("revenue_pct_change"), threshold)
    )
