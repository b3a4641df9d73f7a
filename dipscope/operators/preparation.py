"""Build sales rows from raw counts: labels, prices, derived measures, IDs and what-if shocks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipscope.functions.draws import uniform
from dipscope.functions.money import compute_cost
from dipscope.functions.periods import DAYS_PER_WEEK, week_label
from dipscope.functions.predicates import all_not_null, matches_values
from dipscope.scale.joins import lookup_join
from dipscope.scale.ordering import with_row_number
from dipscope.schema import CALENDAR_START, COST_RATIO, SALES_COLUMNS, TILL_COUNT_SCHEMA


class MissingValuesError(ValueError):
    """Raised when required columns contain nulls. Exposes per-column null counts and row counts."""

    def __init__(
        self, null_counts: Mapping[str, int], offending_rows: int, rows: int
    ) -> None:
        details = ", ".join(
            f"{column} ({count:,})" for column, count in null_counts.items()
        )
        super().__init__(
            f"{offending_rows:,} of {rows:,} rows lack a required value: {details}"
        )
        self.null_counts = null_counts
        self.offending_rows = offending_rows
        self.rows = rows


class UnknownProductError(ValueError):
    """Raised when a product that needs a price is missing from the products table."""


@dataclass(frozen=True)
class Shock:
    """A simulated drop in units sold of ``rate`` +/- ``jitter`` for rows matching ``where``."""

    where: Mapping[str, object]
    rate: float = 0.40
    jitter: float = 0.05

    def units_after(self, row_key: Sequence[str], seed: int) -> Column:
        """Return ``units_sold`` after the shock. Affected rows round down, to a minimum of 1."""
        drop_rate = self.rate + self.jitter * (2 * uniform(row_key, seed, "shock") - 1)
        units = F.col("units_sold")
        remaining = F.greatest(F.floor(units * (1 - drop_rate)), F.lit(1))
        return F.when(matches_values(self.where), remaining).otherwise(units)


def label_periods(
    df: DataFrame, start: date = CALENDAR_START, period_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Derive ``week`` from ``date``, where ``Week_1`` spans ``period_days`` days from ``start``."""
    return df.withColumn("week", week_label("date", start, period_days))


def derive_measures(df: DataFrame, cost_ratio: Decimal = COST_RATIO) -> DataFrame:
    """Derive ``revenue`` and ``cost`` from ``units_sold`` and ``unit_price``."""
    revenue = F.col("units_sold") * F.col("unit_price")
    return df.withColumns(
        {"revenue": revenue, "cost": compute_cost(revenue, cost_ratio)}
    )


def price_lookup(
    df: DataFrame, products: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Add each product's ``category`` and list ``unit_price``; both are null for unknown products.

    Raises:
        UnknownProductError: if ``strict`` is set and a product is missing from ``products``.
    """
    prices = products.select("product_name", "category", "unit_price")
    if strict:
        unknown = (
            df.select("product_name")
            .distinct()
            .join(prices, "product_name", "left_anti")
        )
        if first_unknown := unknown.orderBy(F.asc_nulls_last("product_name")).first():
            raise UnknownProductError(
                f"no listed price for the product {first_unknown[0]!r}"
            )
    return lookup_join(df, prices, ["product_name"], "left")


def price_till_counts(
    counts: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    required: Sequence[str] = tuple(TILL_COUNT_SCHEMA.names),
) -> DataFrame:
    """Convert till counts to sales rows, flagging invalid rows with a ``reason``.

    The reason is ``missing_value``, ``unknown_store`` or ``unknown_product``. Invalid rows are
    kept so that the caller can quarantine them; their price never defaults to zero.
    """
    with_region = lookup_join(
        counts, stores.select("store_id", "region"), ["store_id"], "left"
    )
    reason = (
        F.when(~all_not_null(required), "missing_value")
        .when(F.isnull("region"), "unknown_store")
        .when(F.isnull("unit_price"), "unknown_product")
    )
    priced = derive_measures(label_periods(price_lookup(with_region, products)))
    return priced.select(*SALES_COLUMNS, reason.alias("reason"))


def apply_shock(
    sales: DataFrame, shock: Shock, seed: int = 42, row_key: Sequence[str] = ("id",)
) -> DataFrame:
    """Reduce units sold on the rows matching ``shock`` and recompute their revenue and cost.

    Adds ``shocked`` and ``units_before``. Other rows keep their original values.
    """
    is_shocked = F.col("shocked")
    adjusted_sales = sales.withColumns(
        {
            "shocked": matches_values(shock.where),
            "units_before": F.col("units_sold"),
            "units_sold": shock.units_after(row_key, seed),
        }
    )
    revenue = F.col("units_sold") * F.col("unit_price")
    return adjusted_sales.withColumns(
        {
            "revenue": F.when(is_shocked, revenue).otherwise(F.col("revenue")),
            "cost": F.when(is_shocked, compute_cost(revenue)).otherwise(F.col("cost")),
        }
    )


def enforce_not_null(df: DataFrame, columns: Sequence[str] = SALES_COLUMNS) -> int:
    """Validate that ``columns`` contain no nulls and return the row count, in a single pass.

    Raises:
        MissingValuesError: if nulls are found, listing the affected columns.
    """
    total, complete_count, *non_null_counts = df.agg(
        F.count("*"), F.count_if(all_not_null(columns)), *map(F.count, columns)
    ).first()
    if complete_count < total:
        null_counts = {
            name: total - n for name, n in zip(columns, non_null_counts) if n < total
        }
        raise MissingValuesError(null_counts, total - complete_count, total)
    return total


def assign_row_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Prepend a sequential ``id`` column (1..N) ordered by the given columns, nulls last.

    The IDs are deterministic as long as rows that tie on ``order_by`` are identical.
    """
    numbered = with_row_number(df, [F.asc_nulls_last(name) for name in order_by], "id")
    return numbered.select("id", *df.columns)
