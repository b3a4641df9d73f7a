"""Queries that validate and clean the data, so that quality issues are not mistaken for drops."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipscope.operators import cleaning, false_alarms, quality, reconciliation
from dipscope.operators.comparison import compare
from dipscope.plans.inputs import (
    WATCHED_SEGMENT,
    read_delivery_lines,
    create_output_table,
    cast_decimals_to_double,
    read,
    read_sales,
)
from dipscope.schema import CALENDAR_START, SHIFTS
from dipscope.sources.delivery import select_valid_rows

_STORED_WEEKS = 8
_PRIOR_LOAD_DAYS = 14
_WATCHED_SEGMENT_BAND = (-50, -30)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the sales table: row, store and day counts, and date range."""
    return quality.dataset_profile(read_sales(spark, data_dir))


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the sales feed and shift counts for missing columns, unexpected columns and nulls."""
    return _union_table_results(
        {
            name: quality.check_completeness(read(spark, data_dir, name, as_found=True))
            for name in ("sales_feed", "shift_counts")
        }
    )


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the sales for missing or unexpected weeks, regions, categories and shifts."""
    expected = {
        "week": [f"Week_{number}" for number in range(1, _STORED_WEEKS + 1)],
        "region": read(spark, data_dir, "stores"),
        "category": read(spark, data_dir, "products"),
        "shift": SHIFTS,
    }
    return quality.check_domain(read_sales(spark, data_dir), expected)


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored and incoming rows with less than one unit sold or no revenue."""
    table_names = ("sales_transactions", "sales_feed")
    return _union_table_results(
        {
            name: quality.check_ranges(read(spark, data_dir, name))
            for name in table_names
        }
    )


def check_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each segment's change is within tolerance, with an override for the watched segment."""
    overrides = [(WATCHED_SEGMENT, _WATCHED_SEGMENT_BAND)]
    return quality.check_stability(
        compare(read_sales(spark, data_dir)), overrides=overrides
    )


def check_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose revenue, cost or week label is inconsistent with its source columns."""
    return cast_decimals_to_double(
        quality.check_derived_columns(read_sales(spark, data_dir))
    )


def check_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue assigned to unknown stores or products, or to the wrong region or category."""
    stores, products = (read(spark, data_dir, name) for name in ("stores", "products"))
    return cast_decimals_to_double(
        quality.check_hierarchy(read_sales(spark, data_dir), stores, products)
    )


def missing_shift_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates and shifts for which a store has no sales records."""
    stores = read(spark, data_dir, "stores")
    return quality.missing_shift_reports(read_sales(spark, data_dir), stores)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced at less than half or more than double the product's typical price."""
    return cast_decimals_to_double(quality.price_outliers(read_sales(spark, data_dir)))


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the prior load against the current table over the prior load's date range."""
    end_date = CALENDAR_START + timedelta(days=_PRIOR_LOAD_DAYS - 1)
    prior, current = (
        read(spark, data_dir, name).where(
            F.col("date").between(CALENDAR_START, end_date)
        )
        for name in ("sales_prior_load", "sales_transactions")
    )
    return cast_decimals_to_double(reconciliation.table_diff(prior, current))


def reconcile_csv_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CSV delivery with the stored table on row count and revenue per store-day."""
    valid_rows = select_valid_rows(read_delivery_lines(spark, data_dir))
    return cast_decimals_to_double(
        reconciliation.reconcile_store_days(valid_rows, read_sales(spark, data_dir))
    )


def resent_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files that duplicate earlier ones, and the revenue they would double-count."""
    valid_rows = select_valid_rows(read_delivery_lines(spark, data_dir), "file_name")
    return cast_decimals_to_double(reconciliation.resent_files(valid_rows))


def dedupe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated sales and report the remaining conflicts."""
    table = create_output_table(spark, "deduplicated")
    table.replace(cleaning.dedupe_sales(read_sales(spark, data_dir)))
    return cast_decimals_to_double(cleaning.count_versions(table.read()))


def conform_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sale's store and product keys to their canonical values, with the match type."""
    stores, products = (read(spark, data_dir, name) for name in ("stores", "products"))
    conformed = cleaning.conform_keys(read_sales(spark, data_dir), stores, products)
    store_columns = ["region", "store_id", "store_match"]
    product_columns = ["category", "product_name", "product_match"]
    return cast_decimals_to_double(
        conformed.select("id", "week", *store_columns, *product_columns, "revenue")
    )


def cleaned_wow_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare segment alerts before and after cleaning to find false positives and missed drops."""
    stores, products = (read(spark, data_dir, name) for name in ("stores", "products"))
    return cast_decimals_to_double(
        false_alarms.cleaned_wow_change(read_sales(spark, data_dir), stores, products)
    )


def reporting_gap_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's change, excluding shifts reported in only one of the two weeks."""
    return cast_decimals_to_double(
        false_alarms.reporting_gap_change(read_sales(spark, data_dir))
    )


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ten thresholds against manager reviews for alert volume, precision and recall."""
    reviews = read(spark, data_dir, "drop_reviews")
    return false_alarms.alert_threshold_backtest(read_sales(spark, data_dir), reviews)


def _union_table_results(results: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = [
        df.select(F.lit(name).alias("table_name"), "*") for name, df in results.items()
    ]
    return reduce(DataFrame.union, tagged_dfs)
