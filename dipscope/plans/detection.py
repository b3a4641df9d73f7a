"""Queries that compare the two weeks, find the worst segment and drill into it."""

from pyspark.sql import DataFrame, SparkSession

from dipscope.jobs import reporting
from dipscope.operators import comparison, drilldown, verdicts, warehouse
from dipscope.operators.analysis import analyze
from dipscope.operators.comparison import REVENUE_AND_UNITS, compare
from dipscope.plans.inputs import (
    WATCHED_SEGMENT,
    cast_decimals_to_double,
    read,
    read_sales,
)
from dipscope.scale.ordering import with_row_number
from dipscope.scale.pinning import checkpoint_with_metrics
from dipscope.schema import SEGMENT
from dipscope.session import output_folder


def overall_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, units and row count per week."""
    return cast_decimals_to_double(
        comparison.overall_kpi(read_sales(spark, data_dir)).orderBy("week")
    )


def overall_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chain-wide change in revenue and units from the first week to the second."""
    return cast_decimals_to_double(
        comparison.overall_change(read_sales(spark, data_dir))
    )


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot both weeks' revenue and units into one row per region and category."""
    return cast_decimals_to_double(
        comparison.weekly_summary(read_sales(spark, data_dir))
    )


def wow_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all segments by week-over-week revenue change, worst first."""
    return cast_decimals_to_double(comparison.wow_change(read_sales(spark, data_dir)))


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's change in revenue and units across all categories."""
    return cast_decimals_to_double(
        compare(read_sales(spark, data_dir), ["store_id"], REVENUE_AND_UNITS)
    )


def drop_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by revenue change within each region."""
    store_changes = compare(read_sales(spark, data_dir), ["region", "store_id"])
    return cast_decimals_to_double(
        comparison.drop_rank(store_changes, within=["region"])
    )


def order_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all store-category pairs for triage, steepest decline first."""
    keys = ["store_id", "category"]
    changes = checkpoint_with_metrics(compare(read_sales(spark, data_dir), keys))
    return cast_decimals_to_double(
        with_row_number(changes, comparison.change_sort_keys(keys), "position")
    )


def top_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five segments with the steepest revenue decline."""
    changes = compare(read_sales(spark, data_dir), SEGMENT, REVENUE_AND_UNITS)
    return cast_decimals_to_double(comparison.top_drops(changes))


def anomaly_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top segment to investigate, with its revenue change."""
    return comparison.anomaly_segment(compare(read_sales(spark, data_dir)))


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all segments, flagging those whose revenue drop exceeds the alert threshold."""
    return cast_decimals_to_double(
        comparison.flag_anomalies(compare(read_sales(spark, data_dir)))
    )


def store_product_drop_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each store-product pair a chain-wide rank and row number by revenue change."""
    keys = ["store_id", "product_name"]
    changes = compare(read_sales(spark, data_dir), keys)
    return cast_decimals_to_double(comparison.drop_rank(changes, position_by=keys))


def star_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank warehouse segments (supplier region, part type) by revenue change from 1999 to 2000."""
    table_names = ("lineitem", "part", "supplier", "nation", "region")
    sales = warehouse.order_line_sales(
        *[read(spark, data_dir, name) for name in table_names]
    )
    return cast_decimals_to_double(warehouse.year_over_year_change(sales, 1999, 2000))


def segment_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the sales to the watched segment."""
    return cast_decimals_to_double(
        drilldown.segment_filter(read_sales(spark, data_dir), WATCHED_SEGMENT)
    )


def segment_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the sales to the five segments with the steepest revenue decline."""
    sales = read_sales(spark, data_dir)
    return cast_decimals_to_double(
        drilldown.segment_semi_join(sales, comparison.top_drops(compare(sales)))
    )


def flagged_segment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the underlying sales rows of every flagged segment for investigation."""
    return cast_decimals_to_double(
        drilldown.flagged_segment_rows(read_sales(spark, data_dir))
    )


def segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watched segment's revenue and units for all weeks."""
    return cast_decimals_to_double(
        drilldown.segment_totals(read_sales(spark, data_dir), WATCHED_SEGMENT)
    )


def store_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two weeks for each store in the watched segment."""
    return cast_decimals_to_double(
        drilldown.store_drilldown(read_sales(spark, data_dir), WATCHED_SEGMENT)
    )


def product_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two weeks for each product in the watched segment."""
    return cast_decimals_to_double(
        drilldown.product_drilldown(read_sales(spark, data_dir), WATCHED_SEGMENT)
    )


def analyze_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall change, the worst segment, and its store and product breakdowns."""
    return cast_decimals_to_double(analyze(read_sales(spark, data_dir)).by_level())


def drop_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how the worst segment's drop is distributed across its stores and products."""
    return verdicts.drop_spread(analyze(read_sales(spark, data_dir)).members)


def findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive summary as a single row, with a verdict and a headline."""
    return verdicts.findings(analyze(read_sales(spark, data_dir)))


def write_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Markdown report and return the rendered lines of its four tables."""
    report_path = f"{output_folder(spark, 'report')}/drop_report.md"
    source_path = f"{data_dir}/sales_transactions.parquet"
    return reporting.write_drop_report(
        analyze(read_sales(spark, data_dir)), report_path, source_path
    ).tables()
