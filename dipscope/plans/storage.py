"""Queries that load, maintain and export tables, then read back the results."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipscope.functions.money import money_sum
from dipscope.functions.predicates import matches_values
from dipscope.jobs import corrections, end_to_end, loading
from dipscope.operators.comparison import compare, overall_kpi
from dipscope.operators.preparation import MissingValuesError
from dipscope.plans.inputs import (
    FEED_WEEKS,
    WATCHED_SEGMENT,
    restore_delivery_files,
    read_delivery_lines,
    create_sales_table,
    create_output_table,
    cast_decimals_to_double,
    read,
    read_sales,
    copy_sales_table,
)
from dipscope.scale.joins import join_one_to_one
from dipscope.scale.packed_ranges import sort_rows
from dipscope.scale.pinning import checkpoint
from dipscope.schema import SALES_COLUMNS, STORE_DAY
from dipscope.session import output_folder
from dipscope.sources import csv_files, exports, sales_table
from dipscope.sources.delivery import (
    LOADED,
    select_valid_rows,
    materialize_parsed_lines,
    read_delivery,
)
from dipscope.sources.literals import literal_frame
from dipscope.sources.text import read_document

_log = logging.getLogger(__name__)


def sales_csv_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: load the CSV delivery, drill into the worst segment and write a report."""
    output_dir = output_folder(spark, "run")
    delivery_dir = restore_delivery_files(spark, data_dir)
    run = end_to_end.csv_to_report(
        spark, delivery_dir, f"{output_dir}/sales", f"{output_dir}/drop_report.md"
    )
    return run.summary()


def load_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery's fully valid files into the sales table, assigning IDs in file order."""
    table = create_sales_table(spark)
    load_result = loading.load_valid_files(
        read_delivery(spark, restore_delivery_files(spark, data_dir)), table
    )
    create_output_table(spark, "refused_files").replace(load_result.refusals)
    return cast_decimals_to_double(table.read())


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines and quarantine invalid ones; return each data line's outcome."""
    table = create_output_table(spark, "sales")
    quarantine = create_output_table(spark, "quarantine")
    loading.load_with_quarantine(
        materialize_parsed_lines(read_delivery_lines(spark, data_dir)),
        table,
        quarantine,
    )
    lineage_cols = ["file_name", "line_no"]
    value_cols = ["date", "store_id", "product_name", "units_sold", "revenue"]
    loaded = table.read().select(
        *lineage_cols, F.lit(LOADED).alias("outcome"), *value_cols
    )
    rejected = quarantine.read().select(*lineage_cols, F.col("reason").alias("outcome"))
    return cast_decimals_to_double(
        loaded.unionByName(rejected, allowMissingColumns=True)
    )


def reload_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the delivered store-days in the sales table; return totals for all store-days."""
    table = copy_sales_table(spark, data_dir)
    delivered = loading.reload_store_days(
        materialize_parsed_lines(read_delivery_lines(spark, data_dir)),
        table,
        create_output_table(spark, "quarantine"),
    )
    rows_before = F.col("rows_before")
    rows_after = F.col("transaction_count")
    outcome = (
        F.when(rows_before > 0, "replaced")
        .when(rows_before == 0, "added")
        .otherwise("kept")
    )
    store_days = overall_kpi(table.read(), STORE_DAY).join(
        delivered, list(STORE_DAY), "left"
    )
    return cast_decimals_to_double(
        store_days.select(
            *STORE_DAY,
            outcome.alias("outcome"),
            F.coalesce(rows_before, rows_after).alias("rows_before"),
            rows_after.alias("row_count"),
            "total_units",
            "total_revenue",
        )
    )


def merge_sales_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge back-office corrections into the sales table; return each sale with its outcome."""
    table = copy_sales_table(spark, data_dir)
    changes = read(spark, data_dir, "sales_corrections")
    create_output_table(spark, "set_aside").replace(
        corrections.get_invalid_corrections(changes)
    )
    ledger = corrections.get_correction_ledger(spark, output_folder(spark, "ledger"))
    outcomes = corrections.merge_corrections(changes, table, ledger)
    merged = join_one_to_one(table.read(), outcomes, ["id"], "left")
    return cast_decimals_to_double(merged.fillna({"outcome": "kept"}))


def compact_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections, compact and vacuum the tables, then replay the unapplied corrections.

    Returns per-store-day totals before compaction, physical row counts after it, and final totals.
    """
    table = copy_sales_table(spark, data_dir)
    changes = read(spark, data_dir, "sales_corrections")
    ledger = corrections.get_correction_ledger(spark, output_folder(spark, "ledger"))
    corrections.merge_corrections(changes, table, ledger)
    row_count = F.count("*")
    revenue = money_sum("revenue")

    def aggregate_by_store_day(sales: DataFrame, **metrics: Column) -> DataFrame:
        agg_exprs = [expr.alias(name) for name, expr in metrics.items()]
        return checkpoint(sales.groupBy(*STORE_DAY).agg(*agg_exprs))

    before = aggregate_by_store_day(
        table.read(), rows_before=row_count, revenue_before=revenue
    )
    for target_table in (table, ledger):
        corrections.compact_table(target_table, retire=True)
    physical_counts = aggregate_by_store_day(
        table.read_all_files(), physical_rows=row_count
    )
    unapplied_changes = changes.join(ledger.read(), "correction_id", "left_anti")
    corrections.merge_corrections(unapplied_changes, table, ledger)
    after = aggregate_by_store_day(
        table.read(),
        row_count=row_count,
        total_units=F.sum("units_sold"),
        total_revenue=revenue,
    )
    join_keys = list(STORE_DAY)
    return cast_decimals_to_double(
        before.join(physical_counts, join_keys, "full").join(after, join_keys, "full")
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which weekly segment alerts are raised, cleared or unchanged by the corrections."""
    changes = read(spark, data_dir, "sales_corrections")
    return cast_decimals_to_double(
        corrections.correction_impact(read_sales(spark, data_dir), changes)
    )


def close_trading_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly close: apply corrections, append the feed, clean names, analyse and report."""
    table_names = ("sales_corrections", "sales_feed", "stores", "products")
    inputs = [read(spark, data_dir, name) for name in table_names]
    sales = copy_sales_table(spark, data_dir)
    output_dir = output_folder(spark, "close")
    return cast_decimals_to_double(
        end_to_end.close_trading_week(sales, *inputs, output_dir, FEED_WEEKS)
    )


def restore_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales to CSV in ID order, and rebuild the table from those files alone."""
    path = output_folder(spark, "sales_csv")
    table = create_sales_table(spark)
    csv_files.csv_sink(
        sort_rows(read_sales(spark, data_dir), ["id"]).select(*SALES_COLUMNS), path
    )
    loading.restore_table(path, table)
    return cast_decimals_to_double(table.read())


def refresh_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the weekly segment summary with the corrections, and return the restatements."""
    sales = read_sales(spark, data_dir)
    summary = create_output_table(spark, "weekly_summary")
    corrections.publish_weekly_summary(sales, summary)
    corrections.refresh_weekly_summary(
        sales, read(spark, data_dir, "sales_corrections"), summary
    )
    return cast_decimals_to_double(corrections.get_restatements(summary))


def table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the sales table from the prior load, and read it back."""
    table = create_sales_table(spark)
    sales_table.table_load(read(spark, data_dir, "sales_prior_load"), table)
    return cast_decimals_to_double(sales_table.table_scan(spark, table.path))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full sales table."""
    return cast_decimals_to_double(
        sales_table.table_scan(spark, f"{data_dir}/sales_transactions.parquet")
    )


def table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales in a layout for selective reads, and return totals for six typical filters."""
    sales = copy_sales_table(spark, data_dir).read()
    segment_filter = matches_values(WATCHED_SEGMENT)
    week_filter = F.col("week") == "Week_2"
    filters = {
        "all": F.lit(True),
        "segment": segment_filter,
        "week": week_filter,
        "segment_week": segment_filter & week_filter,
        "dates": F.col("date").between("2026-03-02", "2026-03-04"),
        "store": F.col("store_id") == "Valdmere_S01",
    }
    metric_cols = [
        F.col("transaction_count").alias("row_count"),
        "total_units",
        "total_revenue",
    ]
    totals = [
        overall_kpi(sales.where(condition), ()).select(
            F.lit(name).alias("probe"), *metric_cols
        )
        for name, condition in filters.items()
    ]
    return cast_decimals_to_double(reduce(DataFrame.union, totals))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales to the same table twice, then audit its schema and row count."""
    sales = read_sales(spark, data_dir)
    table = create_output_table(spark, "sales")
    table.replace(sales)
    source_count = sales_table.table_load(sales, table)
    audit = sales_table.load_audit(table)
    return audit.columns.withColumns(
        {
            "source_rows": F.lit(source_count).cast("bigint"),
            "stored_rows": F.lit(audit.stored_rows).cast("bigint"),
            "counts_match": F.lit(source_count == audit.stored_rows),
        }
    )


def enforce_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to overwrite the sales with the feed, then the prior load; return one row per attempt."""
    table = create_output_table(spark, "sales")
    attempts = []
    table.replace(read_sales(spark, data_dir).select(*SALES_COLUMNS))
    for attempt, source in enumerate(("sales_feed", "sales_prior_load"), 1):
        source_df = read(spark, data_dir, source).select(*SALES_COLUMNS)
        try:
            source_count, invalid_count = sales_table.table_load(source_df, table), 0
        except MissingValuesError as error:
            _log.warning("%s was refused: %s", source, error)
            source_count, invalid_count = error.rows, error.offending_rows
        stored_totals = (
            table.read().agg(F.count("*"), money_sum("revenue").cast("double")).first()
        )
        attempts.append(
            (
                attempt,
                source,
                source_count,
                invalid_count,
                invalid_count == 0,
                *stored_totals,
            )
        )
    return literal_frame(
        spark,
        attempts,
        "attempt bigint, source string, offered_rows bigint, offending_rows bigint, "
        "accepted boolean, stored_rows bigint, stored_revenue double",
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered CSV files and return the valid sales rows without loading a table."""
    validated_lines = read_delivery(spark, restore_delivery_files(spark, data_dir))
    return cast_decimals_to_double(select_valid_rows(validated_lines, "file_name"))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw till counts as CSV, including nulls, and read them back."""
    till_counts = read(spark, data_dir, "shift_counts")
    path = output_folder(spark, "counts_csv")
    csv_files.csv_sink(till_counts, path)
    return csv_files.csv_scan(spark, path, till_counts.schema)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales as CSV files, and read them back."""
    path = output_folder(spark, "sales_csv")
    csv_files.csv_sink(read_sales(spark, data_dir).select(*SALES_COLUMNS), path)
    return cast_decimals_to_double(csv_files.csv_scan(spark, path))


def result_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every store category's change as Parquet, CSV and Markdown; return the Markdown."""
    group_keys = ["store_id", "category"]
    output_dir = output_folder(spark, "export")
    result = checkpoint(compare(read_sales(spark, data_dir), group_keys))
    exports.result_export(result, f"{output_dir}/parquet", "parquet")
    exports.result_export(result, f"{output_dir}/csv", "csv")
    sort_order = [F.asc_nulls_last("revenue_pct_change"), *group_keys]
    exports.result_export(result, f"{output_dir}/markdown", "markdown", sort_order)
    return read_document(spark, f"{output_dir}/markdown").toDF("position", "line")
