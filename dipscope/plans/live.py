"""Queries that run a streaming job over all available input and return its output tables.

If an output root is configured, rerunning a query on the same data resumes its job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipscope.operators.comparison import overall_kpi
from dipscope.plans.inputs import (
    FEED_START,
    FEED_WEEKS,
    cast_decimals_to_double,
    read,
    read_sales,
    read_stream,
)
from dipscope.scale.joins import lookup_join
from dipscope.session import output_folder
from dipscope.sources.delivery import restore_files
from dipscope.sources.files import Location
from dipscope.sources.sales_table import table_layout
from dipscope.streaming import alerts, ingest, totals
from dipscope.streaming.job import StreamJob


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each delivered CSV file to the sales exactly once; return per-file load metrics."""
    job = _create_stream_job(spark, "csv_ingest", data_dir)
    if not Location(spark, job.path("inbox/_SUCCESS")).exists():
        restore_files(read(spark, data_dir, "sales_csv_lines"), job.path("inbox"))
    sales, quarantine = ingest.ingest_csv_files(job, job.path("inbox"))
    job.wait()
    loaded_totals = overall_kpi(sales.read(), ["file_name"])
    file_metrics = loaded_totals.join(
        quarantine.read().groupBy("file_name").count(), "file_name", "full"
    )
    return cast_decimals_to_double(
        file_metrics.fillna(0).select(
            "file_name",
            F.col("transaction_count").alias("rows_loaded"),
            F.col("count").alias("rows_rejected"),
            "total_units",
            "total_revenue",
        )
    )


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or quarantine each feed message exactly once, recording how late it was sent."""
    job = _create_stream_job(spark, "feed_ingest", data_dir)
    output_dirs = ingest.ingest_feed(job, read_stream(spark, data_dir, "sales_feed"))
    job.wait()
    value_cols = ["date", "store_id", "product_name", "revenue", "days_late"]
    loaded, quarantined = (
        spark.read.parquet(path).select(
            "message_id", F.lit(outcome).alias("outcome"), *value_cols
        )
        for outcome, path in zip(("loaded", "quarantined"), output_dirs)
    )
    return cast_decimals_to_double(loaded.union(quarantined))


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed corrections into the sales; return each sale with its applied correction ID."""
    job = _create_stream_job(spark, "corrections", data_dir)
    sales = table_layout(spark, job.path("sales"))
    if not sales.exists():
        sales.replace(read_sales(spark, data_dir))
    ledger = ingest.apply_corrections(
        job, read_stream(spark, data_dir, "sales_corrections"), sales
    )
    job.wait()
    applied_corrections = ledger.read().select("id", "correction_id")
    return cast_decimals_to_double(
        lookup_join(sales.read(), applied_corrections, ["id"], "left")
    )


def stream_weekly_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate each store's weekly revenue, units and message count from the feed."""
    job = _create_stream_job(spark, "weekly_kpi", data_dir)
    table = totals.keep_weekly_kpi(job, read_stream(spark, data_dir, "sales_feed"))
    job.wait()
    return cast_decimals_to_double(table.read())


def stream_wow_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the segment ranking for the feed's two weeks as messages arrive."""
    job = _create_stream_job(spark, "ranking", data_dir)
    table = totals.maintain_segment_ranking(
        job, read_stream(spark, data_dir, "sales_feed"), FEED_WEEKS
    )
    job.wait()
    return cast_decimals_to_double(table.read())


def stream_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's rolling seven-day revenue by pricing till counts as they arrive."""
    job = _create_stream_job(spark, "rolling_revenue", data_dir)
    stores, products = (read(spark, data_dir, name) for name in ("stores", "products"))
    till_counts = read_stream(spark, data_dir, "shift_counts")
    table = totals.maintain_rolling_revenue(job, till_counts, stores, products)
    job.wait()
    return cast_decimals_to_double(table.read())


def stream_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for segments whose daily revenue is down more than 20% week over week."""
    job = _create_stream_job(spark, "drop_alerts", data_dir)
    feed = read_stream(spark, data_dir, "sales_feed")
    table = alerts.maintain_drop_alerts(
        job, feed, read_sales(spark, data_dir), FEED_START
    )
    job.wait()
    return cast_decimals_to_double(table.read())


def stream_silent_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than a day in a store's feed, which can be mistaken for lost sales."""
    job = _create_stream_job(spark, "silences", data_dir)
    table = alerts.keep_silences(job, read_stream(spark, data_dir, "sales_feed"))
    job.wait()
    return table.read()


def _create_stream_job(spark: SparkSession, name: str, data_dir: str) -> StreamJob:
    return StreamJob(spark, output_folder(spark, name, resume_key=data_dir))
