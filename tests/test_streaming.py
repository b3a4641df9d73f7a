"""Streams reach the same final state regardless of arrival order, batching and restarts.

Each job receives the edge-case tables in three out-of-order batches and is restarted for each.
The files in the second batch have old modification times. Before the third, the latest checkpoint
commit is deleted to simulate a crash just after the batch output was written.
"""

import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dipscope.operators.comparison import Periods
from dipscope.plans.catalogue import load_reference_sql
from dipscope.plans.inputs import (
    FEED_START,
    cast_decimals_to_double,
    read,
    read_sales,
    read_stream,
    copy_sales_table,
)
from dipscope.streaming import alerts, ingest, totals
from dipscope.streaming.job import StreamJob, parquet_stream
from tests.brute_force import group_rows
from tests.support import assert_same_rows, read_rows, run_sql

NUM_BATCHES = 3
BASE_TIMESTAMP = 1_000_000_000


def run_with_restarts(spark, folder, write_batch, start_queries):
    (folder / "inbox").mkdir()
    for batch_id in range(NUM_BATCHES):
        existing_files = set((folder / "inbox").iterdir())
        write_batch(batch_id, folder / "inbox")
        if batch_id == 1:
            for path in set((folder / "inbox").iterdir()) - existing_files:
                os.utime(path, (BASE_TIMESTAMP, BASE_TIMESTAMP))
        if batch_id == NUM_BATCHES - 1:
            commit_files = list(
                folder.glob(f"job/checkpoints/*/commits/*{batch_id - 1}*")
            )
            assert commit_files
            for commit_file in commit_files:
                commit_file.unlink()
        job = StreamJob(spark, folder / "job")
        outputs = start_queries(job, str(folder / "inbox"))
        job.wait()
    return outputs


def run_table_stream(spark, data_dir, folder, table_name, start_queries):
    source_table = pq.read_table(data_dir / f"{table_name}.parquet")
    schema = read(spark, data_dir, table_name).schema

    def write_batch(batch_id, input_dir):
        batch = source_table.take(
            list(range(batch_id, source_table.num_rows, NUM_BATCHES))
        )
        pq.write_table(batch, input_dir / f"{batch_id}.parquet")

    return run_with_restarts(
        spark,
        folder,
        write_batch,
        lambda job, input_dir: start_queries(
            job, parquet_stream(spark, input_dir, schema)
        ),
    )


def weekly_kpi(spark, data_dir, folder):
    return run_table_stream(
        spark, data_dir, folder, "sales_feed", totals.keep_weekly_kpi
    ).read()


def silent_stores(spark, data_dir, folder):
    return run_table_stream(
        spark, data_dir, folder, "sales_feed", alerts.keep_silences
    ).read()


def wow_change(spark, data_dir, folder):
    def start_queries(job, feed_df):
        return totals.maintain_segment_ranking(
            job, feed_df, Periods("week", "Week_9", "Week_10")
        )

    return run_table_stream(spark, data_dir, folder, "sales_feed", start_queries).read()


def drop_alerts(spark, data_dir, folder):
    def start_queries(job, feed_df):
        return alerts.maintain_drop_alerts(
            job, feed_df, read_sales(spark, data_dir), FEED_START
        )

    table = run_table_stream(spark, data_dir, folder, "sales_feed", start_queries)
    rejected_rows = spark.read.parquet(
        str(folder / "job" / "uncounted_messages")
    ).collect()
    assert {row.reason for row in rejected_rows} == {"incomplete", "sent_too_late"}
    assert len({row.message_id for row in rejected_rows}) == len(rejected_rows)
    return table.read()


def rolling_revenue(spark, data_dir, folder):
    def start_queries(job, counts_df):
        dimension_dfs = [read(spark, data_dir, name) for name in ("stores", "products")]
        return totals.maintain_rolling_revenue(job, counts_df, *dimension_dfs)

    return run_table_stream(
        spark, data_dir, folder, "shift_counts", start_queries
    ).read()


def feed_ingest(spark, data_dir, folder):
    output_dirs = run_table_stream(
        spark, data_dir, folder, "sales_feed", ingest.ingest_feed
    )
    loaded_df, quarantined_df = map(spark.read.parquet, output_dirs)
    outcome = F.when(F.col("missing_columns") != "", "quarantined").otherwise("loaded")
    return loaded_df.unionByName(quarantined_df, allowMissingColumns=True).withColumn(
        "outcome", outcome
    )


def apply_corrections(spark, data_dir, folder):
    sales_table = copy_sales_table(spark, data_dir)

    def start_queries(job, corrections_df):
        return ingest.apply_corrections(job, corrections_df, sales_table)

    corrections_table = run_table_stream(
        spark, data_dir, folder, "sales_corrections", start_queries
    )
    return sales_table.read().join(
        corrections_table.read().select("id", "correction_id"), "id", "left"
    )


def csv_ingest(spark, data_dir, folder):
    archive_rows = sorted(
        read_rows(data_dir, "sales_csv_lines"), key=lambda row: row["line_no"]
    )
    files = list(group_rows(archive_rows, "file_name").items())

    def write_batch(batch_id, input_dir):
        for (name,), lines in files[batch_id::NUM_BATCHES]:
            text = "".join(row["line"].replace("\n", "\r") + "\r\n" for row in lines)
            (input_dir / name.encode().hex()).write_bytes(text.encode("utf-8-sig"))

    sales_table, quarantine_table = run_with_restarts(
        spark, folder, write_batch, ingest.ingest_csv_files
    )
    lines_df = sales_table.read().unionByName(
        quarantine_table.read(), allowMissingColumns=True
    )
    files = lines_df.groupBy(
        F.unhex("file_name").cast("string").alias("file_name")
    ).agg(
        F.count("date").alias("rows_loaded"),
        F.count("reason").alias("rows_rejected"),
        F.sum("units_sold").alias("total_units"),
        F.sum("revenue").alias("total_revenue"),
    )
    return files.fillna(0)


JOBS = (
    apply_corrections,
    csv_ingest,
    drop_alerts,
    rolling_revenue,
    weekly_kpi,
    wow_change,
    silent_stores,
    feed_ingest,
)


@pytest.fixture(scope="module")
def final_tables(spark, odd_dir, tmp_path_factory):
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            job: pool.submit(
                job, spark.newSession(), odd_dir, tmp_path_factory.mktemp("stream")
            )
            for job in JOBS
        }


def test_running_job_streams_from_its_ingested_feed(spark, odd_dir, tmp_path):
    job = StreamJob(spark, tmp_path, every="100 milliseconds")
    messages_df = ingest.ingest_and_stream_feed(
        job, read_stream(spark, odd_dir, "sales_feed")
    )
    table = totals.keep_weekly_kpi(job, messages_df, repeats=False)
    try:
        for query in job.queries:
            query.processAllAvailable()
    finally:
        job.stop()
    expected = run_sql(odd_dir, load_reference_sql()["stream_weekly_kpi"])
    assert_same_rows(cast_decimals_to_double(table.read()).toArrow(), expected)


def test_query_failure_stops_all_job_queries(spark, odd_dir, tmp_path):
    def fail_batch(*_):
        raise ValueError("disk full")

    schema = read(spark, odd_dir, "stores").schema
    stores_df = parquet_stream(spark, odd_dir / "stores.parquet", schema)
    job = StreamJob(spark, tmp_path, every="1 second")
    job.append("copy", stores_df)
    job.for_each_batch("broken", stores_df, fail_batch, "append")
    with pytest.raises(Exception, match="disk full"):
        job.wait()
    assert not any(query.isActive for query in job.queries)
