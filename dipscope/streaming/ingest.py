"""Ingest files, messages and corrections into tables with exactly-once semantics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dipscope.functions.predicates import all_not_null, null_columns
from dipscope.jobs.corrections import (
    get_correction_ledger,
    merge_corrections,
    get_invalid_corrections,
)
from dipscope.schema import SALES_COLUMNS, SALES_SCHEMA
from dipscope.sources.delivery import (
    LISTING_DEFAULTS,
    validate_files,
    select_valid_rows,
    select_rejected_lines,
    unreadable_files,
)
from dipscope.sources.files import Location
from dipscope.sources.table import Table
from dipscope.sources.text import scan_lines
from dipscope.streaming.job import FILE_SOURCE_OPTIONS, StreamJob, parquet_stream


def deduplicate_messages(feed: DataFrame, repeats: bool = True) -> DataFrame:
    """Deduplicate by ``message_id``, however late a duplicate arrives. State holds only the ids.

    Pass ``repeats=False`` for a feed without duplicates, such as the result of
    ``ingest_and_stream_feed``, to skip deduplication and keep no state.
    """
    return feed.dropDuplicates(["message_id"]) if repeats else feed


def ingest_csv_files(job: StreamJob, folder: str) -> tuple[Table, Table]:
    """Stream CSV files from a directory into a sales table and a quarantine table; return both.

    Each batch overwrites its own partition of both tables, so replaying a batch is idempotent.
    Producers must move completed files into the directory, not write them in place. Empty or
    hidden files are recorded in the quarantine table as batch -1, at startup and after each batch.
    """
    source = Location(job.spark, folder).require("CSV delivery")
    sales_table, quarantine_table = (
        job.table(name, "batch") for name in ("csv_sales", "csv_quarantine")
    )
    lineage_fields = StructType.fromDDL("batch int, file_name string").fields
    rejection_fields = StructType.fromDDL(
        "line_no bigint, line string, reason string"
    ).fields
    sales_table.create_if_missing(StructType(lineage_fields + SALES_SCHEMA.fields))
    quarantine_table.create_if_missing(StructType(lineage_fields + rejection_fields))

    def overwrite_batch_partition(table: Table, df: DataFrame, batch_id: int) -> None:
        table.replace_partitions(
            df.select(F.lit(batch_id).alias("batch"), "*"), [batch_id]
        )

    def quarantine_unreadable_files() -> None:
        overwrite_batch_partition(
            quarantine_table, select_rejected_lines(unreadable_files(source)), -1
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = validate_files(batch_df, source)
        overwrite_batch_partition(
            sales_table, select_valid_rows(validated, "file_name"), batch_id
        )
        overwrite_batch_partition(
            quarantine_table, select_rejected_lines(validated), batch_id
        )
        quarantine_unreadable_files()

    quarantine_unreadable_files()
    job.hold_defaults(LISTING_DEFAULTS)
    reader = job.spark.readStream.options(**FILE_SOURCE_OPTIONS)
    job.for_each_batch(
        "csv_sales", scan_lines(reader, str(source)), process_batch, "append"
    )
    return sales_table, quarantine_table


def ingest_feed(job: StreamJob, feed: DataFrame) -> tuple[str, str]:
    """Append complete messages to a Parquet directory and quarantine the rest; return both paths.

    Each message gets ``days_late``, the days between its sales date and send date. Quarantined
    messages also list their ``missing_columns``.
    """
    enriched_df = feed.withColumn(
        "days_late", F.datediff(F.to_date("sent_at"), "date").cast("bigint")
    )
    is_complete = all_not_null(SALES_COLUMNS)
    incomplete_df = enriched_df.where(~is_complete).withColumn(
        "missing_columns", null_columns(SALES_COLUMNS)
    )
    return (
        job.append("feed_sales", deduplicate_messages(enriched_df.where(is_complete))),
        job.append("feed_quarantine", deduplicate_messages(incomplete_df)),
    )


def ingest_and_stream_feed(job: StreamJob, feed: DataFrame) -> DataFrame:
    """Run ``ingest_feed`` and read its output back as a deduplicated stream.

    Queries that read this with ``repeats=False`` share one deduplication state and one
    shuffle of the feed, instead of each having their own.
    """
    output_paths = ingest_feed(job, feed)
    job.catch_up()
    sales_df, quarantined_df = (
        parquet_stream(job.spark, path, feed.schema) for path in output_paths
    )
    return sales_df.union(quarantined_df)


def apply_corrections(
    job: StreamJob, corrections_df: DataFrame, sales_table: Table
) -> Table:
    """Merge streaming corrections into the sales table; return the ledger of those in effect.

    Invalid corrections are appended to the job's ``unusable_corrections`` directory.
    """
    ledger = get_correction_ledger(job.spark, job.path("ledger"))

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_corrections(batch_df, sales_table, ledger)

    job.append("unusable_corrections", get_invalid_corrections(corrections_df))
    job.for_each_batch("merge", corrections_df, merge_batch, "append")
    return ledger
