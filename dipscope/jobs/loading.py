"""Load a CSV delivery into the sales table by whole file, by valid line, or by store day.

The loaders take validated lines: the output of ``read_delivery`` for files, or of
``materialize_parsed_lines`` for an archive.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipscope.functions.money import sum_or_zero
from dipscope.operators.preparation import assign_row_id
from dipscope.operators.reconciliation import filter_to_matching_dates
from dipscope.scale.joins import lookup_join
from dipscope.scale.ordering import with_running_total
from dipscope.scale.pinning import (
    CheckpointedFrame,
    checkpoint,
    checkpoint_with_metrics,
)
from dipscope.schema import SALES_COLUMNS, STORE_DAY
from dipscope.sources.csv_files import read_export
from dipscope.sources.delivery import (
    LOADED,
    select_valid_rows,
    select_rejected_lines,
    unreadable_files,
)
from dipscope.sources.files import Location
from dipscope.sources.sales_table import Audit, load_audit, table_load
from dipscope.sources.table import Table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Summary of a load. ``refusals`` lists each rejected file with its first validation error."""

    files_loaded: int
    files_refused: int
    refusals: DataFrame
    audit: Audit


def load_valid_files(lines: DataFrame, table: Table) -> LoadResult:
    """Overwrite the table with the valid files from ``read_delivery``.

    A file with any error is rejected in full. ``id`` runs 1..N, ordered by file name and line.
    All files are validated before writing. If all are rejected, an existing table is unchanged.
    """
    outcome = F.col("outcome")
    is_rejected = F.isnotnull("fault")
    reason = F.when(outcome != LOADED, outcome).when(
        ~F.col("good_header"), "bad_header"
    )
    error = F.when(
        reason.isNotNull(), F.struct("row_no", "line_no", reason.alias("reason"))
    )
    files = checkpoint_with_metrics(
        lines.groupBy("file_name").agg(
            F.count(outcome).alias("count"), F.min(error).alias("fault")
        ),
        refused=F.count_if(is_rejected),
        good_rows=sum_or_zero(F.when(~is_rejected, F.col("count"))),
    )
    files_rejected = files.metrics["refused"]
    rows_written = None
    files_loaded = files.rows - files_rejected
    if files_loaded or not table.exists():
        rows_written = files.metrics["good_rows"]
        table.replace(_assign_sequential_ids(lines, files), expected_rows=rows_written)
    else:
        _log.warning(
            "no file was accepted, so %s keeps its earlier content", table.path
        )
    _log.info("loaded %d files and refused %d", files_loaded, files_rejected)
    rejections = files.frame.where(is_rejected).select(
        "file_name", "fault.line_no", "fault.reason"
    )
    return LoadResult(
        files_loaded, files_rejected, rejections, load_audit(table, rows_written)
    )


def restore_table(path: str, table: Table) -> Audit:
    """Overwrite the table from a CSV export, which may contain multiline quoted fields.

    ``id`` runs 1..N, ordered by file name and record. A malformed record fails the job. All records
    are read before anything is written, so any error leaves the existing table unchanged.

    Raises:
        FileNotFoundError: if ``path`` does not exist.
        ValueError: if a header is invalid, a value is missing, or a file is empty or hidden.
    """
    source = Location(table.spark, path).require("CSV export")
    if unreadable := unreadable_files(source).first():
        raise ValueError(
            f"cannot read {unreadable['file_name']}: {unreadable['outcome']}"
        )
    return load_audit(table, table_load(read_export(table.spark, path), table))


def load_with_quarantine(lines: DataFrame, table: Table, quarantine: Table) -> None:
    """Overwrite the table with the valid lines and the quarantine with the rejected data lines.

    Both keep ``file_name`` and ``line_no``, so every line of the delivery can be traced.
    """
    quarantine.replace(select_rejected_lines(lines))
    table.replace(select_valid_rows(lines, "file_name", "line_no"))


def reload_store_days(lines: DataFrame, table: Table, quarantine: Table) -> DataFrame:
    """Replace the existing rows for each store and date present in the delivery's valid lines.

    The table must be partitioned by date. Only changed partitions are rewritten, so the reload is
    idempotent. New rows get ids above the current maximum.

    Returns the delivered store days with their previous row counts in ``rows_before``.
    """
    quarantine.replace(select_rejected_lines(lines))
    source_df = select_valid_rows(lines)
    incoming = checkpoint(_compute_store_day_checksums(source_df))
    target_df = table.read()
    existing = _compute_store_day_checksums(
        filter_to_matching_dates(target_df, incoming)
    )
    has_changed = ~F.col("fingerprint").eqNullSafe(F.col("held"))
    store_days = checkpoint_with_metrics(
        incoming.join(
            existing.withColumnRenamed("fingerprint", "held"), list(STORE_DAY), "left"
        ),
        dates=F.collect_set(F.when(has_changed, F.col("date"))),
    )
    if changed_dates := store_days.metrics["dates"]:
        changed_keys = store_days.frame.where(has_changed).select(*STORE_DAY)
        new_rows = lookup_join(source_df, changed_keys, STORE_DAY, "left_semi")
        table.delete_and_insert(
            changed_keys, _with_new_ids(new_rows, target_df), changed_dates
        )
    rows_before = F.coalesce("held.rows", F.lit(0)).alias("rows_before")
    return store_days.frame.select(*STORE_DAY, rows_before)


def _assign_sequential_ids(lines: DataFrame, files: CheckpointedFrame) -> DataFrame:
    """Return the valid files' sales rows with sequential ids, ordered by file name and row."""
    valid_files = replace(files, frame=files.frame.where(F.isnull("fault")))
    offsets = with_running_total(valid_files, "count", ["file_name"]).select(
        "file_name", (F.col("running_total") - F.col("count")).alias("rows_before")
    )
    rows = select_valid_rows(lines, "file_name", "row_no")
    joined = lookup_join(
        rows, replace(files, frame=offsets), ["file_name"], key_counts=files.frame
    )
    return joined.select(
        (F.col("rows_before") + F.col("row_no")).alias("id"), *SALES_COLUMNS
    )


def _compute_store_day_checksums(sales: DataFrame) -> DataFrame:
    """Compute an order-independent checksum per store day: row count and sum of row hashes."""
    digest = F.sum(F.xxhash64(*SALES_COLUMNS).cast("decimal(20,0)"))
    checksum = F.struct(F.count("*").alias("rows"), digest.alias("digest"))
    return sales.groupBy(*STORE_DAY).agg(checksum.alias("fingerprint"))


def _with_new_ids(new_rows: DataFrame, target_df: DataFrame) -> DataFrame:
    max_id = target_df.agg(F.max("id")).first()[0] or 0
    return assign_row_id(new_rows, SALES_COLUMNS).withColumn("id", F.col("id") + max_id)
