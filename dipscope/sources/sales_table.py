"""Storage layout, validated load and post-load audit for the sales table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipscope.operators.preparation import enforce_not_null
from dipscope.schema import SEGMENT
from dipscope.sources.files import Location
from dipscope.sources.table import Table

_log = logging.getLogger(__name__)

_PARTITION_SORT_COLUMNS = ("week", *SEGMENT, "store_id", "id")


@dataclass(frozen=True)
class Audit:
    """Stored table statistics; ``columns`` gives each column's position, type and null count."""

    stored_rows: int
    size_bytes: int
    columns: DataFrame


def table_layout(spark: SparkSession, path: str) -> Table:
    """Return the sales table at ``path``, partitioned and sorted for data skipping.

    Partitioning by date enables partition pruning and lets late changes rewrite single days.
    Within a partition, rows are sorted by week label, segment and store, so that Parquet min/max
    statistics skip most row groups and pages for filters on any of those columns.
    """
    return Table(spark, path, partition_by="date", sort_by=_PARTITION_SORT_COLUMNS)


def table_load(df: DataFrame, table: Table) -> int:
    """Check ``df`` for null sales values, overwrite the table with it and return the row count.

    Raises:
        MissingValuesError: before anything is written, so the existing table is unchanged.
    """
    row_count = enforce_not_null(df)
    table.replace(df, expected_rows=row_count)
    return row_count


def table_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by this library, or any other Parquet file or directory.

    Raises:
        FileNotFoundError: if neither exists at ``path``.
    """
    table = table_layout(spark, path)
    if table.was_started():
        return table.read()
    return spark.read.parquet(str(Location(spark, path).require("table")))


def load_audit(table: Table, verified_row_count: int | None = None) -> Audit:
    """Collect a table's size and row count, reusing ``verified_row_count`` from the write if given.

    Column statistics are lazy: values are scanned only when ``columns`` is evaluated.
    """
    stored_df = table.read()
    column_stats_exprs = [
        F.struct(
            F.lit(position).cast("bigint").alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("column_type"),
            F.count_if(F.isnull(name)).alias("null_count"),
        )
        for position, (name, dtype) in enumerate(stored_df.dtypes)
    ]
    column_stats_df = stored_df.agg(
        F.array(*column_stats_exprs).alias("columns")
    ).select(F.inline("columns"))
    row_count = stored_df.count() if verified_row_count is None else verified_row_count
    size_bytes = table.size_in_bytes()
    _log.info(
        "%s holds %d rows in %d bytes: %s",
        table.path,
        row_count,
        size_bytes,
        stored_df.dtypes,
    )
    return Audit(row_count, size_bytes, column_stats_df)
