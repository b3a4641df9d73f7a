"""Reconcile two versions of the sales data by row, by store-day or by file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipscope.functions.money import money_sum, sum_or_zero
from dipscope.functions.periods import date_literal
from dipscope.scale.joins import lookup_join
from dipscope.scale.pinning import checkpoint, checkpoint_with_metrics
from dipscope.schema import SALES_COLUMNS, STORE_DAY


def table_diff(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between the two tables, with both counts.

    Rows are compared on the columns of ``prior``. Both sides go through a single aggregation,
    which combines duplicate rows before the shuffle.
    """
    columns = prior.columns
    is_prior = F.col("_is_prior")
    combined = prior.withColumn("_is_prior", F.lit(True)).union(
        current.select(*columns, F.lit(False))
    )
    counts = combined.groupBy(*columns).agg(
        F.count_if(is_prior).alias("prior_count"),
        F.count_if(~is_prior).alias("current_count"),
    )
    return counts.where(F.col("prior_count") != F.col("current_count"))


def reconcile_store_days(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare row counts and revenue per store-day between a CSV delivery and the stored table.

    Only the dates present in the delivery are read from the stored table.
    """
    csv_totals = checkpoint(_store_day_totals(delivered, "csv"))
    table_totals = _store_day_totals(
        filter_to_matching_dates(stored, csv_totals), "table"
    )
    status = (
        F.when(F.col("table_rows") == 0, "only_csv")
        .when(F.col("csv_rows") == 0, "only_table")
        .when(F.col("csv_rows") != F.col("table_rows"), "count_differs")
        .when(F.col("csv_revenue") != F.col("table_revenue"), "revenue_differs")
        .otherwise("equal")
    )
    return (
        csv_totals.join(table_totals, list(STORE_DAY), "full")
        .fillna(0)
        .withColumn("status", status)
    )


def resent_files(sales: DataFrame) -> DataFrame:
    """Report how much of each ``file_name`` duplicates sales rows from an earlier file.

    Files are ordered by name, and a row's origin is the first file with an identical row.
    ``source_file`` is the most frequent origin of a file's resent rows, and ``status`` marks the
    file as ``copy``, ``overlap`` or ``new``. Rows are compared by a SHA-256 hash of their values.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*SALES_COLUMNS)), 256)).alias("digest")
    digest_totals = checkpoint(
        sales.groupBy(digest, "file_name").agg(
            F.count("*").alias("rows"), money_sum("revenue").alias("revenue")
        )
    )
    duplicates = checkpoint_with_metrics(
        digest_totals.groupBy("digest")
        .agg(F.min("file_name").alias("first_file"), F.count("*").alias("count"))
        .where("count > 1")
    )
    origin = F.nullif(F.col("first_file"), F.col("file_name")).alias("origin")
    is_resent = F.isnotnull("origin")
    resent_rows = F.col("resent_rows")
    top_origin = F.min(F.when(is_resent, F.struct(-F.col("rows"), "origin")))
    status = F.when(resent_rows == 0, "new").when(
        resent_rows < F.col("row_count"), "overlap"
    )
    return (
        lookup_join(
            digest_totals, duplicates, ["digest"], "left", key_counts=duplicates.frame
        )
        .groupBy("file_name", origin)
        .agg(F.sum("rows").alias("rows"), money_sum("revenue").alias("revenue"))
        .groupBy("file_name")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_or_zero(F.when(is_resent, F.col("rows"))).alias("resent_rows"),
            money_sum(F.when(is_resent, F.col("revenue"))).alias("resent_revenue"),
            top_origin["origin"].alias("source_file"),
        )
        .withColumn("status", status.otherwise("copy"))
    )


def filter_to_matching_dates(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Keep rows whose ``date`` occurs in ``reference``, pushing the date range down to the scan."""
    dates = checkpoint_with_metrics(
        reference.select("date").distinct(), first=F.min("date"), last=F.max("date")
    )
    if not dates.metrics["first"]:
        return df.limit(0)
    first, last = (date_literal(dates.metrics[bound]) for bound in ("first", "last"))
    return lookup_join(
        df.where(F.col("date").between(first, last)), dates, ["date"], "left_semi"
    )


def _store_day_totals(sales: DataFrame, prefix: str) -> DataFrame:
    return sales.groupBy(*STORE_DAY).agg(
        F.count("*").alias(f"{prefix}_rows"),
        money_sum("revenue").alias(f"{prefix}_revenue"),
    )
