"""Apply back-office updates, inserts and deletes without a full reload.

For each ``id``, the valid correction with the latest ``corrected_at`` applies, with ties broken by
the highest ``correction_id``. A correction is valid if it is a delete or has no null sales columns.
"""

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipscope.functions.change import is_below_threshold, percent_change
from dipscope.functions.money import money_sum, sum_or_zero
from dipscope.functions.periods import period_number
from dipscope.functions.predicates import all_not_null, null_columns
from dipscope.operators.comparison import overall_kpi
from dipscope.scale.joins import join_one_to_one
from dipscope.scale.pinning import checkpoint, checkpoint_with_metrics
from dipscope.schema import (
    ALERT_THRESHOLD_PCT,
    CORRECTION_SCHEMA,
    SALES_COLUMNS,
    SEGMENT,
)
from dipscope.sources.files import Location
from dipscope.sources.table import Table

_log = logging.getLogger(__name__)

SUMMARY_KEYS = ("week", *SEGMENT)

_PRECEDENCE_COLUMNS = ("corrected_at", "correction_id")

# Maps each weekly summary metric to the column holding its originally published value.
_PUBLISHED_COLUMNS = {
    "total_revenue": "revenue_before",
    "total_units": "units_before",
    "transaction_count": "count_before",
}


class TableFileStats(NamedTuple):
    """Count and total size of the data files in a table's folder, including unreferenced ones."""

    files: int
    size_bytes: int


def get_invalid_corrections(corrections_df: DataFrame) -> DataFrame:
    """Return the corrections that cannot be applied, with their ``missing_columns``."""
    return corrections_df.where(~_is_valid_correction()).withColumn(
        "missing_columns", null_columns(SALES_COLUMNS)
    )


def get_latest_corrections(corrections_df: DataFrame) -> DataFrame:
    """Return the latest valid correction per id. Partial aggregation keeps the shuffle small."""
    latest = F.max(F.struct(*_PRECEDENCE_COLUMNS, "is_deleted", *SALES_COLUMNS)).alias(
        "latest"
    )
    latest_df = (
        corrections_df.where(_is_valid_correction())
        .groupBy("id")
        .agg(latest)
        .select("id", "latest.*")
    )
    return latest_df.select(*CORRECTION_SCHEMA.names)


def get_correction_ledger(spark: SparkSession, path: str) -> Table:
    """Return the table that records the latest applied correction per id, including deletes."""
    return Table(spark, path, sort_by=["id"])


def merge_corrections(
    corrections_df: DataFrame, table: Table, ledger: Table
) -> DataFrame:
    """Append the latest corrections to the sales table as a patch, without rewriting stored rows.

    Incoming corrections are checked against the ledger, so a late-arriving older correction cannot
    overwrite a row or restore a deleted one, and a duplicate is a no-op.
    The ledger is written last, so an interrupted merge is safe to retry.

    Returns each corrected ``id`` with its ``outcome``: ``inserted``, ``updated`` or ``deleted``.
    Existing rows are scanned only if that result is evaluated.
    """
    changes = checkpoint_with_metrics(_get_newer_corrections(corrections_df, ledger))
    is_upsert = ~F.col("is_deleted")
    existing_df = join_one_to_one(table.read(), changes, ["id"], "left_semi")
    ledger.create_if_missing(CORRECTION_SCHEMA)
    if changes.rows:
        upserts_df = changes.frame.where(is_upsert).select("id", *SALES_COLUMNS)
        table.patch(upserts_df, deleted_ids=changes.frame.where(~is_upsert))
        ledger.patch(changes.frame)

    existing_ids_df = existing_df.select("id", F.lit(True).alias("was_stored"))
    outcome = (
        F.when(~is_upsert, "deleted")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return changes.frame.join(existing_ids_df, "id", "left").select(
        "id", outcome.alias("outcome")
    )


def compact_table(
    table: Table, *, retire: bool = False
) -> tuple[TableFileStats, TableFileStats]:
    """Compact a table's patches and return its file statistics before and after.

    With ``retire``, superseded files written by this ``table`` instance are deleted. An
    interrupted compaction leaves the table unchanged.
    """
    stats_before = _get_file_stats(table)
    table.compact()
    if retire:
        table.retire()
    stats_after = _get_file_stats(table)
    _log.info("compacted %s from %s to %s", table.path, stats_before, stats_after)
    return stats_before, stats_after


def correction_impact(
    sales_df: DataFrame,
    corrections_df: DataFrame,
    threshold: float = ALERT_THRESHOLD_PCT,
) -> DataFrame:
    """Return weekly segment alerts that ``appeared``, ``disappeared`` or ``stayed`` once corrected.

    This is a dry run: a single scan aggregates sales both before and after the corrections.
    """
    latest = checkpoint_with_metrics(get_latest_corrections(corrections_df))
    revenue = F.col("revenue")
    corrected_ids = replace(
        latest, frame=latest.frame.select("id", F.lit(True).alias("corrected"))
    )
    group_keys = [*SEGMENT, period_number("date").alias("week_no")]
    existing_df = join_one_to_one(sales_df, corrected_ids, ["id"], "left").select(
        *group_keys,
        revenue.alias("before"),
        F.when(F.isnull("corrected"), revenue).alias("after"),
    )
    upserts_df = latest.frame.where(~F.col("is_deleted")).select(
        *group_keys, F.lit(None), revenue
    )
    versions = ("before", "after")
    weekly_totals = checkpoint_with_metrics(
        existing_df.union(upserts_df)
        .groupBy(*SEGMENT, "week_no")
        .agg(*[F.sum(version).alias(version) for version in versions]),
        last_week=F.max(F.when(F.isnotnull("before"), F.col("week_no"))),
    )

    agg_exprs = []
    for version in versions:
        previous, current = (
            money_sum(F.when(F.col("ahead") == offset, F.col(version)))
            for offset in (1, 0)
        )
        agg_exprs += [
            previous.alias(f"previous_{version}"),
            current.alias(f"revenue_{version}"),
        ]
        agg_exprs.append(
            percent_change(previous, current).alias(f"pct_change_{version}")
        )
    alert_before, alert_after = (
        is_below_threshold(F.col(f"pct_change_{version}"), threshold)
        for version in versions
    )
    status = (
        F.when(alert_before & alert_after, "stayed")
        .when(alert_after, "appeared")
        .otherwise("disappeared")
    )
    return (
        weekly_totals.frame.withColumn("ahead", F.explode(F.lit([0, 1])))
        .withColumn("week_no", F.col("week_no") + F.col("ahead"))
        .where(F.col("week_no") <= F.lit(weekly_totals.metrics["last_week"]))
        .groupBy(*SEGMENT, "week_no")
        .agg(*agg_exprs)
        .where(alert_before | alert_after)
        .withColumn("status", status)
    )


def publish_weekly_summary(sales_df: DataFrame, summary_table: Table) -> None:
    """Write totals per week and segment, with a published and a current column for each metric."""
    totals_df = overall_kpi(sales_df, SUMMARY_KEYS)
    summary_table.replace(
        totals_df.withColumns(
            {old: F.col(new) for new, old in _PUBLISHED_COLUMNS.items()}
        )
    )


def refresh_weekly_summary(
    sales_df: DataFrame, corrections_df: DataFrame, summary_table: Table
) -> None:
    """Incrementally refresh the summary by aggregating only the corrected rows.

    ``sales_df`` is the data originally summarized, and ``corrections_df`` holds every correction
    received since. The net delta is added to the published metrics, never to the current ones, so
    the refresh is idempotent across reruns and restarts.
    """
    latest_df = checkpoint(get_latest_corrections(corrections_df))
    retracted_df = _filter_by_correction_ids(sales_df, latest_df)
    upserts_df = latest_df.where(~F.col("is_deleted"))

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        deltas = [F.col("revenue") * sign, F.col("units_sold") * sign, F.lit(sign)]
        return df.select(*SUMMARY_KEYS, *deltas).toDF(
            *SUMMARY_KEYS, *_PUBLISHED_COLUMNS
        )

    published_df = summary_table.read().withColumns(
        {new: F.col(old) for new, old in _PUBLISHED_COLUMNS.items()}
    )
    combined_df = published_df.unionByName(
        to_deltas(retracted_df, -1).union(to_deltas(upserts_df, 1)),
        allowMissingColumns=True,
    )
    refreshed_df = combined_df.groupBy(*SUMMARY_KEYS).agg(
        *[
            (money_sum if new == "total_revenue" else sum_or_zero)(name).alias(name)
            for new, old in _PUBLISHED_COLUMNS.items()
            for name in (new, old)
        ]
    )
    summary_table.replace(
        refreshed_df.where(F.greatest("transaction_count", "count_before") > 0)
    )


def get_restatements(summary_table: Table) -> DataFrame:
    """Return the current summary with published revenue; ``restated`` flags any changed metric."""
    change_flags = [F.col(new) != F.col(old) for new, old in _PUBLISHED_COLUMNS.items()]
    return summary_table.read().select(
        *SUMMARY_KEYS,
        "revenue_before",
        "transaction_count",
        "total_units",
        "total_revenue",
        F.greatest(*change_flags).alias("restated"),
    )


def _get_newer_corrections(corrections_df: DataFrame, ledger: Table) -> DataFrame:
    """Return the latest correction per id, unless the ledger has the same or a newer one."""
    latest_df = get_latest_corrections(corrections_df)
    if not ledger.exists():
        return latest_df
    precedence = F.struct(*_PRECEDENCE_COLUMNS)
    ledger_precedence = F.col("recorded")
    applied_df = _filter_by_correction_ids(ledger.read(), corrections_df).select(
        "id", precedence.alias("recorded")
    )
    joined_df = join_one_to_one(latest_df, applied_df, ["id"], "left")
    return joined_df.where(
        ledger_precedence.isNull() | (precedence > ledger_precedence)
    ).drop("recorded")


def _filter_by_correction_ids(df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Filter to the corrected ids. Ids increase over time, so a range filter prunes old files."""
    ids = checkpoint_with_metrics(
        corrections_df.select("id").distinct(), low=F.min("id"), high=F.max("id")
    )
    in_range_df = df.where(F.col("id").between(ids.metrics["low"], ids.metrics["high"]))
    return join_one_to_one(in_range_df, ids, ["id"], "left_semi")


def _get_file_stats(table: Table) -> TableFileStats:
    files = Location(table.spark, table.path).require("table").file_sizes()
    sizes = [size for name, size in files if name.endswith(".parquet")]
    return TableFileStats(len(sizes), sum(sizes))


def _is_valid_correction() -> Column:
    return F.col("is_deleted") | all_not_null(SALES_COLUMNS)
