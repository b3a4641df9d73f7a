"""End-to-end pipelines that each publish a report."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipscope.functions.predicates import all_not_null
from dipscope.jobs.corrections import (
    get_correction_ledger,
    merge_corrections,
    get_invalid_corrections,
)
from dipscope.jobs.exporting import GenerationResult, generate_sales_csv
from dipscope.jobs.loading import LoadResult, load_valid_files, restore_table
from dipscope.jobs.reporting import write_closing_report, write_drop_report
from dipscope.operators.analysis import Analysis, analyze, summarize_flagged_segments
from dipscope.operators.cleaning import conform_keys
from dipscope.operators.comparison import FIRST_TWO_WEEKS, Periods
from dipscope.operators.synthetic import Scenario
from dipscope.scale.pinning import checkpoint
from dipscope.schema import DRILL_LEVELS, SALES_COLUMNS, SEGMENT
from dipscope.sources.delivery import read_delivery
from dipscope.sources.exports import Document
from dipscope.sources.sales_table import table_layout
from dipscope.sources.table import Table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """Results of a pipeline run, with the duration of each phase in seconds."""

    load: LoadResult
    analysis: Analysis
    report: Document
    seconds: dict[str, float]

    def summary(self) -> DataFrame:
        """Return a one-row run summary. For an empty table, all columns but the counts are null."""
        analysis = self.analysis
        counts = {
            "files_loaded": self.load.files_loaded,
            "files_refused": self.load.files_refused,
            "records_analysed": analysis.records,
        }
        subqueries = {
            name: analysis.worst.select(name)
            for name in (*SEGMENT, "revenue_pct_change")
        }
        for level, key in DRILL_LEVELS.items():
            subqueries[f"worst_{level}"] = (
                analysis.results[f"{level}_drilldown"].limit(1).select(key)
            )
        return analysis.overall_change().select(
            *[
                F.lit(count).cast("bigint").alias(name)
                for name, count in counts.items()
            ],
            F.col("revenue_pct_change").alias("overall_pct_change"),
            *[subquery.scalar().alias(name) for name, subquery in subqueries.items()],
        )


@dataclass(frozen=True)
class SyntheticRunResult:
    """Results of a run on synthetic sales, with the duration of each phase in seconds."""

    generated: GenerationResult
    analysis: Analysis
    report: Document
    seconds: dict[str, float]


def csv_to_report(
    spark: SparkSession,
    delivery_path: str,
    table_path: str,
    report_path: str,
    periods: Periods = FIRST_TWO_WEEKS,
) -> RunResult:
    """Load the CSV delivery, analyze the stored table and publish the report.

    A failed phase aborts the run. The table and the report are each replaced atomically,
    so retrying an interrupted run leaves no duplicates or partial output.
    """
    table = table_layout(spark, table_path)
    timings = {}
    with _timed("load", timings):
        load_result = load_valid_files(read_delivery(spark, delivery_path), table)
    return RunResult(
        load_result, *_analyse_and_report(table, periods, report_path, timings), timings
    )


def generate_to_report(
    dimensions: tuple[DataFrame, DataFrame, DataFrame],
    scenario: Scenario,
    csv_path: str,
    table: Table,
    report_path: str,
) -> SyntheticRunResult:
    """Generate sales from regions, products and price ranges, then load, analyze and report them.

    The analysis reads only the stored table, so detecting the injected drop validates the whole
    pipeline. A failed phase aborts the run, and existing outputs are overwritten.
    """
    timings = {}
    with _timed("total", timings):
        with _timed("generation", timings):
            generated = generate_sales_csv(*dimensions, scenario, csv_path)
        with _timed("load", timings):
            loaded_count = restore_table(csv_path, table).stored_rows
            if loaded_count != generated.profile["row_count"]:
                raise OSError(
                    f"{table.path} got {loaded_count:,} rows of {generated.profile}"
                )
        analysis, report = _analyse_and_report(
            table, FIRST_TWO_WEEKS, report_path, timings
        )
    return SyntheticRunResult(generated, analysis, report, timings)


def close_trading_week(
    sales_table: Table,
    corrections_df: DataFrame,
    feed_df: DataFrame,
    stores_df: DataFrame,
    products_df: DataFrame,
    output_dir: str,
    periods: Periods,
) -> DataFrame:
    """Merge corrections, union in the feed, conform dimension keys, then analyze and report.

    Writes the finalized ``history``, ``report.md``, the correction ``ledger``,
    ``unusable_corrections`` and ``incomplete_messages`` to ``output_dir``. The history is rebuilt
    from the sales table and the full feed, so reruns create no duplicates. Returns the result of
    ``summarize_flagged_segments`` on the history.
    """
    spark = sales_table.spark
    timings = {}
    is_complete = all_not_null(SALES_COLUMNS)
    history_table = table_layout(spark, f"{output_dir}/history")
    with _timed("update", timings):
        quarantine_dfs = {
            "unusable_corrections": get_invalid_corrections(corrections_df),
            "incomplete_messages": feed_df.where(~is_complete).distinct(),
        }
        for name, df in quarantine_dfs.items():
            Table(spark, f"{output_dir}/{name}").replace(df)
        merge_corrections(
            corrections_df,
            sales_table,
            get_correction_ledger(spark, f"{output_dir}/ledger"),
        )
        messages_df = checkpoint(
            feed_df.where(is_complete).select("message_id", *SALES_COLUMNS).distinct()
        )
        combined_df = sales_table.read().unionByName(
            messages_df, allowMissingColumns=True
        )
        history_table.replace(
            conform_keys(combined_df, stores_df, products_df).select(
                combined_df.columns
            )
        )
    with _timed("analysis", timings):
        flagged_df = checkpoint(
            summarize_flagged_segments(history_table.read(), periods)
        )
    with _timed("report", timings):
        write_closing_report(
            flagged_df, periods, f"{output_dir}/report.md", source=history_table.path
        )
    return flagged_df


def _analyse_and_report(
    table: Table, periods: Periods, report_path: str, timings: dict[str, float]
) -> tuple[Analysis, Document]:
    with _timed("analysis", timings):
        analysis = analyze(table.read(), periods)
    with _timed("report", timings):
        report = write_drop_report(analysis, report_path, source=table.path)
    return analysis, report


@contextmanager
def _timed(phase: str, timings: dict[str, float]) -> Iterator[None]:
    start_time = time.monotonic()
    yield
    timings[phase] = time.monotonic() - start_time
    _log.info("%s took %.2f s", phase, timings[phase])
