"""Generate, load, correct, analyze and report on sales from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from dipscope.demo import INJECTED_DROP, build_demo_dimensions
from dipscope.jobs.corrections import (
    compact_table,
    get_correction_ledger,
    merge_corrections,
    get_invalid_corrections,
)
from dipscope.jobs.end_to_end import csv_to_report
from dipscope.jobs.exporting import generate_sales_csv
from dipscope.jobs.loading import (
    LoadResult,
    load_valid_files,
    reload_store_days,
    restore_table,
)
from dipscope.jobs.reporting import write_drop_report
from dipscope.operators.analysis import analyze
from dipscope.operators.comparison import Periods
from dipscope.operators.synthetic import Scenario
from dipscope.plans.catalogue import named_queries
from dipscope.scale.packed_ranges import sort_rows
from dipscope.schema import FEED_SCHEMA, SALES_COLUMNS
from dipscope.session import OUTPUT_ROOT_SETTING, build_session, default_settings
from dipscope.sources.csv_files import csv_sink
from dipscope.sources.delivery import read_delivery
from dipscope.sources.exports import result_export
from dipscope.sources.sales_table import table_layout, table_scan
from dipscope.sources.table import Table
from dipscope.streaming import alerts, ingest, totals
from dipscope.streaming.job import StreamJob, parquet_stream

_log = logging.getLogger("dipscope")

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand; return 1 if an input is missing or an output path already exists."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        args.command(build_session(args.master), args)
    except (FileNotFoundError, FileExistsError) as error:
        _log.error("%s", error)
        return 1
    return 0


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate demo sales with an injected drop and write them as CSV."""
    scenario = Scenario(
        INJECTED_DROP, args.stores_per_region, days=args.days, seed=args.seed
    )
    generate_sales_csv(*build_demo_dimensions(spark), scenario, args.csv)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the sales table with the valid files in a CSV delivery."""
    table = table_layout(spark, args.table)
    _show_rejected_files(load_valid_files(read_delivery(spark, args.csv), table))


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the sales table from a CSV export, which may contain multiline fields."""
    restore_table(args.csv, table_layout(spark, args.table))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the sales table as CSV sorted by id, for ``restore`` or external tools."""
    csv_sink(
        sort_rows(table_scan(spark, args.table), ["id"]).select(*SALES_COLUMNS),
        args.csv,
    )


def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the store-days covered by a CSV delivery and quarantine its invalid lines."""
    table = table_layout(spark, args.table)
    quarantine = Table(spark, args.quarantine)
    reload_store_days(read_delivery(spark, args.csv), table, quarantine)


def _correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge Parquet corrections into the sales table. Use the same job folder for every run."""
    corrections_df = table_scan(spark, args.corrections)
    Table(spark, f"{args.folder}/set_aside").replace(
        get_invalid_corrections(corrections_df)
    )
    ledger = get_correction_ledger(spark, f"{args.folder}/ledger")
    outcomes_df = merge_corrections(
        corrections_df, table_layout(spark, args.table), ledger
    )
    outcomes_df.groupBy("outcome").count().show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the sales table and its correction ledger, and print the superseded folders."""
    ledger = get_correction_ledger(spark, f"{args.folder}/ledger")
    for table in (table_layout(spark, args.table), ledger):
        compact_table(table)
        print(*table.superseded_folders(), sep="\n")


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the Parquet stream and maintain totals, rankings, and drop and inactivity alerts."""
    feed_df = parquet_stream(spark, args.feed, FEED_SCHEMA)
    job = StreamJob(spark, args.folder, args.every, args.keep_versions)
    history_df = table_scan(spark, args.table)
    messages_df = ingest.ingest_and_stream_feed(job, feed_df)
    alerts.maintain_drop_alerts(
        job, messages_df, history_df, args.alerts_from, repeats=False
    )
    alerts.keep_silences(job, messages_df)
    totals.keep_weekly_kpi(job, messages_df, repeats=False)
    totals.maintain_segment_ranking(job, messages_df, _periods(args), repeats=False)
    job.wait()


def _analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Analyze a stored sales table and print the first rows of the six result tables."""
    analysis = analyze(table_scan(spark, args.table), _periods(args))
    for name, result_df in analysis.results.items():
        print(name)
        result_df.show()


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Analyze a stored sales table and write the Markdown report."""
    analysis = analyze(table_scan(spark, args.table), _periods(args))
    write_drop_report(analysis, args.report, source=args.table)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the load, analysis and report phases end to end."""
    result = csv_to_report(spark, args.csv, args.table, args.report, _periods(args))
    _show_rejected_files(result.load)
    result.summary().show(truncate=False, vertical=True)


def _demo(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate demo sales and run the full pipeline, writing all outputs to one folder."""
    args.csv, args.table, args.report = (
        f"{args.folder}/{name}" for name in ("csv", "sales", "drop_report.md")
    )
    _generate(spark, args)
    _run(spark, args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of Parquet tables."""
    with default_settings(spark, {OUTPUT_ROOT_SETTING: args.output_root}):
        result_df = named_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_export(result_df, args.output, args.format)
    else:
        result_df.show()


def _periods(args: argparse.Namespace) -> Periods:
    return Periods(baseline=args.baseline, current=args.current)


def _show_rejected_files(load_result: LoadResult) -> None:
    if load_result.files_refused:
        load_result.refusals.orderBy("file_name").show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    scenario_parser = argparse.ArgumentParser(add_help=False)
    scenario_parser.add_argument(
        "--stores-per-region", type=int, default=Scenario.stores_per_region
    )
    scenario_parser.add_argument("--days", type=int, default=Scenario.days)
    scenario_parser.add_argument("--seed", type=int, default=Scenario.seed)
    periods_parser = argparse.ArgumentParser(add_help=False)
    periods_parser.add_argument(
        "--baseline", default=Periods.baseline, help="the earlier week's label"
    )
    periods_parser.add_argument(
        "--current", default=Periods.current, help="the later week's label"
    )

    parser = argparse.ArgumentParser(prog="dipscope", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        command: Command,
        path_args: Sequence[str],
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=command)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=f"path of the {path_arg}")
        return subparser

    add_command("generate", _generate, ["csv"], scenario_parser)
    add_command("load", _load, ["csv", "table"])
    add_command("export", _export, ["table", "csv"])
    add_command("restore", _restore, ["csv", "table"])
    add_command("reload", _reload, ["csv", "table", "quarantine"])
    add_command("correct", _correct, ["corrections", "table", "folder"])
    add_command("compact", _compact, ["table", "folder"])
    add_command("analyze", _analyze, ["table"], periods_parser)
    add_command("report", _report, ["table", "report"], periods_parser)
    add_command("run", _run, ["csv", "table", "report"], periods_parser)
    add_command("demo", _demo, ["folder"], scenario_parser, periods_parser)
    watch = add_command("watch", _watch, ["feed", "table", "folder"], periods_parser)
    watch.add_argument(
        "alerts_from", type=date.fromisoformat, help="first date to check for drops"
    )
    watch.add_argument(
        "--every", help="interval such as '1 minute'; default: catch up and end"
    )
    watch.add_argument(
        "--keep-versions", type=int, help="delete this run's older table versions"
    )
    query = add_command("query", _query, [])
    query.add_argument(
        "name", choices=sorted(named_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir", help="folder with one <table>.parquet per table")
    query.add_argument(
        "--output", help="folder for the whole result; default: print its top"
    )
    query.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    query.add_argument(
        "--output-root",
        default="dipscope-output",
        help="folder for the reports, exports and tables of the query; default: %(default)s",
    )
    return parser
