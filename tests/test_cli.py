"""Test the CLI maintenance commands on filesystem paths."""

import pyarrow.parquet as pq
import pytest

from dipscope import cli
from dipscope.plans.catalogue import load_reference_sql
from dipscope.plans.inputs import cast_decimals_to_double, copy_sales_table
from dipscope.sources.sales_table import table_scan
from tests.support import (
    HEADER,
    assert_same_rows,
    make_csv_line,
    run_sql,
    collect_tuples,
)


def run_cli(*args):
    assert cli.main(list(map(str, args))) == 0


@pytest.fixture
def table(spark, odd_dir):
    return copy_sales_table(spark, odd_dir)


def test_reload_then_analyze(spark, table, tmp_path, capsys):
    lines = [HEADER, make_csv_line(store_id="new", revenue=7), make_csv_line(date="?")]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    run_cli("reload", tmp_path / "in.csv", table.path, tmp_path / "quarantine")
    assert collect_tuples(table.read().where("store_id = 'new'"), "revenue") == [(7,)]
    assert collect_tuples(table_scan(spark, tmp_path / "quarantine"), "file_name") == [
        ("in.csv",)
    ]
    run_cli("analyze", table.path)
    assert "product_drilldown" in capsys.readouterr().out


def test_report_warns_about_unknown_week_label(odd_dir, tmp_path):
    run_cli(
        "report",
        odd_dir / "sales_transactions.parquet",
        tmp_path / "r.md",
        "--current=Week2",
    )
    assert "No sales are labelled 'Week2'" in (tmp_path / "r.md").read_text(
        encoding="utf-8"
    )


def test_correct_then_compact(table, odd_dir, tmp_path, capsys):
    run_cli("correct", odd_dir / "sales_corrections.parquet", table.path, tmp_path)
    expected = run_sql(odd_dir, load_reference_sql()["merge_sales_corrections"])
    assert_same_rows(
        cast_decimals_to_double(table.read()).toArrow(),
        expected.drop_columns("outcome"),
    )
    run_cli("compact", table.path, tmp_path)
    assert_same_rows(
        cast_decimals_to_double(table.read()).toArrow(),
        expected.drop_columns("outcome"),
    )
    assert table.superseded_folders()[0] in capsys.readouterr().out


def test_export_restore_round_trip_preserves_line_breaks(spark, table, tmp_path):
    run_cli("export", table.path, tmp_path / "csv")
    run_cli("restore", tmp_path / "csv", tmp_path / "restored")
    original, restored = (
        collect_tuples(table_scan(spark, path).orderBy("id").drop("id"))
        for path in (table.path, tmp_path / "restored")
    )
    assert restored == original and any("\n" in row[5] for row in original)


def test_queries_write_to_output_root_and_streams_resume(
    spark, odd_dir, tmp_path, caplog
):
    for name in ("write_drop_report", "stream_silent_stores", "stream_silent_stores"):
        run_cli("query", name, odd_dir, "--output-root", tmp_path)
    (report,) = tmp_path.glob("report-*/drop_report.md")
    assert str(report) in caplog.text
    assert len(list(tmp_path.glob("silences-*/silences/write=*"))) == 1


def test_watch_runs_all_feed_jobs_in_one_directory(spark, odd_dir, tmp_path):
    inputs = [odd_dir / f"sales_{name}.parquet" for name in ("feed", "transactions")]
    run_cli(
        "watch",
        *inputs,
        tmp_path,
        "2026-04-20",
        "--baseline=Week_9",
        "--current=Week_10",
    )
    for subdir, query in (
        ("alerts", "stream_drop_alerts"),
        ("ranking", "stream_wow_change"),
    ):
        output_df = cast_decimals_to_double(table_scan(spark, tmp_path / subdir))
        assert_same_rows(
            output_df.toArrow(), run_sql(odd_dir, load_reference_sql()[query])
        )


def test_watch_deduplicates_message_ids_across_restarts(spark, odd_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    feed = pq.read_table(odd_dir / "sales_feed.parquet")
    args = [input_dir, odd_dir / "sales_transactions.parquet", job_dir, "2026-04-20"]
    input_dir.mkdir()
    for name, messages in (("half", feed[: len(feed) // 2]), ("all_again", feed)):
        pq.write_table(messages, input_dir / f"{name}.parquet")
        run_cli("watch", *args, "--baseline=Week_9", "--current=Week_10")

    queries = {"alerts": "drop_alerts", "ranking": "wow_change", "totals": "weekly_kpi"}
    for subdir, query in queries.items():
        output_df = cast_decimals_to_double(table_scan(spark, job_dir / subdir))
        assert_same_rows(
            output_df.toArrow(),
            run_sql(odd_dir, load_reference_sql()[f"stream_{query}"]),
        )
    state_metadata = {
        state_dir.parent.name: spark.read.format("state-metadata").load(
            str(state_dir.parent)
        )
        for state_dir in job_dir.glob("checkpoints/*/state")
    }
    dedup_streams = {
        name
        for name, df in state_metadata.items()
        if ("dedupe",) in collect_tuples(df, "operatorName")
    }
    assert dedup_streams == {"feed_sales", "feed_quarantine"}


def test_named_query_can_be_exported(spark, odd_dir, tmp_path):
    run_cli("query", "top_drops", odd_dir, "--output", tmp_path)
    assert table_scan(spark, tmp_path).count() == 5
