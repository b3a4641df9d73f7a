"""Inject a drop into the demo sales data and verify the load, analysis and report end to end."""

import pytest
from pyspark.sql import functions as F

from dipscope import cli
from dipscope.demo import INJECTED_DROP, REGIONS, build_demo_dimensions
from dipscope.jobs.end_to_end import csv_to_report
from dipscope.jobs.exporting import generate_sales_csv
from dipscope.operators import quality
from dipscope.operators.comparison import compare
from dipscope.operators.reconciliation import table_diff
from dipscope.operators.synthetic import Scenario, generate_sales, store_dimension
from dipscope.sources.csv_files import csv_scan
from dipscope.sources.sales_table import table_scan
from tests.support import HEADER, make_csv_line, date_from_offset, collect_tuples

EXPECTED_ROW_COUNT = 14 * 60 * 42 * 3
ANOMALY_SEGMENT = {"region": "Berlin", "category": "Vegetables"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("demo")


@pytest.fixture(scope="module")
def generated(spark, folder):
    return generate_sales_csv(
        *build_demo_dimensions(spark), Scenario(INJECTED_DROP), folder / "csv"
    )


@pytest.fixture(scope="module")
def run(spark, folder, generated):
    return csv_to_report(
        spark, folder / "csv", folder / "sales", folder / "out" / "report.md"
    )


def test_generator_reports_output_statistics(folder, generated):
    assert generated.size_bytes == sum(
        path.stat().st_size for path in folder.glob("csv/*.csv")
    )
    assert tuple(generated.profile) == (
        EXPECTED_ROW_COUNT,
        60,
        date_from_offset(0),
        date_from_offset(13),
        14,
    )
    before, after = (week.total_revenue for week in generated.planted_totals)
    assert 0.5 < after / before < 0.7


def test_generated_sales_pass_quality_checks(spark, folder, generated):
    sales_df = csv_scan(spark, folder / "csv")
    assert set(collect_tuples(quality.check_completeness(sales_df), "status")) == {
        ("ok",)
    }
    assert quality.check_domain(
        sales_df, {"week": ["Week_1", "Week_2"], "region": REGIONS}
    ).isEmpty()
    assert collect_tuples(quality.check_ranges(sales_df), "passed") == [(True,)] * 2
    assert quality.check_derived_columns(sales_df.withColumn("id", F.lit(0))).isEmpty()
    stability_df = quality.check_stability(
        compare(sales_df), overrides=[(ANOMALY_SEGMENT, (-50, -30))]
    )
    assert collect_tuples(stability_df, "passed") == [(True,)] * 25


def test_generation_is_deterministic_per_seed(spark, scaled_out):
    def generate_with_seed(session, seed):
        scenario = Scenario(INJECTED_DROP, stores_per_region=1, days=8, seed=seed)
        return generate_sales(*build_demo_dimensions(session), scenario)

    baseline_df = generate_with_seed(spark, 7)
    assert table_diff(baseline_df, generate_with_seed(scaled_out, 7)).isEmpty()
    assert not table_diff(baseline_df, generate_with_seed(spark, 8)).isEmpty()


def test_store_ids_support_more_than_two_digits(spark):
    store_ids = {
        row.store_id
        for row in store_dimension(build_demo_dimensions(spark)[0], 101).collect()
    }
    assert len(store_ids) == 505 and {"Berlin_S01", "Berlin_S101"} < store_ids


def test_load_preserves_all_rows(spark, folder, run):
    loaded_df = table_scan(spark, folder / "sales")
    assert table_diff(csv_scan(spark, folder / "csv"), loaded_df).isEmpty()
    assert collect_tuples(
        loaded_df.agg(F.min("id"), F.max("id"), F.count_distinct("id"))
    ) == [(1, EXPECTED_ROW_COUNT, EXPECTED_ROW_COUNT)]


def test_analysis_detects_injected_drop(run):
    results = run.analysis.results
    assert set(results) == {
        "overall_kpi",
        "weekly_summary",
        "wow_change",
        "anomaly_segment",
        "store_drilldown",
        "product_drilldown",
    }
    worst_segment = results["wow_change"].first()
    assert collect_tuples(results["anomaly_segment"]) == [
        (*ANOMALY_SEGMENT.values(), worst_segment.revenue_pct_change)
    ]
    for name, expected_count in (("store_drilldown", 12), ("product_drilldown", 10)):
        rows = results[name].collect()
        changes = [row.revenue_pct_change for row in rows]
        assert (
            len(rows) == expected_count
            and changes == sorted(changes)
            and changes[-1] < -20
        )
        assert sum(row.w2_revenue for row in rows) == worst_segment.w2_revenue


def test_report_contains_expected_sections_and_findings(folder, run):
    report = (folder / "out" / "report.md").read_text(encoding="utf-8")
    sections = [line[3:] for line in report.splitlines() if line.startswith("## ")]
    assert sections == [
        "Summary",
        "Overall totals",
        "Segment ranking",
        "Stores",
        "Products",
        "Conclusion",
    ]
    for expected_text in (
        "105,840",
        "Berlin / Vegetables",
        "1 of 25",
        "12 of 12 stores",
    ):
        assert expected_text in report
    assert [
        row.line for row in run.report.lines().sort("line_no").collect()
    ] == report.splitlines()
    assert (run.report.text(), run.report.size_bytes) == (report, len(report.encode()))
    assert list(run.seconds) == ["load", "analysis", "report"]


def test_cli_fails_on_missing_input_and_overwrites_outputs_on_rerun(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("in.csv", "sales", "report.md")]
    assert cli.main(["run", *paths]) == 1
    assert not list(tmp_path.iterdir())
    for revenue, change in ((3, "+200.00%"), (0, "-100.00%")):
        lines = [HEADER, make_csv_line(), make_csv_line(week="Week_5", revenue=revenue)]
        (tmp_path / "in.csv").write_text("\n".join(lines))
        assert cli.main(["run", *paths, "--current", "Week_5"]) == 0
        assert table_scan(spark, paths[1]).count() == 2
        assert (
            f"Overall revenue change: {change}" in (tmp_path / "report.md").read_text()
        )
