"""Test that core query plans use a single pruned scan and avoid Python UDFs."""

import re

import pytest
from pyspark.sql import functions as F

from dipscope.plans import building, detection, diagnosis
from dipscope.plans.inputs import copy_sales_table


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", scan))
        for scan in re.findall(r"ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (detection.overall_kpi, "week revenue units_sold"),
        (detection.flag_anomalies, "week region category revenue"),
        (detection.top_drops, "week region category revenue units_sold"),
        (
            diagnosis.segment_verdicts,
            "week region category store_id product_name revenue",
        ),
        (diagnosis.like_for_like_change, "week region category store_id revenue"),
    ],
)
def test_uses_single_pruned_scan_and_partial_aggregation(
    spark, odd_dir, plan_of, query, columns
):
    plan = plan_of(query(spark, odd_dir))
    assert get_scanned_columns(plan) == [set(columns.split())]
    assert "partial_sum" in plan and "Python" not in plan


def test_drilldown_pushes_down_segment_filters(spark, odd_dir, plan_of):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", plan_of(detection.store_drilldown(spark, odd_dir))
    )
    assert (
        "(region,Valdmere)" in pushed_filters
        and "(category,Orchard Fruit)" in pushed_filters
    )


def test_date_filter_prunes_partitions(spark, odd_dir, plan_of):
    filtered_df = (
        copy_sales_table(spark, odd_dir).read().where(F.col("date") == "2026-03-02")
    )
    assert re.search("PartitionFilters: .*2026-03-02", plan_of(filtered_df))


def test_lookup_join_broadcasts_small_table_and_salts_large_table(
    spark, scaled_out, odd_dir, plan_of
):
    assert "hashpartitioning" not in plan_of(building.price_lookup(spark, odd_dir))
    shuffle_plan = plan_of(building.price_lookup(scaled_out, odd_dir))
    assert re.search(r"hashpartitioning\(.*_salt", shuffle_plan)


def test_dimension_grid_avoids_cross_join(spark, odd_dir, plan_of):
    plan = plan_of(building.dimension_grid(spark, odd_dir))
    assert not re.search("Cartesian|NestedLoop|hashpartitioning", plan)
