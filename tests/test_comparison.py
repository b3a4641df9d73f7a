"""Test percent changes, ranks, anomaly flags and verdicts on small inputs with known results."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from dipscope.functions.change import percent_change
from dipscope.operators import comparison, quality
from dipscope.operators.analysis import analyze
from dipscope.operators.comparison import Periods, compare, wow_change
from dipscope.operators.verdicts import findings
from dipscope.sources.literals import literal_frame
from tests.support import make_sale, make_sales_df, collect_tuples, make_two_week_sales


def make_regional_sales_df(spark, **revenues):
    rows = [
        row
        for region, pair in revenues.items()
        for row in make_two_week_sales(*pair, region=region)
    ]
    return make_sales_df(spark, rows)


def compute_percent_changes(spark, pairs):
    amounts = [tuple(map(Decimal, pair)) for pair in pairs]
    df = literal_frame(spark, amounts, "old decimal(28,2), new decimal(28,2)")
    return [
        row[0]
        for row in df.select(percent_change(F.col("old"), F.col("new"))).collect()
    ]


def test_percent_change_rounds_half_away_from_zero(spark):
    cases = {
        ("800", "801"): "0.13",
        ("800", "799"): "-0.13",
        ("-800", "-801"): "0.13",
        ("1000000", "999999"): "0.0",
        ("0", "5"): "None",
        ("5", "0"): "-100.0",
        ("8000000000000.00", "8009999999999.99"): "0.12",
        ("8194800.45", "8037025.19"): "-1.93",
        ("346260.47", "203646.14"): "-41.19",
    }
    assert list(map(repr, compute_percent_changes(spark, cases))) == list(
        cases.values()
    )


def test_percent_change_matches_exact_arithmetic(spark):
    rng = random.Random(5)
    pairs = [
        [
            Decimal(rng.choice([-1, 1]) * rng.randrange(1, 10**digits)) / 100
            for _ in range(2)
        ]
        for digits in (2, 4, 9, 18)
        for _ in range(200)
    ]

    def compute_exact_change(old, new):
        basis_points = Fraction(new - old) / Fraction(old) * 10_000
        return int(basis_points + Fraction(1 if basis_points > 0 else -1, 2)) / 100

    assert compute_percent_changes(spark, pairs) == [
        compute_exact_change(*pair) for pair in pairs
    ]


def test_drop_rank_uses_unrounded_change(either_session):
    sales_df = make_regional_sales_df(
        either_session,
        b=(100, 70),
        a=("0.10", "0.07"),
        d=("468761.17", "464355.36"),
        c=("329285.27", "326191.56"),
        gone=(9, None),
        new=(None, 9),
        newer=(None, 1),
    )
    assert collect_tuples(
        wow_change(sales_df), "region", "revenue_pct_change", "drop_rank"
    ) == [
        ("gone", -100.0, 1),
        ("a", -30.0, 2),
        ("b", -30.0, 2),
        ("d", -0.94, 4),
        ("c", -0.94, 5),
        ("new", None, 6),
        ("newer", None, 6),
    ]


def test_segments_without_a_baseline_can_rank_first(spark):
    ranking_df = wow_change(
        make_regional_sales_df(spark, old=(9, 1), new=(None, 9)), nulls_first=True
    )
    assert collect_tuples(ranking_df, "region", "drop_rank") == [("new", 1), ("old", 2)]


def test_weeks_outside_comparison_form_groups_with_zero_totals(spark):
    sales_df = make_sales_df(spark, [make_sale(week="Week_3", revenue=7)])
    assert collect_tuples(comparison.weekly_summary(sales_df)) == [
        ("North", "Fruit", 0, 0, 0, 0)
    ]
    assert collect_tuples(comparison.overall_kpi(sales_df)) == [("Week_3", 7, 1, 1)]


def test_supports_custom_keys_measures_and_periods(spark):
    rows = [
        ("web", 2025, 8.0),
        ("web", 2026, 6.0),
        ("app", 2025, 0.5),
        ("app", 2026, 1.0),
    ]
    visits_df = literal_frame(spark, rows, "channel string, year int, hours double")
    ranking_df = wow_change(
        visits_df, ["channel"], {"time": "hours"}, Periods("year", 2025, 2026)
    )
    assert collect_tuples(ranking_df) == [
        ("web", 8.0, 6.0, -25.0, 1),
        ("app", 0.5, 1.0, 100.0, 2),
    ]


def test_anomaly_threshold_uses_rounded_change(spark):
    sales_df = make_regional_sales_df(
        spark, on=(100, 80), near=(1000, "799.96"), past=(100, "79.99"), new=(None, 1)
    )
    flags = dict(
        collect_tuples(
            comparison.flag_anomalies(compare(sales_df)), "region", "is_anomaly"
        )
    )
    assert flags == {"on": False, "near": False, "past": True, "new": False}


def test_stability_check_uses_unrounded_change(spark):
    sales_df = make_regional_sales_df(
        spark, on=(100, 85), near=(1000, "850.01"), known=(100, 60), new=(None, 1)
    )
    stability_df = quality.check_stability(
        compare(sales_df), overrides=[({"region": "known"}, (-50, -30))]
    )
    outcomes = dict(collect_tuples(stability_df, "region", "passed"))
    assert outcomes == {"on": False, "near": True, "known": True, "new": False}


def test_top_drops_respects_limit_with_ties(spark):
    changes_df = compare(
        make_regional_sales_df(spark, c=(100, 50), b=(100, 50), a=(100, 50))
    )
    top_drops_df = comparison.top_drops(changes_df, count=2)
    assert collect_tuples(top_drops_df, "position", "region", "drop_rank") == [
        (1, "a", 1),
        (2, "b", 1),
    ]
    assert collect_tuples(comparison.anomaly_segment(changes_df)) == [
        ("a", "Fruit", -50.0)
    ]


@pytest.mark.parametrize(
    ("verdict", "change", "current"),
    [
        ("no_anomaly", 10.0, lambda store, product: 110),
        ("segment_wide", -40.0, lambda store, product: 60),
        ("store_specific", -25.0, lambda store, product: 100 if store else 0),
        ("product_specific", -25.0, lambda store, product: 100 if product else 0),
        ("mixed", -25.0, lambda store, product: 100 if max(store, product) > 1 else 0),
    ],
)
def test_verdicts(spark, verdict, change, current):
    rows = []
    for store in range(4):
        for product in range(4):
            keys = {"store_id": f"S{store}", "product_name": f"P{product}"}
            rows += make_two_week_sales(100, current(store, product), **keys)
    (finding,) = findings(analyze(make_sales_df(spark, rows))).collect()
    assert (finding.verdict, finding.revenue_pct_change) == (verdict, change)
