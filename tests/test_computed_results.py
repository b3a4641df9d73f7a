"""Validate queries that have no SQL equivalent against brute-force results or error bounds."""

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import two_week_revenue, group_rows, two_week_revenue_by_member
from tests.support import assert_same_rows, read_rows, run_queries

EXACT_QUERIES = (
    "auto_drill_path",
    "explain_away_losses",
    "drop_incident_clusters",
    "revenue_change_points",
    "drop_significance",
)
OTHER_QUERIES = (
    "raked_expected_revenue",
    "conform_keys",
    "cleaned_wow_change",
    "approx_active_assortment",
    "approx_change_quantiles",
    "sampled_wow_change",
    "bootstrap_change_interval",
    "apply_shock",
    "generate_sales",
    "generate_to_report",
    "product_dimension",
    "sample_units",
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def setting(request, spark, scaled_out, data_root, odd_dir):
    return (
        (spark, data_root / "sf0.01")
        if request.param == "sample"
        else (scaled_out, odd_dir)
    )


@pytest.fixture(scope="module")
def results(setting):
    return run_queries(*setting, EXACT_QUERIES + OTHER_QUERIES)


@pytest.fixture(scope="module")
def data_dir(setting):
    return setting[1]


@pytest.fixture(scope="module")
def sales(data_dir):
    return read_rows(data_dir)


def records(results, name):
    return results[name].result().to_pylist()


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_brute_force(results, sales, name):
    expected = list(getattr(brute_force, name)(sales))
    assert expected
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", ["conform_keys", "cleaned_wow_change"])
def test_cleaning_matches_brute_force(results, sales, data_dir, name):
    dimensions = [read_rows(data_dir, table) for table in ("stores", "products")]
    assert_same_rows(
        results[name].result(), getattr(brute_force, name)(sales, *dimensions)
    )


def test_raking_matches_both_margins_with_multiplicative_factors(results, sales):
    cells = records(results, "raked_expected_revenue")
    pairs = {
        key: two_week_revenue(rows)
        for key, rows in group_rows(sales, "store_id", "category").items()
    }
    assert_same_rows(
        [tuple(cell.values())[:4] for cell in cells],
        [
            (*key, *map(float, revenues))
            for key, revenues in pairs.items()
            if min(revenues) > 0
        ],
    )
    indicators = []
    for margin in ("store_id", "category"):
        for (value,), group in group_rows(cells, margin).items():
            fitted = sum(cell["expected_revenue"] for cell in group)
            assert fitted == pytest.approx(
                sum(cell["w2_revenue"] for cell in group), rel=1e-9
            )
            indicators.append([float(cell[margin] == value) for cell in cells])
    design_matrix = np.array(indicators).T
    log_ratios = np.log(
        [cell["expected_revenue"] / cell["w1_revenue"] for cell in cells]
    )
    log_factors = np.linalg.lstsq(design_matrix, log_ratios, rcond=None)[0]
    assert design_matrix @ log_factors == pytest.approx(log_ratios, abs=1e-9)


def test_active_assortment_is_within_five_percent(results, sales):
    active_rows = [row for row in sales if row["units_sold"] > 0]
    exact_groups = {}
    for level, depth in (("total", 1), ("region", 2), ("segment", 3)):
        for key, rows in group_rows(
            active_rows, *("week", "region", "category")[:depth]
        ).items():
            exact_groups[level, *key, *[None] * (3 - depth)] = rows
    estimates = records(results, "approx_active_assortment")
    assert len(estimates) == len(exact_groups)
    for estimate in estimates:
        rows = exact_groups[tuple(estimate.values())[:4]]
        stores = group_rows(rows, "store_id")
        pairs = group_rows(rows, "store_id", "product_name")
        assert estimate["row_count"] == len(rows)
        assert estimate["active_stores"] == pytest.approx(len(stores), rel=0.05)
        assert estimate["active_pairs"] == pytest.approx(len(pairs), rel=0.05)


def test_change_quantile_rank_error_is_within_one_percent(results, sales):
    changes = {
        segment: sorted(float(100 * (w2 - w1) / w1) for w1, w2 in pairs if w1 > 0)
        for segment, pairs in two_week_revenue_by_member(
            sales, "store_id", "product_name"
        ).items()
    }
    rows = records(results, "approx_change_quantiles")
    assert len(rows) == sum(map(bool, changes.values()))
    for row in rows:
        values = changes[row["region"], row["category"]]
        count = len(values)
        assert row["pair_count"] == count
        for percentile in (5, 25, 50, 75, 95):
            low = max(math.floor((percentile - 1) * count / 100), 1)
            high = min(math.ceil((percentile + 1) * count / 100 + 1), count)
            assert (
                values[low - 1] - 1e-9
                <= row[f"p{percentile:02d}"]
                <= values[high - 1] + 1e-9
            )


def test_sampled_estimates_are_within_four_standard_errors(results, sales):
    rows = records(results, "sampled_wow_change")
    within_bounds = []
    pairs = two_week_revenue_by_member(sales, "store_id", "product_name")
    assert (
        group_rows(rows, "region", "category").keys()
        == group_rows(sales, "region", "category").keys()
    )
    for row in rows:
        for week in (0, 1):
            revenues = [
                float(w[week]) for w in pairs.get((row["region"], row["category"]), [])
            ]
            error = abs(row[f"w{week + 1}_estimate"] - sum(revenues))
            within_bounds.append(error <= 4 * 3 * math.hypot(*revenues))
    assert np.mean(within_bounds) >= 0.9
    total_pairs = len(
        group_rows(sales, "region", "category", "store_id", "product_name")
    )
    assert 0.05 < sum(row["sampled_pairs"] for row in rows) / total_pairs < 0.15


def test_bootstrap_bounds_are_close_to_reference_interval(results, sales):
    rng, interval_count = np.random.default_rng(0), 0
    segments = two_week_revenue_by_member(sales, "store_id")
    for row in records(results, "bootstrap_change_interval"):
        stores = np.array(
            [w for w in segments[row["region"], row["category"]] if w[0] > 0], float
        )
        w1, w2 = stores.sum(axis=0)
        assert row["store_count"] == len(stores)
        assert row["revenue_pct_change"] == pytest.approx(
            100 * (w2 - w1) / w1, abs=1e-9
        )
        bounds = [row["lower_pct"], row["upper_pct"]]
        if len(stores) < 10:
            assert bounds == [None, None]
            continue
        w1, w2 = (
            stores[rng.integers(len(stores), size=(100_000, len(stores)))].sum(axis=1).T
        )
        reference = np.percentile(100 * (w2 - w1) / w1, [2.5, 97.5])
        assert bounds == pytest.approx(reference, abs=(reference[1] - reference[0]) / 4)
        interval_count += 1
    assert interval_count


def test_shock_reduces_only_target_segment_and_week(results, sales):
    rows_by_id = {row["id"]: row for row in records(results, "apply_shock")}
    loss_ratios = []
    assert len(rows_by_id) == len(sales)
    for before in sales:
        after = rows_by_id[before["id"]]
        units = before["units_sold"]
        segment_week = (before["region"], before["category"], before["week"])
        assert after["shocked"] == (
            segment_week == ("Tessory, Upper", "Pantry", "Week_2")
        )
        assert after["units_before"] == units
        revenue, cost = before["revenue"], before["cost"]
        if after["shocked"]:
            assert (
                max(units * 55 // 100, 1)
                <= after["units_sold"]
                <= max(units * 65 // 100, 1)
            )
            revenue = after["units_sold"] * before["unit_price"]
            cost = (revenue * Decimal("0.35")).quantize(Decimal("0.01"), ROUND_HALF_UP)
            loss_ratios += [1 - after["units_sold"] / units] if units >= 20 else []
        else:
            assert after["units_sold"] == units
        assert (after["revenue"], after["cost"]) == (float(revenue), float(cost))
    assert len(loss_ratios) < 100 or 0.38 <= np.mean(loss_ratios) <= 0.45


def test_generated_sales_cover_all_products_with_one_injected_drop(results, data_dir):
    ranges = {row["category"]: row for row in read_rows(data_dir, "price_ranges")}
    products = [
        row for row in read_rows(data_dir, "products") if row["category"] in ranges
    ]
    regions = {row["region"] for row in read_rows(data_dir, "stores")}
    by_product = group_rows(
        records(results, "generate_sales"), "product_name", "category"
    )
    assert by_product.keys() == group_rows(products, "product_name", "category").keys()
    for (_, category), rows in by_product.items():
        (price,) = {row["unit_price"] for row in rows}
        assert (
            float(ranges[category]["min_price"])
            <= price
            <= float(ranges[category]["max_price"])
        )
        assert len(rows) == len(group_rows(rows, "region", "week")) == 2 * len(regions)
        for row in rows:
            has_drop = (row["region"], category, row["week"]) == (
                "Valdmere",
                "Orchard Fruit",
                "Week_2",
            )
            low, high = (26, 33) if has_drop else (45, 54)
            assert row["row_count"] == 252 and low <= row["total_units"] / 252 <= high
            assert row["total_revenue"] == pytest.approx(row["total_units"] * price)


def test_generate_to_report_detects_injected_drop(results, data_dir):
    products = group_rows(read_rows(data_dir, "products"), "category")
    for row in records(results, "generate_to_report"):
        assert row["row_count"] == 504 * len(products[row["category"],])
        if (row["region"], row["category"]) == ("Valdmere", "Orchard Fruit"):
            assert (row["drop_rank"], row["stores_down"]) == (1, 12)
            assert -50 < row["revenue_pct_change"] < -30
        else:
            assert abs(row["revenue_pct_change"] or 0) < 15


def test_sampled_prices_span_category_ranges(results, data_dir):
    ranges = {row["category"]: row for row in read_rows(data_dir, "price_ranges")}
    scaled_prices = []
    for row in records(results, "product_dimension"):
        low, high = (
            float(ranges[row["category"]][bound])
            for bound in ("min_price", "max_price")
        )
        assert low <= row["unit_price"] <= high
        scaled_prices += (
            [(row["unit_price"] - low) / (high - low)] if low < high else []
        )
    assert min(scaled_prices) < 0.3 and max(scaled_prices) > 0.7


def test_sampled_units_follow_truncated_normal(results, sales):
    units = [row["units_sold"] for row in records(results, "sample_units")]
    assert len(units) == len(sales) and min(units) >= 1
    assert (np.mean(units), np.std(units)) == pytest.approx((49.5, 12), abs=0.7)
