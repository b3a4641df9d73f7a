"""Example-based tests for the operators that diagnose revenue drops or track them over time."""

import numpy as np
import pytest

from dipscope.models.elasticity import price_elasticity
from dipscope.operators import cleaning, episodes, history, quality, search
from dipscope.operators.change_points import binary_segmentation
from dipscope.operators.stockouts import stockout_runs
from tests.support import (
    assert_same_rows,
    date_from_offset,
    make_sale,
    make_sales_df,
    collect_tuples,
    make_two_week_sales,
)


def make_sales_series(revenues, step_days=1, **keys):
    """Build one sales row per revenue value, ``step_days`` apart; ``None`` skips that date."""
    return [
        make_sale(date=date_from_offset(step_days * index), revenue=revenue, **keys)
        for index, revenue in enumerate(revenues)
        if revenue is not None
    ]


def test_baseline_alerts_ignore_spikes_and_flag_stopped_sales(spark):
    rows = make_sales_series([100, 100, 100, 160, 100], 7, store_id="peak")
    rows += make_sales_series([100, 100, 100, 100, None], 7, store_id="stop")
    rows += make_sales_series([100, None, 100, 100, 1], 7, store_id="patchy")
    alerts_df = history.trailing_baseline_alerts(make_sales_df(spark, rows))
    assert collect_tuples(alerts_df) == [("stop", "Fruit", 5, 100.0, 0, -100.0)]


def test_recovery_ignores_subsequent_drops(spark):
    rows = make_sales_series(
        [100, 50, None, 80, 10], 7, store_id="back"
    ) + make_sales_series([100], 7, store_id="gone")
    recovery_df = history.drop_recovery(make_sales_df(spark, rows))
    assert_same_rows(
        collect_tuples(
            recovery_df, "store_id", "recovery_week", "weeks_down", "lost_revenue"
        ),
        [("back", 4, 2, 150), ("gone", None, 4, 400)],
    )


def test_date_without_sales_rows_ends_episode(spark):
    rows = make_sales_series([100] * 7 + [79, 50, None, 10, 80, 0, 0])
    episodes_df = episodes.drop_episodes(
        episodes.find_drop_days(make_sales_df(spark, rows))
    )
    assert sorted(
        collect_tuples(episodes_df, "start_date", "days", "shortfall", "ongoing")
    ) == [
        (date_from_offset(7), 2, 71, False),
        (date_from_offset(12), 2, 200, True),
    ]


def test_stockouts_count_trading_days_only(spark):
    rows = make_sales_series([1] * 10, 2, product_name="always")
    rows += [
        make_sale(date=date_from_offset(n), product_name="six missed") for n in (0, 14)
    ]
    rows += [
        make_sale(date=date_from_offset(n), product_name="seven missed")
        for n in (0, 16)
    ]
    rows += [
        make_sale(date=date_from_offset(4), product_name="gone"),
        make_sale(date=date_from_offset(5), units_sold=-1),
    ]
    assert sorted(
        collect_tuples(stockout_runs(make_sales_df(spark, rows)).drop("store_id"))
    ) == [
        ("gone", date_from_offset(4), None, 7),
        ("seven missed", date_from_offset(0), date_from_offset(16), 7),
    ]


@pytest.mark.parametrize(
    ("values", "pieces"),
    [
        ([10, 10, 8, 8], [(0, 4, 36)]),
        ([10, 10, 7, 7], [(0, 2, 20), (2, 2, 14)]),
        ([0, 0, 9, 9], [(0, 4, 18)]),
        ([9, 9, 5, 1, 1], [(0, 2, 18), (2, 3, 7)]),
    ],
)
def test_segmentation_requires_min_shift_and_prefers_earlier_split(values, pieces):
    for scale, dtype in ((1, np.int64), (10**30, object)):
        series = np.array([values], dtype) * scale
        expected = [
            (start, days, total * scale / days) for start, days, total in pieces
        ]
        assert binary_segmentation(series, min_length=2, min_shift_pct=20) == [expected]


def test_small_store_loss_is_found_after_larger_loss_is_attributed(spark):
    rows = make_two_week_sales(9000, 9000, store_id="steady") + make_two_week_sales(
        30, 0, store_id="tiny"
    )
    for store in ("a", "b"):
        rows += make_two_week_sales(900, 0, store_id=store, product_name="recalled")
    losses_df = search.explain_away_losses(make_sales_df(spark, rows))
    assert collect_tuples(losses_df, "store_id", "product_name", "loss") == [
        (None, "recalled", 1800),
        ("tiny", None, 30),
    ]


def test_usual_price_is_lower_median_of_positive_prices(spark):
    rows = [make_sale(unit_price=price) for price in (0, 1, 2, 2, 3, 4, "4.01")]
    outliers_df = quality.price_outliers(make_sales_df(spark, rows))
    assert sorted(collect_tuples(outliers_df, "id", "usual_price")) == [(1, 2), (7, 2)]


def test_keys_are_conformed_only_on_unique_dimension_match(spark):
    products_df = make_sales_df(
        spark, [make_sale(product_name=name) for name in ("Crème Pot", "Fig", "FIG")]
    )
    # Synthetic variants: a decomposed accent, a non-breaking space and inconsistent casing.
    spellings = [" CRÈME pot", "Fig", "fig", "Figs"]
    sales_df = make_sales_df(
        spark, [make_sale(product_name=name, category="?") for name in spellings]
    )
    conformed_df = cleaning.conform_keys(
        sales_df, make_sales_df(spark, [make_sale()]), products_df
    ).orderBy("id")
    assert collect_tuples(
        conformed_df, "product_name", "category", "product_match"
    ) == [
        ("Crème Pot", "Fruit", "folded"),
        ("Fig", "Fruit", "exact"),
        ("fig", "?", "ambiguous"),
        ("Figs", "?", "none"),
    ]


def test_elasticity_controls_for_store_size(spark):
    observations = [
        ("small", 1, 16),
        ("small", 2, 4),
        ("large", 2, 400),
        ("large", 4, 100),
    ]
    rows = [
        make_sale(store_id=store, unit_price=price, units_sold=units)
        for store, price, units in observations
    ]
    elasticity_df = price_elasticity(
        make_sales_df(spark, rows), make_sales_df(spark, [make_sale(unit_price=2)])
    )
    assert_same_rows(collect_tuples(elasticity_df), [("Fruit", 4, 2, -2.0)])
