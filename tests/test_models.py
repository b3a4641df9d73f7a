"""Test that models beat baselines on held-out data, avoid data leakage and handle edge cases."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dipscope.models.anomaly_scores import store_day_anomaly_scores
from dipscope.models.drop_rules import drop_rule_discovery
from dipscope.models.expected_units import UnitsModel
from dipscope.models.forecast import daily_store_revenue, forecast_week
from dipscope.models.peer_groups import store_peer_groups, build_store_profiles
from dipscope.schema import SHIFTS
from tests.brute_force import group_rows
from tests.support import (
    assert_same_rows,
    date_from_offset,
    read_rows,
    run_queries,
    run_sql,
    make_sale,
    make_sales_df,
    collect_tuples,
    make_two_week_sales,
)

MODELS = (
    "drop_cause_classifier",
    "store_peer_groups",
    "forecast_store_revenue",
    "expected_units_model",
    "drop_rule_discovery",
    "store_day_anomaly_scores",
)


@pytest.fixture(scope="module")
def folders(data_root, odd_dir):
    return {"sample": data_root / "sf0.01", "odd": odd_dir}


@pytest.fixture(scope="module")
def result(spark, scaled_out, folders):
    sessions = {"sample": spark, "odd": scaled_out}
    runs = {
        data: run_queries(sessions[data], data_dir, MODELS)
        for data, data_dir in folders.items()
    }
    return lambda name, data="sample": runs[data][name].result()


def error(table, prediction_col, actual_col):
    return np.abs(table[prediction_col].to_numpy() - table[actual_col].to_numpy()).sum()


def is_finite_and_non_negative(column):
    values = column.to_numpy()
    return len(values) and np.isfinite(values).all() and (values >= 0).all()


def test_forecast_beats_seasonal_naive_baseline(result):
    predictions = result("forecast_store_revenue")
    model_error = error(predictions, "forecast_revenue", "actual_revenue")
    assert model_error < error(predictions, "last_week_revenue", "actual_revenue")


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_forecast_covers_every_known_store_with_history(result, folders, data):
    predictions = result("forecast_store_revenue", data)
    actuals_sql = """
        SELECT store_id, day, sum(if(date = day, revenue, 0))::DOUBLE,
            sum(if(date = day - 7, revenue, 0))::DOUBLE
        FROM (SELECT *, DATE '2026-04-13' + unnest(range(7))::INT AS day FROM sales_transactions)
        SEMI JOIN stores USING (store_id)
        GROUP BY store_id, day HAVING min(date) < '2026-04-13'
    """
    assert_same_rows(
        predictions.drop_columns("forecast_revenue"),
        run_sql(folders[data], actuals_sql),
    )
    assert is_finite_and_non_negative(predictions["forecast_revenue"])


def test_forecast_ignores_future_data_and_predicts_zero_on_closed_days(spark):
    rows = [
        make_sale(store_id="open", date=date_from_offset(n), revenue=100)
        for n in range(28)
        if n % 7 != 6
    ]
    rows += [
        make_sale(store_id="closed", date=date_from_offset(n), revenue=100)
        for n in range(20)
    ]
    rows += [
        make_sale(store_id=name, date=date_from_offset(28), revenue=9999)
        for name in ("open", "closed", "new")
    ]
    sales_df = make_sales_df(spark, rows)
    forecast_df = forecast_week(
        daily_store_revenue(sales_df, sales_df.select("store_id")), date_from_offset(28)
    )
    values = collect_tuples(
        forecast_df.orderBy("store_id", "date"), "store_id", "forecast_revenue"
    )
    assert values == [("closed", 0.0)] * 7 + [("open", 100.0)] * 6 + [("open", 0.0)]


def test_units_model_beats_product_mean_baseline(result):
    predictions = result("expected_units_model")
    model_error = error(predictions, "expected_units", "units_sold")
    assert model_error <= 0.85 * error(predictions, "product_mean_units", "units_sold")


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_units_model_scores_every_held_out_row(result, folders, data):
    predictions = result("expected_units_model", data)
    baseline_sql = """
        SELECT id, units_sold,
            coalesce(avg(known) OVER (PARTITION BY product_name), avg(known) OVER ())
        FROM (SELECT *, if(date < '2026-04-13', units_sold, NULL) AS known FROM sales_transactions)
        QUALIFY known IS NULL
    """
    assert_same_rows(
        predictions.drop_columns("expected_units"), run_sql(folders[data], baseline_sql)
    )
    assert is_finite_and_non_negative(predictions["expected_units"])


def test_units_model_scores_without_labels_and_falls_back_for_unseen_keys(spark):
    model = UnitsModel.fit(
        make_sales_df(spark, [make_sale(units_sold=8), make_sale(units_sold=-3)])
    )
    scoring_rows = [
        make_sale(),
        make_sale(store_id="new"),
        make_sale(product_name="new", shift="?", unit_price=0),
    ]
    predictions_df = model.score(
        make_sales_df(spark, scoring_rows).drop("units_sold", "revenue", "cost")
    )
    assert_same_rows(
        collect_tuples(predictions_df, "expected_units", "product_mean_units"),
        [(8.0, 2.5)] * 3,
    )


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_peer_groups_are_compact_and_numbered_by_min_store_id(result, folders, data):
    members = result("store_peer_groups", data).sort_by("store_id").to_pylist()
    revenue_by_store = {row["store_id"]: np.zeros(10) for row in members}
    for row in read_rows(folders[data]):
        if (
            row["store_id"] in revenue_by_store
            and row["revenue"] > 0
            and row["shift"] in SHIFTS
        ):
            feature_indices = [SHIFTS.index(row["shift"]), 3 + row["date"].weekday()]
            revenue_by_store[row["store_id"]][feature_indices] += float(row["revenue"])
    profiles = np.array(
        [revenue_by_store[row["store_id"]] / row["total_revenue"] for row in members]
    )
    groups = np.array([row["peer_group"] for row in members])
    assert list(dict.fromkeys(groups)) == [1, 2, 3, 4]
    centroids = np.array(
        [profiles[groups == group].mean(axis=0) for group in (1, 2, 3, 4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(groups)), groups - 1]
    assert [row["distance"] for row in members] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert (assigned_distances**2).sum() <= 0.6 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_identical_profiles_share_peer_group(spark):
    sales_df = make_sales_df(
        spark, [make_sale(store_id=f"S{n}", shift=SHIFTS[n % 2]) for n in range(6)]
    )
    _, groups_df = store_peer_groups(
        build_store_profiles(sales_df, sales_df.select("store_id"))
    )
    actual = collect_tuples(groups_df, "peer_group", "stores", "morning_share")
    assert sorted(actual) == [(1, 3, 1.0), (2, 3, 0.0)]


def summarise_training_labels(data_dir):
    reviews = read_rows(data_dir, "drop_reviews")
    training_rows = [
        row
        for row in reviews
        if row["cause"] and row["week"] not in ("Week_7", "Week_8")
    ]
    return Counter(row["cause"] for row in training_rows), [
        row for row in reviews if row not in training_rows
    ]


def test_cause_classifier_beats_majority_class_baseline(result, folders):
    ((majority_class, _),) = summarise_training_labels(folders["sample"])[
        0
    ].most_common(1)
    labelled_rows = [
        row for row in result("drop_cause_classifier").to_pylist() if row["cause"]
    ]
    accuracy = np.mean(
        [row["predicted_cause"] == row["cause"] for row in labelled_rows]
    )
    assert (
        accuracy
        >= np.mean([row["cause"] == majority_class for row in labelled_rows]) + 0.2
    )


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_cause_classifier_scores_all_non_training_rows_consistently(
    result, folders, data
):
    label_counts, scoring_rows = summarise_training_labels(folders[data])
    predictions = result("drop_cause_classifier", data)
    assert_same_rows(
        predictions.select(list(scoring_rows[0])),
        [row.values() for row in scoring_rows],
    )
    for rows in group_rows(
        predictions.to_pylist(), "store_id", "category", "week"
    ).values():
        ((cause, confidence),) = {
            (row["predicted_cause"], row["confidence"]) for row in rows
        }
        assert cause in label_counts and 0 <= confidence <= 1


def test_rules_generalise_to_held_out_stores(result):
    first_rule, *_, default_rule = result("drop_rule_discovery").to_pylist()
    assert default_rule["rule"] == "otherwise"
    assert (
        first_rule["held_out_falling_share"]
        > 2 * default_rule["held_out_falling_share"]
    )
    assert result("drop_rule_discovery", "odd")["rule"][-1].as_py() == "otherwise"


def test_rules_recover_injected_drops(spark):
    rows = []
    for store in range(40):
        region = ("North", "South")[store % 2]
        for product, price in enumerate((3, 3, 3, 3, 20, 20)):
            for shift in SHIFTS:
                has_drop = price == 20 or (region, shift) == ("North", "Evening")
                keys = {
                    "store_id": f"S{store}",
                    "product_name": f"P{product}",
                    "shift": shift,
                }
                rows += make_two_week_sales(
                    price, 1 if has_drop else price, region=region, **keys
                )
    rules_df = drop_rule_discovery(make_sales_df(spark, rows))
    assert collect_tuples(
        rules_df, "rule", "falling_share", "held_out_falling_share"
    ) == [
        ("price_band is '16.00 to 32.00'", 1.0, 1.0),
        ("region is 'North' and shift is 'Evening'", 1.0, 1.0),
        ("otherwise", 0.0, 0.0),
    ]


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_every_store_day_has_anomaly_score(result, folders, data):
    scores = result("store_day_anomaly_scores", data)
    store_days = group_rows(read_rows(folders[data]), "store_id", "date")
    assert_same_rows(scores.select(["store_id", "date"]), store_days)
    assert is_finite_and_non_negative(scores["anomaly_score"])


def test_injected_anomalies_score_highest(spark):
    rng, rows = np.random.default_rng(0), []
    anomalies = {
        ("S1", 10): "collapse",
        ("S2", 20): "price slip",
        ("S3", 30): "swapped mix",
    }
    for store, scale in (("S1", 1), ("S2", 5), ("S3", 40), ("S4", 2)):
        for day_offset in range(56):
            anomaly = anomalies.get((store, day_offset))
            for name, base_units in zip(
                "AB", (10, 90) if anomaly == "swapped mix" else (90, 10)
            ):
                units = int(
                    rng.poisson(
                        base_units * scale * (0.2 if anomaly == "collapse" else 1)
                    )
                )
                price = 1 if anomaly == "price slip" else 2
                keys = {"store_id": store, "category": name, "product_name": name}
                measures = {
                    "units_sold": units,
                    "unit_price": price,
                    "revenue": units * price,
                }
                rows.append(
                    make_sale(date=date_from_offset(day_offset), **keys, **measures)
                )
    top_scores_df = store_day_anomaly_scores(make_sales_df(spark, rows)).where(
        F.col("anomaly_rank") <= 3
    )
    assert sorted(collect_tuples(top_scores_df, "store_id", "date")) == [
        (store, date_from_offset(n)) for store, n in anomalies
    ]
