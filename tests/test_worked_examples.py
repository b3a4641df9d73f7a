"""Check queries on small synthetic datasets against hand-calculated results.

Each example covers a tie, a boundary value or data missing from one side of a comparison.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dipscope.plans.catalogue import named_queries
from dipscope.schema import (
    CORRECTION_SCHEMA,
    FEED_SCHEMA,
    STORED_SALES_SCHEMA,
    TILL_COUNT_SCHEMA,
)
from tests.support import (
    HEADER,
    make_arrow_table,
    assert_same_rows,
    make_csv_line,
    date_from_offset,
    make_sale,
    collect_tuples,
    make_two_week_sales,
)

SCHEMAS = {
    "sales_transactions": STORED_SALES_SCHEMA,
    "sales_feed": FEED_SCHEMA,
    "sales_corrections": CORRECTION_SCHEMA,
    "shift_counts": TILL_COUNT_SCHEMA,
    "products": STORED_SALES_SCHEMA,
}
NORTH_FRUIT = ("North", "Fruit")
STORE = "North_S01"
APPLE_SALES = [make_sale(unit_price=2)]
STORES = [{"store_id": STORE, "region": "North"}]


def make_timestamp(day_offset, hours=0, seconds=0):
    return datetime(2026, 2, 23) + timedelta(day_offset, seconds, hours=hours)


def make_weekly_sales(*revenues, **overrides):
    """Return one sale per week, dated Monday, skipping weeks whose revenue is ``None``."""
    return [
        make_sale(date=date_from_offset(7 * week), revenue=revenue, **overrides)
        for week, revenue in enumerate(revenues)
        if revenue is not None
    ]


def make_message(message_id, sent_at=make_timestamp(56), **overrides):
    return {"message_id": message_id, "sent_at": sent_at} | make_sale(**overrides)


def make_correction(correction_id, row_id, hours, **overrides):
    metadata = {
        "correction_id": correction_id,
        "id": row_id,
        "corrected_at": make_timestamp(60, hours),
    }
    return (
        metadata
        | {"is_deleted": not overrides}
        | (make_sale(**overrides) if overrides else {})
    )


def files(**lines_by_file):
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate([HEADER, *lines], 1)
    ]


def make_review(week, cause):
    return {
        "store_id": STORE,
        "category": "Fruit",
        "week": f"Week_{week}",
        "cause": cause,
    }


def make_example(expected, sales=(), columns=(), **tables):
    sales_with_ids = [{"id": row_id} | row for row_id, row in enumerate(sales, 1)]
    return expected, columns, tables | {"sales_transactions": sales_with_ids}


EXAMPLES = {
    "overall_kpi": make_example(
        [
            ("Week_1", 1.0, 1, 1),
            ("Week_10", -1.0, 2, 2),
            ("Week_2", 1.0, 1, 1),
            ("w", 1.0, 1, 1),
        ],
        [make_sale(week=week) for week in ("w", "Week_2", "Week_10", "Week_1")]
        + [make_sale(week="Week_10", revenue=-2)],
    ),
    "weekly_summary": make_example(
        [
            ("B", "Z", 0.0, 0.0, 0, 0),
            ("B", "a", 0.0, 3.0, 0, 1),
            ("a", "A", 2.0, 0.0, 1, 0),
        ],
        make_two_week_sales(2, None, region="a", category="A")
        + make_two_week_sales(None, 3, region="B", category="a")
        + [make_sale(week="Week_3", region="B", category="Z")],
    ),
    "alert_threshold_backtest": make_example(
        [(float(threshold), 1, 1, 1, 0, 1.0, 0.5) for threshold in range(-50, 0, 5)],
        make_weekly_sales(100, None, None, 100),
        drop_reviews=[
            make_review(2, "store_outage"),
            make_review(3, "store_outage"),
            make_review(4, None),
        ],
    ),
    "reporting_gap_change": make_example(
        [(*NORTH_FRUIT, -30.0, 60.0, 66.0, 10.0, 40.0, 4.0)],
        make_two_week_sales(60, 66)
        + make_two_week_sales(40, None, shift="Evening")
        + make_two_week_sales(None, 4, shift="Night"),
    ),
    "calendar_dimension": make_example(
        [(date_from_offset(-2), "Week_0"), (date_from_offset(-1), "Week_0")]
        + [(date_from_offset(n), "Week_1") for n in range(7)],
        [make_sale(date=date_from_offset(-2)), make_sale(date=date_from_offset(6))],
    ),
    "product_dimension": make_example(
        [("Apple", "Fruit", 1.0), ("Bun", "Bread", 2.0), ("Tie", "Bread", 2.0)],
        [
            make_sale(product_name=name, category="Bread")
            for name in ("Apple", "Bun", "Bun", "Tie")
        ]
        + [make_sale(product_name=name) for name in ("Bun", "Tie")],
        products=APPLE_SALES,
        price_ranges=[
            {"category": name, "min_price": Decimal(price), "max_price": Decimal(price)}
            for name, price in (("Fruit", "1.00"), ("Bread", "2.00"))
        ],
    ),
    "chain_wide_product_drops": make_example(
        [
            ("Apple", 400.0, 180.0, -55.0, 4, 3, 1, True),
            ("Pear", 10.0, 5.0, -50.0, 1, 1, 0, False),
        ],
        [
            row
            for name, current in zip("ABCD", (None, 50, 50, 80))
            for row in make_two_week_sales(100, current, region=name, store_id=name)
        ]
        + make_two_week_sales(10, 5, product_name="Pear")
        + make_two_week_sales(10, 8, product_name="Plum"),
    ),
    "check_hierarchy": make_example(
        [
            ("wrong_region", STORE, "South", "North", 2, 3.0),
            ("unknown_product", "apple", "Fruit", None, 1, 2.0),
            ("unknown_store", "?", "North", None, 1, 1.0),
            ("wrong_category", "Apple", "Bread", "Fruit", 1, 1.0),
        ],
        [
            make_sale(),
            make_sale(region="South"),
            make_sale(region="South", product_name="apple", revenue=2),
        ]
        + [make_sale(store_id="?", category="Bread")],
        stores=STORES,
        products=APPLE_SALES,
    ),
    "custom_period_change": make_example(
        [
            ("A", "Morning", 10.0, 5.0, -50.0, 1),
            ("B", "Morning", 2.0, 1.0, -50.0, 1),
            ("C", "Morning", 0.0, 0.0, None, 3),
        ],
        [
            make_sale(
                store_id=store,
                date=date_from_offset(offset),
                revenue=profit + 1,
                cost=1,
            )
            for store, offset, profit in zip(
                "AABBC", (27, 28, 0, 55, 56), (10, 5, 2, 1, 9)
            )
        ],
    ),
    "hierarchy_rollup": make_example(
        [
            ("total", None, None, None, None, 50.0, 10.0, -80.0, -80.0),
            ("region", "North", None, None, None, 50.0, 10.0, -80.0, -80.0),
            ("category", None, "Fruit", None, None, 50.0, 10.0, -80.0, -80.0),
            ("segment", *NORTH_FRUIT, None, None, 50.0, 10.0, -80.0, -80.0),
            ("segment_store", *NORTH_FRUIT, STORE, None, 50.0, 10.0, -80.0, -80.0),
            ("segment_product", *NORTH_FRUIT, None, "Apple", 50.0, 0.0, -100.0, -100.0),
            ("segment_product", *NORTH_FRUIT, None, "Pear", 0.0, 10.0, None, 20.0),
        ],
        make_two_week_sales(50, None)
        + make_two_week_sales(None, 10, product_name="Pear"),
    ),
    "member_outliers": make_example(
        [(*NORTH_FRUIT, "store", "E", 26.0, 0.0, 10.0, "high")],
        [
            row
            for store, current in zip("ABCDE", (85, 100, 105, 110, 126))
            for row in make_two_week_sales(100, current, store_id=store)
        ],
    ),
    "missing_shift_reports": make_example(
        [(date_from_offset(3), "Evening", "single_shift")]
        + [
            (date_from_offset(offset), shift, kind)
            for offset, kind in (
                (0, "before_first_sale"),
                (2, "whole_day"),
                (9, "after_last_sale"),
            )
            for shift in ("Morning", "Afternoon", "Evening")
        ],
        [
            make_sale(date=date_from_offset(offset), store_id="other")
            for offset in (0, 2, 9)
        ]
        + [
            make_sale(date=date_from_offset(n), shift=shift)
            for n in (1, 3)
            for shift in ("Morning", "Afternoon")
        ]
        + [
            make_sale(date=date_from_offset(1), shift="Evening"),
            make_sale(date=date_from_offset(3), shift="evening"),
        ],
        ["date", "shift", "kind"],
        stores=STORES,
    ),
    "peer_adjusted_change": make_example(
        [
            (*NORTH_FRUIT, -100.0, -50.0, 20.0, 0.51, 0.51),
            ("South", "Fruit", -50.0, -100.0, None, 0.0, -1.0),
            ("North", "Bread", 20.0, None, -100.0, None, None),
        ],
        make_two_week_sales(1.01, 0)
        + make_two_week_sales(2, 1, region="South")
        + make_two_week_sales(5, 6, category="Bread"),
    ),
    "reconcile_csv_to_table": make_example(
        [
            ("A", date_from_offset(0), 1, 1.0, 1, 1.0, "equal"),
            ("B", date_from_offset(0), 1, 1.0, 1, 1.01, "revenue_differs"),
            ("C", date_from_offset(0), 2, 2.0, 1, 2.0, "count_differs"),
            ("D", date_from_offset(0), 1, 1.0, 0, 0.0, "only_csv"),
            ("E", date_from_offset(0), 0, 0.0, 1, 1.0, "only_table"),
        ],
        [
            make_sale(store_id=store, revenue=revenue)
            for store, revenue in zip("ABCE", (1, 1.01, 2, 1))
        ]
        + [make_sale(date=date_from_offset(1))],
        sales_csv_lines=files(
            a=[*(make_csv_line(store_id=store) for store in "ABCCD"), "cut"]
        ),
    ),
    "star_schema_change": make_example(
        [("ASIA", "TIN", 10.0, 2.5, -75.0, 1), (None, None, 0.0, 7.0, None, 2)],
        lineitem=[
            {
                "l_partkey": key,
                "l_suppkey": key,
                "l_extendedprice": price,
                "l_shipdate": ship_date,
            }
            for key, price, ship_date in (
                (1, 10.0, datetime(1999, 12, 31, 23, 59)),
                (1, 2.5, datetime(2000, 1, 1)),
                (1, float("nan"), datetime(2000, 1, 1)),
                (9, 7.0, datetime(2000, 6, 1)),
            )
        ],
        part=[{"p_partkey": 1, "p_type": "TIN"}],
        supplier=[{"s_suppkey": 1, "s_nationkey": 1}],
        nation=[{"n_nationkey": 1, "n_regionkey": 1}],
        region=[{"r_regionkey": 1, "r_name": "ASIA"}],
    ),
    "weekday_shift_drilldown": make_example(
        [
            (*NORTH_FRUIT, 1, "Morning", 100.0, 70.0, -30.0),
            (*NORTH_FRUIT, 7, "Night", 0.0, 9.0, None),
        ],
        make_two_week_sales(100, 70)
        + make_two_week_sales(None, 9, date=date_from_offset(13), shift="Night")
        + make_two_week_sales(100, 80, region="South"),
    ),
    "weekly_trend": make_example(
        [
            ("North", 2, -20.0, False, 1),
            ("South", 2, None, False, 2),
            ("North", 3, -100.0, True, 1),
            ("South", 3, -100.0, True, 1),
        ],
        make_weekly_sales(10, 8) + make_weekly_sales(None, 5, 0, region="South"),
        ["region", "week_no", "revenue_pct_change", "is_anomaly", "drop_rank"],
    ),
    "worst_segment_by_week": make_example(
        [(2, "East", "Fruit", 5.0, 1.0, -80.0, "A", 2.0, "Apple", 4.0)],
        make_weekly_sales(985.01, 900)
        + make_weekly_sales(4.99, 0, region="Stray")
        + make_weekly_sales(5, 1, region="West")
        + make_weekly_sales(3, 1, region="East", store_id="B")
        + make_weekly_sales(2, None, region="East", store_id="A"),
    ),
    "worst_stores_per_segment": make_example(
        [("A", -100.0, 1), ("B", 0.0, 2), ("C", 10.0, 3), ("D", 10.0, 3)],
        [
            row
            for store, current in zip("ABCDE", (None, 10, 11, 11, 12))
            for row in make_two_week_sales(10, current, store_id=store)
        ]
        + make_two_week_sales(None, 1, store_id="new"),
        ["store_id", "revenue_pct_change", "drop_rank"],
    ),
    "substitution_offsets": make_example(
        [
            (STORE, "Fruit", 2, 1, 12.0, 0.0, 3.0, 3.0, 0.25),
            (STORE, "Fruit", 3, 1, 3.0, -2.0, 50.0, 3.0, 1.0),
        ],
        make_weekly_sales(10, -2, 50)
        + make_weekly_sales(None, 3, product_name="Pear")
        + make_weekly_sales(9, product_name="?"),
        products=[make_sale(), make_sale(product_name="Pear")],
    ),
    "co_dropping_products": make_example(
        [("Apple", "Pear", 7, 6, 5, 5, 7 / 6)],
        make_weekly_sales(320, 160, 80, 40, 20, 10, 7, 7)
        + make_weekly_sales(320, 160, 80, 40, 20, 10, 8, 8, product_name="Pear")
        + make_weekly_sales(320, 160, 80, 40, product_name="Plum"),
    ),
    "resent_csv_files": make_example(
        [
            ("a", 2, 0, 0.0, None, "new"),
            ("b", 2, 1, 1.0, "a", "overlap"),
            ("c", 2, 2, 3.0, "a", "copy"),
        ],
        sales_csv_lines=files(
            c=[make_csv_line(revenue=2), make_csv_line()],
            b=[make_csv_line(revenue='"1.00"'), make_csv_line(revenue=2), "cut"],
            a=[make_csv_line()] * 2,
        ),
    ),
    "late_sales_nowcast": make_example(
        [
            (*NORTH_FRUIT, date_from_offset(7), 0, 6.0, 0.75, 8.0),
            (*NORTH_FRUIT, date_from_offset(1), 6, 5.0, 1.0, 5.0),
        ],
        sales_feed=[make_message(1, make_timestamp(0, 23), revenue=30)] * 2
        + [
            make_message(2, make_timestamp(2), revenue=10),
            make_message(3, make_timestamp(1), date=date_from_offset(-1), revenue=99),
        ]
        + [
            make_message(4, make_timestamp(7), date=date_from_offset(7), revenue=6),
            make_message(5, make_timestamp(3), date=date_from_offset(1), revenue=5),
        ],
    ),
    "correction_impact": make_example(
        [("North", -50.0, -20.0, "disappeared"), ("South", 0.0, -100.0, "appeared")],
        make_weekly_sales(10, 5) + make_weekly_sales(10, 10, region="South"),
        ["region", "pct_change_before", "pct_change_after", "status"],
        sales_corrections=[
            make_correction(1, 2, 0, date=date_from_offset(7), revenue=8),
            make_correction(2, 4, 0),
        ],
    ),
    "close_trading_week": make_example(
        [
            ("overall", None, None, None, 5, 20.0, 15.0, -25.0),
            ("segment", *NORTH_FRUIT, None, 3, 10.0, 7.0, -30.0),
            ("segment", "South", "Fruit", None, 2, 10.0, 8.0, -20.0),
            ("store", *NORTH_FRUIT, STORE, 3, 10.0, 7.0, -30.0),
            ("product", *NORTH_FRUIT, "Apple", 3, 10.0, 7.0, -30.0),
        ],
        [make_sale(), make_sale(), make_sale()],
        sales_corrections=[
            make_correction(1, 1, 0),
            make_correction(2, 2, 0, week="Week_9", revenue=10),
        ],
        sales_feed=[
            make_message(
                1, week="Week_10", store_id=" north_s01", region="?", revenue=7
            )
        ]
        * 2
        + [make_message(2, week="Week_10", cost=None)]
        + [make_message(3, week="Week_9", store_id="?", region="South", revenue=10)]
        + [make_message(4, week="Week_10", store_id="?", region="South", revenue=8)],
        stores=STORES,
        products=APPLE_SALES,
    ),
    "stream_weekly_kpi": make_example(
        [("Week_1", STORE, 2.0, 2, 2), (None, STORE, 0.0, 1, 1)],
        sales_feed=[
            make_message(1),
            make_message(1),
            make_message(2),
            make_message(3, week=None, revenue=None),
        ],
    ),
    "stream_wow_change": make_example(
        [
            (*NORTH_FRUIT, 4.0, 0.0, -100.0, 1, 0, -100.0, 1),
            ("Old", "Fruit", 0.0, 0.0, None, 0, 0, None, 2),
        ],
        sales_feed=[make_message(1, week="Week_9", revenue=4)] * 2
        + [make_message(2, region="Old"), make_message(3, region=None)],
    ),
    "stream_drop_alerts": make_example(
        [("South", "Fruit", date_from_offset(56), 10.0, 0.0, -100.0)],
        [
            make_sale(date=date_from_offset(49), region=region, revenue=10)
            for region in ("North", "South")
        ],
        sales_feed=[
            make_message(
                1, make_timestamp(58, seconds=-1), date=date_from_offset(56), revenue=8
            ),
            make_message(
                2,
                make_timestamp(58),
                date=date_from_offset(56),
                region="South",
                revenue=10,
            ),
        ],
    ),
    "stream_rolling_revenue": make_example(
        [(date_from_offset(n), 1, 6.0) for n in range(-6, 0)]
        + [(date_from_offset(0), 2, 4.0)]
        + [(date_from_offset(n), 1, -2.0) for n in range(1, 7)],
        columns=["first_date", "row_count", "total_revenue"],
        shift_counts=[
            make_sale(units_sold=3),
            make_sale(date=date_from_offset(6), units_sold=-1),
            make_sale(store_id="?"),
        ],
        stores=STORES,
        products=APPLE_SALES,
    ),
    "stream_silent_stores": make_example(
        [
            (STORE, make_timestamp(1), make_timestamp(2, seconds=1), 86_401),
            (STORE, make_timestamp(2, seconds=1), None, 172_799),
        ],
        sales_feed=[
            make_message(1, make_timestamp(0)),
            make_message(2, make_timestamp(2, seconds=1)),
            make_message(3, make_timestamp(1)),
        ]
        + [make_message(4, make_timestamp(4), store_id=None)],
    ),
    "stream_feed_ingest": make_example(
        [(1, "loaded", -1), (2, "quarantined", None)],
        columns=["message_id", "outcome", "days_late"],
        sales_feed=[make_message(1, make_timestamp(0, seconds=-1))] * 2
        + [make_message(2, date=None)],
    ),
    "stream_csv_ingest": make_example(
        [("a", 2, 1, 2, 2.0), ("b", 0, 1, 0, 0.0)],
        sales_csv_lines=files(
            a=[make_csv_line(), "", HEADER, make_csv_line()], b=["cut"], c=[]
        ),
    ),
    "stream_apply_corrections": make_example(
        [(1, 7.0, 2), (3, 1.0, None), (9, 8.0, 5)],
        [make_sale()] * 3,
        ["id", "revenue", "correction_id"],
        sales_corrections=[
            make_correction(1, 1, 5, revenue=6),
            make_correction(2, 1, 5, revenue=7),
        ]
        + [
            make_correction(3, 2, 5),
            make_correction(4, 2, 4, revenue=9),
            make_correction(5, 9, 0, revenue=8),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    def run_example(name, data_dir):
        _, columns, tables = EXAMPLES[name]
        for table_name, rows in tables.items():
            schema = SCHEMAS.get(table_name)
            arrow_table = (
                make_arrow_table(rows, schema) if schema else pa.Table.from_pylist(rows)
            )
            pq.write_table(arrow_table, data_dir / f"{table_name}.parquet")
        return collect_tuples(named_queries()[name](spark, str(data_dir)), *columns)

    items = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(max_workers=4) as pool:
        names = {item.callspec.params["name"] for item in items}
        return {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][0])


@pytest.mark.parametrize(
    "name", ["overall_kpi", "weekly_summary", "alert_threshold_backtest"]
)
def test_query_returns_rows_in_expected_order(results, name):
    assert results[name].result() == EXAMPLES[name][0]
