"""Helpers for building small test inputs and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dipscope.plans.catalogue import named_queries
from dipscope.schema import CALENDAR_START, SALES_COLUMNS, STORED_SALES_SCHEMA

HEADER = ",".join(SALES_COLUMNS)


def date_from_offset(day_offset: int) -> date:
    return CALENDAR_START + timedelta(days=day_offset)


def make_sale(**overrides) -> dict:
    """Build a sales row from valid defaults and the given overrides."""
    row = {
        "date": CALENDAR_START,
        "week": "Week_1",
        "region": "North",
        "store_id": "North_S01",
        "category": "Fruit",
        "product_name": "Apple",
        "shift": "Morning",
        "units_sold": 1,
        "unit_price": 1,
        "revenue": 1,
        "cost": "0.35",
    } | overrides
    decimal_columns = [
        name for name in ("unit_price", "revenue", "cost") if row[name] is not None
    ]
    return row | {name: Decimal(str(row[name])) for name in decimal_columns}


def make_two_week_sales(baseline, current, **overrides) -> list[dict]:
    """Build one sale per week with the given revenue; ``None`` omits that week."""
    return [
        make_sale(
            **{
                "week": f"Week_{week + 1}",
                "date": date_from_offset(7 * week),
                "revenue": revenue,
            }
            | overrides
        )
        for week, revenue in enumerate((baseline, current))
        if revenue is not None
    ]


def make_csv_line(**overrides) -> str:
    """Build a sales CSV line, writing overrides verbatim without quoting."""
    row = make_sale() | overrides
    return ",".join(str(row[name]) for name in SALES_COLUMNS)


def make_arrow_table(rows, schema) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_sales_df(spark, rows):
    rows_with_ids = [{"id": row_id} | row for row_id, row in enumerate(rows, 1)]
    return frame(spark, rows_with_ids, STORED_SALES_SCHEMA)


def read_rows(data_dir, table_name="sales_transactions") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_tuples(df, *columns) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def run_sql(data_dir, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def run_queries(spark, data_dir, names) -> dict:
    """Run queries concurrently, as small ones mostly wait; return Arrow table futures by name."""
    queries = named_queries()
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, str(data_dir)).toArrow(), queries[name]
            )
            for name in names
        }


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal, comparing floats within a tolerance."""

    def to_sorted_tuples(rows):
        if isinstance(rows, pa.Table):
            rows = zip(*(column.to_pylist() for column in rows.columns))
        return sorted(map(tuple, rows), key=sort_key)

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 4) for value in row if isinstance(value, float)
        ]

    def values_match(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
            if both_floats
            else left == right
        )

    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
