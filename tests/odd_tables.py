"""Generate a small dataset of edge-case rows. All data, including malformed rows, is synthetic.

Amounts come from a few round values, so that ties and exact threshold matches are common.
"""

import csv
import io
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dipscope.schema import (
    CORRECTION_SCHEMA,
    FEED_SCHEMA,
    SALES_COLUMNS,
    SALES_SCHEMA,
    SHIFTS,
    STORED_SALES_SCHEMA,
    TILL_COUNT_SCHEMA,
)
from tests.support import (
    HEADER,
    make_arrow_table,
    make_csv_line,
    date_from_offset,
    make_sale,
)

REGIONS = ["Valdmere", "Tessory, Upper", "NA", "", "a|b\nc", "￮", "🥧"]
CATEGORIES = ["Orchard Fruit", "Pantry", "NULL", ' "100%" ']
STORES = {
    f"{region}_S{number:02d}": region
    for region, count in zip(REGIONS, (12, 4, 2, 1, 1, 1, 1))
    for number in range(1, count + 1)
}
PRODUCT_NAMES = [
    "Plum",
    "PLUM",
    "Crème ½",
    'say "hi", twice',
    "back\\slash\\",
    "two\r\nlines",
    "a|b",
    " padded ",
    "",
    "x" * 2100,
    "Ζορμίκα 🥧",
    "Oats",
    "Figs",
    "Rice",
    "Salt",
    "Peas",
]
PRODUCTS = {
    name: (
        CATEGORIES[index % len(CATEGORIES)],
        Decimal(("2.00", "0.10", "5.00")[index % 3]),
    )
    for index, name in enumerate(PRODUCT_NAMES)
}
MALFORMED_LINES = [
    HEADER,
    "   ",
    make_csv_line()[:30],
    make_csv_line() + ",",
    make_csv_line() + "\r",
    make_csv_line() + "\n",
    make_csv_line(product_name='"two\nlines"'),
    make_csv_line(product_name='ab"c'),
    make_csv_line(product_name='"ab"c'),
    make_csv_line(product_name='"abc'),
    make_csv_line(product_name=' "abc"'),
    make_csv_line(product_name='""'),
    make_csv_line(shift=""),
    make_csv_line(date="2026-02-30"),
    make_csv_line(date="2026-2-3"),
    make_csv_line(date="0000-01-01"),
    make_csv_line(date="2026-02-23 "),
    make_csv_line(units_sold="1.0"),
    make_csv_line(units_sold="+1"),
    make_csv_line(units_sold="١"),
    make_csv_line(units_sold=2**63),
    make_csv_line(unit_price="100000000"),
    make_csv_line(revenue="1.005"),
    make_csv_line(revenue="1e3"),
    make_csv_line(cost=".5"),
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> Path:
    rng = random.Random(seed)
    sales = _generate_sales(rng)
    stored_sales = [{"id": 3 * i - 30} | row for i, row in enumerate(sales)]
    prior_load = [
        row
        for row in sales
        if row["date"] < date_from_offset(16) and rng.random() < 0.9
    ]
    shift_counts = [
        _inject_nulls(rng, _generate_sale(rng, rng.randrange(-9, 16)))
        for _ in range(300)
    ]
    prices = pa.array([price for _, price in PRODUCTS.values()], pa.decimal128(10, 2))
    tables = {
        "sales_transactions": make_arrow_table(stored_sales, STORED_SALES_SCHEMA),
        "sales_prior_load": make_arrow_table(prior_load + prior_load[:9], SALES_SCHEMA),
        "shift_counts": make_arrow_table(
            shift_counts + shift_counts[:1] * 150, TILL_COUNT_SCHEMA
        ),
        "sales_feed": make_arrow_table(_generate_feed(rng), FEED_SCHEMA),
        "sales_corrections": make_arrow_table(
            _generate_corrections(rng), CORRECTION_SCHEMA
        ),
        "sales_csv_lines": pa.Table.from_pylist(_generate_csv_lines(rng, prior_load)),
        "stores": pa.table(
            {"store_id": [*STORES, "idle"], "region": [*STORES.values(), "Far"]}
        ),
        "products": pa.table(
            {
                "product_name": PRODUCT_NAMES,
                "category": [category for category, _ in PRODUCTS.values()],
                "unit_price": prices,
            }
        ),
        "price_ranges": pa.table(
            {
                "category": CATEGORIES[:2],
                "min_price": prices.take([1, 0]),
                "max_price": prices.take([2, 0]),
            }
        ),
        "drop_reviews": pa.Table.from_pylist(_generate_dip_reviews(rng)),
        **_generate_warehouse_tables(rng),
    }
    for name, table in tables.items():
        shuffled = table.take(rng.sample(range(table.num_rows), table.num_rows))
        pq.write_table(shuffled, output_dir / f"{name}.parquet")
    return output_dir


def write_empty_tables(source_dir: Path, output_dir: Path) -> Path:
    for path in source_dir.glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return output_dir


def _generate_sale(rng, day_offset):
    store = rng.choice(list(STORES))
    product = rng.choice(PRODUCT_NAMES)
    category, price = PRODUCTS[product]
    price *= Decimal(rng.choice(["1"] * 20 + ["0.5", "2", "0.1", "10", "0", "-1"]))
    units = rng.choice([1, 2, 4, 4, 5, 5, 8, 10, 10, 0, -2])
    row = make_sale(
        date=date_from_offset(day_offset),
        week=f"Week_{day_offset // 7 + 1}",
        region=STORES[store],
        store_id=store,
        category=category,
        product_name=product,
        shift=rng.choice(SHIFTS),
        units_sold=units,
        unit_price=round(price, 2),
        revenue=round(units * price, 2),
        cost=round(units * price * Decimal("0.35"), 2),
    )
    if rng.random() < 0.08:
        column = rng.choice(
            ["week", "region", "store_id", "category", "product_name", "shift"]
        )
        text = row[column]
        row[column] = rng.choice([text.lower(), f" {text}\t", f"{text}é", "Valdmere"])
    return row


def _generate_sales(rng):
    """Generate eight weeks of sales with missing days, early dates and a heavily duplicated row."""
    day_offsets = [offset for offset in range(-3, 56) if offset not in (17, 30, 31)] + [
        *range(14)
    ] * 3
    rows = [_generate_sale(rng, rng.choice(day_offsets)) for _ in range(2500)]
    duplicate_row = make_sale(
        region="NA",
        store_id="NA_S01",
        category="Pantry",
        product_name="PLUM",
        revenue="0.01",
    )
    outliers = [
        make_sale(date=date(26, 2, 23)),
        make_sale(
            week="Week_2",
            units_sold=10**12,
            unit_price="99999999.99",
            revenue="987654321098.76",
        ),
    ]
    return rows + rows[:40] + [duplicate_row] * 1200 + outliers


def _inject_nulls(rng, row):
    return {name: None if rng.random() < 0.03 else value for name, value in row.items()}


def _generate_feed(rng):
    messages = []
    for message_id in range(400):
        row = _generate_sale(rng, rng.randrange(53, 70))
        delay = timedelta(hours=rng.choice([-12, 12, 12, 24, 36, 48, 96]))
        sent_at = datetime.combine(row["date"], time()) + delay
        sent_at -= timedelta(microseconds=rng.choice([0, 0, 1]))
        messages.append(
            {"message_id": message_id, "sent_at": sent_at} | _inject_nulls(rng, row)
        )
    null_store_message = {
        "message_id": -1,
        "sent_at": datetime(2026, 5, 9),
    } | make_sale(store_id=None)
    return [*messages, *messages[:30], *messages[:1] * 200, null_store_message]


def _generate_corrections(rng):
    corrections = []
    for correction_id in range(240):
        is_deleted = rng.random() < 0.25
        payload = (
            {}
            if is_deleted
            else _inject_nulls(rng, _generate_sale(rng, rng.randrange(60)))
        )
        corrections.append(
            {
                "correction_id": correction_id,
                "id": 3 if correction_id % 3 == 0 else rng.randrange(-30, 90),
                "corrected_at": datetime(2026, 3, 8, rng.randrange(1, 4), 30),
                "is_deleted": is_deleted,
                **payload,
            }
        )
    return corrections


def _generate_csv_lines(rng, rows):
    def format_csv_row(fields, quoting):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    valid_rows = [
        row for row in rows if all(str(v) and "\n" not in str(v) for v in row.values())
    ]
    files = {}
    for name in [
        "b.csv",
        "B.csv",
        "März 1+2 100%.csv",
        "a/b=c.csv",
        "_x",
        "￮.csv",
        "🥧.csv",
    ]:
        columns = rng.sample(SALES_COLUMNS, len(SALES_COLUMNS))
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        body = [
            format_csv_row([row[c] for c in columns], quoting)
            for row in rng.sample(valid_rows, 120)
        ]
        files[name] = [
            "",
            format_csv_row(columns, quoting),
            *body[:50],
            "",
            *body[50:],
            "",
        ]
    files |= {
        "again.csv": files["b.csv"],
        "edges.csv": [
            HEADER,
            make_csv_line(date="2024-02-29", units_sold="-007", revenue="99999999.9"),
        ],
        "far.csv": [
            HEADER,
            make_csv_line(date="0026-02-23"),
            make_csv_line(date="9999-12-31"),
        ],
        "faulty.csv": [HEADER, make_csv_line(), *MALFORMED_LINES],
        "only header.csv": [HEADER],
        "only empty lines.csv": ["", ""],
        "upper.csv": [HEADER.upper(), make_csv_line()],
        "marked.csv": [f"\ufeff{HEADER}", make_csv_line()],
        "twice.csv": [HEADER.replace("cost", "date"), make_csv_line()],
        "extra.csv": [f"{HEADER},note"],
    }
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_dip_reviews(rng):
    return [
        {
            "review_id": review_id,
            "store_id": rng.choice([*STORES, "unheard of"]),
            "category": rng.choice(CATEGORIES),
            "week": rng.choice(["Week_3", "Week_4", "Week_7", "week_7", "Week_8"]),
            "cause": rng.choice(["no_fault", "store_outage", None]),
        }
        for review_id in range(60)
    ]


def _generate_warehouse_tables(rng):
    def sample_column(values):
        return [rng.choice(values) for _ in range(400)]

    ship_dates = [
        datetime(1998, 6, 1),
        datetime(1999, 12, 31, 23, 59),
        datetime(2000, 1, 1),
        None,
    ]
    return {
        "lineitem": pa.table(
            {
                "l_partkey": sample_column([1, 1, 2, 3, 9, None]),
                "l_suppkey": sample_column([1, 1, 2, 3, 4, 9, None]),
                "l_extendedprice": sample_column(
                    [10.0, 2.675, -5.5, float("nan"), float("inf"), None]
                ),
                "l_shipdate": sample_column(ship_dates),
            }
        ),
        "part": pa.table({"p_partkey": [1, 2, 3], "p_type": ["PROMO", "promo", None]}),
        "supplier": pa.table(
            {"s_suppkey": [1, 2, 3, 4], "s_nationkey": [1, 2, 7, None]}
        ),
        "nation": pa.table({"n_nationkey": [1, 2], "n_regionkey": [1, 2]}),
        "region": pa.table({"r_regionkey": [1, 2], "r_name": ["EUROPE", "ASIA"]}),
    }
