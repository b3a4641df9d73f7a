"""Brute-force reference implementations of the queries that cannot be expressed in SQL."""

import math
import re
import statistics
import unicodedata
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

from tests.support import date_from_offset

DIMENSIONS = ("region", "category", "store_id", "product_name", "shift")


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def compared(rows):
    return [row for row in rows if row["week"] in ("Week_1", "Week_2")]


def revenue(rows):
    return Fraction(sum(row["revenue"] for row in rows))


def two_week_revenue(rows):
    return [
        revenue(row for row in rows if row["week"] == week)
        for week in ("Week_1", "Week_2")
    ]


def two_week_revenue_by_member(rows, *member_keys):
    """Return each member's week 1 and week 2 revenue, grouped by (region, category) segment."""
    return {
        segment: [
            two_week_revenue(group)
            for group in group_rows(segment_rows, *member_keys).values()
        ]
        for segment, segment_rows in group_rows(
            compared(rows), "region", "category"
        ).items()
    }


def auto_drill_path(sales):
    for (region,), rows in group_rows(sales, "region").items():
        remaining_dims = list(DIMENSIONS[1:])
        for step in range(1, len(remaining_dims) + 1):
            total_w1, total_w2 = two_week_revenue(rows)
            if total_w1 <= 0:
                break
            candidates = []
            for column in remaining_dims:
                for (value,), group in group_rows(rows, column).items():
                    w1, w2 = two_week_revenue(group)
                    cents = math.floor(
                        (w1 * total_w2 / total_w1 - w2) * 100 + Fraction(1, 2)
                    )
                    candidates.append(
                        (-cents, remaining_dims.index(column), value, w1, w2, group)
                    )
            neg_cents, dim_index, value, w1, w2, rows = min(candidates)
            if neg_cents >= 0:
                break
            yield region, step, remaining_dims.pop(
                dim_index
            ), value, -neg_cents / 100, float(w1), float(w2)


def explain_away_losses(sales):
    rows = compared(sales)
    for rank in range(1, 11):
        candidates = []
        for dims in (
            dims for size in (1, 2, 3) for dims in combinations(DIMENSIONS, size)
        ):
            for values, group in group_rows(rows, *dims).items():
                (w1, w2), filters = two_week_revenue(group), dict(zip(dims, values))
                if w1 > 0 and w2 < w1 * Fraction(4, 5):
                    tie_breaker = [
                        (name in filters, filters.get(name, "")) for name in DIMENSIONS
                    ]
                    candidates.append(
                        (w2 - w1, len(dims), tie_breaker, w1, w2, filters)
                    )
        if not candidates:
            return
        *_, w1, w2, filters = min(candidates)
        yield rank, *map(filters.get, DIMENSIONS), float(w1), float(w2), float(w1 - w2)
        rows = [
            row
            for row in rows
            if any(row[name] != value for name, value in filters.items())
        ]


def drop_incident_clusters(sales):
    daily_sales = group_rows(sales, "date", "region", "category")
    shortfalls = {}
    for date in {row["date"] for row in sales if row["date"] > date_from_offset(6)}:
        for segment in {key[1:] for key in daily_sales}:
            baseline = revenue(
                daily_sales.get((date_from_offset(date.weekday()), *segment), [])
            )
            actual = revenue(daily_sales.get((date, *segment), []))
            if baseline > 0 and actual < baseline * Fraction(4, 5):
                shortfalls[date, *segment] = baseline - actual

    def are_adjacent(a, b):
        return abs((a[0] - b[0]).days) <= 1 and (a[1] == b[1] or a[2] == b[2])

    unvisited, incident_id = set(shortfalls), 0
    while unvisited:
        incident = [min(unvisited)]
        incident_id = incident_id + 1
        unvisited -= set(incident)
        for member in incident:
            neighbours = {other for other in unvisited if are_adjacent(member, other)}
            incident.extend(neighbours)
            unvisited -= neighbours
        for date, *segment in incident:
            yield *segment, date, float(shortfalls[date, *segment]), incident_id, len(
                incident
            )


def revenue_change_points(sales):
    dates = sorted({row["date"] for row in sales})

    def compute_sse(values):
        return sum(value * value for value in values) - Fraction(
            sum(values) ** 2, len(values)
        )

    def segment_series(values, start):
        splits = range(7, len(values) - 6)
        if splits:
            split = min(
                splits, key=lambda i: compute_sse(values[:i]) + compute_sse(values[i:])
            )
            left_mean, right_mean = (
                Fraction(sum(side), len(side))
                for side in (values[:split], values[split:])
            )
            if left_mean > 0 and abs(right_mean - left_mean) > left_mean / 5:
                return segment_series(values[:split], start) + segment_series(
                    values[split:], start + split
                )
        size = len(values)
        return [(dates[start], dates[start + size - 1], size, sum(values) / size / 100)]

    for key, rows in group_rows(sales, "region", "product_name").items():
        daily_sales = group_rows(rows, "date")
        for period in segment_series(
            [int(revenue(daily_sales[(date,)]) * 100) for date in dates], 0
        ):
            yield *key, *period


def student_t_cdf(statistic, dof):
    """Integrate the t density: with t = sqrt(dof) * tan(a), it scales as cos(a) ** (dof - 1)."""

    def integrate(upper_bound):
        angles = np.linspace(-math.pi / 2, upper_bound, 400_001)
        densities = np.cos((angles[1:] + angles[:-1]) / 2) ** (dof - 1)
        return float(densities.mean()) * (upper_bound + math.pi / 2)

    return integrate(math.atan(statistic / math.sqrt(dof))) / integrate(math.pi / 2)


def drop_significance(sales):
    results = []
    for segment, store_revenues in two_week_revenue_by_member(
        sales, "store_id"
    ).items():
        differences = [w2 - w1 for w1, w2 in store_revenues]
        count = len(differences)
        mean = float(statistics.mean(differences))
        t_statistic = p_value = None
        if len(set(differences)) > 1:
            t_statistic = mean / math.sqrt(statistics.variance(differences) / count)
            p_value = student_t_cdf(t_statistic, count - 1)
        results.append((*segment, count, mean, t_statistic, p_value))
    n_tests = sum(result[-1] is not None for result in results)
    for *result, p_value in results:
        if p_value is None:
            yield *result, None, False
        else:
            yield *result, round(p_value, 6), p_value < 0.05 / n_tests


def resolve_sales_keys(sales, stores, products):
    def normalize_key(key):
        return re.sub(
            "[ \t\r\n]+", " ", unicodedata.normalize("NFKC", key).lower()
        ).strip(" ")

    def make_resolver(dim_rows, key_col, parent_col):
        by_exact_key = {entry[key_col]: entry for entry in dim_rows}
        by_normalized_key = group_rows(
            [entry | {"fold": normalize_key(entry[key_col])} for entry in dim_rows],
            "fold",
        )

        def resolve(row):
            candidates = by_normalized_key[(normalize_key(row[key_col]),)]
            if row[key_col] in by_exact_key:
                source = by_exact_key[row[key_col]]
                match_type = "exact"
            elif len(candidates) == 1:
                source, match_type = candidates[0], "folded"
            else:
                source = row
                match_type = "ambiguous" if candidates else "none"
            return source[parent_col], source[key_col], match_type

        return resolve

    resolve_store = make_resolver(stores, "store_id", "region")
    resolve_product = make_resolver(products, "product_name", "category")
    for row in sales:
        yield row, resolve_store(row), resolve_product(row)


def conform_keys(sales, stores, products):
    for row, store, product in resolve_sales_keys(sales, stores, products):
        yield row["id"], row["week"], *store, *product, float(row["revenue"])


def cleaned_wow_change(sales, stores, products):
    def compute_pct_change(rows):
        w1, w2 = two_week_revenue(rows)
        if w1 == 0:
            return None
        basis_points = (w2 - w1) / w1 * 10_000
        return int(basis_points + Fraction(1 if basis_points > 0 else -1, 2)) / 100

    deduplicated = {}
    for row, (region, store, _), (category, product, _) in resolve_sales_keys(
        sales, stores, products
    ):
        keys = {
            "region": region,
            "store_id": store,
            "category": category,
            "product_name": product,
        }
        cleaned_row = (
            row
            | keys
            | {
                "id": 0,
                "week": f"Week_{(row['date'] - date_from_offset(0)).days // 7 + 1}",
            }
        )
        deduplicated[tuple(cleaned_row.values())] = cleaned_row
    cleaned, raw = (
        group_rows(compared(rows), "region", "category")
        for rows in (deduplicated.values(), sales)
    )
    for segment in {*cleaned, *raw}:
        changes = compute_pct_change(cleaned[segment]), compute_pct_change(raw[segment])
        has_cleaned_drop, has_raw_drop = (
            value is not None and value < -20 for value in changes
        )
        status = [["steady", "artefact"], ["hidden", "confirmed"]][has_cleaned_drop][
            has_raw_drop
        ]
        yield *segment, *map(
            float, two_week_revenue(cleaned[segment])
        ), *changes, status
