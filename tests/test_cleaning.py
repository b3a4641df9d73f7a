"""Test that sales deduplication groups only candidate duplicate rows."""

from dipscope.operators.cleaning import count_versions, dedupe_sales
from dipscope.schema import STORED_SALES_SCHEMA
from tests.support import frame, make_sale, collect_tuples

UNIQUE_SALES = [make_sale(store_id=f"store {number}") for number in range(50)]
ROWS = [
    {"id": n} | row
    for n, row in enumerate(
        [make_sale(), make_sale(), make_sale(units_sold=77), *UNIQUE_SALES]
    )
]
EXPECTED = [(0, 2, 2), (2, 1, 2), *[(row_id, 1, 1) for row_id in range(3, 53)]]


def collect_cleaned_rows(spark):
    result = count_versions(dedupe_sales(frame(spark, ROWS, STORED_SALES_SCHEMA)))
    return sorted(collect_tuples(result, "id", "copies", "versions"))


def test_removes_duplicates_and_keeps_conflicting_versions(either_session):
    assert collect_cleaned_rows(either_session) == EXPECTED


def test_unique_rows_skip_group_by(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    grouped_row_counts = []
    original_group_by = dataframe_cls.groupBy

    def spy_group_by(df, *keys):
        if "store_id" in map(str, keys):
            grouped_row_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(dataframe_cls, "groupBy", spy_group_by)
    assert collect_cleaned_rows(spark) == EXPECTED
    assert grouped_row_counts == [2, 2]
