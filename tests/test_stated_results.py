"""Verify that each query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from dipscope.plans.catalogue import named_queries, load_reference_sql
from tests.support import assert_same_rows, run_queries, run_sql

STATEMENTS = load_reference_sql()


def get_selected_query_names(request, test_func):
    """Return only the query names pytest selected for this test, so ``-k`` runs stay fast."""
    items = request.session.items
    return [
        item.callspec.params["name"] for item in items if item.function is test_func
    ]


@pytest.fixture(scope="module")
def sample_results(request, spark, data_root):
    return run_queries(
        spark,
        data_root / "sf0.001",
        get_selected_query_names(request, test_sample_data),
    )


@pytest.fixture(scope="module")
def odd_results(request, scaled_out, odd_dir):
    return run_queries(
        scaled_out, odd_dir, get_selected_query_names(request, test_odd_rows_scaled_out)
    )


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_queries(
        spark, empty_dir, get_selected_query_names(request, test_empty_tables)
    )


def assert_query_result(results, data_dir, name):
    actual = results[name].result()
    expected = run_sql(data_dir, STATEMENTS[name])
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_sample_data(sample_results, data_root, name):
    assert_query_result(sample_results, data_root / "sf0.001", name)


@pytest.mark.parametrize("name", STATEMENTS)
def test_odd_rows_scaled_out(odd_results, odd_dir, name):
    assert_query_result(odd_results, odd_dir, name)
    assert odd_results[name].result().num_rows > 0


@pytest.mark.parametrize("name", STATEMENTS)
def test_empty_tables(empty_results, empty_dir, name):
    assert_query_result(empty_results, empty_dir, name)


def test_every_reference_statement_has_a_registered_query():
    assert STATEMENTS.keys() <= named_queries().keys()


def test_queries_without_reference_sql_return_no_rows_for_empty_tables(
    spark, empty_dir
):
    results = run_queries(spark, empty_dir, named_queries().keys() - STATEMENTS.keys())
    assert {
        name for name, result in results.items() if result.result().num_rows
    } == set()
