"""Look up the predefined queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template

from pyspark.sql import DataFrame, SparkSession

from dipscope.plans import (
    building,
    data_quality,
    detection,
    diagnosis,
    learning,
    live,
    storage,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    detection,
    diagnosis,
    trends,
    data_quality,
    building,
    storage,
    live,
    learning,
)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_reference_sql() -> dict[str, str]:
    """Load the DuckDB reference SQL, keyed by query name.

    The statements read from views named after the tables. Each ``$name`` placeholder is replaced
    with the common table expressions in ``sql/shared/<name>.sql``.
    """
    sql_dir = files("dipscope.plans") / "sql"
    shared_ctes = _read_sql_files(sql_dir / "shared")
    return {
        name: Template(sql).substitute(shared_ctes)
        for name, sql in _read_sql_files(sql_dir).items()
    }


def _read_sql_files(directory: Traversable) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in sorted(directory.iterdir(), key=lambda entry: entry.name)
        if file.name.endswith(".sql")
    }
