"""Multi-column predicates."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; an empty iterable evaluates to true."""
    return reduce(and_, conditions, F.lit(True))


def matches_values(values: Mapping[str, object]) -> Column:
    """Check whether each named column equals its given value, using null-safe equality."""
    return all_of(F.col(name).eqNullSafe(value) for name, value in values.items())


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return all_of(F.isnotnull(name) for name in columns)


def null_columns(columns: Iterable[str]) -> Column:
    """Return the comma-separated names of the columns that are null in each row."""
    return F.concat_ws(",", *[F.when(F.isnull(name), name) for name in columns])
