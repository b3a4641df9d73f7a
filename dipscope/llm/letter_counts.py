"""Letter counts of short texts, bit-packed into longs, for a lower bound on edit distance."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Looks up a column by name, either on one side of a join or in a struct.
ColumnGetter = Callable[[str], Column]

# Counts packed per long. Each has a guard bit above it to absorb a borrow during subtraction.
_LANES = 6
_COUNT_BITS = 9
_LANE_BITS = _COUNT_BITS + 1
_LOWEST_BITS = sum(1 << lane * _LANE_BITS for lane in range(_LANES))

MAX_LETTERS = (1 << _COUNT_BITS) - 1

_PACKED_COUNT_COLUMNS = [f"counts{i}" for i in range(8)]
COUNT_COLUMNS = ("letters", *_PACKED_COUNT_COLUMNS)


def count_letters(df: DataFrame, keys: Sequence[str], letters: Column) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` per key. ``letters`` must be 1 to ``MAX_LETTERS`` bytes long."""
    bucket = F.ascii("letter") % (len(_PACKED_COUNT_COLUMNS) * _LANES)
    column_index = F.col("kind") % len(_PACKED_COUNT_COLUMNS)
    lane = (F.col("kind") / len(_PACKED_COUNT_COLUMNS)).cast("int")
    increment = F.call_function("shiftleft", F.lit(1).cast("bigint"), lane * _LANE_BITS)
    sums = [
        F.sum(F.when(column_index == i, increment).otherwise(0)).alias(name)
        for i, name in enumerate(_PACKED_COUNT_COLUMNS)
    ]
    return (
        df.select(
            *keys,
            F.explode(F.split(F.decode(letters, "ISO-8859-1"), "")).alias("letter"),
        )
        .withColumn("kind", bucket)
        .groupBy(*keys)
        .agg(F.count("*").alias("letters"), *sums)
    )


def count_unmatched_letters(left: ColumnGetter, right: ColumnGetter) -> Column:
    """Count the letters of the longer text that are missing from the shorter one.

    This is a lower bound on the edit distance, as each edit adds at most one missing letter.
    """

    def saturating_subtract(name: str) -> Column:
        difference = left(name) - right(name) + (_LOWEST_BITS << _COUNT_BITS)
        non_negative_lanes = F.shiftright(difference, _COUNT_BITS).bitwiseAND(
            _LOWEST_BITS
        )
        return difference.bitwiseAND(non_negative_lanes * MAX_LETTERS)

    # The modulo sums the lanes, in the same way that modulo 9 sums decimal digits.
    total = reduce(add, map(saturating_subtract, _PACKED_COUNT_COLUMNS)) % (
        (1 << _LANE_BITS) - 1
    )
    return total + F.greatest(right("letters") - left("letters"), F.lit(0))
