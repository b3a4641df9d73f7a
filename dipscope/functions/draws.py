"""Deterministic random values derived from a seed and a row's key.

``rand(seed)`` varies with partitioning and task retries. Hashing the key gives each row the
same value regardless of partitioning.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 52


def uniform(key_columns: Sequence[str], seed: int, salt: str) -> Column:
    """Sample uniformly from the open interval (0, 1). Different salts give independent samples."""
    hashed = F.xxhash64(F.lit(f"{seed}/{salt}"), F.xxhash64(*key_columns))
    return (F.shiftrightunsigned(hashed, 64 - _MANTISSA_BITS) + 0.5) / float(
        2**_MANTISSA_BITS
    )


def standard_normal(key_columns: Sequence[str], seed: int, salt: str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(key_columns, seed, f"{salt}/radius")))
    return radius * F.cos(math.tau * uniform(key_columns, seed, f"{salt}/angle"))
