"""Deterministic pseudorandom numbers, generated by hashing a seed and a row key.

Unlike ``rand()``, the values are stable across row ordering, partitioning and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions import ColumnOrName


def random_bits(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return 64 pseudorandom bits as a signed integer."""
    return F.xxhash64(F.lit(seed).cast("long"), *key_cols)


def random_uniform(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a pseudorandom number uniformly distributed in [0, 1)."""
    return F.shiftrightunsigned(random_bits(seed, *key_cols), 11) / float(2**53)
