"""Deterministic pseudorandom numbers derived from a seeded hash of the row key.

Unlike ``rand()``, the values are stable across row orderings, partitionings and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsemill.functions.columns import ColumnOrName

_MANTISSA_BITS = 53


def deterministic_uniform(keys: Sequence[ColumnOrName], seed: int, salt: str) -> Column:
    """Return a uniformly distributed value in ``[0, 1)`` for each key.

    Different salts give independent values, so the same seed can be used for a split and a later sample.
    """
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)
    return F.shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )
