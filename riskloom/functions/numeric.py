"""Null-safe arithmetic. Missing values are always represented as null, never NaN."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT64_LIMIT = 2.0**63
_HASH_BUCKETS = 1_000_000_000


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < math.inf, value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Preserves nulls, unlike ``greatest`` and ``least`` alone."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def whole_number(value: Column) -> Column:
    """Truncate a double toward zero, returning null if the result doesn't fit in a 64-bit integer."""
    return F.when((value >= -_INT64_LIMIT) & (value < _INT64_LIMIT), value).cast("long")


def relative_change(new: Column, old: Column) -> Column:
    """Return ``new / old - 1``, or null if ``old`` is zero."""
    return F.try_divide(new, old) - 1


def hash_uniform(keys: Sequence[str], seed: int) -> Column:
    """Hash the key columns and seed to a uniform value in ``[0, 1)``, independent of row order and partitioning."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS
