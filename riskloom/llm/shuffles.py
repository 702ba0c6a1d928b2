"""Helpers for handling skew and cleaning up shuffle files in multi-step operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import materialize

# Broadcast limit for narrow rows (a few numbers or a digest each), which amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
# Broadcast limit for rows with variable-length text, measured as serialized JSON.
MAX_BROADCAST_BYTES = 32 << 20

_STEP_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffle files are unused once a step's result is in shared storage, so delete them without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def step(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared storage, where it survives executor loss, and read it back."""
    conf = df.sparkSession.conf
    original_settings = {key: conf.get(key) for key in _STEP_SETTINGS}
    try:
        for key, value in _STEP_SETTINGS.items():
            conf.set(key, value)
        return materialize(df)
    finally:
        for key, value in original_settings.items():
            conf.set(key, value)


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``keys`` so that the result can be joined back to rows with hot keys.

    AQE splits a skewed join only if both sides come directly from a shuffle. Grouping by an extra column derived from
    the keys forces Spark to reshuffle the small result instead of reusing its existing partitioning.
    """
    return (
        df.groupBy(*keys, (F.hash(*keys) > 0).alias("_half"))
        .agg(*agg_exprs)
        .drop("_half")
    )


def broadcast_if_few_rows(df: DataFrame, max_row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if its known ``max_row_count`` is within the limit, else leave it to a shuffle join."""
    return F.broadcast(df) if max_row_count <= MAX_BROADCAST_ROWS else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a DataFrame of any width if its measured size is within the limit, else leave it to a shuffle join."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df
