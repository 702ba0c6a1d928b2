"""Predicate pushdown and partition pruning to restrict a large table to the rows a batch can affect."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys are broadcast as 8-byte hashes, so this limit corresponds to a few tens of megabytes.
MAX_BROADCAST_KEYS = 2_000_000
# Maximum count and byte length of keys pushed down as a scan filter, which Parquet evaluates for every row group.
MAX_PUSHED_KEYS = 5_000
_LONGEST_PUSHED_KEY = 2_000


@dataclass(frozen=True)
class Scope:
    """A filter that returns a superset of the relevant rows, keeping either all or none of the rows for each key.

    If ``dated_by`` is set, that column falls in one of ``quarters`` for every relevant row, which allows partition
    pruning. If ``days`` (since the Unix epoch) is set, a table with a time column can skip all other days.
    """

    narrow: Callable[[DataFrame], DataFrame]
    dated_by: str | None = None
    quarters: Sequence[str] = ()
    days: Sequence[int] | None = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self.narrow(rows)


FULL_SCOPE = Scope(lambda rows: rows)


def quarter_of(column: str) -> Column:
    """Return the calendar quarter of a date or timestamp column, such as ``2025Q2``."""
    return F.concat(
        F.year(column).cast("string"), F.lit("Q"), F.quarter(column).cast("string")
    )


def is_in_values(
    column: str, values: Iterable[object], data_type: str = "string"
) -> Column:
    """Build an ``isin`` predicate without a JVM call per value. Values must be bytes or have a ``str`` Spark can cast."""
    encoded_values = sorted(
        {value if isinstance(value, bytes) else str(value).encode() for value in values}
    )
    literals = ", ".join(
        f"CAST(CAST(X'{encoded.hex()}' AS string) AS {data_type})"
        for encoded in encoded_values
    )
    return F.expr(f"{column} IN ({literals})") if literals else F.lit(False)


def build_pushdown_filter(
    batch: DataFrame, key: str, max_values: int = MAX_PUSHED_KEYS
) -> Column | None:
    """Build an IN filter on the batch's ``key`` values, or return None if there are too many or any is too long.

    At most ``max_values + 1`` rows are collected, so little of a large batch is read.
    """
    key_bytes = F.col(key).cast("string").cast("binary")
    pushable_key = F.when(F.length(key_bytes) <= _LONGEST_PUSHED_KEY, key_bytes)
    values = [
        value
        for (value,) in batch.filter(F.isnotnull(key))
        .select(pushable_key)
        .take(max_values + 1)
    ]
    return (
        None
        if len(values) > max_values or None in values
        else is_in_values(key, map(bytes, values), dict(batch.dtypes)[key])
    )


def touched_by(
    batch: DataFrame,
    keys: Sequence[str],
    span: str | None = None,
    max_keys: int = MAX_BROADCAST_KEYS,
) -> Scope:
    """Build a scope for the rows that match a cached or staged batch on ``keys``. The scoped table is never shuffled.

    For a single key column with few distinct values, regardless of duplicates, the values are pushed down to the scan,
    where Parquet Bloom filters and min/max statistics skip other data. Otherwise the batch's range in the ``span``
    column is pushed down, and for a date or timestamp its quarters are used for partition pruning. If the batch has at
    most about ``max_keys`` distinct keys, a broadcast semi join is also applied; larger batches filter on ``span`` only.
    """
    dtypes = dict(batch.dtypes)
    dated_by = span if dtypes.get(span) in ("date", "timestamp_ntz") else None
    pushdown_limit = (
        min(max_keys, MAX_PUSHED_KEYS) if len(keys) == 1 and not dated_by else 0
    )
    if pushdown_limit and (
        scope := _build_pushdown_scope(batch, keys[0], pushdown_limit)
    ):
        return scope

    # Equal values of different types hash differently, so cast both sides to the batch's types before hashing.
    key_hash = F.xxhash64(*(F.col(key).try_cast(dtypes[key]) for key in keys))
    bound_aggs = (
        [agg_func(span).cast("string") for agg_func in (F.min, F.max)] if span else []
    )
    quarters_agg = F.collect_set(quarter_of(dated_by)) if dated_by else F.array()
    key_count, quarters, *bounds = batch.agg(
        F.approx_count_distinct(key_hash), quarters_agg, *bound_aggs
    ).first()
    # The count is approximate. Here it only decides whether deduplicating the keys is worth the shuffle.
    if key_count < 2 * pushdown_limit and (
        scope := _build_pushdown_scope(
            batch.select(*keys).distinct(), keys[0], pushdown_limit
        )
    ):
        return scope

    def apply_filters(rows: DataFrame) -> DataFrame:
        if span:
            rows = rows.filter(
                F.col(span).between(
                    *(F.lit(bound).cast(dtypes[span]) for bound in bounds)
                )
            )
        if key_count > max_keys:
            return rows
        batch_hashes = F.broadcast(batch.select(key_hash.alias("_wanted")).distinct())
        return rows.join(batch_hashes, key_hash == F.col("_wanted"), "left_semi")

    return Scope(apply_filters, dated_by, quarters)


def _build_pushdown_scope(batch: DataFrame, key: str, max_values: int) -> Scope | None:
    predicate = build_pushdown_filter(batch, key, max_values)
    return None if predicate is None else Scope(lambda rows: rows.filter(predicate))
