"""Key-based row selection, deduplication, merging and ID assignment."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.settings import TASK_ROWS_CONF

_ID_BUCKETS = 65_536
# Size each salt bucket of a hot key to a fraction of a task, since several may hash to the same partition.
_SALTS_PER_TASK = 4


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row by ``order`` for each key. ``order`` must not be null."""
    return _select_row_per_key(rows, keys, order, F.min_by)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the latest row by ``order`` for each key. ``order`` must not be null."""
    return _select_row_per_key(rows, keys, order, F.max_by)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable,
) -> DataFrame:
    # Use an aggregate instead of a window so that a hot key is reduced to one row per task before the shuffle.
    value_columns = [name for name in rows.columns if name not in keys]
    grouped = rows.groupBy(*keys)
    if len(order) == 1:
        # Every column makes the same comparisons, so all values come from one row; flat buffers allow hash aggregation.
        return grouped.agg(
            *(agg_func(name, order[0]).alias(name) for name in value_columns)
        ).select(*rows.columns)
    selected_df = grouped.agg(
        agg_func(F.struct(*value_columns), F.struct(*order)).alias("_row")
    )
    return selected_df.select(*keys, "_row.*").select(*rows.columns)


def all_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    *order: Column | str,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Return all distinct rows tied for the latest ``order`` value of each key. ``order`` must not be null.

    The latest values come from a partial aggregate over only the key and order columns. Input too large for one task
    is repartitioned by row count, with hot keys salted, then filtered and deduplicated within those partitions.

    ``lookup`` must have one row per key and is inner-joined to the per-key latest values, because joining it afterwards
    would shuffle all rows again. That join's partition count is based on the size of the lookup.
    """
    keys, input_df, num_tasks = (
        list(keys),
        rows.withColumn("_place", F.struct(*order)),
        _estimate_num_tasks(rows),
    )
    join_keys = [*keys, "_place"]
    # Hash aggregation doesn't support max over a struct, so first reduce the rows to their few distinct order values.
    counts_df = input_df.groupBy(*join_keys).count()
    latest_df = (
        counts_df.groupBy(*keys)
        .agg(F.max(F.struct("_place", "count")).alias("_last"))
        .select(*keys, "_last.*")
    )
    if lookup is not None:
        if (num_lookup_tasks := _estimate_num_tasks(lookup)) > 1:
            latest_df, lookup = (
                df.repartition(num_lookup_tasks, *keys) for df in (latest_df, lookup)
            )
        latest_df = latest_df.join(lookup, keys)
    lookup_columns = [
        name for name in latest_df.columns if name not in (*input_df.columns, "count")
    ]
    if num_tasks > 1:
        replicated_df = latest_df.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), _salt_count(counts_df) - 1))
        )
        salted_dfs, join_keys = (
            _with_salt(input_df, counts_df, join_keys),
            replicated_df,
        ), [*join_keys, "_lane"]
        input_df, latest_df = (
            df.repartition(num_tasks, *join_keys) for df in salted_dfs
        )
    return (
        input_df.join(latest_df.drop("count"), join_keys)
        .distinct()
        .select(*rows.columns, *lookup_columns)
    )


def deduplicate_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop exact duplicates in partitions of bounded size. Rows are co-located by key, except for salted hot keys."""
    if (num_tasks := _estimate_num_tasks(rows)) <= 1:
        return rows.distinct()
    salted_df = _with_salt(rows, rows.groupBy(*keys).count(), keys)
    return salted_df.repartition(num_tasks, *keys, "_lane").distinct().drop("_lane")


def _estimate_num_tasks(rows: DataFrame) -> int:
    """Estimate the task count from the row count. Shuffle size is unreliable because rows can be highly compressed."""
    spark = rows.sparkSession
    min_tasks = math.ceil(rows.count() / int(spark.conf.get(*TASK_ROWS_CONF)))
    return (
        min_tasks
        if min_tasks <= 1
        else max(min_tasks, spark.sparkContext.defaultParallelism)
    )


def _salt_count(counts_df: DataFrame) -> Column:
    return F.ceil(
        F.col("count")
        * _SALTS_PER_TASK
        / int(counts_df.sparkSession.conf.get(*TASK_ROWS_CONF))
    )


def _with_salt(rows: DataFrame, counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the salt column ``_lane`` to split keys with a large ``count`` in ``counts_df``. Identical rows share a salt.

    There are at most a few hot keys per task's worth of rows, so they are broadcast.
    """
    hot_keys_df = counts_df.select(
        *keys, _salt_count(counts_df).alias("_lanes")
    ).filter("_lanes > 1")
    salt = F.when(
        F.isnotnull("_lanes"), F.pmod(F.xxhash64(*rows.columns), F.col("_lanes"))
    ).otherwise(0)
    return rows.join(F.broadcast(hot_keys_df), list(keys), "left").select(
        *rows.columns, salt.alias("_lane")
    )


def merge_preferring_history(
    history_df: DataFrame, computed_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge to one row per key, preferring the entire row from ``history_df``. ``origin`` records the source."""
    combined_df = history_df.withColumn("_rank", F.lit(0)).unionByName(
        computed_df.withColumn("_rank", F.lit(1)), allowMissingColumns=True
    )
    origin = F.when(F.col("_rank") == 0, "history").otherwise("silver").alias("origin")
    value_columns = [
        name for name in combined_df.columns if name not in (*keys, "_rank")
    ]
    return first_per_key(combined_df, keys, "_rank").select(
        *keys, origin, *value_columns
    )


def get_max_id(rows: DataFrame) -> int:
    """Return the maximum ``id``, floored at 0. New rows get higher IDs, so it also serves as a high-water mark."""
    return max(rows.agg(F.max("id")).first()[0] or 0, 0)


def with_new_ids(rows: DataFrame, keys: Sequence[str], above: int) -> DataFrame:
    """Assign each row a unique ``id`` greater than ``above``. Rows must have distinct keys.

    A key hash would collide across billions of rows, and a global sequence requires a single task. Instead, each
    hash bucket is numbered independently and the sequences are interleaved, which is also stable under task retries.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_ID_BUCKETS))
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("long") - 1
    )
    return rows.withColumn("id", index_in_bucket * _ID_BUCKETS + bucket + (above + 1))


def repartition_for_compute(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition across all shuffle partitions before work that is compute-heavy relative to its input size.

    The partition count is explicit because adaptive query execution would otherwise coalesce partitions by size.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def filter_to_watchlist(rows: DataFrame, watchlist_df: DataFrame) -> DataFrame:
    """Filter to tickers on the watchlist. The watchlist can grow, so broadcasting is left to the planner."""
    return rows.join(watchlist_df.select("ticker"), "ticker", "left_semi")
