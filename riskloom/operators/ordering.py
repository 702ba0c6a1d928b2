"""Ranking, row numbering and null filling that avoid shuffling a whole table or a hot key into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import materialize

_NUM_SALTS = 1024


def top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, name: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in the leading column ``name``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(name), "*"
    )


def top_n_per_group(
    df: DataFrame,
    group_by: str,
    order_by: Sequence[Column | str],
    n: int,
    spread_by: str,
) -> DataFrame:
    """Return each group's top ``n`` rows with their ``position`` and the group's row count as ``total``.

    Groups are salted by a hash of ``spread_by`` and reduced to the top ``n`` per salt first, so a skewed
    group reaches the final ranking with a bounded number of rows.
    """
    salted_window = Window.partitionBy(
        group_by, F.pmod(F.xxhash64(spread_by), F.lit(_NUM_SALTS))
    )
    candidates = df.withColumns(
        {
            "_rank": F.row_number().over(salted_window.orderBy(*order_by)),
            "_size": F.count("*").over(salted_window),
        }
    ).filter(F.col("_rank") <= n)
    group_window = Window.partitionBy(group_by)
    ranked = candidates.withColumns(
        {
            "position": F.row_number().over(group_window.orderBy(*order_by)),
            "total": F.sum(F.when(F.col("_rank") == 1, F.col("_size"))).over(
                group_window
            ),
        }
    )
    return ranked.filter(F.col("position") <= n).drop("_rank", "_size")


def with_row_number(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global row number, starting at 1, as the leading column ``position``. ``order_by`` must have no ties."""
    partitioned = _range_partition(df, order_by)
    partition_stats = partitioned.groupBy("_block").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last")
    )
    offsets = partition_stats.selectExpr(
        "_block", "sum(size) OVER (ORDER BY _block) - last AS _shift"
    )
    return partitioned.join(F.broadcast(offsets), "_block").selectExpr(
        "_serial + _shift AS position", *df.columns
    )


def fill_forward(
    df: DataFrame,
    columns: Sequence[str],
    group_by: str = "ticker",
    order_by: str = "date",
) -> DataFrame:
    """Forward-fill nulls with the last non-null value in the same group."""
    window_spec = (
        f"(PARTITION BY {group_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    )
    fill_exprs = {
        name: f"last({name}, true) OVER {window_spec} AS {name}" for name in columns
    }
    return df.selectExpr(*(fill_exprs.get(name, name) for name in df.columns))


def fill_forward_backward(
    df: DataFrame, order_by: Sequence[Column | str], columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls across the whole table, then backfill any leading nulls.

    Each range partition is filled independently, and its leading nulls are then filled from the other
    partitions. All ``columns`` must have the same data type.
    """
    partitioned = _range_partition(df, order_by)
    unpivoted = partitioned.unpivot(
        ["_block", "_serial"], list(columns), "column", "value"
    )
    non_null_serial = F.when(F.isnotnull("value"), F.col("_serial"))
    boundary_values = unpivoted.groupBy("_block", "column").agg(
        F.min_by("value", non_null_serial).alias("head"),
        F.max_by("value", non_null_serial).alias("tail"),
    )
    window = Window.partitionBy("column").orderBy("_block")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fallback = F.coalesce(
        F.last("tail", True).over(preceding_window),
        F.first("head", True).over(full_window),
    )
    pivoted = (
        boundary_values.withColumn("value", fallback)
        .groupBy("_block")
        .pivot("column", list(columns))
    )
    fallback_values = pivoted.agg(F.max("value")).select(
        "_block", F.struct(*columns).alias("_inherited")
    )

    joined = fill_forward(partitioned, columns, "_block", "_serial").join(
        F.broadcast(fallback_values), "_block"
    )
    fill_exprs = {
        name: f"coalesce({name}, _inherited.{name}) AS {name}" for name in columns
    }
    return joined.selectExpr(*(fill_exprs.get(name, name) for name in df.columns))


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort, adding the partition ID as ``_block`` and consecutive IDs within it as ``_serial``.

    There is one block per shuffle partition, so a per-block summary is small enough to window in one task
    and to broadcast. Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        partitioned.withColumns(
            {
                "_block": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
