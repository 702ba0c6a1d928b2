"""Ingestion lag metrics for the first arrival of each article and bar."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.keyed import first_per_key
from riskloom.operators.messages import (
    ARRIVAL_ORDER,
    MESSAGE_KEY_COLUMNS,
    Route,
    arrival_hour,
    get_valid_rows,
)
from riskloom.operators.ordering import with_row_number
from riskloom.session import materialize

_TOPIC_HOUR = ["topic", "hour_start"]
_LAG_AGGREGATES = {"min": F.min, "mean": F.avg, "max": F.max}


def compute_message_lags(validated_df: DataFrame, route: Route) -> DataFrame:
    """Return a route's distinct valid messages with their keys and ``lag``, the seconds from event time to arrival."""
    lag_micros = F.expr(
        f"timestampdiff(MICROSECOND, CAST({route.event_time} AS timestamp_ntz), arrived_at)"
    )
    lags_df = get_valid_rows(validated_df, route).select(
        *MESSAGE_KEY_COLUMNS,
        "arrived_at",
        *route.table.keys,
        (lag_micros / 1e6).alias("lag"),
    )
    return materialize(lags_df.distinct())


def get_first_arrivals(
    lags_df: DataFrame, route: Route, stored_df: DataFrame
) -> DataFrame:
    """Return the earliest message in ``lags_df`` for each key that is not already stored."""
    keys = list(route.table.keys)
    return (
        first_per_key(lags_df, keys, *ARRIVAL_ORDER)
        .join(stored_df, keys, "left_anti")
        .select(*lags_df.columns)
    )


def compute_hourly_lag_stats(
    lags_df: DataFrame, first_arrivals_df: DataFrame
) -> DataFrame:
    """Compute message counts, first-arrival counts and exact first-arrival lag statistics per topic and hour.

    Percentiles are read from one range-partitioned sort of all lags, so a busy hour is never collected into one task.
    """
    first_arrivals_df = materialize(
        first_arrivals_df.select(*MESSAGE_KEY_COLUMNS, arrival_hour(), "lag")
    )
    ranked_df = with_row_number(
        first_arrivals_df.filter("lag IS NOT NULL"),
        [*_TOPIC_HOUR, "lag", "partition_no", "offset_no"],
    )
    lag_stats_df = ranked_df.groupBy(*_TOPIC_HOUR).agg(
        F.min("position").alias("start"),
        F.count("*").alias("num_lags"),
        *(
            agg_func("lag").alias(f"{name}_lag_seconds")
            for name, agg_func in _LAG_AGGREGATES.items()
        ),
    )
    for percentile in (50, 95):
        candidates_df = ranked_df.select(
            "position", F.col("lag").alias(f"p{percentile}_lag_seconds")
        )
        percentile_position = F.expr(f"start + (num_lags * {percentile} - 1) DIV 100")
        lag_stats_df = lag_stats_df.withColumn("position", percentile_position).join(
            candidates_df, "position"
        )

    hourly_df = lags_df.groupBy("topic", arrival_hour()).agg(
        F.count("*").alias("messages")
    )
    for metrics_df in (
        first_arrivals_df.groupBy(*_TOPIC_HOUR).agg(
            F.count("*").alias("first_arrivals")
        ),
        lag_stats_df,
    ):
        hourly_df = hourly_df.join(metrics_df, _TOPIC_HOUR, "left")
    count_columns = ["messages", "first_arrivals", "num_lags"]
    lag_columns = (
        f"{name}_lag_seconds" for name in ("min", "mean", "p50", "p95", "max")
    )
    return hourly_df.fillna(0, count_columns).select(
        *_TOPIC_HOUR, *count_columns, *lag_columns
    )
