"""Business-day calendars, date filters and joins for daily tables."""

from bisect import bisect_right
from collections.abc import Collection, Iterable, Sequence
from datetime import date
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Maximum number of ranges in a date filter. Beyond this, ranges are merged across the shortest gaps.
_MAX_DATE_RANGES = 32
# Boundaries of the successive lookback windows in an as-of date search. The last is effectively unbounded.
_LOOKBACK_WINDOW_DAYS = (0, 7, 56, 448, 4_000_000)


def business_days(bounds_df: DataFrame) -> DataFrame:
    """Return the weekdays from ``first_day`` to ``last_day`` of a single-row DataFrame, including holidays."""
    dates_df = bounds_df.filter("first_day <= last_day").selectExpr(
        "explode(sequence(first_day, last_day)) AS date"
    )
    return dates_df.filter("weekday(date) < 5")


def business_days_between(
    spark: SparkSession, first_day: date, last_day: date
) -> DataFrame:
    """Return the weekdays between two dates, inclusive."""
    bounds_df = spark.sql(
        "SELECT :first AS first_day, :last AS last_day",
        {"first": first_day, "last": last_day},
    )
    return business_days(bounds_df)


def collect_epoch_days(df: DataFrame) -> list[int]:
    """Collect the distinct dates as sorted epoch days. The result size is bounded by the calendar."""
    return sorted(
        day for (day,) in df.select(F.unix_date("date")).dropna().distinct().collect()
    )


def to_epoch_day(day: date) -> int:
    """Convert a date to days since the Unix epoch."""
    return (day - date(1970, 1, 1)).days


def is_in_epoch_days(date_expr: str, epoch_days: Iterable[int]) -> Column:
    """Build a predicate that checks whether a date expression is one of the given epoch days."""
    dates_sql = ", ".join(f"date_from_unix_date({day})" for day in sorted(epoch_days))
    return F.expr(f"{date_expr} IN ({dates_sql})" if dates_sql else "false")


def date_range_filter(day_ranges: Iterable[tuple[int, int]]) -> Column:
    """Build a predicate on ``date`` that covers at least the given inclusive ranges of epoch days."""
    day_ranges = sorted(day_ranges)
    if not day_ranges:
        return F.lit(False)
    gaps, end = [], day_ranges[0][0]
    for first, last in day_ranges:
        if first > end:
            gaps.append((end, first))
        end = max(end, last + 1)
    edges = sorted(
        day
        for gap in nlargest(_MAX_DATE_RANGES - 1, gaps, lambda gap: gap[1] - gap[0])
        for day in gap
    )
    bounds = [
        F.date_from_unix_date(F.lit(day)) for day in (day_ranges[0][0], *edges, end)
    ]
    merged_ranges = zip(bounds[::2], bounds[1::2], strict=True)
    return reduce(
        or_,
        (
            (F.col("date") >= start) & (F.col("date") < stop)
            for start, stop in merged_ranges
        ),
    )


def find_as_of_days(df: DataFrame, epoch_days: Collection[int]) -> set[int]:
    """Find the latest ``date`` in ``df`` on or before each of the given epoch days, where one exists.

    Searches backward in growing windows whose predicates are pushed down to the scan. This usually reads only one week
    of data, but still finds a date across a gap of any length.
    """
    as_of_days, pending = set(), set(epoch_days)
    for min_lag, max_lag in pairwise(_LOOKBACK_WINDOW_DAYS):
        if not pending:
            break
        seen = collect_epoch_days(
            df.filter(
                date_range_filter((day - max_lag + 1, day - min_lag) for day in pending)
            )
        )
        latest_by_day = {
            day: seen[index - 1]
            for day in pending
            if (index := bisect_right(seen, day))
        }
        resolved = {day for day in latest_by_day if day - latest_by_day[day] < max_lag}
        as_of_days, pending = (
            as_of_days | set(map(latest_by_day.get, resolved)),
            pending - resolved,
        )
    return as_of_days


def filter_as_of_dates(df: DataFrame, epoch_days: Collection[int]) -> DataFrame:
    """Filter to the dates that a backward as-of join to the given epoch days would match."""
    return df.filter(is_in_epoch_days("date", find_as_of_days(df, epoch_days)))


def join_daily(
    df: DataFrame, daily_df: DataFrame, how: str = "inner", on: str = "date"
) -> DataFrame:
    """Broadcast-join a table that has at most one row per date.

    Such a table has under 40,000 rows per century regardless of data volume, so it is safe to broadcast.
    Shuffling ``df`` by date instead would send all tickers for a day to a single task.
    """
    return df.join(F.broadcast(daily_df), on, how)


def pivot_as_of(
    dates_df: DataFrame, readings_df: DataFrame, series: Sequence[str]
) -> DataFrame:
    """Pivot to one column per series, holding its latest value as of each date, even if that value is null.

    ``readings_df`` must have one row per ``series`` and ``date``, with a ``value`` column.
    """
    grid_df = dates_df.select(
        "date",
        F.explode(F.lit(list(series))).alias("series"),
        F.lit(True).alias("asked"),
    )
    values_df = readings_df.select(
        "date",
        "series",
        F.struct("value").alias("reading"),
        F.lit(False).alias("asked"),
    )
    as_of_window = (
        Window.partitionBy("series")
        .orderBy("date", "asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = (
        values_df.unionByName(grid_df, allowMissingColumns=True)
        .withColumn(
            "value", F.last("reading", ignorenulls=True).over(as_of_window)["value"]
        )
        .filter("asked")
    )
    pivot_columns = (
        F.max(F.when(F.col("series") == name, F.col("value"))).alias(name)
        for name in series
    )
    return filled_df.groupBy("date").agg(*pivot_columns)
