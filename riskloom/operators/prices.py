"""Build price history from overlapping downloads and run data quality checks on the stored bars."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import relative_change, whole_number
from riskloom.operators.calendar import join_daily
from riskloom.operators.indicators import clean_bars
from riskloom.operators.keyed import latest_per_key, filter_to_watchlist
from riskloom.operators.series import ticker_window
from riskloom.settings import TICKER_DATE_KEYS


def get_latest_downloads(downloads: DataFrame) -> DataFrame:
    """Return the latest download of each bar, even if it has missing values."""
    latest = latest_per_key(downloads.drop("adj_close"), TICKER_DATE_KEYS, "fetched_at")
    return clean_bars(latest).withColumn("volume", whole_number(F.col("volume")))


def downloads_between(
    downloads: DataFrame, watchlist: DataFrame, start: date, end: date
) -> DataFrame:
    """Filter downloads to watchlist tickers and bar dates in ``[start, end)``."""
    return filter_to_watchlist(
        downloads.filter((F.col("date") >= start) & (F.col("date") < end)), watchlist
    )


def find_stale_periods(
    written_ranges: DataFrame,
    watchlist: DataFrame,
    new_bars: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Return the tickers whose history for the period is stale, with the first stale date as ``stale_from``.

    ``written_ranges`` holds the ``start`` and ``end`` for which each ticker's history was written, and ``new_bars``
    the bars that have landed since. A history that only needs trailing dates removed is stale from ``end``.
    """
    in_period = new_bars.filter((F.col("date") >= start) & (F.col("date") < end))
    first_new_dates = in_period.groupBy("ticker").agg(
        F.min("date").alias("first_delivered")
    )
    tickers = (
        written_ranges.join(watchlist.select("ticker"), "ticker", "full")
        .distinct()
        .join(first_new_dates, "ticker", "left")
    )
    first_unwritten = F.when(
        F.isnull("start") | (F.col("start") > start), F.lit(start)
    ).when(
        (F.col("start") < start) | (F.col("end") != end),
        F.greatest(F.least("end", F.lit(end)), F.lit(start)),
    )
    return tickers.select(
        "ticker", F.least("first_delivered", first_unwritten).alias("stale_from")
    ).dropna()


def merge_bars(
    history: DataFrame, downloads: DataFrame, stored: DataFrame
) -> DataFrame:
    """Merge high, low and close per ticker and date, preferring history, then the latest download, then stored bars.

    All three sources are deduplicated in a single shuffle.
    """
    fetched_micros = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', fetched_at)"
    )
    sources = (
        (history, F.lit(2**62)),
        (downloads, fetched_micros),
        (stored, F.lit(-(2**62))),
    )
    ranked = [
        df.select(*TICKER_DATE_KEYS, "high", "low", "close", priority.alias("_rank"))
        for df, priority in sources
    ]
    return clean_bars(
        latest_per_key(
            ranked[0].union(ranked[1]).union(ranked[2]), TICKER_DATE_KEYS, "_rank"
        ).drop("_rank")
    )


def find_restatements(bars: DataFrame, downloads: DataFrame) -> DataFrame:
    """Find stored bars whose close is null or differs from a non-null close in the latest download."""
    stored = bars.select(*TICKER_DATE_KEYS, F.col("close").alias("stored_close"))
    latest = get_latest_downloads(downloads).select(
        *TICKER_DATE_KEYS, F.col("close").alias("latest_close"), "fetched_at"
    )
    changed = stored.join(latest, TICKER_DATE_KEYS).filter(
        "latest_close IS NOT NULL AND NOT latest_close <=> stored_close"
    )
    change = relative_change(F.col("latest_close"), F.col("stored_close")).alias(
        "relative_change"
    )
    return changed.select(
        *TICKER_DATE_KEYS, "stored_close", "latest_close", change, "fetched_at"
    )


def check_bar_quality(bars: DataFrame) -> DataFrame:
    """Count each ticker's bars with invalid prices and measure its longest run of identical closes."""
    close = F.col("close")
    bar_no = F.row_number().over(ticker_window())
    flagged = bars.withColumns(
        {"bar_no": bar_no, "repeats": close == F.lag(close).over(ticker_window())}
    )
    run_start = F.max(F.when(F.expr("repeats IS NOT TRUE"), F.col("bar_no"))).over(
        ticker_window()
    )
    with_runs = flagged.withColumn(
        "run", F.when(close.isNotNull(), F.col("bar_no") - run_start + 1).otherwise(0)
    )
    return with_runs.groupBy("ticker").agg(
        F.count("*").alias("num_bars"),
        F.count_if(close.isNull()).alias("missing_closes"),
        F.count_if(close <= 0).alias("nonpositive_closes"),
        F.count_if(F.col("high") < F.col("low")).alias("inverted_ranges"),
        F.count_if((close > F.col("high")) | (close < F.col("low"))).alias(
            "closes_outside_range"
        ),
        F.max("run").alias("longest_flat_run"),
    )


def find_trading_gaps(bars: DataFrame) -> DataFrame:
    """Find missing trading days between a ticker's consecutive bars. A trading day is a weekday with any bar."""
    # These unpartitioned windows are safe because their input has only one row per date.
    date_window = Window.orderBy("date")
    earlier_dates = date_window.rowsBetween(Window.unboundedPreceding, -1)
    later_dates = Window.orderBy(F.desc("date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    trading_day = F.when(F.weekday("date") < 5, F.col("date"))
    dates = bars.select("date").distinct()
    gap_starts = dates.select(
        F.col("date").alias("previous"),
        F.min(trading_day).over(later_dates).alias("gap_start"),
        F.count(trading_day).over(date_window).alias("days_up_to_previous"),
    )
    gap_ends = dates.select(
        "date",
        F.max(trading_day).over(earlier_dates).alias("gap_end"),
        F.count(trading_day).over(earlier_dates).alias("days_before"),
    )
    date_pairs = bars.select(
        *TICKER_DATE_KEYS, F.lag("date").over(ticker_window()).alias("previous")
    )
    gaps = join_daily(
        join_daily(date_pairs.filter("datediff(date, previous) > 1"), gap_ends),
        gap_starts,
        on="previous",
    )
    missing_days = (
        (F.col("days_before") - F.col("days_up_to_previous"))
        .cast("int")
        .alias("missing_days")
    )
    return gaps.select("ticker", "gap_start", "gap_end", missing_days).filter(
        "missing_days > 0"
    )
