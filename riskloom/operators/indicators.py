"""Technical indicators over daily bars. Window lengths are in rows per ticker, not calendar days.

All indicators share one shuffle by ticker: window functions run first and the series pass reuses their sort order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.finance import true_range
from riskloom.functions.numeric import finite, relative_change
from riskloom.operators import recurrences
from riskloom.operators.series import ticker_window, with_steps
from riskloom.settings import TICKER_DATE_KEYS

INDICATOR_COLUMNS = (
    "rsi_14",
    "macd",
    "macd_signal",
    "macd_diff",
    "bb_high",
    "bb_mid",
    "bb_low",
    "bb_position",
    "atr",
    "volatility_20d",
    "returns_1d",
    "returns_5d",
)
PRICE_COLUMNS = ("open", "high", "low", "close")

# Signal name -> (indicator column, threshold, crossing direction: 1 for upward, -1 for downward).
SIGNALS = {
    "overbought": ("rsi_14", 70, 1),
    "oversold": ("rsi_14", 30, -1),
    "macd_bullish": ("macd_diff", 0, 1),
    "macd_bearish": ("macd_diff", 0, -1),
    "above_band": ("bb_position", 1, 1),
    "below_band": ("bb_position", 0, -1),
}


def clean_bars(bars: DataFrame) -> DataFrame:
    """Drop bars with a null ticker or date, and replace non-finite prices with null.

    The other functions in this module expect cleaned bars, one per ticker and date.
    """
    finite_prices = {
        name: finite(name) for name in PRICE_COLUMNS if name in bars.columns
    }
    return bars.filter("ticker IS NOT NULL AND date IS NOT NULL").withColumns(
        finite_prices
    )


def price_series(bars: DataFrame) -> DataFrame:
    """Return prices and volume with ``bar_no``, the row number of each bar within its ticker."""
    return bars.select(
        *TICKER_DATE_KEYS,
        F.row_number().over(ticker_window()).alias("bar_no"),
        *PRICE_COLUMNS,
        "volume",
    )


def with_returns(bars: DataFrame, periods: Sequence[int] = (1,)) -> DataFrame:
    """Add ``returns_<n>d``, the relative change in the close over n rows. Missing closes are forward-filled."""

    def forward_fill_close(offset: int):
        window = ticker_window().rowsBetween(Window.unboundedPreceding, -offset)
        return F.last("close", ignorenulls=True).over(window)

    current_close = forward_fill_close(0)
    return bars.withColumns(
        {
            f"returns_{n}d": relative_change(current_close, forward_fill_close(n))
            for n in periods
        }
    )


def with_volatility(returns_df: DataFrame, period: int = 20) -> DataFrame:
    """Add ``volatility_<period>d``, the sample standard deviation of ``returns_1d`` over a full rolling window."""
    window = ticker_window().rowsBetween(1 - period, 0)
    volatility = F.when(
        F.count("returns_1d").over(window) == period,
        F.stddev_samp("returns_1d").over(window),
    )
    return returns_df.withColumn(f"volatility_{period}d", volatility)


def with_bollinger_bands(
    bars: DataFrame, period: int = 20, num_std: float = 2.0
) -> DataFrame:
    """Add Bollinger Bands over a full rolling window of closes, and the close's relative position between them."""
    window = ticker_window().rowsBetween(1 - period, 0)
    moving_avg = F.when(
        F.count("close").over(window) == period, F.avg("close").over(window)
    )
    stats_df = bars.withColumns(
        {"bb_mid": moving_avg, "_reach": F.stddev_pop("close").over(window) * num_std}
    )
    upper = F.col("bb_mid") + F.col("_reach")
    lower = F.col("bb_mid") - F.col("_reach")
    bands = {
        "bb_high": upper,
        "bb_low": lower,
        "bb_position": F.try_divide(F.col("close") - lower, upper - lower),
    }
    return stats_df.withColumns(bands).drop("_reach")


def with_daily_moves(bars: DataFrame) -> DataFrame:
    """Replace ``high`` and ``low`` with ``change`` and ``true_range``, the inputs to the smoothed indicators."""
    previous_close = F.lag("close").over(ticker_window())
    move_columns = {
        "change": F.coalesce(F.col("close") - previous_close, F.lit(0.0)),
        "true_range": true_range(F.col("high"), F.col("low"), previous_close),
    }
    return bars.withColumns(move_columns).drop("high", "low")


def with_window_indicators(bars: DataFrame) -> DataFrame:
    """Add returns, daily moves, Bollinger Bands and volatility."""
    return with_volatility(
        with_bollinger_bands(with_daily_moves(with_returns(bars, (1, 5))))
    )


def with_smoothed_indicators(
    moves_df: DataFrame, with_state: bool = False
) -> DataFrame:
    """Add RSI, MACD and ATR. Values are never null after the warm-up period."""
    return with_steps(
        moves_df,
        recurrences.rsi(),
        recurrences.macd(),
        recurrences.atr(),
        with_state=with_state,
    )


def with_indicators(bars: DataFrame, with_state: bool = False) -> DataFrame:
    """Replace ``high`` and ``low`` with the twelve indicators and the daily moves."""
    indicators_df = with_smoothed_indicators(with_window_indicators(bars), with_state)
    return indicators_df.withColumns(
        {name: F.expr(f"nanvl({name}, NULL)") for name in INDICATOR_COLUMNS}
    )


def technical_indicators(bars: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the key columns, the ``keep`` columns and the twelve indicators for each bar."""
    input_df = bars.select(
        *dict.fromkeys([*TICKER_DATE_KEYS, "high", "low", "close", *keep])
    )
    return with_indicators(input_df).selectExpr(
        *TICKER_DATE_KEYS, *keep, *INDICATOR_COLUMNS
    )


def recompute_stale_indicators(bars: DataFrame, atr_period: int = 14) -> DataFrame:
    """Recompute the indicator rows that are added or invalidated by bars flagged ``is_new``.

    A ticker's rows are stale from its earliest new bar onward. All of its rows are stale when the new bars
    make the series long enough to compute ATR for the first time.
    """
    affected_df = bars.join(
        bars.filter("is_new").select("ticker"), "ticker", "left_semi"
    )
    window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reached_atr_period = (F.count("*").over(window) >= atr_period) & (
        F.count_if(~F.col("is_new")).over(window) < atr_period
    )
    flagged_df = affected_df.withColumn(
        "_stale", F.bool_or("is_new").over(ticker_window()) | reached_atr_period
    )
    return (
        technical_indicators(flagged_df, keep=["is_new", "_stale"])
        .filter("_stale")
        .drop("_stale")
    )


def period_sweep(bars: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Compute RSI and ATR for multiple periods in a single pass over the bars."""
    moves_df = with_daily_moves(
        bars.select(*TICKER_DATE_KEYS, "high", "low", "close")
    ).drop("close")
    steps = [
        step
        for n in periods
        for step in (recurrences.rsi(n), recurrences.atr(n, f"atr_{n}"))
    ]
    stack_args = ", ".join(f"{n}, rsi_{n}, atr_{n}" for n in periods)
    stack_expr = f"stack({len(periods)}, {stack_args}) AS (period, rsi, atr)"
    return with_steps(moves_df, *steps).selectExpr(*TICKER_DATE_KEYS, stack_expr)


def trailing_stop(bars: DataFrame, atr_multiplier: float = 2.0) -> DataFrame:
    """Compute a trailing stop-loss ``atr_multiplier`` ATRs below the close, and flag the days it is triggered."""
    moves_df = with_daily_moves(
        bars.select(*TICKER_DATE_KEYS, "high", "low", "close")
    ).drop("change")
    stops_df = with_steps(
        moves_df, recurrences.atr(), recurrences.trailing_stop(atr_multiplier)
    )
    return stops_df.filter("stop_level IS NOT NULL").select(
        *TICKER_DATE_KEYS, "close", "stop_level", "stopped_out", "leg"
    )


def detect_signals(indicators_df: DataFrame) -> DataFrame:
    """Return one row per signal and day on which the indicator crosses its threshold relative to the previous row."""
    signal_columns = sorted({column for column, _, _ in SIGNALS.values()})
    lagged_df = indicators_df.withColumns(
        {
            f"_previous_{name}": F.lag(name).over(ticker_window())
            for name in signal_columns
        }
    )

    def detect_crossing(signal: str, column: str, threshold: float, direction: int):
        is_breached, was_breached = (
            (F.col(name) - threshold) * direction > recurrences.TOLERANCE
            for name in (column, f"_previous_{column}")
        )
        return F.when(
            is_breached & ~was_breached,
            F.struct(
                F.lit(signal).alias("signal"), F.col(column).alias("indicator_value")
            ),
        )

    crossings = F.array(
        *(detect_crossing(signal, *rule) for signal, rule in SIGNALS.items())
    )
    return lagged_df.select(*TICKER_DATE_KEYS, F.inline(crossings)).filter(
        "signal IS NOT NULL"
    )


def summarize_indicators(indicators_df: DataFrame) -> DataFrame:
    """Return the row count and rounded means per ticker, sorted by ticker. The ``atr`` mean includes warm-up zeros."""
    summary_df = indicators_df.groupBy("ticker").agg(
        F.count("*").alias("num_records"),
        F.round(F.avg("rsi_14"), 2).alias("avg_rsi"),
        F.round(F.avg("volatility_20d"), 4).alias("avg_vol"),
        F.round(F.avg("atr"), 2).alias("avg_atr"),
        F.round(F.avg("returns_1d"), 4).alias("avg_return"),
    )
    return summary_df.orderBy("ticker")


def run_stats(bars: DataFrame, watchlist_df: DataFrame) -> DataFrame:
    """Count the watchlist tickers and bars covered by an indicator run, and list the tickers with no bars."""
    bar_counts_df = watchlist_df.select("ticker").join(
        bars.groupBy("ticker").count(), "ticker", "left"
    )
    return bar_counts_df.agg(
        F.count("count").alias("total_processed"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("total_stored"),
        F.sort_array(
            F.collect_list(F.when(F.col("count").isNull(), F.col("ticker")))
        ).alias("failed"),
    )
