"""Incremental indicator computation that avoids rereading a ticker's full history.

A ticker's state consists of its latest indicator row, its EMA values and its most recent bars. Bars dated after that
row are computed from the state alone. Only tickers with late-arriving bars are recomputed from their full history.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.indicators import INDICATOR_COLUMNS, with_indicators
from riskloom.operators.keyed import filter_to_watchlist
from riskloom.operators.scopes import Scope, touched_by
from riskloom.operators.series import ticker_window
from riskloom.session import materialize
from riskloom.settings import TICKER_DATE_KEYS

_BAR_COLUMNS = ("date", "high", "low", "close")
_EMA_STATE_COLUMNS = (
    "mean_rise",
    "mean_fall",
    "fast_mean",
    "slow_mean",
    "macd_signal",
    "atr",
)
# Rolling windows look back 20 rows. The EMAs need 34 non-null closes to warm up; until then the state retains every bar.
_WINDOW_ROWS, _WARM_UP_CLOSES = 20, 34


def build_resumed_series(
    new_bars: DataFrame, states: DataFrame, history: Callable[[Scope], DataFrame]
) -> DataFrame:
    """Build the input to ``advance`` for the tickers that have new bars.

    ``history`` returns all cleaned bars in a scope, including the new ones. It is only called if a bar arrives late.
    """
    new_bars = new_bars.select("ticker", *_BAR_COLUMNS)
    states = materialize(
        states.join(
            new_bars.groupBy("ticker").agg(F.min("date").alias("first_new")), "ticker"
        )
    )
    is_late = F.col("first_new") <= F.col("date")

    lookback = states.filter(~is_late).withColumn(
        "forgotten", F.col("num_bars") - F.size("recent")
    )
    seed_cols = (
        F.when(F.col("bar.date") == F.col("date"), F.col(name)).alias(f"seed_{name}")
        for name in _EMA_STATE_COLUMNS
    )
    lookback = lookback.withColumns(
        {
            name: F.when(F.col("forgotten") > 0, F.col(name))
            for name in _EMA_STATE_COLUMNS
        }
    )
    lookback = lookback.withColumn("bar", F.explode("recent")).select(
        "ticker", "bar.*", "forgotten", *seed_cols
    )

    late_tickers = states.filter(is_late).select("ticker")
    if not late_tickers.isEmpty():
        full_history = filter_to_watchlist(
            history(touched_by(late_tickers, ["ticker"])), late_tickers
        ).select(*new_bars.columns)
        new_bars = new_bars.join(late_tickers, "ticker", "left_anti").union(
            full_history
        )
    return lookback.unionByName(new_bars, allowMissingColumns=True)


def advance(series: DataFrame) -> DataFrame:
    """Compute indicators for complete series of cleaned bars, or for the output of ``build_resumed_series``.

    Each ticker's last row is its new state, and is the only row where ``recent`` is not null.
    """
    state_cols = [
        name
        for name in series.columns
        if name == "forgotten" or name.startswith("seed_")
    ]
    series = series.select(
        "ticker",
        *_BAR_COLUMNS,
        *(state_cols or [F.lit(None).cast("long").alias("forgotten")]),
    )

    full_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(ticker_window())
    num_closes = F.count("close").over(full_window)
    rows_after = F.count("*").over(full_window) - row_number
    closes_after = num_closes - F.count("close").over(ticker_window())
    # Returns use the previous non-null close, which can be any number of rows back.
    in_lookback = (rows_after < _WINDOW_ROWS) | (
        F.isnotnull("close") & (closes_after <= _WINDOW_ROWS)
    )
    num_evicted = F.zeroifnull(F.max("forgotten").over(full_window))
    flagged = series.withColumns(
        {
            "num_bars": row_number + num_evicted,
            "_kept": F.when(
                in_lookback | ((num_evicted == 0) & (num_closes < _WARM_UP_CLOSES)),
                F.struct(*_BAR_COLUMNS),
            ),
            "_last": rows_after == 0,
        }
    )
    flagged = flagged.withColumn(
        "recent", F.when(F.col("_last"), F.collect_list("_kept").over(full_window))
    )
    indicators = with_indicators(
        flagged.drop("_kept", "_last"), with_state=True
    ).filter("forgotten IS NULL")
    return indicators.selectExpr(
        *TICKER_DATE_KEYS,
        "num_bars",
        *dict.fromkeys(INDICATOR_COLUMNS + _EMA_STATE_COLUMNS),
        "recent",
    )


def extract_states(indicators: DataFrame) -> DataFrame:
    """Return each ticker's state row from the output of ``advance``."""
    return indicators.filter("recent IS NOT NULL")
