"""Jobs for daily price bars: technical indicators, history backfills and data quality checks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import indicators, prices
from riskloom.operators.keyed import filter_to_watchlist
from riskloom.operators.scopes import Scope
from riskloom.plans import layers, silver
from riskloom.session import materialize
from riskloom.settings import DEFAULT_RUN_DATE
from riskloom.sources import schemas
from riskloom.sources.deliveries import Delivery
from riskloom.sources.history import (
    LONG_PRICE_HISTORY,
    SHORT_PRICE_HISTORY,
    TickerHistory,
)
from riskloom.sources.warehouse import Warehouse


def technical_indicators(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Insert twelve indicators per stored bar into the silver table and return it. Existing rows are not updated.

    A run over all tickers is incremental: it reads only the bars added since the last run, plus the history of tickers
    with late-arriving bars.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    table = warehouse.table(schemas.INDICATORS)
    if tickers is None:
        silver.update_indicators(warehouse)
    else:
        ticker_scope = Scope(lambda df: df.filter(F.col("ticker").isin(*tickers)))
        table.insert(
            indicators.technical_indicators(ticker_scope(layers.load_bars(warehouse))),
            ticker_scope,
        )
    return table.read()


def price_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Return the row-numbered price series of each watchlist ticker."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return indicators.price_series(
        filter_to_watchlist(
            layers.load_bars(warehouse), layers.load_watchlist(warehouse, tickers)
        )
    )


def indicator_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each ticker's row count and mean RSI, volatility, ATR and return."""
    return indicators.summarize_indicators(
        silver.load_indicators(Warehouse(spark, data_dir, out_dir))
    )


def indicator_run_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Report statistics for an indicator run over the watchlist: tickers and rows covered, and tickers without data."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return indicators.run_stats(
        layers.load_bars(warehouse), layers.load_watchlist(warehouse, tickers)
    )


def indicator_signals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the days on which a ticker becomes overbought or oversold, changes trend or breaks out of its bands."""
    return indicators.detect_signals(
        silver.load_indicators(Warehouse(spark, data_dir, out_dir))
    )


def indicator_period_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    periods: Sequence[int] = (7, 14, 28),
) -> DataFrame:
    """Compute RSI and ATR for several lookback periods to compare settings."""
    return indicators.period_sweep(
        layers.load_bars(Warehouse(spark, data_dir, out_dir)), periods
    )


def atr_trailing_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    multiple: float = 2.0,
) -> DataFrame:
    """Compute a stop-loss that trails each ticker's close by a multiple of ATR, and flag when it is triggered."""
    return indicators.trailing_stop(
        layers.load_bars(Warehouse(spark, data_dir, out_dir)), multiple
    )


def backfill_five_years(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Backfill five years of watchlist bars into the CSV history used by the training set, and return the history.

    If ``tickers`` is given, only their rows are overwritten.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    return _backfill(
        warehouse,
        LONG_PRICE_HISTORY,
        run_date - layers.LONG_HISTORY_PERIOD,
        run_date,
        tickers,
    )


def backfill_six_months(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date | None = None,
    end: date = DEFAULT_RUN_DATE,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Backfill a short CSV history (180 days by default) without opening prices, and return the history.

    If ``tickers`` is given, only their rows are overwritten.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    return _backfill(
        warehouse,
        SHORT_PRICE_HISTORY,
        start or end - layers.SHORT_HISTORY_PERIOD,
        end,
        tickers,
    )


def bar_gaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find ranges of consecutive missing trading days within each ticker's series."""
    return prices.find_trading_gaps(
        layers.load_bars(Warehouse(spark, data_dir, out_dir))
    )


def bar_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each ticker's missing, invalid and stale prices, which distort its indicators and labels."""
    return prices.check_bar_quality(
        layers.load_bars(Warehouse(spark, data_dir, out_dir))
    )


def price_restatements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List price corrections in the latest downloads that were not applied because ingestion keeps the first record."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return prices.find_restatements(
        layers.load_bars(warehouse), warehouse.landed(schemas.PRICE_DOWNLOADS)
    )


def update_history(
    warehouse: Warehouse, history: TickerHistory, start: date, end: date
) -> None:
    """Incrementally update a price history for new download files and changes to the watchlist or date range.

    For each ticker, stored bars before the earliest affected date are retained and the rest are reloaded from the
    downloads. Unaffected tickers are not rewritten.
    """
    delivery = Delivery.pending(warehouse, schemas.PRICE_DOWNLOADS, history.name)
    if not history.is_whole(warehouse) and history.periods(warehouse).isEmpty():
        _backfill(warehouse, history, start, end, None)
    else:
        watchlist = layers.load_watchlist(warehouse)
        stale_df = materialize(
            prices.find_stale_periods(
                history.periods(warehouse), watchlist, delivery.rows(), start, end
            )
        )
        if min_stale_date := stale_df.agg(F.min("stale_from")).first()[0]:
            is_stale = F.col("date") >= F.col("stale_from")
            retained_df = history.stored(warehouse, stale_df).filter(
                (F.col("date") >= start) & ~is_stale
            )
            reloaded_df = (
                layers.load_downloaded_history(warehouse, stale_df, min_stale_date, end)
                .join(stale_df, "ticker")
                .filter(is_stale)
            )
            history.replace(
                warehouse,
                retained_df.union(reloaded_df.select(*retained_df.columns)),
                stale_df,
                start,
                end,
            )
    delivery.acknowledge()


def _backfill(
    warehouse: Warehouse,
    history: TickerHistory,
    start: date,
    end: date,
    tickers: Sequence[str] | None,
) -> DataFrame:
    watchlist = layers.load_watchlist(warehouse, tickers)
    bars = layers.load_downloaded_history(warehouse, watchlist, start, end)
    history.replace(warehouse, bars, watchlist, start, end, whole=tickers is None)
    return history.stored(warehouse)
