"""Loaders for inputs shared across jobs.

Historical data is read from the warehouse where jobs have already written it. The remainder is derived from the landed
tables within the caller's query plan, so every report can also run standalone.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators import indicators, macro, panel, prices, sentiment
from riskloom.operators.keyed import merge_preferring_history
from riskloom.plans.silver import (
    load_indicators,
    load_macro_features,
    load_option_features,
    MARKET_SCOPE,
)
from riskloom.session import materialize
from riskloom.settings import TICKER_DATE_KEYS
from riskloom.sources import schemas
from riskloom.sources.history import LONG_PRICE_HISTORY, read_numbered_lines
from riskloom.sources.warehouse import Warehouse

LONG_HISTORY_PERIOD = timedelta(days=1825)
SHORT_HISTORY_PERIOD = timedelta(days=180)


def load_watchlist(
    warehouse: Warehouse, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Return the given tickers as a DataFrame, defaulting to the landed watchlist."""
    if tickers is None:
        return warehouse.landed(schemas.WATCHLIST)
    ticker_array = F.lit(sorted(set(tickers))).cast("array<string>")
    return warehouse.spark.range(1).select(F.explode(ticker_array).alias("ticker"))


def load_bars(warehouse: Warehouse) -> DataFrame:
    """Load and clean the stored bars."""
    return indicators.clean_bars(warehouse.read(schemas.BARS))


def load_scored_news(warehouse: Warehouse) -> DataFrame:
    """Load the stored scores, joined to each article's ticker and date."""
    return sentiment.join_scores_to_news(
        warehouse.read(schemas.NEWS), warehouse.read(schemas.SCORES)
    )


def load_unscored_news(warehouse: Warehouse, *columns: Column | str) -> DataFrame:
    """Load ``id`` and the given columns for unscored articles. Only these columns are shuffled."""
    articles = warehouse.read(schemas.NEWS).select("id", *columns)
    return sentiment.get_unscored_articles(
        articles, warehouse.read(schemas.SCORES, optional=True)
    )


def load_market_option_features(warehouse: Warehouse) -> DataFrame:
    """Load the option features for the market ticker, if any."""
    return load_option_features(warehouse, MARKET_SCOPE)


def load_downloaded_history(
    warehouse: Warehouse, tickers: DataFrame, start: date, end: date
) -> DataFrame:
    """Load bars for the given tickers and date range from the landed downloads."""
    downloads = prices.downloads_between(
        warehouse.landed(schemas.PRICE_DOWNLOADS), tickers, start, end
    )
    return prices.get_latest_downloads(downloads).drop("fetched_at")


def _load_price_sources(
    warehouse: Warehouse, run_date: date, price_csv: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the long price history (from ``price_csv`` or the backfill) and downloads for the tickers it lacks."""
    downloads = warehouse.landed(schemas.PRICE_DOWNLOADS, optional=True)
    if price_csv:
        return LONG_PRICE_HISTORY.read(warehouse.spark, price_csv), downloads.limit(0)
    if warehouse.has_landed(schemas.PRICE_DOWNLOADS):
        missing_tickers = LONG_PRICE_HISTORY.uncovered(
            warehouse, load_watchlist(warehouse)
        )
        downloads = prices.downloads_between(
            downloads, missing_tickers, run_date - LONG_HISTORY_PERIOD, run_date
        )
    return LONG_PRICE_HISTORY.stored(warehouse), downloads


def load_price_history(
    warehouse: Warehouse, run_date: date, price_csv: str | None = None
) -> DataFrame:
    """Load the long price history for the watchlist. The result may be empty."""
    history, downloads = _load_price_sources(warehouse, run_date, price_csv)
    return indicators.clean_bars(history).union(
        prices.get_latest_downloads(downloads).select(*history.columns)
    )


def load_technical_history(
    warehouse: Warehouse, run_date: date, price_csv: str | None = None
) -> DataFrame:
    """Merge price history with silver indicators. History rows take precedence even though they have no indicators."""
    silver_indicators = load_indicators(warehouse).select(
        *TICKER_DATE_KEYS, *panel.TECHNICAL_FEATURES
    )
    return merge_preferring_history(
        load_price_history(warehouse, run_date, price_csv),
        silver_indicators,
        TICKER_DATE_KEYS,
    )


def load_merged_bars(
    warehouse: Warehouse, run_date: date, price_csv: str | None = None
) -> DataFrame:
    """Load the price history, filling gaps with the stored bars."""
    return prices.merge_bars(
        *_load_price_sources(warehouse, run_date, price_csv), load_bars(warehouse)
    )


def load_macro_history(
    warehouse: Warehouse, market_options: DataFrame, macro_csv: str | None = None
) -> DataFrame:
    """Load macro history from ``macro_csv`` or the landed CSV lines, and merge it with the silver macro rows."""
    if macro_csv:
        lines = read_numbered_lines(warehouse.spark, macro_csv)
    else:
        lines = warehouse.landed(schemas.MACRO_HISTORY, optional=True)
    return macro.merge_history(
        macro.parse_history(lines), load_macro_features(warehouse, market_options)
    )


def load_feature_context(
    warehouse: Warehouse, macro_csv: str | None = None
) -> panel.FeatureContext:
    """Load the sentiment, macro and option features to join to the bars."""
    option_features = load_option_features(warehouse)
    if not warehouse.table(schemas.OPTIONS).exists():
        # The macro features reuse this result, and the option chains are too large to aggregate twice.
        option_features = materialize(option_features)
    macro_history = load_macro_history(
        warehouse, MARKET_SCOPE(option_features), macro_csv
    )
    return panel.FeatureContext(
        sentiment.daily_features(load_scored_news(warehouse)),
        macro_history,
        option_features,
    )


def load_prepared_panel(
    warehouse: Warehouse,
    run_date: date,
    price_csv: str | None = None,
    macro_csv: str | None = None,
) -> DataFrame:
    """Build the model-ready feature panel from the merged bars."""
    return panel.build_prepared_panel(
        load_merged_bars(warehouse, run_date, price_csv),
        load_feature_context(warehouse, macro_csv),
    )


def load_legacy_matrix(
    warehouse: Warehouse,
    run_date: date,
    price_csv: str | None = None,
    macro_csv: str | None = None,
) -> DataFrame:
    """Build the training matrix using the legacy rules."""
    technical_history = load_technical_history(warehouse, run_date, price_csv)
    return panel.build_legacy_training_matrix(
        technical_history, load_feature_context(warehouse, macro_csv)
    )
