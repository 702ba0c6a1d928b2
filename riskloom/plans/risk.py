"""Risk reports that do not require a trained model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import neighbors, risk, sentiment
from riskloom.operators.keyed import latest_per_key, filter_to_watchlist
from riskloom.plans import layers, silver
from riskloom.settings import DEFAULT_RUN_DATE, MARKET_TICKER
from riskloom.sources.warehouse import Warehouse


def var_target(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label each stored bar with the next-day return, its annualised magnitude and the value-at-risk target."""
    return risk.var_target(layers.load_bars(Warehouse(spark, data_dir, out_dir)))


def risk_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return one row per watchlist ticker with its latest indicators, sentiment and option signal as of the run date."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    as_of_filter = F.col("date") <= run_date

    def get_latest_per_ticker(
        df: DataFrame, date_alias: str, *columns: str
    ) -> DataFrame:
        as_of_df = df.filter(as_of_filter).select(
            "ticker", F.col("date").alias(date_alias), *columns
        )
        return latest_per_key(as_of_df, ["ticker"], date_alias)

    snapshot_df = layers.load_watchlist(warehouse).select("ticker")
    for latest_df in (
        get_latest_per_ticker(
            silver.load_indicators(warehouse),
            "bar_date",
            "rsi_14",
            "volatility_20d",
            "atr",
        ),
        get_latest_per_ticker(
            sentiment.daily_report(layers.load_scored_news(warehouse)),
            "news_date",
            "daily_sentiment",
            "num_articles",
        ),
        get_latest_per_ticker(
            silver.load_option_features(warehouse),
            "options_date",
            "iv_rank",
            "gamma_signal",
        ),
    ):
        snapshot_df = snapshot_df.join(latest_df, "ticker", "left")
    regime_df = (
        silver.load_macro_features(warehouse)
        .filter(as_of_filter)
        .agg(F.max_by("market_regime", "date"))
    )
    return snapshot_df.withColumn("market_regime", regime_df.scalar())


def historical_var(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each ticker's rolling historical value-at-risk and expected shortfall, and flag breaches."""
    return risk.historical_var(layers.load_bars(Warehouse(spark, data_dir, out_dir)))


def var_coverage_tests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test per ticker whether historical value-at-risk breaches occur on 5% of days and are independent."""
    return risk.coverage_tests(historical_var(spark, data_dir, out_dir))


def portfolio_var(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the return, volatility and value-at-risk over time of an equal-weight portfolio of the watchlist."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return risk.portfolio_var(
        filter_to_watchlist(
            layers.load_bars(warehouse), layers.load_watchlist(warehouse, tickers)
        )
    )


def risk_contributions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Decompose the watchlist portfolio's daily value-at-risk by ticker to identify risk drivers and hedges."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return risk.risk_contributions(
        filter_to_watchlist(
            layers.load_bars(warehouse), layers.load_watchlist(warehouse, tickers)
        )
    )


def market_beta(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each ticker's beta and correlation against the market benchmark."""
    return risk.market_beta(
        layers.load_bars(Warehouse(spark, data_dir, out_dir)), MARKET_TICKER
    )


def baseline_var_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate a simple volatility rule against the target per ticker, as a baseline for trained models."""
    return risk.volatility_rule_metrics(
        layers.load_bars(Warehouse(spark, data_dir, out_dir))
    )


def approx_return_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute approximate lower-tail quantiles of daily returns per month across all tickers."""
    return risk.monthly_return_quantiles(
        layers.load_bars(Warehouse(spark, data_dir, out_dir))
    )


def approx_correlated_tickers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: int = 60,
    count: int = 5,
    recall: float = neighbors.RECALL,
) -> DataFrame:
    """Find each ticker's nearest neighbors by recent return correlation, each found with probability ``recall``."""
    bars = layers.load_bars(Warehouse(spark, data_dir, out_dir))
    return neighbors.find_most_correlated(
        neighbors.build_return_profiles(bars, MARKET_TICKER, days), count, recall
    )


def sentiment_return_correlation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the per-ticker correlation of daily news sentiment with the next-day return and its magnitude."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    sentiment_df = sentiment.daily_features(layers.load_scored_news(warehouse))
    return risk.sentiment_correlation(
        risk.var_target(layers.load_bars(warehouse)), sentiment_df
    )


def gamma_signal_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare next-day returns and risk across option gamma levels and signals."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return risk.risk_by_gamma_signal(
        risk.var_target(layers.load_bars(warehouse)),
        silver.load_option_features(warehouse),
    )


def regime_risk_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare next-day returns and risk of all tickers across market regimes."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return risk.risk_by_regime(
        risk.var_target(layers.load_bars(warehouse)),
        silver.load_macro_features(warehouse),
    )
