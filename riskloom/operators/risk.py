"""The value-at-risk (VaR) target and risk metrics that do not require a trained model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import aggregates
from riskloom.functions.finance import ANNUALISATION_FACTOR, TRADING_DAYS, value_at_risk
from riskloom.operators.calendar import join_daily
from riskloom.operators.indicators import with_returns, with_volatility
from riskloom.operators.recurrences import loss_tail
from riskloom.operators.series import ticker_window, with_steps
from riskloom.settings import TICKER_DATE_KEYS

# 95th percentile of the chi-squared distribution with one degree of freedom.
_CHI2_CRITICAL_VALUE = 3.841
# Portfolio volatility at or below this is floating-point noise, so there is no risk to attribute.
_MIN_VOLATILITY = 1e-12


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute ``returns_1d`` for each bar, or null if there is no previous close."""
    return with_returns(bars).select(*TICKER_DATE_KEYS, "returns_1d")


def with_target(returns: DataFrame) -> DataFrame:
    """Add the next-day return, its annualised magnitude and ``var_95``, all null on a ticker's last row.

    ``var_95`` is a single scaled absolute return used as the model's label. It is not a loss quantile.
    """
    with_next_return = returns.withColumn(
        "next_day_return", F.lead("returns_1d").over(ticker_window())
    )
    next_return = F.col("next_day_return")
    return with_next_return.withColumns(
        {
            "realized_vol": F.abs(next_return) * ANNUALISATION_FACTOR,
            "var_95": value_at_risk(next_return),
        }
    )


def var_target(bars: DataFrame) -> DataFrame:
    """Compute the VaR target for each bar that has a non-null next-day return."""
    return (
        with_target(daily_returns(bars))
        .filter("next_day_return IS NOT NULL")
        .drop("returns_1d")
    )


def historical_var(
    bars: DataFrame, window: int = TRADING_DAYS, min_returns: int = 20
) -> DataFrame:
    """Compute rolling one-day 95% VaR and expected shortfall, and flag next-day VaR breaches."""
    returns = with_target(daily_returns(bars)).select(
        *TICKER_DATE_KEYS, "returns_1d", "next_day_return"
    )
    tail_stats = with_steps(returns, loss_tail(window, one_in=20)).filter(
        F.col("num_returns") >= min_returns
    )
    return tail_stats.selectExpr(
        *TICKER_DATE_KEYS,
        "num_returns",
        "tail_edge AS hist_var_95",
        "tail_mean AS expected_shortfall",
        "next_day_return < tail_edge AS breached",
    )


def coverage_tests(breaches: DataFrame, level: float = 0.05) -> DataFrame:
    """Test, per ticker, whether VaR breaches occur at the expected rate and whether they cluster.

    Uses the likelihood-ratio tests of Kupiec (1995) for coverage and Christoffersen (1998) for independence.
    """
    observations = breaches.withColumn(
        "before", F.lag("breached").over(ticker_window())
    ).filter("breached IS NOT NULL")
    breached = F.col("breached")
    prev_breached = F.col("before")

    def log_likelihood(condition: Column, rate: float | None = None) -> Column:
        """Return the log-likelihood of breaches on days matching ``condition``, at ``rate`` or else the observed rate."""
        num_breaches = F.count_if(condition & breached)
        num_days = F.count_if(condition)
        probability = (
            F.try_divide(num_breaches, num_days) if rate is None else F.lit(rate)
        )
        return F.zeroifnull(num_breaches * F.log(probability)) + F.zeroifnull(
            (num_days - num_breaches) * F.log(1 - probability)
        )

    all_days = F.lit(True)
    coverage_lr = 2 * (log_likelihood(all_days) - log_likelihood(all_days, level))
    independence_lr = 2 * (
        log_likelihood(prev_breached)
        + log_likelihood(~prev_breached)
        - log_likelihood(prev_breached.isNotNull())
    )
    return observations.groupBy("ticker").agg(
        F.count("*").alias("num_days"),
        F.count_if(breached).alias("breaches"),
        coverage_lr.alias("frequency_ratio"),
        independence_lr.alias("clustering_ratio"),
        (coverage_lr > _CHI2_CRITICAL_VALUE).alias("wrong_frequency"),
        (independence_lr > _CHI2_CRITICAL_VALUE).alias("dependent"),
    )


def portfolio_var(bars: DataFrame, period: int = 20) -> DataFrame:
    """Compute the daily return, volatility and VaR of an equal-weight portfolio of all tickers in ``bars``."""
    portfolio = (
        daily_returns(bars)
        .filter("returns_1d IS NOT NULL")
        .groupBy("date")
        .agg(
            F.count("*").alias("num_tickers"),
            F.avg("returns_1d").alias("portfolio_return"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per date.
    rolling_window = Window.orderBy("date").rowsBetween(1 - period, 0)
    volatility = F.when(
        F.count("*").over(rolling_window) == period,
        F.stddev_samp("portfolio_return").over(rolling_window),
    )
    return portfolio.withColumns(
        {f"volatility_{period}d": volatility, "var_95": value_at_risk(volatility)}
    )


def risk_contributions(bars: DataFrame, period: int = 20) -> DataFrame:
    """Compute each ticker's share of portfolio variance over the last ``period`` dates, and its component VaR.

    The share is the covariance of the ticker's weighted return with the portfolio return, divided by the portfolio
    variance. A ticker has a row for every date whose window includes one of its returns, so each date's shares sum to 1.
    """
    # Unpartitioned windows are safe here because there is only one row per date.
    date_window = Window.orderBy("date")
    mean_return = F.avg("portfolio_return").over(date_window.rowsBetween(1 - period, 0))
    portfolio = portfolio_var(bars, period).withColumns(
        {"day_no": F.row_number().over(date_window), "mean_return": mean_return}
    )
    volatility = F.col(f"volatility_{period}d")
    day_no = F.col("day_no")

    returns = join_daily(
        daily_returns(bars).filter("returns_1d IS NOT NULL"), portfolio
    )
    fill_end = F.least(F.lead(day_no).over(ticker_window()), day_no + period) - 1
    return_pair = F.struct(
        (F.col("returns_1d") / F.col("num_tickers")).alias("part"), "portfolio_return"
    )
    densified = returns.withColumn("days", F.sequence(day_no, fill_end)).withColumn(
        "day", F.explode("days")
    )
    densified = densified.select(
        "ticker",
        F.when(F.col("day") == day_no, return_pair).alias("move"),
        F.col("day").alias("day_no"),
    )

    rolling_window = (
        Window.partitionBy("ticker").orderBy(day_no).rangeBetween(1 - period, 0)
    )
    windowed = densified.withColumn(
        "moves", F.collect_list("move").over(rolling_window)
    )
    windowed = join_daily(
        windowed, portfolio.filter(volatility > _MIN_VOLATILITY), on="day_no"
    )
    sum_of_products = F.expr(
        "aggregate(moves, 0D, (total, day) -> total + day.part * (day.portfolio_return - mean_return))"
    )
    shares = windowed.withColumn(
        "risk_share", sum_of_products / (period - 1) / (volatility * volatility)
    )
    return shares.selectExpr(
        "date",
        "ticker",
        "size(moves) AS num_returns",
        "risk_share",
        "risk_share * var_95 AS component_var_95",
    )


def market_beta(bars: DataFrame, market_ticker: str, min_days: int = 20) -> DataFrame:
    """Compute each ticker's OLS beta and correlation against the market return."""
    market_returns = daily_returns(
        bars.filter(F.col("ticker") == market_ticker)
    ).selectExpr("date", "returns_1d AS market")
    paired_returns = join_daily(daily_returns(bars), market_returns).filter(
        "returns_1d IS NOT NULL AND market IS NOT NULL"
    )
    betas = paired_returns.groupBy("ticker").agg(
        F.count("*").alias("num_days"),
        F.when(
            aggregates.has_multiple_values("market"),
            F.regr_slope("returns_1d", "market"),
        ).alias("beta"),
        aggregates.correlation("returns_1d", "market").alias("correlation"),
    )
    return betas.filter(F.col("num_days") >= min_days)


def volatility_rule_metrics(bars: DataFrame) -> DataFrame:
    """Compute per-ticker error metrics for a baseline that predicts the target from 20-day volatility alone."""
    labelled = with_target(with_volatility(daily_returns(bars))).filter(
        "var_95 IS NOT NULL AND volatility_20d IS NOT NULL"
    )
    label_and_prediction = F.col("var_95"), value_at_risk(F.col("volatility_20d"))
    return labelled.groupBy("ticker").agg(
        F.count("*").alias("num_rows"),
        aggregates.rmse(*label_and_prediction).alias("rmse"),
        aggregates.mae(*label_and_prediction).alias("mae"),
        aggregates.r2(*label_and_prediction).alias("r2"),
    )


def monthly_return_quantiles(bars: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Compute monthly lower-tail percentiles and the median of daily returns across all tickers."""
    returns = daily_returns(bars).filter("returns_1d IS NOT NULL")
    return returns.groupBy(F.trunc("date", "month").alias("month_start")).agg(
        F.count("*").alias("num_returns"),
        F.min("returns_1d").alias("worst_return"),
        *aggregates.percentiles("returns_1d", (1, 5, 50), rank_error),
    )


def sentiment_correlation(
    targets: DataFrame, sentiment: DataFrame, min_days: int = 3
) -> DataFrame:
    """Correlate daily mean ``sentiment_score`` with the next-day return and its absolute value, per ticker."""
    correlations = (
        targets.join(sentiment, TICKER_DATE_KEYS)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("num_days"),
            aggregates.correlation("sentiment_score", "next_day_return").alias(
                "return_correlation"
            ),
            aggregates.correlation("sentiment_score", F.abs("next_day_return")).alias(
                "risk_correlation"
            ),
        )
    )
    return correlations.filter(F.col("num_days") >= min_days)


def risk_by_gamma_signal(targets: DataFrame, options: DataFrame) -> DataFrame:
    """Aggregate next-day returns and VaR by gamma level and signal."""
    next_return = F.col("next_day_return")
    return (
        targets.join(options, TICKER_DATE_KEYS)
        .groupBy("gamma_level", "gamma_signal")
        .agg(
            F.count("*").alias("num_days"),
            F.count_distinct("ticker").alias("num_tickers"),
            F.avg(next_return).alias("mean_next_return"),
            F.avg("var_95").alias("mean_var_95"),
            F.count_if(next_return > 0).alias("up_days"),
            F.count_if(next_return < 0).alias("down_days"),
        )
    )


def risk_by_regime(targets: DataFrame, macro: DataFrame) -> DataFrame:
    """Aggregate next-day returns and VaR across all tickers by market regime."""
    return (
        join_daily(targets, macro.select("date", "market_regime"))
        .groupBy("market_regime")
        .agg(
            F.count("*").alias("num_rows"),
            F.count_distinct("date").alias("num_days"),
            F.avg("next_day_return").alias("mean_next_return"),
            F.stddev_samp("next_day_return").alias("std_next_return"),
            F.avg("var_95").alias("mean_var_95"),
            F.min("var_95").alias("worst_var_95"),
        )
    )
