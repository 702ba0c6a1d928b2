"""Financial formulas and threshold-based labels."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numeric import clamp

TRADING_DAYS = 252
ANNUALISATION_FACTOR = math.sqrt(TRADING_DAYS)
# One-sided 95% z-score of the standard normal distribution.
Z_95 = 1.645

# Implied volatilities that map to IV rank 0 and 100.
IV_LOW, IV_HIGH = 0.08, 0.40


def value_at_risk(
    daily_move: Column, z: float = Z_95, trading_days: int = TRADING_DAYS
) -> Column:
    """Return the annualised value-at-risk of a daily return or volatility. The result is never positive."""
    return F.abs(daily_move) * math.sqrt(trading_days) * -z


def true_range(high: Column, low: Column, previous_close: Column) -> Column:
    """Return the largest non-null range between the high, low and previous close, or 0 if all ranges are null."""
    max_range = F.greatest(
        high - low, F.abs(high - previous_close), F.abs(low - previous_close)
    )
    return F.coalesce(max_range, F.lit(0.0))


def dollar_index(fund_close: Column) -> Column:
    """Approximate the dollar index from the closing price of the fund that tracks it."""
    return (fund_close - 20) * 5 + 90


def yield_curve_slope(treasury_2y: Column, treasury_10y: Column) -> Column:
    """Return the 10-year minus 2-year Treasury spread, which is negative when the curve is inverted."""
    return treasury_10y - treasury_2y


def market_regime(vix: Column, slope: Column) -> Column:
    """Classify the market as Risk-Off, Risk-On or Neutral. A null input never triggers a threshold."""
    return (
        F.when((vix > 25) | (slope < -0.5), "Risk-Off")
        .when(vix < 15, "Risk-On")
        .otherwise("Neutral")
    )


def iv_rank(
    implied_volatility: Column, low: float = IV_LOW, high: float = IV_HIGH
) -> Column:
    """Scale implied volatility from the fixed range ``[low, high]`` to a rank, clamped to 0-100."""
    return clamp((implied_volatility - low) * 100 / (high - low), 0.0, 100.0)


def gamma_level(exposure: Column) -> Column:
    """Classify gamma exposure by direction and magnitude."""
    return (
        F.when(exposure > 0.5, "Extreme Long")
        .when(exposure > 0.1, "Long")
        .when(exposure < -0.5, "Extreme Short")
        .when(exposure < -0.1, "Short")
        .otherwise("Neutral")
    )


def gamma_signal(exposure: Column, put_call_ratio: Column) -> Column:
    """Return Bullish or Bearish when gamma exposure and the put/call ratio agree, otherwise Neutral."""
    return (
        F.when((exposure > 0.1) & (put_call_ratio < 0.9), "Bullish")
        .when((exposure < -0.1) & (put_call_ratio > 1.1), "Bearish")
        .otherwise("Neutral")
    )


def option_gamma(
    spot: Column, strike: Column, implied_volatility: Column, days: Column
) -> Column:
    """Return Black-Scholes gamma at a zero interest rate, flooring days to expiry at 1. It is 0 far from the money."""
    sigma_sqrt_t = implied_volatility * F.sqrt(F.greatest(days, F.lit(1)) / 365)
    d1 = (
        F.try_divide(F.log(F.try_divide(spot, strike)), sigma_sqrt_t) + sigma_sqrt_t / 2
    )
    density = F.exp(d1 * d1 / -2) / math.sqrt(2 * math.pi)
    return F.when(
        F.abs(d1) <= 10, F.try_divide(density, spot * sigma_sqrt_t)
    ).otherwise(0.0)


def _encode_label(label: Column, positive_label: str) -> Column:
    return (
        F.when(label == positive_label, 1.0)
        .when(label == "Neutral", 0.0)
        .otherwise(-1.0)
    )


def encode_regime(regime: Column) -> Column:
    """Encode Risk-On as 1, Neutral as 0 and anything else, including null, as -1."""
    return _encode_label(regime, "Risk-On")


def encode_gamma_signal(signal: Column) -> Column:
    """Encode Bullish as 1, Neutral as 0 and anything else, including null, as -1."""
    return _encode_label(signal, "Bullish")
