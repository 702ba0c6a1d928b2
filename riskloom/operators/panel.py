"""Build the wide feature table, with one row per ticker and date, and prepare it for training."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.finance import encode_gamma_signal
from riskloom.functions.numeric import clamp
from riskloom.operators.calendar import join_daily
from riskloom.operators.indicators import (
    with_smoothed_indicators,
    with_window_indicators,
)
from riskloom.operators.ordering import fill_forward, fill_forward_backward
from riskloom.operators.risk import with_target
from riskloom.operators.series import ticker_window
from riskloom.settings import TICKER_DATE_KEYS

TECHNICAL_FEATURES = (
    "rsi_14",
    "macd",
    "macd_signal",
    "macd_diff",
    "bb_position",
    "atr",
    "volatility_20d",
    "returns_1d",
    "returns_5d",
)
SENTIMENT_FEATURES = (
    "sentiment_score",
    "num_articles",
    "sentiment_confidence",
    "bullish_articles",
    "bearish_articles",
)
MACRO_FEATURES = (
    "vix",
    "treasury_2y",
    "treasury_10y",
    "yield_curve_slope",
    "dollar_index",
    "market_put_call_ratio",
    "market_regime_encoded",
)
OPTION_FEATURES = (
    "gamma_exposure",
    "iv_rank",
    "option_put_call_ratio",
    "put_skew",
    "gamma_signal_encoded",
)
FEATURES = (*TECHNICAL_FEATURES, *SENTIMENT_FEATURES, *MACRO_FEATURES, *OPTION_FEATURES)
LABEL = "var_95"

# The legacy rules treat these as features, although they leak the label, which is derived from them.
LEAKAGE_COLUMNS = ("next_day_return", "realized_vol")

# Ratios without a natural bound. Clamping the other features to the same range would saturate several of them.
UNBOUNDED_FEATURES = (
    "returns_1d",
    "returns_5d",
    "bb_position",
    "market_put_call_ratio",
    "option_put_call_ratio",
)
CLAMP_BOUND = 10.0


@dataclass(frozen=True)
class FeatureContext:
    """Non-price feature inputs: sentiment and options per ticker and date, and macro data per date."""

    sentiment: DataFrame
    macro: DataFrame
    options: DataFrame


def _join_sentiment_and_options(df: DataFrame, context: FeatureContext) -> DataFrame:
    sentiment = context.sentiment.selectExpr(
        *TICKER_DATE_KEYS, *(f"double({name}) AS {name}" for name in SENTIMENT_FEATURES)
    )
    options = context.options.withColumnRenamed(
        "put_call_ratio", "option_put_call_ratio"
    ).withColumn("gamma_signal_encoded", encode_gamma_signal(F.col("gamma_signal")))
    return df.join(sentiment, TICKER_DATE_KEYS, "left").join(
        options.select(*TICKER_DATE_KEYS, *OPTION_FEATURES), TICKER_DATE_KEYS, "left"
    )


def _join_macro(df: DataFrame, macro: DataFrame) -> DataFrame:
    renamed = macro.withColumnRenamed("put_call_ratio", "market_put_call_ratio")
    return join_daily(df, renamed.select("date", *MACRO_FEATURES), "left")


def _existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name in columns]


def _build_base_features(bars: DataFrame, context: FeatureContext) -> DataFrame:
    """Build all features except the smoothed indicators, plus the input columns those indicators need.

    Merged bars and daily sentiment are already partitioned by ticker and date, so they are joined before the
    shuffle by ticker. The macro columns are joined afterwards so that they are never shuffled.
    """
    joined = _join_macro(
        with_window_indicators(_join_sentiment_and_options(bars, context)),
        context.macro,
    )
    return joined.selectExpr(
        *TICKER_DATE_KEYS,
        "close",
        "change",
        "true_range",
        *_existing_columns(joined, FEATURES),
    )


def feature_panel(bars: DataFrame, context: FeatureContext) -> DataFrame:
    """Build one feature row per bar, joining on exact ticker and date and leaving nulls unfilled."""
    return with_smoothed_indicators(_build_base_features(bars, context)).selectExpr(
        *TICKER_DATE_KEYS, *FEATURES
    )


def clamp_columns(
    df: DataFrame, columns: Sequence[str], bound: float = CLAMP_BOUND
) -> DataFrame:
    """Clamp the columns to ``[-bound, bound]``."""
    return df.withColumns({name: clamp(F.col(name), -bound, bound) for name in columns})


def fill_and_label(df: DataFrame) -> DataFrame:
    """Forward-fill the available features within each ticker, clamp the unbounded ones and add the target."""
    return with_target(
        clamp_columns(
            fill_forward(df, _existing_columns(df, FEATURES)),
            _existing_columns(df, UNBOUNDED_FEATURES),
        )
    )


def build_prepared_panel(bars: DataFrame, context: FeatureContext) -> DataFrame:
    """Build model-ready features for every bar, without look-ahead or leakage across tickers.

    The target is null where the next return is unknown. ``num_bars`` is set on a ticker's last row only.
    Forward-filling runs before the smoothed indicators, which have no gaps to fill, because a window after
    the series pass would shuffle all the features again.
    """
    num_bars = F.when(
        F.lead("date").over(ticker_window()).isNull(),
        F.row_number().over(ticker_window()),
    ).cast("long")
    filled = (
        fill_and_label(_build_base_features(bars, context))
        .withColumn("num_bars", num_bars)
        .drop("realized_vol")
    )
    return with_smoothed_indicators(filled).fillna(0.0, FEATURES)


def build_training_matrix(prepared: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Select the keys, the 26 features, any ``extra`` columns and the label from rows with a non-null label."""
    return prepared.filter(F.isnotnull(LABEL)).selectExpr(
        *TICKER_DATE_KEYS, *FEATURES, *extra, LABEL
    )


def get_latest_rows(prepared: DataFrame) -> DataFrame:
    """Return each ticker's latest prepared row, the input for its next-day forecast."""
    return prepared.filter("num_bars IS NOT NULL")


def build_legacy_training_matrix(
    technical: DataFrame, context: FeatureContext
) -> DataFrame:
    """Build the training matrix under the legacy rules, to reproduce models that were trained with them.

    The rules have known defects: historical macro rows lack slope and regime, nulls are filled across tickers
    and from future rows, every feature is clamped, and two features leak the label.
    """
    is_silver = F.col("origin") == "silver"
    macro = context.macro.withColumns(
        {
            name: F.when(is_silver, F.col(name))
            for name in ("yield_curve_slope", "market_regime_encoded")
        }
    )
    panel = _join_macro(
        _join_sentiment_and_options(technical, context), macro
    ).selectExpr(*TICKER_DATE_KEYS, *FEATURES)
    filled = fill_forward_backward(
        clamp_columns(panel, FEATURES), TICKER_DATE_KEYS, FEATURES
    )
    return build_training_matrix(
        with_target(filled).fillna(0.0, FEATURES), extra=LEAKAGE_COLUMNS
    )


def feature_names(matrix: DataFrame) -> list[str]:
    """Return the feature column names of a training matrix, in schema order."""
    return [name for name in matrix.columns if name not in (*TICKER_DATE_KEYS, LABEL)]
