"""Explicit schemas for every table that the jobs read or write. Schema inference is never used."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """A table's name, Spark DDL schema and key columns.

    A table is either partitioned by the quarter of ``dated_by``, or ``bucketed_by`` an id with a Bloom filter on its key.
    Filters on ``timestamp_ntz`` are not pushed down to Parquet, so bucketed files also store the date of ``timed_by``.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    dated_by: str | None = None
    bucketed_by: str | None = None
    timed_by: str | None = None


# Landing: raw data written by the collectors.

WATCHLIST = TableSpec("watchlist", "ticker string, company string")
NEWS_RESPONSES = TableSpec(
    "news_responses",
    "response_id bigint, ticker string, fetched_at timestamp_ntz, status string, total_results bigint, "
    "message string, articles array<struct<title: string, description: string, url: string, "
    "published_at: string, author: string, source: struct<name: string>>>",
)
ARTICLE_ARCHIVE = TableSpec(
    "article_archive",
    "article_id bigint, title string, description string, url string, published_at timestamp_ntz, "
    "source string, author string, language string",
)
PRICE_DOWNLOADS = TableSpec(
    "price_downloads",
    "ticker string, date date, open double, high double, low double, close double, adj_close double, "
    "volume double, fetched_at timestamp_ntz",
)
OPTION_CHAINS = TableSpec(
    "option_chains",
    "ticker string, date date, fetched_at timestamp_ntz, expiration date, side string, strike double, "
    "volume bigint, open_interest bigint, implied_volatility double",
    ("ticker", "date", "fetched_at", "expiration", "side", "strike"),
)
TOPIC_MESSAGES = TableSpec(
    "topic_messages",
    "topic string, partition_no bigint, offset_no bigint, arrived_at timestamp_ntz, value string",
    ("topic", "partition_no", "offset_no"),
)
SENTIMENT_WEIGHTS = TableSpec(
    "sentiment_weights",
    "token string, negative_weight double, neutral_weight double, positive_weight double",
)
MACRO_OBSERVATIONS = TableSpec(
    "macro_observations",
    "series_id string, date date, value string, fetched_at timestamp_ntz",
    ("series_id", "date", "fetched_at"),
)
MACRO_HISTORY = TableSpec("macro_history", "line_no bigint, line_text string")

# Bronze: ingested data, deduplicated by key (first write wins).

NEWS = TableSpec(
    "bronze_news",
    "id bigint, ticker string, title string, description string, url string, published_at timestamp_ntz, "
    "source string, author string, ingested_at timestamp_ntz",
    ("url",),
    bucketed_by="id",
    timed_by="published_at",
)
BARS = TableSpec(
    "bronze_market_data",
    "id bigint, ticker string, date date, open double, high double, low double, close double, volume bigint, "
    "ingested_at timestamp_ntz",
    ("ticker", "date"),
    "date",
)
# These keys include the arrival time because two transports may assign the same partition and offset.
QUARANTINE = TableSpec(
    "quarantine",
    f"{TOPIC_MESSAGES.schema}, reason string",
    (*TOPIC_MESSAGES.keys, "arrived_at"),
    "arrived_at",
)
MESSAGE_OUTCOMES = TableSpec(
    "message_outcomes",
    "topic string, partition_no bigint, offset_no bigint, arrived_at timestamp_ntz, outcome string",
    QUARANTINE.keys,
    "arrived_at",
)
FAILED_RESPONSES = TableSpec(
    "failed_responses",
    "response_id bigint, ticker string, fetched_at timestamp_ntz, status string, message string",
    ("response_id",),
)

# Silver: derived features. Scores and indicators keep the first row per key; macro and options keep the latest.

SCORES = TableSpec(
    "silver_news_sentiment",
    "news_id bigint, sentiment_score double, positive_prob double, neutral_prob double, "
    "negative_prob double, confidence double",
    ("news_id",),
    bucketed_by="news_id",
)
INDICATOR_VALUES = (
    "rsi_14 double, macd double, macd_signal double, macd_diff double, bb_high double, bb_mid double, "
    "bb_low double, bb_position double, atr double, volatility_20d double, returns_1d double, returns_5d double"
)
INDICATORS = TableSpec(
    "silver_technical_indicators",
    f"ticker string, date date, {INDICATOR_VALUES}",
    ("ticker", "date"),
    "date",
)
# Per-ticker state for incremental updates: the latest indicators, running averages and most recent bars.
INDICATOR_STATES = TableSpec(
    "indicator_states",
    f"ticker string, date date, num_bars bigint, {INDICATOR_VALUES}, mean_rise double, mean_fall double, "
    "fast_mean double, slow_mean double, recent array<struct<date: date, high: double, low: double, close: double>>",
    ("ticker",),
)
# The maximum id and row count of the stored bars, recorded whenever indicators are up to date for all of them.
INDICATOR_COVERAGE = TableSpec(
    "indicator_coverage", "id bigint, num_rows bigint", ("id", "num_rows")
)
# The high-water mark (maximum bar id processed) of each indicator revision.
INDICATOR_REVISIONS = TableSpec("indicator_revisions", "id bigint", ("id",))
MACRO = TableSpec(
    "silver_macro_features",
    "date date, vix double, treasury_2y double, treasury_5y double, treasury_10y double, "
    "yield_curve_slope double, dollar_index double, put_call_ratio double, market_regime string",
    ("date",),
)
OPTIONS = TableSpec(
    "silver_options_gamma",
    "ticker string, date date, gamma_exposure double, gamma_level string, iv_rank double, "
    "iv_percentile double, puts_volume bigint, calls_volume bigint, put_call_ratio double, put_skew double, "
    "gamma_signal string",
    ("ticker", "date"),
    "date",
)
# Write schema for the same table. It adds each row's snapshot timestamp, which readers ignore.
TIMED_OPTIONS = TableSpec(
    OPTIONS.name,
    f"{OPTIONS.schema}, fetched_at timestamp_ntz",
    OPTIONS.keys,
    OPTIONS.dated_by,
)

# Gold: the model registry. The first write for each model version wins.
# The two accuracy columns hold R2, and mape holds the mean absolute error on the test set.

MODEL_METADATA = TableSpec(
    "gold_model_metadata",
    "model_name string, model_version string, training_date date, train_accuracy double, "
    "test_accuracy double, rmse double, mape double, num_features int, status string, num_rows bigint, "
    "train_rows bigint, test_rows bigint",
    ("model_version",),
)
FEATURE_IMPORTANCE = TableSpec(
    "gold_feature_importance",
    "model_version string, feature_name string, importance_score double, rank int",
    ("model_version", "feature_name"),
)

BRONZE_TABLES = (NEWS, BARS)
STORED_TABLES = (
    *BRONZE_TABLES,
    SCORES,
    INDICATORS,
    MACRO,
    OPTIONS,
    MODEL_METADATA,
    FEATURE_IMPORTANCE,
)
