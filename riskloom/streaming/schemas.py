"""Specs for the streaming output tables and the narrow journal tables that they are recomputed from."""

from riskloom.sources.schemas import (
    INDICATOR_STATES,
    MACRO_OBSERVATIONS,
    OPTION_CHAINS,
    OPTIONS,
    TOPIC_MESSAGES,
    TableSpec,
)

# One row per URL, with the arrival time, partition and offset of its earliest message so far.
# The label is null if that message can't be scored.
LIVE_SCORES = TableSpec(
    "live_sentiment_scores",
    "url string, ticker string, published_at timestamp_ntz, sentiment_score double, confidence double, label string, "
    "arrived_at timestamp_ntz, partition_no bigint, offset_no bigint",
    ("url",),
)
LIVE_DAILY_SENTIMENT = TableSpec(
    "live_daily_sentiment",
    "ticker string, date date, num_articles bigint, daily_sentiment double, avg_confidence double, "
    "bullish_count bigint, bearish_count bigint, neutral_count bigint",
    ("ticker", "date"),
    "date",
)
LIVE_INDICATORS = TableSpec(
    "live_latest_indicators", INDICATOR_STATES.schema, INDICATOR_STATES.keys
)
LIVE_TOPIC_ACTIVITY = TableSpec(
    "live_topic_activity",
    "topic string, partition_no bigint, hour_start timestamp_ntz, messages bigint, redeliveries bigint, "
    "payload_bytes bigint, first_offset bigint, last_offset bigint",
    ("topic", "partition_no", "hour_start"),
    "hour_start",
)
# Each saved version of the training set has its own predictions table.
LIVE_PREDICTIONS = TableSpec(
    "live_var_predictions",
    "ticker string, date date, var_95 double, predicted_var_95 double",
    ("ticker", "date"),
)

ARTICLES_JOURNAL = TableSpec(
    "journals/articles",
    "news_id bigint, ticker string, date date",
    ("news_id",),
    "date",
)
SCORES_JOURNAL = TableSpec(
    "journals/scores",
    "news_id bigint, sentiment_score double, confidence double",
    ("news_id",),
)
BARS_JOURNAL = TableSpec(
    "journals/bars",
    "ticker string, date date, high double, low double, close double",
    ("ticker", "date"),
    "date",
)
CONTRACTS_JOURNAL = TableSpec(
    "journals/contracts",
    "ticker string, date date, fetched_at timestamp_ntz, expiration date, side string, strike double, "
    "volume bigint, implied_volatility double",
    OPTION_CHAINS.keys,
    "date",
)
MARKET_CONTRACTS_JOURNAL = TableSpec(
    "journals/market_contracts",
    CONTRACTS_JOURNAL.schema,
    CONTRACTS_JOURNAL.keys,
    "date",
)
MARKET_VOLUMES_JOURNAL = TableSpec(
    "journals/market_volumes",
    "ticker string, date date, puts_volume bigint, calls_volume bigint",
    OPTIONS.keys,
)
OBSERVATIONS_JOURNAL = TableSpec(
    "journals/observations", MACRO_OBSERVATIONS.schema, MACRO_OBSERVATIONS.keys
)
DELIVERIES_JOURNAL = TableSpec(
    "journals/deliveries",
    "topic string, partition_no bigint, offset_no bigint, hour_start timestamp_ntz, bytes bigint, "
    "batch_no bigint, deliveries bigint",
    (*TOPIC_MESSAGES.keys, "batch_no"),
    "hour_start",
)

STREAM_TABLES = (
    LIVE_SCORES,
    LIVE_DAILY_SENTIMENT,
    LIVE_INDICATORS,
    LIVE_TOPIC_ACTIVITY,
    ARTICLES_JOURNAL,
    SCORES_JOURNAL,
    BARS_JOURNAL,
    CONTRACTS_JOURNAL,
    MARKET_CONTRACTS_JOURNAL,
    MARKET_VOLUMES_JOURNAL,
    OBSERVATIONS_JOURNAL,
    DELIVERIES_JOURNAL,
)
