"""Convert landed responses and downloads into events and topic messages.

A message's partition and offset are derived from its source event. Republishing the same input to a folder
topic therefore counts as a redelivery, which consumers deduplicate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import whole_number
from riskloom.operators.indicators import PRICE_COLUMNS, clean_bars

NEWS_FIELDS = (
    "ticker",
    "title",
    "description",
    "url",
    "published_at",
    "source",
    "author",
    "ingested_at",
)
BAR_FIELDS = ("ticker", "date", *PRICE_COLUMNS, "volume", "ingested_at")
UNKNOWN_AUTHOR = "Unknown"

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def build_news_events(responses_df: DataFrame) -> DataFrame:
    """Build one event per article in each successful response, skipping articles without a title or URL."""
    articles_df = responses_df.filter("status = 'ok'").select(
        "response_id",
        "ticker",
        "fetched_at",
        F.posexplode("articles").alias("index", "article"),
    )
    return articles_df.filter("article.title != '' AND article.url != ''").select(
        "response_id",
        (F.col("index") + 1).alias("position"),
        "ticker",
        "article.title",
        F.coalesce("article.description", F.lit("")).alias("description"),
        "article.url",
        "article.published_at",
        F.col("article.source.name").alias("source"),
        F.coalesce(F.nullif("article.author", F.lit("")), F.lit(UNKNOWN_AUTHOR)).alias(
            "author"
        ),
        F.col("fetched_at").alias("ingested_at"),
    )


def get_failed_responses(responses_df: DataFrame) -> DataFrame:
    """Return the unsuccessful responses with the service's error message."""
    return responses_df.filter("NOT status <=> 'ok'").select(
        "response_id", "ticker", "fetched_at", "status", "message"
    )


def build_market_events(downloads_df: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Build one event per bar in the last ``lookback_days`` of each download, skipping bars without a valid volume."""
    recent_df = clean_bars(downloads_df).filter(
        F.datediff(F.to_date("fetched_at"), "date").between(0, lookback_days - 1)
    )
    events_df = recent_df.select(
        "ticker",
        F.col("date").cast("string"),
        *PRICE_COLUMNS,
        whole_number(F.col("volume")).alias("volume"),
        F.col("fetched_at").alias("ingested_at"),
    )
    return events_df.filter("volume IS NOT NULL").distinct()


def encode_news_messages(events_df: DataFrame) -> DataFrame:
    """Serialize news events as messages whose arrival order is fetch time, response ID, then article position."""
    return _encode_messages(
        events_df, NEWS_FIELDS, F.col("response_id"), F.col("position")
    )


def encode_market_messages(events_df: DataFrame) -> DataFrame:
    """Serialize bar events as messages whose arrival order is fetch time."""
    return _encode_messages(
        events_df,
        BAR_FIELDS,
        F.xxhash64("ticker"),
        F.xxhash64("ingested_at", "date", "ticker"),
    )


def decode_messages(messages_df: DataFrame, template_df: DataFrame) -> DataFrame:
    """Deserialize a folder topic's messages into distinct events, using the event schema of ``template_df``."""
    payload_schema = template_df.drop("response_id", "position").schema
    events_df = messages_df.select(
        F.col("partition_no").alias("response_id"),
        F.col("offset_no").try_cast("int").alias("position"),
        F.inline(F.array(F.from_json("value", payload_schema, _JSON_OPTIONS))),
    )
    return events_df.select(*template_df.columns).distinct()


def _encode_messages(
    events_df: DataFrame, fields: Sequence[str], partition: Column, offset: Column
) -> DataFrame:
    return events_df.select(
        partition.alias("partition_no"),
        offset.cast("long").alias("offset_no"),
        F.col("ingested_at").alias("arrived_at"),
        F.to_json(F.struct(*fields), _JSON_OPTIONS).alias("value"),
    )
