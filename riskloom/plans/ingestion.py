"""Ingestion jobs: publish landed responses and downloads to topics, then consume them into the bronze tables.

``kafka`` selects Kafka brokers instead of file-based topics. ``every`` sets a polling interval in seconds; without it,
a job stops once all available input is processed. Reruns are incremental and process only newly landed data.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import events, lags, messages
from riskloom.operators.indicators import clean_bars
from riskloom.operators.keyed import get_max_id, filter_to_watchlist
from riskloom.operators.messages import BAR_ROUTE, NEWS_ROUTE, ROUTES, Route
from riskloom.plans import layers
from riskloom.session import cached, run_concurrently
from riskloom.settings import MARKET_TOPIC, NEWS_TOPIC
from riskloom.sources import schemas
from riskloom.sources.topics import open_topics
from riskloom.sources.warehouse import Warehouse
from riskloom.streaming.ingest import ingest
from riskloom.streaming.progress import (
    OUTCOME_COUNT_SCHEMA,
    DeliveryListener,
    OutcomeCount,
)
from riskloom.streaming.runner import for_each_batch

log = logging.getLogger(__name__)


def publish_news_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    kafka: str | None = None,
    every: int | None = None,
) -> DataFrame:
    """Publish one cleaned JSON event per article in the landed news responses, and return all events to date.

    Failed responses are stored with their error message in the ``failed_responses`` table.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    failures_table = warehouse.table(schemas.FAILED_RESPONSES)

    def record_failures(responses: DataFrame) -> None:
        inserted = failures_table.insert(events.get_failed_responses(responses))
        count, sample_message = inserted.agg(F.count("*"), F.max("message")).first()
        if count:
            log.warning(
                "%d news responses failed, with messages such as %r; see %s",
                count,
                sample_message,
                failures_table.path,
            )

    def publish_batch(responses: DataFrame, batch_id: int) -> None:
        with cached(responses):
            send = partial(
                _publish_messages,
                warehouse,
                kafka,
                NEWS_TOPIC,
                events.encode_news_messages(events.build_news_events(responses)),
            )
            run_concurrently(spark, [send, partial(record_failures, responses)])

    checkpoint = warehouse.checkpoint("publish_news", kafka=kafka)
    for_each_batch(
        warehouse.stream(schemas.NEWS_RESPONSES), publish_batch, checkpoint, every
    )
    return _read_published_events(
        warehouse,
        kafka,
        NEWS_TOPIC,
        events.build_news_events(warehouse.landed(schemas.NEWS_RESPONSES)),
    )


def publish_market_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tickers: Sequence[str] | None = None,
    kafka: str | None = None,
    every: int | None = None,
) -> DataFrame:
    """Publish the last 30 days of each landed price download as JSON events, and return all events to date."""
    warehouse = Warehouse(spark, data_dir, out_dir)

    def build_bar_events(downloads: DataFrame) -> DataFrame:
        return filter_to_watchlist(
            events.build_market_events(downloads),
            layers.load_watchlist(warehouse, tickers),
        )

    def publish_batch(downloads: DataFrame, batch_id: int) -> None:
        _publish_messages(
            warehouse,
            kafka,
            MARKET_TOPIC,
            events.encode_market_messages(build_bar_events(downloads)),
        )

    checkpoint = warehouse.checkpoint(
        "publish_bars", kafka=kafka, tickers=tickers and sorted(tickers)
    )
    for_each_batch(
        warehouse.stream(schemas.PRICE_DOWNLOADS), publish_batch, checkpoint, every
    )
    published = _read_published_events(
        warehouse,
        kafka,
        MARKET_TOPIC,
        events.build_market_events(warehouse.landed(schemas.PRICE_DOWNLOADS)),
    )
    return filter_to_watchlist(published, layers.load_watchlist(warehouse, tickers))


def ingest_bronze(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    kafka: str | None = None,
    every: int | None = None,
) -> DataFrame:
    """Consume both topics into the bronze tables, and return the outcome of each message.

    Each message is stored, skipped as a duplicate, ignored because of its topic, or quarantined as malformed,
    missing_field, null_key, bad_value or too_long.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    _consume_messages(warehouse, kafka, every)
    return warehouse.table(schemas.MESSAGE_OUTCOMES).read().drop("arrived_at")


def consumer_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_progress: Callable[[list[OutcomeCount]], None] | None = None,
    *,
    kafka: str | None = None,
    every: int | None = None,
) -> DataFrame:
    """Run the ``ingest_bronze`` consumer, and report counts of stored, skipped and rejected messages.

    The report has one row per topic and outcome, is cumulative across runs and counts redelivered messages once.
    Whenever message outcomes are recorded, it is passed to ``on_progress``, or logged if no callback is given.
    Deliveries are also logged for each micro-batch.
    """
    with DeliveryListener(partial(log.info, "Batch %d brought %s")).listening(spark):
        report = _consume_messages(
            Warehouse(spark, data_dir, out_dir), kafka, every, on_progress
        )
    return spark.createDataFrame(
        pa.Table.from_pylist([row._asdict() for row in report]), OUTCOME_COUNT_SCHEMA
    )


def ingest_bronze_news(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    kafka: str | None = None,
    every: int | None = None,
) -> DataFrame:
    """Consume the news topic, keeping the first article per URL, and return the table with new rows flagged."""
    return _ingest_route(Warehouse(spark, data_dir, out_dir), NEWS_ROUTE, kafka, every)


def ingest_bronze_market_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    kafka: str | None = None,
    every: int | None = None,
) -> DataFrame:
    """Consume the market topic, keeping the first bar per day, and return the table with new rows flagged."""
    return clean_bars(
        _ingest_route(Warehouse(spark, data_dir, out_dir), BAR_ROUTE, kafka, every)
    )


def rejected_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    kafka: str | None = None,
) -> DataFrame:
    """Return the messages that ingestion would quarantine, with the rejection reason, without writing anything."""
    pending = read_pending_messages(
        Warehouse(spark, data_dir, out_dir), kafka, streaming=False
    )
    return messages.get_rejected_messages(messages.validate_messages(pending))


def ingestion_lag(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    kafka: str | None = None,
) -> DataFrame:
    """Measure the first-arrival lag of articles and bars per topic and hour, to help tune polling intervals."""
    warehouse = Warehouse(spark, data_dir, out_dir)

    def compute_route_lags(route: Route) -> tuple[DataFrame, DataFrame]:
        pending = read_pending_messages(warehouse, kafka, route.topic, streaming=False)
        message_lags = lags.compute_message_lags(
            messages.validate_messages(pending, [route]), route
        )
        first_arrivals = lags.get_first_arrivals(
            message_lags, route, warehouse.starting_rows(route.table)
        )
        return message_lags.drop(*route.table.keys), first_arrivals.drop(
            *route.table.keys
        )

    (news_lags, first_news_lags), (bar_lags, first_bar_lags) = run_concurrently(
        spark, (partial(compute_route_lags, route) for route in ROUTES)
    )
    return lags.compute_hourly_lag_stats(
        news_lags.union(bar_lags), first_news_lags.union(first_bar_lags)
    )


def read_pending_messages(
    warehouse: Warehouse,
    kafka: str | None,
    topic: str | None = None,
    streaming: bool = True,
) -> DataFrame:
    """Read one or all topics from Kafka if brokers are given, otherwise union the published and landed messages."""
    transport = open_topics(warehouse, kafka)
    topics = [topic] if topic else [NEWS_TOPIC, MARKET_TOPIC]
    published = (transport.subscribe if streaming else transport.read)(
        warehouse.spark, topics
    )
    if kafka:
        return published
    spec = schemas.TOPIC_MESSAGES
    landed = (
        warehouse.stream(spec) if streaming else warehouse.landed(spec, optional=True)
    )
    return published.union(landed.filter(F.col("topic") == topic) if topic else landed)


def _consume_messages(
    warehouse: Warehouse,
    kafka: str | None,
    every: int | None,
    on_progress: Callable[[list[OutcomeCount]], None] | None = None,
) -> list[OutcomeCount]:
    def log_report(report: list[OutcomeCount]) -> None:
        log.info(
            "Messages so far: %s",
            {
                f"{topic}/{outcome}": count
                for topic, outcome, count, _ in report
                if count
            },
        )

    stream = read_pending_messages(warehouse, kafka)
    checkpoint = warehouse.checkpoint("ingest_bronze", kafka=kafka)
    return ingest(
        warehouse,
        stream,
        checkpoint,
        keep_outcomes=True,
        every=every,
        on_progress=on_progress or log_report,
    )


def _ingest_route(
    warehouse: Warehouse, route: Route, kafka: str | None, every: int | None
) -> DataFrame:
    stream = read_pending_messages(warehouse, kafka, route.topic)
    ingest(
        warehouse,
        stream,
        warehouse.checkpoint(f"ingest_{route.table.name}", kafka=kafka),
        [route],
        every=every,
    )
    bronze_df = warehouse.read(route.table).dropna(subset=list(route.table.keys))
    return bronze_df.withColumn(
        "is_new", F.col("id") > get_max_id(warehouse.landed(route.table, optional=True))
    )


def _publish_messages(
    warehouse: Warehouse, kafka: str | None, topic: str, outgoing: DataFrame
) -> None:
    observation = Observation()
    open_topics(warehouse, kafka).publish(
        outgoing.observe(observation, F.count("*").alias("events")), topic
    )
    log.info("Sent %d events to %s", observation.get["events"], topic)


def _read_published_events(
    warehouse: Warehouse, kafka: str | None, topic: str, landed_events: DataFrame
) -> DataFrame:
    """Read events back from a file-based topic. With Kafka, return ``landed_events``, since retention is limited."""
    if kafka:
        return landed_events
    return events.decode_messages(
        open_topics(warehouse).read(warehouse.spark, [topic]), landed_events
    )
