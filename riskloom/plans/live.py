"""Streaming jobs. Each resumes from its checkpoint, incrementally updates one table, and returns that table.

Jobs stop once all available input is processed, unless ``every`` sets a polling interval in seconds.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models import boosting
from riskloom.models.registry import STUDIED, Registry
from riskloom.operators import indicators, sentiment
from riskloom.operators.messages import ARRIVAL_ORDER
from riskloom.operators.panel import feature_names
from riskloom.operators.scopes import touched_by
from riskloom.plans.features import TRAINING_SET, get_or_create_training_set
from riskloom.plans.ingestion import read_pending_messages
from riskloom.plans.news import load_text_model
from riskloom.plans.training import EXPERIMENT_PARAMS, quarter_start
from riskloom.session import cached
from riskloom.settings import (
    DEFAULT_RUN_DATE,
    MARKET_TICKER,
    NEWS_TOPIC,
    TICKER_DATE_KEYS,
)
from riskloom.sources.deliveries import get_file_ledger, source_file
from riskloom.sources.feeds import stream_committed_files
from riskloom.sources.folders import get_latest_committed_write, write_number
from riskloom.sources.schemas import (
    BARS,
    MACRO,
    MACRO_OBSERVATIONS,
    NEWS,
    OPTION_CHAINS,
    SCORES,
    TIMED_OPTIONS,
    TableSpec,
)
from riskloom.sources.tables import Table
from riskloom.sources.warehouse import Warehouse
from riskloom.streaming import schemas, views
from riskloom.streaming.arrivals import ChangeFeed, read_batch_files
from riskloom.streaming.runner import for_each_batch


def stream_sentiment_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    kafka: str | None = None,
    every: int | None = None,
) -> DataFrame:
    """Score articles from the news topic, keeping one row per new URL from its earliest message across batches."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    update_fn = partial(
        views.update_scores, model=load_text_model(warehouse, model_dir)
    )
    scores = _run_streaming_update(
        warehouse,
        schemas.LIVE_SCORES,
        read_pending_messages(warehouse, kafka, NEWS_TOPIC),
        update_fn,
        every,
    )
    return scores.filter("label IS NOT NULL").drop(*ARRIVAL_ORDER)


def stream_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: int | None = None,
) -> DataFrame:
    """Update each ticker's daily sentiment as articles and scores arrive on separate streams."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    projections = {
        NEWS: sentiment.dated_articles,
        SCORES: lambda scores: scores.select(
            "news_id", "sentiment_score", "confidence"
        ),
    }
    return _stream_from_notifications(
        ChangeFeed(warehouse, projections),
        schemas.LIVE_DAILY_SENTIMENT,
        views.update_daily_sentiment,
        every,
    )


def stream_latest_indicators(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: int | None = None,
) -> DataFrame:
    """Update each ticker's latest indicators as bars arrive, including late-arriving bars."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    projections = {
        BARS: lambda bars: indicators.clean_bars(
            bars.select(*TICKER_DATE_KEYS, "high", "low", "close")
        )
    }
    states = _stream_from_notifications(
        ChangeFeed(warehouse, projections),
        schemas.LIVE_INDICATORS,
        views.update_latest_indicators,
        every,
    )
    return states.select(*TICKER_DATE_KEYS, "num_bars", *indicators.INDICATOR_COLUMNS)


def stream_options_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: int | None = None,
) -> DataFrame:
    """Update the silver option features as snapshots arrive, using the latest snapshot of each day."""
    warehouse = Warehouse(spark, data_dir, out_dir)

    def process_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        views.update_options(warehouse, batch.drop("file"))
        get_file_ledger(warehouse, OPTION_CHAINS, TIMED_OPTIONS.name).insert(
            batch.select("file.*").distinct()
        )

    contracts = warehouse.stream(OPTION_CHAINS).select("*", source_file())
    return _run_streaming_update(
        warehouse, TIMED_OPTIONS, contracts, process_batch, every
    )


def stream_macro_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: int | None = None,
) -> DataFrame:
    """Update the silver macro table as observations, revisions and the market ticker's option chains arrive."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    observations = warehouse.stream(MACRO_OBSERVATIONS).select(
        F.struct("*").alias("observation")
    )
    chains = warehouse.stream(OPTION_CHAINS).filter(F.col("ticker") == MARKET_TICKER)
    combined_stream = observations.unionByName(
        chains.select(F.struct("*").alias("contract")), allowMissingColumns=True
    )
    return _run_streaming_update(
        warehouse, MACRO, combined_stream, views.update_macro, every
    )


def stream_topic_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    kafka: str | None = None,
    every: int | None = None,
) -> DataFrame:
    """Track ingestion metrics per topic partition and hour: messages, redeliveries, bytes and offsets."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    spec = schemas.LIVE_TOPIC_ACTIVITY
    update_fn = partial(views.update_topic_activity, warehouse)
    for_each_batch(
        read_pending_messages(warehouse, kafka),
        update_fn,
        warehouse.checkpoint(spec.name),
        every,
    )
    return warehouse.table(spec).read()


def stream_var_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    every: int | None = None,
) -> DataFrame:
    """Score the current quarter's feature rows as they are written, using a model trained on earlier data.

    The model is registered on the first run and reused after a restart. Only the latest committed version of
    the training set is scored, and predictions are stored separately for each version.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    training_set = get_or_create_training_set(warehouse, run_date)
    cutoff = quarter_start(run_date)
    registry = Registry(warehouse)
    model_version = f"before-{cutoff}"
    split = boosting.TrainTestSplit(cutoff=cutoff)
    registry.register(
        model_version,
        run_date,
        split.of(training_set),
        feature_names(training_set),
        EXPERIMENT_PARAMS,
        split,
        lambda _: STUDIED,
    )
    model = registry.load(model_version)
    path = warehouse.path(TRAINING_SET)
    spec = schemas.LIVE_PREDICTIONS

    def get_latest_version_and_table() -> tuple[int, Table]:
        dataset_version = write_number(get_latest_committed_write(spark, path))
        return dataset_version, Table(
            spark, warehouse.path(spec.name, f"of-set-{dataset_version:06d}"), spec
        )

    def score_batch(notifications: DataFrame, batch_id: int) -> None:
        dataset_version, table = get_latest_version_and_table()
        new_rows = read_batch_files(
            notifications, training_set.schema.toDDL(), [dataset_version]
        ).filter(F.col("date") >= cutoff)
        table.insert(
            boosting.predict(model, new_rows), touched_by(new_rows, TICKER_DATE_KEYS)
        )

    for_each_batch(
        stream_committed_files(spark, path),
        score_batch,
        warehouse.checkpoint(spec.name),
        every,
    )
    return get_latest_version_and_table()[1].read()


def _stream_from_notifications(
    change_feed: ChangeFeed,
    target: TableSpec,
    update_fn: Callable[[Warehouse, DataFrame], None],
    every: int | None,
) -> DataFrame:
    def process_notifications(warehouse: Warehouse, batch: DataFrame) -> None:
        with cached(batch):
            update_fn(warehouse, change_feed.rows(batch))

    return _run_streaming_update(
        change_feed.warehouse,
        target,
        change_feed.stream(),
        process_notifications,
        every,
    )


def _run_streaming_update(
    warehouse: Warehouse,
    target: TableSpec,
    stream: DataFrame,
    update_fn: Callable[[Warehouse, DataFrame], None],
    every: int | None,
) -> DataFrame:
    for_each_batch(
        stream,
        lambda batch, _: update_fn(warehouse, batch),
        warehouse.checkpoint(target.name),
        every,
    )
    return warehouse.table(target).read()
