"""End-to-end pipelines that span several layers. Every stage is idempotent, so a rerun resumes an interrupted job."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models import boosting
from riskloom.operators import indicators, options, panel, sentiment
from riskloom.operators.indicators import INDICATOR_COLUMNS
from riskloom.operators.keyed import get_max_id, filter_to_watchlist
from riskloom.operators.messages import BAR_ROUTE, NEWS_ROUTE, Route
from riskloom.operators.scopes import touched_by
from riskloom.plans import ingestion, layers, silver
from riskloom.plans.features import save_training_set
from riskloom.plans.macro import macro_features
from riskloom.plans.news import score_sentiment_backlog
from riskloom.plans.prices import backfill_five_years, technical_indicators
from riskloom.plans.training import PRODUCTION_PARAMS, ensure_model
from riskloom.session import run_concurrently, materialize
from riskloom.settings import DEFAULT_RUN_DATE, TICKER_DATE_KEYS
from riskloom.sources.history import (
    LONG_PRICE_HISTORY,
    SHORT_PRICE_HISTORY,
    TickerHistory,
    save_dataset,
)
from riskloom.sources.schemas import (
    BARS,
    INDICATOR_REVISIONS,
    INDICATORS,
    NEWS,
    OPTION_CHAINS,
    OPTIONS,
    SCORES,
)
from riskloom.sources.tables import Table
from riskloom.sources.topics import open_topics
from riskloom.sources.warehouse import Warehouse
from riskloom.streaming.ingest import ingest


def news_to_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish, ingest and score the landed news responses, and report each ticker's daily sentiment."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    job_args = spark, data_dir, warehouse.out_dir
    table_init_tasks = [partial(warehouse.adopt, spec) for spec in (NEWS, SCORES)]
    run_concurrently(
        spark, [partial(ingestion.publish_news_events, *job_args), *table_init_tasks]
    )
    _ingest_published(warehouse, NEWS_ROUTE)
    score_sentiment_backlog(*job_args, model_dir=model_dir)
    return sentiment.daily_report(layers.load_scored_news(warehouse))


def prices_to_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and ingest the landed price downloads, then append and return the indicators for the new bars."""
    warehouse = Warehouse(spark, data_dir, out_dir)

    def ingest_new_bars() -> None:
        ingestion.publish_market_events(spark, data_dir, warehouse.out_dir)
        _ingest_published(warehouse, BAR_ROUTE)

    table, _ = run_concurrently(
        spark, [partial(_backfill_indicator_table, warehouse), ingest_new_bars]
    )
    new_indicators = materialize(
        _compute_missing_indicators(table, layers.load_bars(warehouse))
    )
    table.append(new_indicators)
    return new_indicators


def revise_indicators(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    kafka: str | None = None,
) -> DataFrame:
    """Ingest unconsumed bars, recompute and upsert the indicators they invalidate, and return the upserted rows.

    Every bar written since the last revision is treated as new, regardless of which job wrote it. Afterwards the
    indicator table matches a full recomputation.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    ingest_new_bars = partial(
        ingestion.ingest_bronze_market_data,
        spark,
        data_dir,
        warehouse.out_dir,
        kafka=kafka,
    )
    table, bars = run_concurrently(
        spark, [partial(_backfill_indicator_table, warehouse), ingest_new_bars]
    )
    watermark_table = warehouse.table(INDICATOR_REVISIONS)
    if watermark_table.exists():
        bars = bars.withColumn(
            "is_new", F.col("id") > get_max_id(watermark_table.read())
        )
    updates = materialize(indicators.recompute_stale_indicators(bars))
    table.upsert(updates, touched_by(updates, ["ticker"], span="date"))
    watermark_table.insert(bars.selectExpr("max(id) AS id").dropna())
    action = F.when(F.col("is_new"), "inserted").otherwise("replaced")
    return updates.select(*TICKER_DATE_KEYS, action.alias("action"), *INDICATOR_COLUMNS)


def onboard_tickers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tickers: Sequence[str] | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Add tickers to both price histories and the option features, and report their coverage of the watchlist.

    Existing rows for other tickers are unchanged. If ``tickers`` is omitted, onboard the watchlist tickers that have no
    stored bars, and also backfill any data that was never loaded for the others.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    watchlist = layers.load_watchlist(warehouse).select("ticker")
    existing_tickers = (
        layers.load_bars(warehouse)
        .select("ticker")
        .distinct()
        .withColumn("is_new", F.lit(False))
    )
    report = materialize(
        watchlist.join(existing_tickers, "ticker", "left").fillna({"is_new": True})
    )
    target_tickers = (
        report.filter("is_new").select("ticker")
        if tickers is None
        else layers.load_watchlist(warehouse, tickers)
    )

    def backfill_history(history: TickerHistory, lookback: timedelta) -> None:
        pending_tickers = (
            target_tickers.union(history.uncovered(warehouse, watchlist)).distinct()
            if tickers is None
            else target_tickers
        )
        date_range = run_date - lookback, run_date
        history.replace(
            warehouse,
            layers.load_downloaded_history(warehouse, pending_tickers, *date_range),
            pending_tickers,
            *date_range,
        )

    def backfill_options() -> None:
        chains = warehouse.landed(OPTION_CHAINS, optional=True)
        features = filter_to_watchlist(
            options.daily_features(touched_by(target_tickers, ["ticker"])(chains)),
            target_tickers,
        )
        silver.upsert_option_features(warehouse, features)
        if tickers is None:
            silver.upsert_option_features(
                warehouse, silver.compute_missing_option_features(warehouse)
            )

    history_specs = (LONG_PRICE_HISTORY, layers.LONG_HISTORY_PERIOD), (
        SHORT_PRICE_HISTORY,
        layers.SHORT_HISTORY_PERIOD,
    )
    run_concurrently(
        spark,
        [
            backfill_options,
            *(partial(backfill_history, *spec) for spec in history_specs),
        ],
    )

    def aggregate_by_ticker(
        df: DataFrame, count_col: str, *agg_exprs: str
    ) -> DataFrame:
        return df.groupBy("ticker").agg(
            F.count("*").alias(count_col), *map(F.expr, agg_exprs)
        )

    history_aggs = (
        "min(date) AS first_date",
        "max(date) AS last_date",
        "max_by(close, date) AS last_close",
    )
    option_aggs = (
        "max(date) AS options_date",
        "max_by(gamma_exposure, date) AS gamma_exposure",
    )
    count_cols = ["history_rows", "short_history_rows", "option_days"]
    for ticker_stats in (
        aggregate_by_ticker(
            LONG_PRICE_HISTORY.stored(warehouse), count_cols[0], *history_aggs
        ),
        aggregate_by_ticker(SHORT_PRICE_HISTORY.stored(warehouse), count_cols[1]),
        aggregate_by_ticker(
            warehouse.table(OPTIONS).read(), count_cols[2], *option_aggs
        ),
    ):
        report = report.join(ticker_stats, "ticker", "left")
    return report.fillna(0, count_cols).select(
        *dict.fromkeys(["ticker", "is_new", *count_cols, *report.columns])
    )


def daily_risk_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    kafka: str | None = None,
    model_dir: str | None = None,
    trees: int = PRODUCTION_PARAMS.trees,
) -> DataFrame:
    """Run the daily pipeline, from message ingestion to a registered model and a next-day VaR forecast per ticker.

    The run date is used as the model version. The forecasts are saved under that version and returned.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    job_args = spark, data_dir, warehouse.out_dir

    def process_messages() -> None:
        ingestion.ingest_bronze(*job_args, kafka=kafka)
        score_news = partial(score_sentiment_backlog, *job_args, model_dir=model_dir)
        run_concurrently(spark, [score_news, partial(technical_indicators, *job_args)])

    def update_option_and_macro_features() -> None:
        silver.update_option_features(warehouse)
        macro_features(*job_args)

    run_concurrently(
        spark,
        [
            process_messages,
            update_option_and_macro_features,
            partial(backfill_five_years, *job_args, run_date=run_date),
        ],
    )

    features = materialize(layers.load_prepared_panel(warehouse, run_date))
    save_training_set(warehouse, panel.build_training_matrix(features))
    version = run_date.isoformat()
    model = ensure_model(warehouse, version, run_date, trees).load(version)

    scored_news = warehouse.read(NEWS).join(
        warehouse.read(SCORES).selectExpr("news_id AS id"), "id", "left_semi"
    )
    article_counts = scored_news.groupBy("ticker").agg(
        F.count("*").alias("scored_articles")
    )
    forecasts = boosting.predict(model, panel.get_latest_rows(features)).join(
        article_counts, "ticker", "left"
    )
    report_cols = (
        "num_bars",
        "scored_articles",
        "volatility_20d",
        "sentiment_score",
        "gamma_exposure",
        boosting.PREDICTION_COL,
    )
    report = forecasts.fillna({"scored_articles": 0}).select(
        *TICKER_DATE_KEYS, *report_cols
    )
    return save_dataset(report, warehouse.path("forecasts", version))


def _ingest_published(warehouse: Warehouse, route: Route) -> None:
    stream = open_topics(warehouse).subscribe(warehouse.spark, [route.topic])
    ingest(
        warehouse,
        stream,
        warehouse.checkpoint(f"published_{route.table.name}"),
        [route],
    )


def _backfill_indicator_table(warehouse: Warehouse) -> Table:
    """Ensure the indicator table has a row for every landed bar, even if other jobs partly populated it, and return it."""
    table = warehouse.table(INDICATORS)
    landed_bars = indicators.clean_bars(warehouse.landed(BARS, optional=True))
    table.append(
        _compute_missing_indicators(table, landed_bars)
        if table.exists()
        else indicators.technical_indicators(landed_bars)
    )
    return table


def _compute_missing_indicators(table: Table, bars: DataFrame) -> DataFrame:
    """Return the close and indicators for bars missing from the table, computing only the affected tickers."""
    missing_keys = materialize(table.absent(bars.select(*TICKER_DATE_KEYS)))
    affected_bars = touched_by(missing_keys, ["ticker"])(bars)
    return indicators.technical_indicators(affected_bars, keep=["close"]).join(
        missing_keys, TICKER_DATE_KEYS, "left_semi"
    )
