"""News jobs: article search, sentiment scoring and sentiment reports."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.classes import CLASSES, PROBABILITIES, most_likely_class
from riskloom.functions.text import MODEL_TEXT_LENGTH, article_text, model_text
from riskloom.models.boosting import TrainTestSplit
from riskloom.models.pretrained import NETWORK_FILE, PretrainedModel
from riskloom.models.words import WordWeights, fit_word_weights
from riskloom.operators import events, news, sentiment
from riskloom.operators.calendar import to_epoch_day
from riskloom.operators.ordering import top_n
from riskloom.operators.scopes import Scope, FULL_SCOPE, touched_by
from riskloom.plans import layers
from riskloom.session import run_concurrently, materialize
from riskloom.settings import DEFAULT_RUN_DATE
from riskloom.sources import schemas
from riskloom.sources.folders import exists, next_write_path
from riskloom.sources.tables import read_parquet
from riskloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def ticker_news_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tickers: Sequence[str] | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    hours: int = 168,
    per_ticker: int = 50,
) -> DataFrame:
    """Search the archive for each watchlist ticker's latest English articles, from the past week by default."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    start_date = (datetime.combine(run_date, time()) - timedelta(hours=hours)).date()
    archive = warehouse.landed(schemas.ARTICLE_ARCHIVE)
    return news.search(
        archive,
        layers.load_watchlist(warehouse, tickers),
        start_date,
        run_date,
        per_ticker,
    )


def multi_ticker_stories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return stories fetched under multiple tickers. Deduplication stores each under its first ticker only."""
    responses = Warehouse(spark, data_dir, out_dir).landed(schemas.NEWS_RESPONSES)
    return news.multi_ticker_stories(events.build_news_events(responses))


def approx_distinct_stories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return approximate distinct story and outlet counts per ticker, alongside the total number fetched."""
    responses = Warehouse(spark, data_dir, out_dir).landed(schemas.NEWS_RESPONSES)
    return news.distinct_stories(events.build_news_events(responses))


def unscored_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the unscored articles with their model input text."""
    text_columns = F.col("title"), F.col("description")
    is_truncated = F.coalesce(
        F.length(article_text(*text_columns)) > MODEL_TEXT_LENGTH, F.lit(False)
    )
    output_columns = model_text(*text_columns).alias("model_text"), is_truncated.alias(
        "truncated"
    )
    return layers.load_unscored_news(
        Warehouse(spark, data_dir, out_dir), "ticker", "published_at", *output_columns
    )


def newest_unscored(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, count: int = 50
) -> DataFrame:
    """Return the latest unscored articles, with null publication times first.

    Ranking uses only the ID and timestamp. The selected IDs are then pushed down into the scan of the text columns.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    backlog = layers.load_unscored_news(warehouse, "published_at")
    latest_ids = materialize(
        top_n(
            backlog, [F.desc_nulls_first("published_at"), "id"], count, "position"
        ).drop("published_at")
    )
    articles = warehouse.read(
        schemas.NEWS, scope=touched_by(latest_ids, ["id"], span="id")
    ).join(latest_ids, "id")
    return articles.select(
        "position", "id", "ticker", "title", "description", "published_at"
    )


def score_sentiment_backlog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    class_order: Sequence[str] | None = None,
) -> DataFrame:
    """Score all unscored articles, append the scores to the silver table and return the new scores.

    ``model_dir`` points to trained word weights or a pretrained model. The default is the landed word weights.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    return score_backlog(warehouse, load_text_model(warehouse, model_dir, class_order))


def pretrained_sentiment_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str,
    class_order: Sequence[str] | None = None,
) -> DataFrame:
    """Score all unscored articles with a user-supplied pretrained model, and return the new scores."""
    model = PretrainedModel.from_folder(spark, model_dir, class_order)
    return score_backlog(Warehouse(spark, data_dir, out_dir), model)


def score_backlog(warehouse: Warehouse, model: sentiment.TextModel) -> DataFrame:
    """Score all unscored articles with the given text model. Articles that fail remain in the backlog."""
    scores_table = warehouse.adopt(schemas.SCORES)
    # Compute the backlog from IDs only: most articles are already scored, and this avoids shuffling their text.
    backlog = materialize(layers.load_unscored_news(warehouse))
    articles = touched_by(backlog, ["id"], span="id")(
        warehouse.read(schemas.NEWS)
    ).join(backlog, "id", "left_semi")
    new_scores = scores_table.append(
        sentiment.score_articles(
            articles.selectExpr("id AS news_id", "title", "description"), model
        )
    )
    backlog_count, scored_count = run_concurrently(
        warehouse.spark, [backlog.count, new_scores.count]
    )
    log.info(
        "Scored %d articles; %d failed", scored_count, backlog_count - scored_count
    )
    return new_scores.withColumn("label", most_likely_class())


def load_text_model(
    warehouse: Warehouse,
    model_dir: str | None = None,
    class_order: Sequence[str] | None = None,
) -> sentiment.TextModel:
    """Load a pretrained model or trained word weights from ``model_dir``, defaulting to the landed weights."""
    spec = schemas.SENTIMENT_WEIGHTS
    if model_dir and exists(warehouse.spark, f"{model_dir}/{NETWORK_FILE}"):
        return PretrainedModel.from_folder(warehouse.spark, model_dir, class_order)
    weights = (
        read_parquet(warehouse.spark, spec.schema, model_dir)
        if model_dir
        else warehouse.landed(spec)
    )
    return WordWeights(weights, class_order or CLASSES)


def train_sentiment_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a sentiment model on the stored scores, save it, and predict a label for every article."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    labels = warehouse.read(schemas.SCORES).select(
        "news_id", most_likely_class().alias("stored_label")
    )
    texts = (
        warehouse.read(schemas.NEWS)
        .filter("title IS NOT NULL")
        .selectExpr("id AS news_id", "title", "description")
    )
    articles = texts.join(TrainTestSplit().of(labels, ["news_id"]), "news_id", "left")

    train_df = articles.filter("split = 'train'").withColumn(
        "text", model_text(F.col("title"), F.col("description"))
    )
    model_dir = next_write_path(spark, warehouse.path("sentiment_models"))
    fit_word_weights(train_df).write.parquet(model_dir)
    log.info("Saved the sentiment model in %s", model_dir)

    model = load_text_model(warehouse, model_dir)
    return sentiment.score_articles(
        articles.fillna({"split": "unscored"}), model
    ).select(
        "news_id",
        "stored_label",
        "split",
        *PROBABILITIES,
        F.col("label").alias("predicted_label"),
    )


def daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tickers: Sequence[str] | None = None,
    day: date | None = None,
) -> DataFrame:
    """Report each ticker's daily sentiment with counts of bullish, bearish and neutral articles.

    When filtering by ``tickers`` or ``day``, the matching article IDs are pushed down into the scan of the scores.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    scope = (
        Scope(lambda df: news.published_between(df, day, day), days=[to_epoch_day(day)])
        if day
        else FULL_SCOPE
    )
    articles = warehouse.read(schemas.NEWS, scope=scope)
    scores = warehouse.read(schemas.SCORES)
    if tickers is not None:
        articles = articles.filter(F.col("ticker").isin(*tickers))
    if tickers is not None or day is not None:
        scores = touched_by(
            sentiment.dated_articles(articles), ["news_id"], span="news_id"
        )(scores)
    return sentiment.daily_report(sentiment.join_scores_to_news(articles, scores))


def sentiment_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the scores into the model's five sentiment features per ticker and day."""
    return sentiment.daily_features(
        layers.load_scored_news(Warehouse(spark, data_dir, out_dir))
    )


def sentiment_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize all stored scores in a single row."""
    return sentiment.summarize_scores(
        Warehouse(spark, data_dir, out_dir).read(schemas.SCORES)
    )


def trading_day_sentiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each scored article to its ticker's next trading day, so that weekend news isn't dropped."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return sentiment.sentiment_by_trading_day(
        layers.load_scored_news(warehouse), layers.load_bars(warehouse)
    )


def rolling_sentiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute news volume and sentiment over a trailing one-week window for each bar."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return sentiment.rolling(
        layers.load_scored_news(warehouse), layers.load_bars(warehouse)
    )
