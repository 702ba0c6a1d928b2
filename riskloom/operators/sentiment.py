"""Article sentiment scoring and aggregation by ticker and date."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.classes import (
    PROBABILITIES,
    class_probabilities,
    most_likely_class,
)
from riskloom.functions.text import model_text
from riskloom.settings import TICKER_DATE_KEYS

# Reports classify scores above this threshold as bullish and below its negative as bearish. Model features use 0.
REPORT_THRESHOLD = 0.2


class TextModel(Protocol):
    """A three-class sentiment model."""

    class_order: Sequence[str]

    def logits(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``logits``, an array ordered by ``class_order``, or null if inference fails.

        All other columns identify the row and are passed through.
        """


def get_unscored_articles(news: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the articles that have no sentiment score."""
    return news.join(scores.selectExpr("news_id AS id"), "id", "left_anti")


def score_articles(articles: DataFrame, model: TextModel) -> DataFrame:
    """Replace ``title`` and ``description`` with class probabilities, score, confidence and label.

    Articles with a null title or failed inference are dropped.
    """
    texts = articles.filter("title IS NOT NULL").withColumn(
        "text", model_text(F.col("title"), F.col("description"))
    )
    # Drop failed rows with explode. A filter would be pushed down below the model call and run inference twice.
    predictions = model.logits(texts.drop("title", "description")).withColumn(
        "logits", F.explode(F.array_compact(F.array("logits")))
    )
    sentiment_cols = {
        "sentiment_score": F.col("positive_prob") - F.col("negative_prob"),
        "confidence": F.greatest(*PROBABILITIES),
        "label": most_likely_class(),
    }
    probability_cols = class_probabilities(F.col("logits"), model.class_order)
    return (
        predictions.withColumns(probability_cols)
        .withColumns(sentiment_cols)
        .drop("logits")
    )


def dated_articles(news: DataFrame) -> DataFrame:
    """Return the ID, ticker and publication date of articles that have both a ticker and a timestamp."""
    valid_news = news.filter("ticker IS NOT NULL AND published_at IS NOT NULL")
    return valid_news.selectExpr(
        "id AS news_id", "ticker", "to_date(published_at) AS date"
    )


def join_scores_to_news(news: DataFrame, scores: DataFrame) -> DataFrame:
    """Join each score to its article's ticker and publication date."""
    return dated_articles(news).join(
        scores.select("news_id", "sentiment_score", "confidence"), "news_id"
    )


def _daily_totals(
    scored_news: DataFrame, threshold: float = REPORT_THRESHOLD
) -> DataFrame:
    score = F.col("sentiment_score")
    return scored_news.groupBy(*TICKER_DATE_KEYS).agg(
        F.count("*").alias("articles"),
        F.sum(score).alias("score_sum"),
        F.sum("confidence").alias("confidence_sum"),
        F.count_if(score > threshold).alias("bullish"),
        F.count_if(score < -threshold).alias("bearish"),
    )


def daily_report(scored_news: DataFrame) -> DataFrame:
    """Compute mean score, mean confidence and bullish, bearish and neutral article counts per ticker and date."""
    return _daily_totals(scored_news).selectExpr(
        *TICKER_DATE_KEYS,
        "articles AS num_articles",
        "score_sum / articles AS daily_sentiment",
        "confidence_sum / articles AS avg_confidence",
        "bullish AS bullish_count",
        "bearish AS bearish_count",
        "articles - bullish - bearish AS neutral_count",
    )


def daily_features(scored_news: DataFrame) -> DataFrame:
    """Compute the model's five sentiment features per ticker and date."""
    return _daily_totals(scored_news, threshold=0.0).selectExpr(
        *TICKER_DATE_KEYS,
        "score_sum / articles AS sentiment_score",
        "articles AS num_articles",
        "confidence_sum / articles AS sentiment_confidence",
        "bullish AS bullish_articles",
        "bearish AS bearish_articles",
    )


def summarize_scores(scores: DataFrame) -> DataFrame:
    """Aggregate all scores into a single summary row, or no rows if the input is empty."""
    summary = scores.agg(
        F.count("*").alias("total_analyzed"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.min("sentiment_score").alias("min_sentiment"),
        F.max("sentiment_score").alias("max_sentiment"),
        F.avg("confidence").alias("avg_confidence"),
    )
    return summary.filter("total_analyzed > 0")


def _build_news_bar_timeline(scored_news: DataFrame, bars: DataFrame) -> DataFrame:
    """Union daily sentiment totals with bar dates, so a window function can replace a range join."""
    trading_days = bars.selectExpr(*TICKER_DATE_KEYS, "date AS bar_date")
    return _daily_totals(scored_news).unionByName(
        trading_days, allowMissingColumns=True
    )


def sentiment_by_trading_day(scored_news: DataFrame, bars: DataFrame) -> DataFrame:
    """Aggregate sentiment per bar, assigning each article to its ticker's first bar on or after the publication date."""
    descending_window = Window.partitionBy("ticker").orderBy(F.desc("date"))
    aligned = _build_news_bar_timeline(scored_news, bars).withColumn(
        "bar_date", F.min("bar_date").over(descending_window)
    )
    totals = (
        aligned.filter("articles IS NOT NULL AND bar_date IS NOT NULL")
        .groupBy("ticker", "bar_date")
        .agg(
            F.sum("articles").alias("num_articles"),
            F.sum(
                F.when(F.col("date") < F.col("bar_date"), F.col("articles")).otherwise(
                    0
                )
            ).alias("carried_articles"),
            (F.sum("score_sum") / F.sum("articles")).alias("sentiment_score"),
            (F.sum("confidence_sum") / F.sum("articles")).alias("sentiment_confidence"),
        )
    )
    return totals.withColumnRenamed("bar_date", "date")


def rolling(scored_news: DataFrame, bars: DataFrame, days: int = 7) -> DataFrame:
    """Compute news volume and sentiment over a trailing window of ``days`` calendar days ending at each bar."""
    rolling_window = (
        Window.partitionBy("ticker")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    rolling_sums = {
        name: F.sum(name).over(rolling_window)
        for name in ("articles", "score_sum", "bullish", "bearish")
    }
    return (
        _build_news_bar_timeline(scored_news, bars)
        .withColumns(rolling_sums)
        .filter("bar_date IS NOT NULL")
        .selectExpr(
            *TICKER_DATE_KEYS,
            "coalesce(articles, 0) AS num_articles",
            "score_sum / articles AS weekly_sentiment",
            "coalesce(bullish, 0) AS bullish_count",
            "coalesce(bearish, 0) AS bearish_count",
        )
    )
