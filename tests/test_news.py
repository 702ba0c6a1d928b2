"""Tests for news search, sentiment models and daily sentiment aggregation. All articles are synthetic."""

import math
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions.classes import CLASSES
from riskloom.models.pretrained import PretrainedModel
from riskloom.models.words import WordWeights, fit_word_weights
from riskloom.operators.sentiment import score_articles
from riskloom.plans import news
from riskloom.sources.schemas import (
    ARTICLE_ARCHIVE,
    BARS,
    NEWS,
    SCORES,
    SENTIMENT_WEIGHTS,
    WATCHLIST,
)
from riskloom.sources.warehouse import Warehouse
from tests import word_network
from tests.helpers import (
    assert_tables_equal,
    day,
    make_df,
    land,
    timestamp_at,
    to_sorted_tuples,
)


def test_search_matches_whole_tokens_with_ascii_only_case_folding(spark, data_dir):
    noon = datetime(2025, 6, 25, 12)
    articles = [
        ("(ABC) and $ABC", "abc's day", noon, "en"),
        (None, "Abc", datetime(2025, 6, 30, 23, 59), "en"),
        ("ABC", None, datetime(2025, 6, 23), "en"),
        ("ABCD ABC1 A", "BC", noon, "en"),
        ("ABC", None, noon, "EN"),
        ("ABC", None, datetime(2025, 7, 1), "en"),
        ("\N{KELVIN SIGN}O kin BRK.B", None, noon, "en"),
    ]
    columns = ("title", "description", "published_at", "language")
    land(
        data_dir,
        ARTICLE_ARCHIVE,
        [dict(zip(columns, row), article_id=n) for n, row in enumerate(articles)],
    )
    land(
        data_dir,
        WATCHLIST,
        [("aBC",), ("KO",), ("\N{KELVIN SIGN}IN",), ("BRK.B",), ("",)],
    )
    matches_df = news.ticker_news_search(spark, data_dir, per_ticker=2)
    assert to_sorted_tuples(
        matches_df, "ticker", "position", "article_id", "total_results"
    ) == [("aBC", 1, 1, 3), ("aBC", 2, 0, 3)]


def test_backlog_scoring_is_idempotent_and_leaves_failures_unscored(
    spark, data_dir, out_dir, caplog
):
    land(data_dir, SENTIMENT_WEIGHTS, [("up", 0.0, 0.0, math.log(2))])
    titles = {1: "scored", 2: "UP, up!", 3: "123", 4: None, 5: "x" * 498 + " up"}
    land(data_dir, NEWS, [(news_id, "A", title) for news_id, title in titles.items()])
    land(data_dir, SCORES, [(1, -1.0, 0.0, 0.0, 1.0, 1.0)])
    with caplog.at_level("INFO", "riskloom"):
        new_scores_df = news.score_sentiment_backlog(spark, data_dir, out_dir)
    expected = [
        (2, pytest.approx(0.5), "Positive"),
        (3, 0.0, "Negative"),
        (5, 0.0, "Negative"),
    ]
    assert (
        to_sorted_tuples(new_scores_df, "news_id", "sentiment_score", "label")
        == expected
    )
    assert "Scored 3 articles; 1 failed" in caplog.text
    assert news.score_sentiment_backlog(spark, data_dir, out_dir).isEmpty()
    assert to_sorted_tuples(news.unscored_articles(spark, data_dir, out_dir)) == [
        (4, "A", None, None, False)
    ]
    assert to_sorted_tuples(
        news.sentiment_summary(spark, data_dir, out_dir),
        "total_analyzed",
        "min_sentiment",
    ) == [(4, -1.0)]


def test_exported_model_uses_own_class_order_and_truncates_to_512_tokens(
    spark, data_dir, tmp_path
):
    logits = {"up": (math.log(2), 0, 0), "down": (0, 1, 0)}
    model_dir = word_network.export(
        tmp_path, logits, ("positive", "negative", "neutral")
    )
    land(data_dir, NEWS, [(1, "A", "up"), (2, "A", "down", "down and down")])
    scores = to_sorted_tuples(
        news.score_sentiment_backlog(spark, data_dir, model_dir=model_dir),
        "news_id",
        "label",
        "confidence",
    )
    assert scores == [
        (1, "Positive", pytest.approx(0.5)),
        (2, "Negative", pytest.approx(1 / (1 + 2 / math.e**3))),
    ]

    long_text_df = make_df(spark, "key int, text string", [(1, "down " * 600)])
    assert PretrainedModel.from_folder(spark, model_dir).logits(
        long_text_df
    ).first().logits == [0, 512, 0]


def test_inference_failure_drops_only_the_bad_record(spark):
    def predict(texts):
        if "poison" in texts:
            raise ValueError("cannot read this")
        return np.array([[0, 0, math.nan if text == "blank" else 1] for text in texts])

    bad_titles = {7: "poison", 8: "blank"}
    rows = [(key, bad_titles.get(key, "fine")) for key in range(100)]
    articles_df = make_df(spark, "key int, title string, description string", rows)
    scored_df = score_articles(articles_df, PretrainedModel(lambda: predict, CLASSES))
    assert to_sorted_tuples(scored_df, "key", "label") == [
        (key, "Positive") for key in range(100) if key not in bad_titles
    ]


def test_runtime_failure_after_model_load_fails_job(spark):
    def predict(texts):
        raise RuntimeError("the device is lost")

    articles_df = make_df(
        spark, "key int, title string, description string", [(1, "fine")]
    )
    with pytest.raises(Exception, match="the device is lost"):
        score_articles(articles_df, PretrainedModel(lambda: predict, CLASSES)).collect()


def test_every_token_gets_weights_when_vocabulary_exceeds_bucket_count(spark):
    words = [first + second for first in "abcde" for second in "abcde"]
    rows = [(news_id, word, CLASSES[news_id % 3]) for news_id, word in enumerate(words)]
    weights_df = fit_word_weights(
        make_df(spark, "news_id int, text string, stored_label string", rows), buckets=4
    )
    assert to_sorted_tuples(weights_df, "token") == [(word,) for word in words]


def test_trained_model_is_accurate_on_holdout_and_usable_by_scoring_job(
    spark, data_root, out_dir
):
    sample_dir = str(data_root / "sf0.01")
    predictions_df = news.train_sentiment_model(spark, sample_dir, out_dir)
    predictions_pdf = predictions_df.toPandas()
    holdout_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert (holdout_pdf.predicted_label == holdout_pdf.stored_label).mean() > 0.75
    assert 0.15 < len(holdout_pdf) / predictions_pdf.stored_label.count() < 0.25
    assert np.allclose(
        predictions_pdf.negative_prob
        + predictions_pdf.neutral_prob
        + predictions_pdf.positive_prob,
        1,
    )
    assert (
        len(predictions_pdf)
        == Warehouse(spark, sample_dir).read(NEWS).where("title IS NOT NULL").count()
    )

    (model_dir,) = Path(out_dir, "sentiment_models").iterdir()
    scored_df = news.score_sentiment_backlog(
        spark, sample_dir, model_dir=str(model_dir)
    )
    expected_df = predictions_df.where("split = 'unscored'").withColumnRenamed(
        "predicted_label", "label"
    )
    assert_tables_equal(
        *(
            df.select("news_id", "positive_prob", "label")
            for df in (scored_df, expected_df)
        )
    )


def test_model_trained_on_single_class_returns_three_probabilities(spark):
    articles_df = make_df(
        spark,
        "news_id int, title string, description string",
        [(1, "calm day"), (2, "")],
    )
    train_df = articles_df.withColumns(
        {"text": F.col("title"), "stored_label": F.lit("Neutral")}
    )
    neutral_row, empty_text_row = sorted(
        score_articles(articles_df, WordWeights(fit_word_weights(train_df))).collect()
    )
    assert (
        neutral_row.label == "Neutral"
        and neutral_row.negative_prob == pytest.approx(neutral_row.positive_prob)
    )
    assert empty_text_row.confidence == pytest.approx(1 / 3)


def test_sentiment_thresholds_weekend_rollover_and_rolling_window(spark, data_dir):
    saturday_scores = dict(enumerate((-0.5, -0.2, 0.0, 0.2, 0.75)))
    incomplete_articles = [
        {"id": 5, "ticker": "A"},
        {"id": 6, "published_at": timestamp_at(5)},
    ]
    land(
        data_dir,
        NEWS,
        [
            {"id": news_id, "ticker": "A", "published_at": timestamp_at(5)}
            for news_id in saturday_scores
        ]
        + incomplete_articles,
    )
    land(
        data_dir,
        SCORES,
        [
            (news_id, saturday_scores.get(news_id, 1.0), 0, 0, 0, 0.5)
            for news_id in range(8)
        ],
    )
    land(data_dir, BARS, [(n, "A", day(n)) for n in (4, 7, 11, 12)])
    mean = pytest.approx(0.05)
    assert to_sorted_tuples(news.daily_sentiment(spark, data_dir)) == [
        ("A", day(5), 5, mean, 0.5, 1, 1, 3)
    ]
    assert news.daily_sentiment(spark, data_dir, tickers=["A"], day=day(5)).count() == 1
    assert news.daily_sentiment(spark, data_dir, day=day(4)).isEmpty()
    assert to_sorted_tuples(news.sentiment_features(spark, data_dir)) == [
        ("A", day(5), mean, 5, 0.5, 2, 2)
    ]
    assert to_sorted_tuples(news.trading_day_sentiment(spark, data_dir)) == [
        ("A", day(7), 5, 5, mean, 0.5)
    ]
    rolling_rows = to_sorted_tuples(
        news.rolling_sentiment(spark, data_dir),
        "date",
        "num_articles",
        "weekly_sentiment",
    )
    assert rolling_rows == [
        (day(4), 0, None),
        (day(7), 5, mean),
        (day(11), 5, mean),
        (day(12), 0, None),
    ]


def test_sentiment_summary_is_empty_without_scores(spark, data_dir):
    land(data_dir, SCORES, [])
    assert news.sentiment_summary(spark, data_dir).isEmpty()
