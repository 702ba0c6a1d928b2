"""Tests that multi-layer jobs are idempotent: reruns leave the tables in the same state as a single clean run."""

from riskloom.operators import indicators
from riskloom.plans import chains, ingestion, layers, live, news, prices, upkeep
from riskloom.sources import schemas
from riskloom.sources.warehouse import Warehouse
from tests.helpers import (
    assert_tables_equal,
    day,
    land,
    timestamp_at,
    run_reference_sql,
    to_sorted_tuples,
)
from tests.payloads import make_article_payload, make_bar_payload, make_message_rows


def test_late_bar_revises_indicators_even_after_other_jobs_run(
    spark, data_dir, out_dir
):
    existing_bars = [(ticker, n) for ticker in "AB" for n in range(15) if n != 10] + [
        ("YOUNG", n) for n in range(13)
    ]
    land(
        data_dir,
        schemas.BARS,
        [
            (bar_id, ticker, day(n), None, n + 3.0, 1.0, n + 2.0)
            for bar_id, (ticker, n) in enumerate(existing_bars)
        ],
    )
    prices.technical_indicators(spark, data_dir, out_dir)
    late_payloads = [
        make_bar_payload(date=str(day(10))),
        make_bar_payload(ticker="YOUNG", date=str(day(13))),
    ]
    land(data_dir, schemas.TOPIC_MESSAGES, make_message_rows(late_payloads))
    for job in (
        ingestion.ingest_bronze_market_data,
        prices.technical_indicators,
        upkeep.compact_tables,
    ):
        job(spark, data_dir, out_dir)

    revision_counts_df = (
        chains.revise_indicators(spark, data_dir, out_dir)
        .groupBy("ticker", "action")
        .count()
    )
    expected = [
        ("A", "inserted", 1),
        ("A", "replaced", 4),
        ("YOUNG", "inserted", 1),
        ("YOUNG", "replaced", 13),
    ]
    assert to_sorted_tuples(revision_counts_df) == expected
    assert chains.revise_indicators(spark, data_dir, out_dir).isEmpty()
    warehouse = Warehouse(spark, data_dir, out_dir)
    assert_tables_equal(
        warehouse.read(schemas.INDICATORS),
        indicators.technical_indicators(layers.load_bars(warehouse)),
    )


def test_prices_to_indicators_is_idempotent(spark, data_dir, out_dir):
    land(data_dir, schemas.WATCHLIST, [("A",), ("MUCHTOOLONG",)])
    land(data_dir, schemas.BARS, [(1, "A", day(0), None, None, None, 2.0)])
    quotes = [
        ("A", 0, 9.0, 1),
        ("A", 1, 3.0, 1),
        ("A", 1, 8.0, 2),
        ("MUCHTOOLONG", 1, 1.0, 1),
    ]
    rows = [
        (ticker, day(n), None, None, None, close, None, 1.0, timestamp_at(download_day))
        for ticker, n, close, download_day in quotes
    ]
    land(data_dir, schemas.PRICE_DOWNLOADS, rows)
    upkeep.create_tables(spark, data_dir, out_dir)
    inserted_df = chains.prices_to_indicators(spark, data_dir, out_dir)
    assert to_sorted_tuples(inserted_df, "ticker", "date", "close", "returns_1d") == [
        ("A", day(1), 3.0, 0.5)
    ]
    assert chains.prices_to_indicators(spark, data_dir, out_dir).isEmpty()
    tables = map(
        Warehouse(spark, data_dir, out_dir).read,
        (schemas.BARS, schemas.INDICATORS, schemas.QUARANTINE),
    )
    assert [table.count() for table in tables] == [2, 2, 1]


def test_news_to_daily_sentiment_is_idempotent(spark, data_dir, out_dir):
    # Synthetic articles; the second has a malformed timestamp.
    articles = [
        {"title": "up", "url": "shared", "published_at": "2025-01-06T23:00:00-05:00"},
        {"title": "up", "url": "undated", "published_at": "last week"},
    ]
    responses = [
        (2, "LOSER", timestamp_at(1), "ok", 2, None, articles),
        (1, "A", timestamp_at(1), "ok", 2, None, articles),
    ]
    land(data_dir, schemas.NEWS_RESPONSES, responses)
    land(data_dir, schemas.SENTIMENT_WEIGHTS, [("up", 0.0, 0.0, 5.0)])
    for _ in range(2):
        report_df = chains.news_to_daily_sentiment(spark, data_dir, out_dir)
        assert to_sorted_tuples(
            report_df, "ticker", "date", "num_articles", "bullish_count"
        ) == [("A", day(0), 1, 1)]
    assert Warehouse(spark, data_dir, out_dir).read(schemas.QUARANTINE).count() == 2


def test_downstream_jobs_read_upstream_output_from_shared_warehouse(
    spark, data_dir, out_dir
):
    job_args = spark, data_dir, out_dir
    land(data_dir, schemas.BARS, [(1, "A", day(0), None, None, None, 2.0)])
    assert to_sorted_tuples(
        live.stream_latest_indicators(*job_args), "num_bars", "returns_1d"
    ) == [(1, None)]

    land(
        data_dir,
        schemas.PRICE_DOWNLOADS,
        [("A", day(2), None, None, None, 6.0, None, 1.0, timestamp_at(2))],
    )
    land(
        data_dir,
        schemas.TOPIC_MESSAGES,
        make_message_rows(
            [
                make_bar_payload(date=str(day(1)), close=4.0),
                make_article_payload(title="up"),
            ]
        ),
    )
    land(data_dir, schemas.SENTIMENT_WEIGHTS, [("up", 0.0, 0.0, 5.0)])
    ingestion.publish_market_events(*job_args, tickers=["A"])
    for job in (
        ingestion.ingest_bronze,
        news.score_sentiment_backlog,
        upkeep.compact_tables,
    ):
        job(*job_args)
    assert to_sorted_tuples(
        live.stream_latest_indicators(*job_args), "num_bars", "returns_1d"
    ) == [(3, 0.5)]
    assert to_sorted_tuples(
        live.stream_daily_sentiment(*job_args), "ticker", "date", "bullish_count"
    ) == [("A", day(0), 1)]


def test_daily_run_populates_all_tables_and_is_idempotent(spark, data_root, out_dir):
    sample_dir = str(data_root / "sf0.001")
    warehouse = Warehouse(spark, sample_dir, out_dir)

    def run_and_snapshot():
        forecasts = chains.daily_risk_run(spark, sample_dir, out_dir, trees=3).toArrow()
        return forecasts, {
            spec: warehouse.table(spec).read().toArrow()
            for spec in schemas.STORED_TABLES
        }

    (forecasts, tables), (rerun_forecasts, rerun_tables) = (
        run_and_snapshot(),
        run_and_snapshot(),
    )
    assert_tables_equal(rerun_forecasts, forecasts)
    for spec, table in tables.items():
        assert len(table) > 0
        assert_tables_equal(rerun_tables[spec], table)
    assert_tables_equal(
        tables[schemas.OPTIONS], run_reference_sql(sample_dir, "options_features")
    )
    assert_tables_equal(
        tables[schemas.MACRO], run_reference_sql(sample_dir, "macro_features")
    )

    bar_keys = {
        (row["ticker"], row["date"])
        for query_name in ("ingested_bars", "backfill_five_years")
        for row in run_reference_sql(sample_dir, query_name).to_pylist()
    }
    scored_ids = set(tables[schemas.SCORES]["news_id"].to_pylist())
    articles = tables[schemas.NEWS].to_pylist()
    assert all(
        article["id"] in scored_ids
        for article in articles
        if article["title"] is not None
    )
    assert sorted(forecasts["ticker"].to_pylist()) == sorted(
        {ticker for ticker, _ in bar_keys}
    )
    for row in forecasts.to_pylist():
        ticker_dates = [
            bar_date for ticker, bar_date in bar_keys if ticker == row["ticker"]
        ]
        num_scored = sum(
            article["ticker"] == row["ticker"] and article["id"] in scored_ids
            for article in articles
        )
        assert (row["date"], row["num_bars"], row["scored_articles"]) == (
            max(ticker_dates),
            len(ticker_dates),
            num_scored,
        )
        assert row["predicted_var_95"] < 0
