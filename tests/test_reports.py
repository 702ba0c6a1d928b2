"""Test the reports on small synthetic datasets with hand-computed expected results."""

import math
import statistics
from datetime import date
from functools import partial
from itertools import accumulate

import pytest
from pytest import approx

from riskloom.cli import jobs
from riskloom.operators import indicators, profiles, risk
from riskloom.sources import schemas
from tests.helpers import NAN, day, make_df, land, timestamp_at, to_sorted_tuples
from tests.payloads import make_article_payload, make_bar_payload

VAR_MULTIPLIER = -1.645 * math.sqrt(252)


@pytest.fixture
def report(spark, data_dir):
    return lambda job, *columns, **options: to_sorted_tuples(
        jobs()[job](spark, data_dir, **options), *columns
    )


@pytest.fixture
def given(data_dir):
    return partial(land, data_dir)


def make_bars(ticker, closes, days=None, reach=None):
    """Build bars from closing prices, on consecutive days by default, with high and low at close +/- ``reach``."""
    return [
        (
            n,
            ticker,
            day(n),
            None,
            reach and close + reach,
            reach and close - reach,
            close,
        )
        for n, close in zip(days or range(len(closes)), closes)
    ]


def compound_returns(returns):
    return list(
        accumulate(
            returns,
            lambda close, daily_return: close * (1 + daily_return),
            initial=1024.0,
        )
    )


def make_contract_row(option_type, volume, iv, on=0, expires=7, ticker="A", hour=12):
    return (
        ticker,
        day(on),
        timestamp_at(on, hour),
        day(on + expires),
        option_type,
        100.0,
        volume,
        10,
        iv,
    )


def make_vix_row(on, value, fetched=0):
    return "^VIX", day(on), value, timestamp_at(on + fetched)


def given_sentiment_scores(given, *scores):
    given(
        schemas.NEWS,
        [
            {"id": n, "ticker": "A", "published_at": timestamp_at(on)}
            for n, (on, _) in enumerate(scores)
        ],
    )
    given(
        schemas.SCORES,
        [(n, score, 0.0, 0.0, 0.0, 1.0) for n, (_, score) in enumerate(scores)],
    )


def test_var_target_skips_date_gaps_and_forward_fills_missing_closes(given, report):
    given(
        schemas.BARS,
        make_bars("A", [10.0, NAN, 5.0, 0.0, 3.0], days=[0, 1, 9, 10, 11])
        + make_bars("B", [1.0]),
    )
    assert report(
        "var_target", "date", "next_day_return", "realized_vol", "var_95"
    ) == [
        (day(0), 0.0, 0.0, 0.0),
        (day(1), -0.5, approx(math.sqrt(63)), approx(VAR_MULTIPLIER / 2)),
        (day(9), -1.0, approx(math.sqrt(252)), approx(VAR_MULTIPLIER)),
    ]


def test_historical_var_tail_size_grows_at_21_returns(given, report):
    given(
        schemas.BARS,
        make_bars("A", compound_returns([-0.5, -0.25, *[0.0] * 18, -0.5, -0.75])),
    )
    assert [row[2:] for row in report("historical_var")] == [
        (20, -0.5, -0.5, False),
        (21, -0.5, -0.5, True),
        (22, -0.5, -0.625, None),
    ]


def test_coverage_tests_flag_frequent_and_clustered_breaches(spark):
    breaches_df = make_df(
        spark,
        "ticker string, date date, breached boolean",
        [("A", day(n), n < 5) for n in range(10)],
    )
    frequency_lr = 2 * (10 * math.log(0.5) - 5 * math.log(0.05) - 5 * math.log(0.95))
    clustering_lr = 2 * (
        4 * math.log(4 / 5)
        + math.log(1 / 5)
        - 4 * math.log(4 / 9)
        - 5 * math.log(5 / 9)
    )
    assert to_sorted_tuples(risk.coverage_tests(breaches_df)) == [
        ("A", 10, 5, approx(frequency_lr), approx(clustering_lr), True, True)
    ]


def test_portfolio_var_and_risk_contributions(given, report):
    returns = [0.5, -0.5] * 10
    hedge_bars = make_bars(
        "HEDGE", compound_returns([-daily_return / 2 for daily_return in returns])
    )
    given(
        schemas.BARS,
        make_bars("A", compound_returns(returns))
        + hedge_bars
        + make_bars("UNLISTED", [1.0, 9.0]),
    )
    given(schemas.WATCHLIST, [("A",), ("HEDGE",)])
    volatility = 0.125 * math.sqrt(20 / 19)
    *warmup_rows, last_row = report("portfolio_var")
    assert (
        warmup_rows[0] == (day(1), 2, 0.125, None, None) and warmup_rows[-1][3] is None
    )
    assert last_row == (
        day(20),
        2,
        -0.125,
        approx(volatility),
        approx(VAR_MULTIPLIER * volatility),
    )
    assert report("risk_contributions") == [
        (day(20), "A", 20, approx(2), approx(2 * VAR_MULTIPLIER * volatility)),
        (day(20), "HEDGE", 20, approx(-1), approx(-VAR_MULTIPLIER * volatility)),
    ]


def test_risk_contributions_include_ticker_for_20_dates_after_each_return(
    given, report
):
    returns = [0.25 * (n % 3 - 1) for n in range(45)]
    given(
        schemas.BARS,
        make_bars("A", compound_returns(returns))
        + make_bars("RARE", [1.0, 2.0, 1.0], days=[0, 3, 30]),
    )
    given(schemas.WATCHLIST, [("A",), ("RARE",)])
    rows = report("risk_contributions")
    rare_rows = [row for row in rows if row[1] == "RARE"]
    assert [(row[0], row[2]) for row in rare_rows] == [
        (day(n), 1) for n in (20, 21, 22, *range(30, 46))
    ]
    weighted_returns = [0.5 * (n == 2) for n in range(20)]
    portfolio_returns = [
        (daily_return + 1) / 2 if n == 2 else daily_return
        for n, daily_return in enumerate(returns[:20])
    ]
    assert rare_rows[0][3] == approx(
        statistics.covariance(weighted_returns, portfolio_returns)
        / statistics.variance(portfolio_returns)
    )
    assert all(
        sum(row[3] for row in rows if row[0] == day(n)) == approx(1)
        for n in range(20, 46)
    )


def test_volatility_baseline_is_evaluated_against_var_target(given, report):
    given(schemas.BARS, make_bars("A", compound_returns([*[0.5, -0.5] * 10, 0.5, 0.0])))
    errors = [
        -VAR_MULTIPLIER * abs(0.5 * math.sqrt(20 / 19) - abs_return)
        for abs_return in (0.5, 0.0)
    ]
    mse = statistics.mean(error**2 for error in errors)
    expected = (
        math.sqrt(mse),
        statistics.mean(errors),
        1 - mse / (VAR_MULTIPLIER / 4) ** 2,
    )
    assert report("baseline_var_metrics") == [("A", 2, *map(approx, expected))]


def test_next_day_returns_by_regime_gamma_signal_and_sentiment(given, report):
    given(schemas.BARS, make_bars("A", compound_returns([0.5, -0.25, 0.0, 0.75])))
    given(schemas.MACRO_OBSERVATIONS, [make_vix_row(0, "30"), make_vix_row(2, "10")])
    assert report("regime_risk_profile") == [
        (
            "Risk-Off",
            2,
            2,
            0.125,
            approx(0.75 / math.sqrt(2)),
            approx(0.375 * VAR_MULTIPLIER),
            approx(0.5 * VAR_MULTIPLIER),
        ),
        ("Risk-On", 1, 1, 0.0, None, 0.0, 0.0),
    ]
    given(
        schemas.OPTION_CHAINS,
        [make_contract_row("call", 9, 0.25, on) for on in (0, 2, 4)]
        + [make_contract_row("put", 9, 0.75, 1)],
    )
    assert report("gamma_signal_backtest") == [
        ("Extreme Short", "Neutral", 1, 1, -0.25, approx(VAR_MULTIPLIER / 4), 0, 1),
        ("Long", "Bullish", 2, 1, 0.25, approx(VAR_MULTIPLIER / 4), 1, 0),
    ]
    given_sentiment_scores(given, (0, 1.0), (1, -1.0), (2, 0.5), (2, -0.5), (4, 1.0))
    assert report("sentiment_return_correlation") == [
        ("A", 3, approx(math.sqrt(27 / 28)), approx(0.5))
    ]


def test_risk_snapshot_uses_latest_row_per_source_as_of_run_date(given, report):
    given(schemas.WATCHLIST, [("A",), ("EMPTY",)])
    given(schemas.BARS, make_bars("A", [10.0] * 30, reach=1.0))
    given_sentiment_scores(given, (2, 0.9), (3, 0.5), (3, 0.0), (25, -1.0))
    given(
        schemas.OPTION_CHAINS,
        [make_contract_row("call", 9, 0.4, 4), make_contract_row("call", 9, None, 5)],
    )
    given(schemas.MACRO_OBSERVATIONS, [make_vix_row(0, "10"), make_vix_row(25, "40")])
    assert report("risk_snapshot", run_date=day(21)) == [
        (
            "A",
            day(21),
            100.0,
            0.0,
            approx(2),
            day(3),
            0.25,
            2,
            day(5),
            None,
            "Neutral",
            "Risk-On",
        ),
        ("EMPTY", *[None] * 10, "Risk-On"),
    ]


def test_trailing_stop_ratchets_up_and_resets_when_hit(given, report):
    given(schemas.BARS, make_bars("A", [*[100.0] * 14, 101.0, 100.0, 85.0], reach=1.0))
    assert [row[2:] for row in report("atr_trailing_stop")] == [
        (100.0, approx(96), False, 1),
        (101.0, approx(97), False, 1),
        (100.0, approx(97), False, 1),
        (85.0, approx(85 - 2 * (13 * 2 + 16) / 14), True, 2),
    ]


def test_signals_require_threshold_crossing_from_non_null_value(spark):
    values = [
        (75.0, -1.0, None),
        (70.0, 1.0, 1.5),
        (71.0, 2.0, -0.5),
        (72.0, 1e-12, -0.6),
        (20.0, -1.0, 2.0),
    ]
    schema = (
        "ticker string, date date, rsi_14 double, macd_diff double, bb_position double"
    )
    signals_df = indicators.detect_signals(
        make_df(spark, schema, [("A", day(n), *row) for n, row in enumerate(values)])
    )
    assert to_sorted_tuples(signals_df, "date", "signal", "indicator_value") == [
        (day(1), "macd_bullish", 1.0),
        (day(2), "below_band", -0.5),
        (day(2), "overbought", 71.0),
        (day(4), "above_band", 2.0),
        (day(4), "macd_bearish", -1.0),
        (day(4), "oversold", 20.0),
    ]


def test_indicator_period_sweep_with_short_periods(given, report):
    given(schemas.BARS, make_bars("A", [10.0, 14.0, 12.0], reach=1.0))
    assert report(
        "indicator_period_sweep", "period", "date", "rsi", "atr", periods=[2, 4]
    ) == [
        (2, day(0), None, 0.0),
        (2, day(1), 100.0, 3.5),
        (2, day(2), 50.0, 3.25),
        *((4, day(n), None, None) for n in range(3)),
    ]


def test_bar_gaps_quality_coverage_and_restatements(given, report):
    # Nothing trades on day 3, and day 5 is a Saturday.
    busy_bars = make_bars("BUSY", [1.0] * 7, days=[0, 1, 2, 4, 5, 7, 8])
    faulty_bars = [
        (0, "A", day(0), None, 1.0, 2.0, 0.0),
        (1, "A", day(1), None, None, None, NAN),
        *make_bars("A", [4.0], [8]),
    ]
    given(schemas.BARS, [*busy_bars, *faulty_bars, (9, "UNDATED", None)])
    given(schemas.WATCHLIST, [("A",), ("a",), ("UNDATED",)])
    assert report("bar_gaps") == [("A", day(2), day(7), 3)]
    assert report("bar_quality") == [
        ("A", 3, 1, 1, 1, 1, 1),
        ("BUSY", 7, 0, 0, 0, 0, 7),
    ]
    assert report("indicator_run_stats") == [(1, 3, ["UNDATED", "a"])]

    quotes = [
        ("A", 0, 2.0, 9),
        ("A", 1, 3.0, 9),
        ("A", 8, 9.0, 9),
        ("A", 8, 5.0, 10),
        ("BUSY", 0, 1.0, 9),
    ]
    quotes += [("BUSY", 1, 2.0, 9), ("BUSY", 1, None, 10)]
    columns = ("ticker", "date", "close", "fetched_at")
    given(
        schemas.PRICE_DOWNLOADS,
        [
            dict(zip(columns, (t, day(n), close, timestamp_at(fetch_day))))
            for t, n, close, fetch_day in quotes
        ],
    )
    assert report("price_restatements") == [
        ("A", day(0), 0.0, 2.0, None, timestamp_at(9)),
        ("A", day(1), None, 3.0, None, timestamp_at(9)),
        ("A", day(8), 4.0, 5.0, 0.25, timestamp_at(10)),
    ]


def test_options_term_structure_gamma_summary_and_gamma_exposure(given, report):
    latest_chain = [
        make_contract_row("call", 200, 0.25, expires=0),
        make_contract_row("put", 57, None, expires=0),
    ]
    latest_chain += [make_contract_row("put", None, 2.0, expires=365)]
    given(
        schemas.OPTION_CHAINS,
        [
            *latest_chain,
            *latest_chain,
            make_contract_row("put", 1, 9.0, hour=9),
            make_contract_row("put", 3, 0.2, on=1),
        ],
    )
    given(schemas.BARS, make_bars("A", [100.0]))
    assert [row[3:] for row in report("options_term_structure")][:2] == [
        (1, 0, 57, 200, 0.285, None, 0.25, None),
        (2, 365, 0, 0, 0.0, 2.0, 0.0, 2.0),
    ]
    assert report("gamma_summary") == [
        (1, "A", day(1), "Short", -0.2, 0.0, 0.0, "Neutral"),
        (2, "A", day(0), "Long", 0.195, 53.1, 0.29, "Bullish"),
    ]
    call_gamma, put_gamma = (
        1000 * statistics.NormalDist().pdf(total_vol / 2) / total_vol
        for total_vol in (0.25 / math.sqrt(365), 2)
    )
    assert report("greek_gamma_exposure") == [
        (
            "A",
            day(0),
            2,
            approx(call_gamma),
            approx(put_gamma),
            approx(call_gamma - put_gamma),
        )
    ]


def test_iv_rank_uses_rolling_52_week_window(given, report):
    given(
        schemas.OPTION_CHAINS,
        [
            make_contract_row("call", 1, iv, on)
            for on, iv in [(0, 1.25), (1, 0.25), (363, 0.5)]
        ],
    )
    given(
        schemas.OPTION_CHAINS,
        [make_contract_row("call", 1, 0.375, 364), make_contract_row("put", 1, 9.0, 2)],
    )
    assert [row[2:] for row in report("iv_rank_52_weeks")] == [
        (1.25, 1, 1.25, 1.25, None, 0.0),
        (0.25, 2, 0.25, 1.25, 0.0, 0.0),
        (0.5, 3, 0.25, 1.25, 25.0, approx(100 / 3)),
        (0.375, 3, 0.25, 0.5, 50.0, approx(100 / 3)),
    ]


def test_vix_series_calendar_backfill_and_latest_macro(given, report):
    closes = [
        make_vix_row(0, "99"),
        make_vix_row(1, "12"),
        make_vix_row(2, "20"),
        make_vix_row(2, ".", fetched=90),
        make_vix_row(4, "30"),
        make_vix_row(7, "5"),
    ]
    given(
        schemas.MACRO_OBSERVATIONS,
        [*closes, closes[1], ("^vix", day(3), "1", timestamp_at(3))],
    )
    assert report("vix_series", run_date=day(6), days=6) == [
        (day(1), 12.0, 12.0, 30.0),
        (day(2), None, 12.0, 30.0),
        (day(4), 30.0, 12.0, 30.0),
    ]
    calendar = report("backfill_vix_calendar")
    assert (len(calendar), calendar[0]) == (1304, (date(2020, 7, 1), 18.0, True))
    assert [row[:2] for row in calendar if not row[2]] == [
        (day(0), 99),
        (day(1), 12),
        (day(4), 30),
        (day(7), 5),
    ]
    assert report("latest_macro", "position", "date", "vix", "market_regime") == [
        (1, day(7), 5.0, "Risk-On"),
        (2, day(4), 30.0, "Risk-Off"),
        (3, day(3), None, "Neutral"),
        (4, day(2), None, "Neutral"),
        (5, day(1), 12.0, "Risk-On"),
    ]


def test_feature_panel_coverage_and_legacy_training_set(given, report):
    given(
        schemas.BARS,
        make_bars("A", [1.0, 2.0, 6.0]) + make_bars("B", [4.0, 2.0], days=[30, 31]),
    )
    given(
        schemas.PRICE_DOWNLOADS,
        [{"ticker": "A", "date": day(1), "close": 1.5, "fetched_at": timestamp_at(2)}],
    )
    given(schemas.WATCHLIST, [("A",)])
    given_sentiment_scores(given, (1, 0.5), (5, -1.0))
    given(schemas.MACRO_OBSERVATIONS, [make_vix_row(1, "30")])
    given(schemas.OPTION_CHAINS, [make_contract_row("call", 9, 0.25, on=2)])
    columns = (
        "ticker",
        "date",
        "returns_1d",
        "sentiment_score",
        "vix",
        "gamma_signal_encoded",
    )

    assert report("feature_panel", *columns) == [
        ("A", day(0), None, None, None, None),
        ("A", day(1), 0.5, 0.5, 30.0, None),
        ("A", day(2), 3.0, None, None, 1.0),
        ("B", day(30), None, None, None, None),
        ("B", day(31), -0.5, None, None, None),
    ]
    coverage = report("feature_coverage")
    expected_vix_coverage = [
        (date(2025, 1, 1), "vix", 3, 2, 1),
        (date(2025, 2, 1), "vix", 2, 2, 0),
    ]
    assert (
        len(coverage) == 52
        and [row for row in coverage if row[1] == "vix"] == expected_vix_coverage
    )
    assert report("merge_technical_history", "date", "origin", "close", "returns_1d")[
        :3
    ] == [
        (day(0), "silver", None, None),
        (day(1), "history", 1.5, None),
        (day(2), "silver", None, 2.0),
    ]
    assert report("training_set_compatible", *columns, "var_95") == [
        ("A", day(0), 2.0, 0.5, 10.0, 1.0, approx(2 * VAR_MULTIPLIER)),
        ("A", day(1), 2.0, 0.5, 10.0, 1.0, approx(2 * VAR_MULTIPLIER)),
        ("B", day(30), 2.0, 0.5, 10.0, 1.0, approx(VAR_MULTIPLIER / 2)),
    ]


def test_drift_is_measured_in_baseline_standard_deviations(spark):
    rows = [
        (day(0), 1.0, 5.0),
        (day(1), 2.0, 5.0),
        (day(2), 3.0, None),
        (day(3), 6.0, 5.0),
    ]
    drift_df = profiles.compute_drift(
        make_df(spark, "date date, moving double, flat double", rows),
        ["moving", "flat"],
        day(3),
    )
    assert to_sorted_tuples(drift_df) == [
        ("flat", 5.0, 5.0, None, False),
        ("moving", 2.0, 6.0, 4.0, True),
    ]


def test_multi_ticker_stories_and_newest_unscored_articles(given, report):
    shared_article = {"title": "t", "url": "shared"}
    single_ticker_article = {"title": "t", "url": "alone"}
    polls = [
        ("C", 1, "ok", [shared_article, shared_article]),
        ("B", 0, "ok", [shared_article, single_ticker_article]),
        ("A", 0, "ok", [shared_article]),
    ]
    polls += [
        ("D", 0, "error", [single_ticker_article]),
        ("E", 0, "ok", [single_ticker_article | {"title": ""}]),
    ]
    responses = [
        (n, ticker, timestamp_at(on), status, 0, None, articles)
        for n, (ticker, on, status, articles) in enumerate(polls)
    ]
    given(schemas.NEWS_RESPONSES, responses)
    assert report("multi_ticker_stories") == [
        ("shared", "B", timestamp_at(0), ["A", "C"], 4)
    ]

    timestamps = [
        timestamp_at(1),
        timestamp_at(2),
        None,
        timestamp_at(2),
        timestamp_at(9),
    ]
    given(
        schemas.NEWS,
        [
            {"id": n, "published_at": timestamp}
            for n, timestamp in enumerate(timestamps)
        ],
    )
    given(schemas.SCORES, [(4, 0.0, 0.0, 1.0, 0.0, 1.0)])
    assert report("newest_unscored", "position", "id", count=3) == [
        (1, 2),
        (2, 1),
        (3, 3),
    ]


def test_ingestion_lag_is_measured_only_for_first_arrivals(given, report):
    given(schemas.NEWS, [{"id": 1, "url": "stored"}])
    new_payloads = [
        make_article_payload(
            url=f"u{n}", published_at=f"2025-01-06T11:{59 - n}:00+09:00"
        )
        for n in range(21)
    ]
    other_payloads = [
        make_article_payload(url="stored"),
        make_article_payload(url="undated", published_at=None),
        make_article_payload(url=None),
        make_bar_payload(),
    ]
    messages = [
        (topic, 0, n, timestamp_at(0), value)
        for n, (topic, value) in enumerate(new_payloads + other_payloads)
    ]
    given(
        schemas.TOPIC_MESSAGES,
        [
            *messages,
            messages[0],
            (new_payloads[0][0], 0, 99, timestamp_at(0, 13.5), new_payloads[0][1]),
        ],
    )
    assert report("ingestion_lag") == [
        ("market-data", timestamp_at(0), 1, 1, 1, *[43_200.0] * 5),
        (
            "news-ingestion",
            timestamp_at(0),
            23,
            22,
            21,
            60.0,
            660.0,
            660.0,
            1200.0,
            1260.0,
        ),
        ("news-ingestion", timestamp_at(0, 13), 1, 0, 0, *[None] * 5),
    ]
