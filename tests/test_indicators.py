"""Tests for technical indicators and rolling risk measures on clean and dirty synthetic series."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.cli import jobs
from riskloom.operators import indicators, resuming, risk
from riskloom.plans import prices
from riskloom.session import materialize
from riskloom.sources.schemas import BARS, WATCHLIST
from tests.helpers import (
    INF,
    NAN,
    assert_tables_equal,
    configured,
    day,
    make_df,
    land,
    run_reference_sql,
    to_sorted_tuples,
)

BAR_SCHEMA = "ticker string, date date, high double, low double, close double"


def make_zigzag_bars(ticker="A", length=40):
    closes = [100 + 0.5 * n + (7 * n % 11 - 5) for n in range(length)]
    return [
        (ticker, day(n), close + 1 + n % 3, close - 1 - n % 2, close)
        for n, close in enumerate(closes)
    ]


def collect_indicators(spark, bars):
    indicators_df = indicators.technical_indicators(
        indicators.clean_bars(make_df(spark, BAR_SCHEMA, bars))
    )
    return indicators_df.orderBy("ticker", "date").collect()


def make_dirty_bars():
    """Build series of edge-case lengths with date gaps, invalid prices, a long trading halt and leading nulls."""
    rng = random.Random(7)
    rows = [(0, None, day(0)), (1, "NODATE", None)]
    lengths = {
        "ONE": 1,
        "SHORT": 13,
        "EDGE": 14,
        "SPY": 330,
        "HALT": 90,
        "LATE": 70,
        "spy": 40,
        "BLANK": 30,
    }
    for ticker, length in lengths.items():
        price = 50.0
        for index, offset in enumerate(
            sorted(rng.sample(range(length + length // 3), length))
        ):
            if ticker != "HALT" or not 30 <= index < 60:
                price = round(price * rng.uniform(0.94, 1.06), 2)
            ohlc = [
                price,
                price + rng.uniform(-0.2, 1),
                price - rng.uniform(-0.2, 1),
                price,
            ]
            if ticker != "HALT" and rng.random() < 0.06:
                ohlc[rng.randrange(1, 4)] = rng.choice([None, NAN, INF, 0.0])
            if ticker == "BLANK" or (ticker == "LATE" and index < 8):
                ohlc = [None] * 4
            rows.append((len(rows), ticker, day(offset), *ohlc))
    rng.shuffle(rows)
    return rows


def test_indicators_match_hand_calculated_values(spark):
    columns = "rsi_14 macd macd_signal bb_mid bb_position atr volatility_20d returns_1d returns_5d".split()
    expected = {
        1: (None, None, None, None, None, 0, None, None, None),
        6: (None, None, None, None, None, 0, None, -0.033981, 0.047368),
        13: (None, None, None, None, None, 0, None, 0.074627, 0.043478),
        14: (55.127131, None, None, None, None, 6.107143, None, -0.032407, 0.045),
        20: (
            52.252375,
            None,
            None,
            104.65,
            0.548876,
            6.320195,
            None,
            -0.032110,
            -0.058036,
        ),
        21: (
            58.745887,
            None,
            None,
            105.55,
            0.952756,
            6.618752,
            0.053805,
            0.071090,
            0.041475,
        ),
        26: (
            59.862601,
            3.436063,
            None,
            107.85,
            1.054891,
            6.742486,
            0.052510,
            0.068182,
            0.039823,
        ),
        34: (
            51.443420,
            2.972919,
            3.318422,
            111.75,
            0.483650,
            6.464341,
            0.049280,
            -0.030435,
            -0.055085,
        ),
        40: (
            58.163805,
            3.695543,
            3.445586,
            114.95,
            0.981922,
            6.634966,
            0.049245,
            0.064655,
            0.037815,
        ),
    }
    rows = collect_indicators(spark, make_zigzag_bars())
    for bar_number, values in expected.items():
        assert [rows[bar_number - 1][name] for name in columns] == pytest.approx(
            values, abs=1e-6
        ), bar_number


def test_constant_and_short_series(spark):
    rows = collect_indicators(
        spark,
        [("FLAT", day(n), 7.3, 7.3, 7.3) for n in range(40)]
        + make_zigzag_bars("SHORT", 13),
    )
    assert (rows[39].rsi_14, rows[39].volatility_20d, rows[39].bb_position) == (
        100,
        0,
        None,
    )
    assert [row.atr for row in rows[40:]] == [None] * 13


def test_series_spanning_multiple_arrow_batches_matches_pandas(spark):
    bars = make_zigzag_bars(length=25_000)
    close = pd.Series([bar[4] for bar in bars])
    macd_line = (
        close.ewm(span=12, adjust=False).mean()
        - close.ewm(span=26, adjust=False, min_periods=26).mean()
    )
    signal = macd_line.ewm(span=9, adjust=False).mean()
    assert [row.macd_signal for row in collect_indicators(spark, bars)][
        33:
    ] == pytest.approx(list(signal[33:]), abs=1e-9)


def test_indicators_are_independent_of_other_tickers_later_bars_and_batch_boundaries(
    spark,
):
    isolated_rows = collect_indicators(spark, make_zigzag_bars("M"))
    overflow_bars = [
        (ticker, day(n), 1e308, -1e308, 1e308)
        for ticker in "ABCDEFGHIJKL"
        for n in range(15)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        combined_rows = collect_indicators(
            spark, overflow_bars + make_zigzag_bars("M", 75)[::-1]
        )
    assert [row for row in combined_rows if row.ticker == "M"][:40] == isolated_rows


@pytest.mark.parametrize(
    "job",
    [
        "technical_indicators",
        "indicator_period_sweep",
        "indicator_signals",
        "atr_trailing_stop",
        "indicator_run_stats",
        "bar_gaps",
        "bar_quality",
        "var_target",
        "historical_var",
        "var_coverage_tests",
        "portfolio_var",
        "market_beta",
        "baseline_var_metrics",
    ],
)
def test_job_matches_reference_on_dirty_bars_with_small_arrow_batches(
    spark, data_dir, job
):
    land(data_dir, BARS, make_dirty_bars())
    land(data_dir, WATCHLIST, [("SPY",), ("HALT",), ("NODATE",), ("ABSENT",)])
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 14}):
        assert_tables_equal(
            jobs()[job](spark, data_dir), run_reference_sql(data_dir, job)
        )


def test_beta_requires_nonzero_market_variance(spark):
    flat_bars = [("FLAT", day(n), 1.0, 1.0, 1.0) for n in range(40)]
    bars_df = make_df(
        spark,
        BAR_SCHEMA,
        make_zigzag_bars("A") + make_zigzag_bars("SHORT", 20) + flat_bars,
    )
    approx_one = pytest.approx(1)
    assert to_sorted_tuples(risk.market_beta(bars_df, "A")) == [
        ("A", 39, approx_one, approx_one),
        ("FLAT", 39, 0.0, None),
    ]
    assert to_sorted_tuples(risk.market_beta(bars_df, "FLAT")) == [
        ("A", 39, None, None),
        ("FLAT", 39, None, None),
    ]
    assert risk.market_beta(bars_df, "ABSENT").isEmpty()


def test_stored_indicators_are_insert_only(spark, data_dir, out_dir):
    land(
        data_dir,
        BARS,
        [
            (1, "A", day(0), 1, 1, 1, 1),
            (2, "A", day(2), 4, 4, 4, 4),
            (3, "B", day(0), 1, 1, 1, 1),
        ],
    )
    first_run_df = prices.technical_indicators(spark, data_dir, out_dir, tickers=["A"])
    assert to_sorted_tuples(first_run_df, "ticker", "returns_1d") == [
        ("A", None),
        ("A", 3.0),
    ]
    land(data_dir, BARS, [(4, "A", day(1), 2, 2, 2, 2)])
    second_run_df = prices.technical_indicators(spark, data_dir, out_dir)
    assert [
        row[2]
        for row in to_sorted_tuples(second_run_df, "ticker", "date", "returns_1d")
    ] == [None, 1.0, 3.0, None]


@pytest.mark.parametrize("cut", [10, 45, 75])
def test_resuming_from_state_matches_full_recompute_without_reading_history(spark, cut):
    null_gap_bars = [
        (0, *bar[:2], None, *(() if 40 < n < 80 else bar[2:]))
        for n, bar in enumerate(make_zigzag_bars("SILENT", 99))
    ]
    bars_df = materialize(
        indicators.clean_bars(
            make_df(spark, BARS.schema, make_dirty_bars() + null_gap_bars)
        )
    )
    states_df = resuming.extract_states(
        resuming.advance(bars_df.where(F.col("date") < day(cut)))
    )
    for start, end in ((cut, cut + 1), (cut + 1, 999)):
        is_new = (F.col("date") >= day(start)) & (F.col("date") < day(end))
        actual_df = materialize(
            resuming.advance(
                resuming.build_resumed_series(
                    bars_df.where(is_new), states_df, history=pytest.fail
                )
            )
        )
        expected_df = resuming.advance(bars_df.where(F.col("date") < day(end))).where(
            is_new
        )
        assert_tables_equal(actual_df, expected_df)
        states_df = states_df.join(actual_df, "ticker", "left_anti").union(
            resuming.extract_states(actual_df)
        )


def test_incremental_run_reads_only_new_bars_and_replays_only_tickers_with_late_data(
    spark, data_dir, out_dir, monkeypatch
):
    bars = [bar for ticker in "AB" for bar in make_zigzag_bars(ticker, 60)]
    new_bars = [bars.pop(119), bars.pop(58)]
    rows = [
        (row_id, *bar[:2], None, *bar[2:]) for row_id, bar in enumerate(bars + new_bars)
    ]
    land(data_dir, BARS, rows[:-2])
    prices.technical_indicators(spark, data_dir, out_dir)
    land(data_dir, BARS, rows[-2:])

    original_advance = resuming.advance
    row_counts = []

    def advance_and_count(series):
        row_counts.extend(to_sorted_tuples(series.groupBy("ticker").count()))
        return original_advance(series)

    monkeypatch.setattr(resuming, "advance", advance_and_count)
    result_df = prices.technical_indicators(spark, data_dir, out_dir)
    assert row_counts == [("A", 60), ("B", 22)]
    # The stored row after the late-arriving bar is not updated, so exclude it from the comparison.
    is_current = (F.col("ticker") == "B") | (F.col("date") < day(59))
    assert_tables_equal(
        result_df.where(is_current),
        indicators.technical_indicators(make_df(spark, BARS.schema, rows)).where(
            is_current
        ),
    )
