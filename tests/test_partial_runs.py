"""Tests that downstream jobs still produce complete results after a run limited to one day or a few tickers."""

from datetime import date
from functools import partial

import pytest

from riskloom.cli import jobs
from riskloom.operators import indicators
from riskloom.plans import chains, layers, macro, options, prices
from riskloom.session import run_concurrently
from riskloom.sources import schemas
from riskloom.sources.history import LONG_PRICE_HISTORY, SHORT_PRICE_HISTORY
from riskloom.sources.warehouse import Warehouse
from tests.helpers import (
    assert_tables_equal,
    day,
    land,
    timestamp_at,
    run_reference_sql,
    to_sorted_tuples,
)

DOWNSTREAM_JOBS = [
    "indicator_summary",
    "indicator_signals",
    "gamma_summary",
    "gamma_signal_backtest",
    "regime_risk_profile",
    "latest_macro",
    "risk_snapshot",
    "merge_technical_history",
    "merge_macro_history",
    "feature_panel",
    "training_set",
]


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.001")


def test_downstream_jobs_derive_rows_missing_after_partial_runs(spark, sample, out_dir):
    job_args = (spark, sample, out_dir)
    run_date = date(2025, 6, 17)
    partial_runs = [
        partial(prices.technical_indicators, *job_args, tickers=["SPY"]),
        partial(prices.backfill_five_years, *job_args, tickers=["SPY"]),
        partial(options.options_features, *job_args, day=run_date),
        partial(macro.macro_features, *job_args, day=run_date),
    ]
    assert not any(df.isEmpty() for df in run_concurrently(spark, partial_runs))
    # Run merge_technical_history last because it backfills all tickers.
    for job_names in (
        [name for name in DOWNSTREAM_JOBS if name != "merge_technical_history"],
        ["merge_technical_history"],
    ):
        results = run_concurrently(
            spark,
            [lambda name=name: jobs()[name](*job_args).toArrow() for name in job_names],
            4,
        )
        for name, result in zip(job_names, results):
            assert_tables_equal(result, run_reference_sql(sample, name))


@pytest.mark.parametrize("job", ["prices_to_indicators", "revise_indicators"])
def test_chained_jobs_use_all_indicators_after_single_ticker_run(
    spark, sample, out_dir, job
):
    prices.technical_indicators(spark, sample, out_dir, tickers=["SPY"])
    assert_tables_equal(
        jobs()[job](spark, sample, out_dir), run_reference_sql(sample, job)
    )
    warehouse = Warehouse(spark, sample, out_dir)
    assert (
        warehouse.read(schemas.INDICATORS).count()
        == layers.load_bars(warehouse).count()
    )
    if job == "revise_indicators":
        assert_tables_equal(
            warehouse.read(schemas.INDICATORS),
            indicators.technical_indicators(layers.load_bars(warehouse)),
        )


def test_full_onboarding_backfills_tables_after_partial_onboarding(
    spark, sample, out_dir
):
    chains.onboard_tickers(spark, sample, out_dir, tickers=["SPY"])
    assert (
        chains.onboard_tickers(spark, sample, out_dir)
        .filter("history_rows > 0")
        .count()
        > 1
    )
    warehouse = Warehouse(spark, sample, out_dir)
    assert_tables_equal(
        LONG_PRICE_HISTORY.stored(warehouse),
        run_reference_sql(sample, "backfill_five_years"),
    )
    assert_tables_equal(
        SHORT_PRICE_HISTORY.stored(warehouse),
        run_reference_sql(sample, "backfill_six_months"),
    )
    assert_tables_equal(
        warehouse.read(schemas.OPTIONS), run_reference_sql(sample, "options_features")
    )


def test_onboarding_overwrites_only_new_tickers(spark, data_dir, out_dir):
    land(data_dir, schemas.WATCHLIST, [("OLD",), ("NEW",), ("UNKNOWN",)])
    land(data_dir, schemas.BARS, [(1, "OLD", day(0)), (2, "NEW", None)])
    for hour, value in ((10, 0.25), (11, 0.5)):
        quotes = [
            (ticker, day(n), timestamp_at(1, hour))
            for ticker in ("OLD", "NEW")
            for n in (-300, 1)
        ]
        columns = ("ticker", "date", "fetched_at")
        land(
            data_dir,
            schemas.PRICE_DOWNLOADS,
            [dict(zip(columns, quote), close=value) for quote in quotes],
        )
        land(
            data_dir,
            schemas.OPTION_CHAINS,
            [(*quote, day(9), "call", 1.0, 1, 1, value) for quote in quotes],
        )
        report_df = chains.onboard_tickers(spark, data_dir, out_dir)
    assert to_sorted_tuples(report_df) == [
        ("NEW", True, 2, 1, 2, day(-300), day(1), 0.5, day(1), 0.5),
        ("OLD", False, 2, 1, 2, day(-300), day(1), 0.25, day(1), 0.25),
        ("UNKNOWN", True, 0, 0, 0, *[None] * 5),
    ]
