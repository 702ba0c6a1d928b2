"""Tests that compare approximate reports with exact brute-force results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import neighbors
from riskloom.plans import features, news, options, risk
from tests.helpers import day, connect_duckdb, make_df, run_reference_sql


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


def assert_quantiles(row, values, percentiles, rank_error):
    values = np.asarray(values)
    for percentile in percentiles:
        estimate = row[f"p{percentile:02d}"]
        assert estimate in values
        assert (
            (values < estimate).mean() - rank_error
            <= percentile / 100
            <= (values <= estimate).mean() + rank_error
        )


def test_monthly_return_quantiles(spark, sample):
    returns = run_reference_sql(sample, "daily_returns").to_pandas().dropna()
    returns_by_month = dict(
        iter(
            returns.day_return.groupby(
                returns.date.map(lambda date: date.replace(day=1))
            )
        )
    )
    for row in risk.approx_return_quantiles(spark, sample).collect():
        values = returns_by_month.pop(row.month_start)
        assert (row.num_returns, row.worst_return) == (len(values), values.min())
        assert_quantiles(row, values, (1, 5, 50), 0.002)
    assert not returns_by_month


def test_feature_quantiles(spark, sample):
    values_by_feature = dict(
        run_reference_sql(sample, "feature_panel")
        .to_pandas()
        .drop(columns=["ticker", "date"])
    )
    for row in features.approx_feature_quantiles(spark, sample).collect():
        values = values_by_feature.pop(row.feature_name).dropna().round(8)
        assert (row.num_values, row.outside_clamp) == (
            len(values),
            (values.abs() > 10).sum(),
        )
        assert_quantiles(
            {name: np.round(row[name], 8) for name in ("p01", "p50", "p99")},
            values,
            (1, 50, 99),
            0.002,
        )
    assert not values_by_feature


def test_implied_volatility_range(spark, sample):
    quotes = connect_duckdb(sample).sql(
        "SELECT DISTINCT * FROM option_chains WHERE isfinite(implied_volatility)"
    )
    iv_by_ticker_side = dict(
        iter(
            quotes.to_arrow_table()
            .to_pandas()
            .groupby(["ticker", "side"])
            .implied_volatility
        )
    )
    for row in options.approx_iv_range(spark, sample).collect():
        values = iv_by_ticker_side.pop((row.ticker, row.side))
        assert (row.num_quotes, row.outside_range) == (
            len(values),
            (~values.between(0.08, 0.4)).sum(),
        )
        assert_quantiles(row, values, (5, 50, 95), 0.005)
    assert not iv_by_ticker_side


def test_distinct_stories(spark, sample):
    events_by_ticker = dict(
        iter(
            run_reference_sql(sample, "publish_news_events")
            .to_pandas()
            .groupby("ticker")
        )
    )
    for row in news.approx_distinct_stories(spark, sample).collect():
        events = events_by_ticker.pop(row.ticker)
        assert row.fetched_articles == len(events)
        assert row[2:] == pytest.approx(
            (events.url.nunique(), events.source.nunique()), rel=0.05, abs=2
        )
    assert not events_by_ticker


def check_neighbours_and_get_precision(neighbors_df, series):
    """Validate neighbors against the exact correlation matrix and return their precision.

    A neighbor counts as a hit if its correlation is at most 0.02 below the true k-th highest.
    """
    tickers = list(series)
    corr_matrix = np.corrcoef([series[name] for name in tickers])
    np.fill_diagonal(corr_matrix, -np.inf)
    neighbors_pdf = neighbors_df.toPandas().sort_values(["ticker", "rank"])
    hits = []
    assert set(neighbors_pdf.ticker) == set(tickers)
    for ticker, group in neighbors_pdf.groupby("ticker"):
        exact_corr = dict(zip(tickers, corr_matrix[tickers.index(ticker)]))
        assert (
            list(group["rank"]) == list(range(1, min(len(tickers), 6)))
            and group.neighbor.is_unique
        )
        assert list(group.correlation) == pytest.approx(
            [exact_corr[name] for name in group.neighbor], abs=1e-12
        )
        assert group.correlation.is_monotonic_decreasing
        hits.extend(
            group.correlation >= sorted(exact_corr.values())[-len(group)] - 0.02
        )
    return np.mean(hits)


def make_profiles_df(spark, series):
    centered = {name: values - values.mean() for name, values in series.items()}
    rows = [
        (name, values / np.linalg.norm(values)) for name, values in centered.items()
    ]
    return make_df(spark, "ticker string, profile array<double>", rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_correlated_tickers_on_sample_data(spark, data_root, scale):
    sample_dir = str(data_root / scale)
    returns = run_reference_sql(sample_dir, "daily_returns").to_pandas()
    lookback_dates = sorted(returns.date[returns.ticker == "SPY"])[-60:]
    pivoted = (
        returns.pivot(index="date", columns="ticker", values="day_return")
        .loc[lookback_dates]
        .dropna(axis=1)
    )
    series = {name: values for name, values in pivoted.items() if values.nunique() > 1}
    assert (
        check_neighbours_and_get_precision(
            risk.approx_correlated_tickers(spark, sample_dir), series
        )
        > 0.95
    )


def test_uncorrelated_series_meet_recall_target_without_comparing_all_pairs(spark):
    series = {
        f"T{n}": values
        for n, values in enumerate(np.random.default_rng(2).normal(size=(2000, 60)))
    }
    neighbors_df = neighbors.search(
        make_profiles_df(spark, series), 5, neighbors.RECALL, cell_size=4096
    )
    assert check_neighbours_and_get_precision(neighbors_df, series) > 0.95
    assert neighbors_df.agg(F.sum("compared")).first()[0] < 0.85 * len(series) ** 2


def test_return_profiles_use_last_known_close_and_require_all_dates(spark):
    closes = {
        "SPY": {0: 1.0, 5: 2.0, 6: 1.0, 8: 3.0},
        "STALE": {1: 2.0, 4: None, 5: 4.0, 6: 2.0, 8: 6.0},
        "GAP": {4: 1.0, 5: 2.0, 8: 1.0},
        "NEW": {5: 1.0, 6: 2.0, 8: 1.0},
        "FLAT": dict.fromkeys(range(9), 5.0),
    }
    rows = [
        (ticker, day(n), close)
        for ticker, series in closes.items()
        for n, close in series.items()
    ]
    bars_df = make_df(spark, "ticker string, date date, close double", rows)
    profiles = dict(neighbors.build_return_profiles(bars_df, "SPY", days=3).collect())
    assert profiles == {
        "SPY": pytest.approx(profiles["STALE"]),
        "STALE": pytest.approx(profiles["SPY"]),
    }
    assert neighbors.build_return_profiles(bars_df, "UNLISTED", days=3).isEmpty()


def test_correlated_tickers_with_many_cells_and_duplicate_series(spark):
    rng = np.random.default_rng(1)
    sector_returns = rng.normal(size=(12, 60))
    series = {
        f"T{n}": sector_returns[n % 12] * rng.uniform(0, 1.5) + rng.normal(size=60)
        for n in range(800)
    }
    series |= {f"COPY{n:03d}": sector_returns[0] for n in range(400)}
    neighbors_df = neighbors.find_most_correlated(
        make_profiles_df(spark, series), cell_size=16
    )
    assert check_neighbours_and_get_precision(neighbors_df, series) > 0.93
    duplicate_neighbors = (
        neighbors_df.where(F.col("ticker") == "COPY002").orderBy("rank").collect()
    )
    assert [row.neighbor for row in duplicate_neighbors] == [
        f"COPY{n:03d}" for n in (0, 1, 3, 4, 5)
    ]


def test_fewer_tickers_than_requested_neighbors(spark):
    series = {
        name: np.random.default_rng(seed).normal(size=4)
        for seed, name in enumerate("ABC")
    }
    assert (
        check_neighbours_and_get_precision(
            neighbors.find_most_correlated(make_profiles_df(spark, series)), series
        )
        == 1
    )
    assert neighbors.find_most_correlated(
        make_profiles_df(spark, {"A": series["A"]})
    ).isEmpty()
