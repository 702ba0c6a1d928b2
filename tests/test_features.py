"""Tests for feature panel preparation and training data diagnostics."""

import math

import pytest

from riskloom.operators import panel, profiles
from riskloom.plans import features, layers
from riskloom.session import materialize
from riskloom.sources.schemas import BARS, NEWS, PRICE_DOWNLOADS, SCORES, WATCHLIST
from riskloom.sources.warehouse import Warehouse
from tests.helpers import INF, NAN, day, make_df, land, timestamp_at, to_sorted_tuples


def expected_var(daily_return):
    return pytest.approx(-1.645 * abs(daily_return) * math.sqrt(252))


def test_features_do_not_leak_across_tickers_or_from_future_dates(spark, data_dir):
    closes = [
        ("A", 0, 1.0),
        ("A", 1, 26.0),
        ("A", 5, 0.0),
        ("A", 6, 3.0),
        ("B", 0, 4.0),
        ("B", 1, 2.0),
    ]
    land(
        data_dir,
        BARS,
        [
            (row_id, ticker, day(n), None, None, None, c)
            for row_id, (ticker, n, c) in enumerate(closes)
        ],
    )
    land(
        data_dir,
        NEWS,
        [
            {"id": row_id, "ticker": ticker, "published_at": timestamp_at(1)}
            for row_id, ticker in enumerate("AB")
        ],
    )
    land(data_dir, SCORES, [(0, 0.5, 0, 0, 0, 1), (1, -0.5, 0, 0, 0, 1)])
    panel_df = materialize(
        layers.load_prepared_panel(Warehouse(spark, data_dir), day(9))
    )
    assert to_sorted_tuples(
        panel.build_training_matrix(panel_df),
        "ticker",
        "date",
        "sentiment_score",
        "returns_1d",
        "var_95",
    ) == [
        ("A", day(0), 0.0, 0.0, expected_var(10)),
        ("A", day(1), 0.5, 10.0, expected_var(-1)),
        ("A", day(5), 0.5, -1.0, expected_var(-1)),
        ("B", day(0), 0.0, 0.0, expected_var(-0.5)),
    ]
    latest_rows = to_sorted_tuples(
        panel.get_latest_rows(panel_df),
        "ticker",
        "date",
        "num_bars",
        "sentiment_score",
        "atr",
    )
    assert latest_rows == [("A", day(6), 4, 0.5, 0.0), ("B", day(1), 2, -0.5, 0.0)]


def test_price_history_overrides_stored_bars_unless_csv_is_missing(
    spark, data_dir, out_dir
):
    land(
        data_dir,
        BARS,
        [
            (n, "A", day(n), None, None, None, close)
            for n, close in enumerate((1.0, 2.0))
        ],
    )
    land(
        data_dir,
        PRICE_DOWNLOADS,
        [{"ticker": "A", "date": day(1), "close": 1.5, "fetched_at": timestamp_at(2)}],
    )
    land(data_dir, WATCHLIST, [("A",)])
    land(data_dir, NEWS, [])
    land(data_dir, SCORES, [])
    assert to_sorted_tuples(
        features.training_set(spark, data_dir, out_dir), "var_95"
    ) == [(expected_var(0.5),)]
    features.training_set(spark, data_dir, out_dir, price_csv=f"{data_dir}/missing.csv")
    profile_df = features.training_data_diagnostic(
        spark, data_dir, out_dir, with_variances=True
    )
    assert to_sorted_tuples(
        profile_df, "num_rows", "num_features", "label_mean", "label_std"
    ) == [(1, 26, expected_var(1), None)]


def test_profile_handles_non_finite_null_and_empty_input(spark):
    rows = [(NAN, -500.0, 1, -1.0), (INF, 500.0, 1, -3.0), (2.0, None, 1, None)]
    matrix_df = make_df(spark, "a double, wide double, flat int, y double", rows)
    feature_cols = ["a", "wide", "flat"]
    label_std = pytest.approx(math.sqrt(2))
    expected = (3, 3, 2, 1, -500.0, INF, 1, 0, -3.0, -1.0, -2.0, label_std, ["wide"])
    assert to_sorted_tuples(profiles.profile_matrix(matrix_df, feature_cols, "y")) == [
        expected
    ]
    assert to_sorted_tuples(profiles.top_variance(matrix_df, feature_cols)) == [
        ("flat", 0.0, 2),
        ("wide", 500_000.0, 1),
    ]

    empty_profile = (0, 3, 0, 0, None, None, 0, 0, None, None, None, None, [])
    assert to_sorted_tuples(
        profiles.profile_matrix(matrix_df.limit(0), feature_cols, "y")
    ) == [empty_profile]
    assert profiles.top_variance(matrix_df.limit(1), feature_cols).isEmpty()


def test_label_correlations_flag_leakage_and_constant_features(spark):
    rows = [(1, 10, 1, -2), (2, 10, 0, -4), (3, 10, 1, -6)]
    matrix_df = make_df(spark, "leak double, flat double, fair double, y double", rows)
    assert to_sorted_tuples(
        profiles.label_correlations(matrix_df, ["leak", "flat", "fair"], "y")
    ) == [
        ("fair", False, pytest.approx(0), False),
        ("flat", True, None, False),
        ("leak", False, pytest.approx(-1), True),
    ]
