"""Tests for per-ticker overwrites and incremental updates of the CSV price history."""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskloom.plans import layers, prices
from riskloom.session import materialize
from riskloom.settings import BUCKETS_CONF, RETENTION_SECONDS_CONF
from riskloom.sources.history import SHORT_PRICE_HISTORY as HISTORY
from riskloom.sources.schemas import PRICE_DOWNLOADS, WATCHLIST
from riskloom.sources.warehouse import Warehouse
from tests.helpers import (
    assert_tables_equal,
    configured,
    day,
    make_df,
    land,
    timestamp_at,
    plan_of,
    to_sorted_tuples,
)

TICKERS = [f"T{number}" for number in range(12)]


@pytest.fixture
def warehouse(spark, data_dir, out_dir):
    with configured(spark, {BUCKETS_CONF: 4, RETENTION_SECONDS_CONF[0]: 0}):
        yield Warehouse(spark, data_dir, out_dir)


def replace(
    warehouse: Warehouse, closes: dict[str, float | None], whole: bool = False
) -> None:
    """Overwrite each ticker's history with a single bar, or with no bars if its close is None."""
    bars = [
        (ticker, day(0), close) for ticker, close in closes.items() if close is not None
    ]
    bars_df = make_df(warehouse.spark, HISTORY.schema.lower(), bars)
    HISTORY.replace(
        warehouse,
        bars_df,
        layers.load_watchlist(warehouse, list(closes)),
        day(0),
        day(1),
        whole,
    )


def test_repeated_replacements_do_not_grow_query_plan_or_storage(warehouse):
    rng, closes, root = (
        random.Random(0),
        dict.fromkeys(TICKERS, 0.0),
        Path(HISTORY.path(warehouse)),
    )
    replace(warehouse, closes, whole=True)
    initial_plan = plan_of(HISTORY.stored(warehouse))
    for iteration in range(50):
        updates = {
            ticker: rng.choice([None, float(iteration), float(iteration)])
            for ticker in rng.sample(TICKERS, 2)
        }
        replace(warehouse, updates)
        closes |= updates
        assert len(list(root.glob("*/bucket=*"))) == 4 >= len(list(root.iterdir()))

    stored_df = HISTORY.stored(warehouse)
    plan = plan_of(HISTORY.stored(warehouse))
    assert to_sorted_tuples(stored_df, "ticker", "close") == sorted(
        pair for pair in closes.items() if pair[1] is not None
    )
    assert (
        plan.count("\n") == initial_plan.count("\n")
        and plan.count("FileScan") == 1
        and "Join" not in plan
    )
    assert (
        sum(len(file.read_text().splitlines()) - 1 for file in root.rglob("*.csv"))
        == stored_df.count()
    )
    assert HISTORY.is_whole(warehouse)


def test_replace_rewrites_only_affected_buckets(warehouse):
    replace(warehouse, dict.fromkeys(TICKERS, 0.0))
    replace(warehouse, {"T0": 1.0})
    replace(warehouse, {})
    files_per_write = Counter(
        Path(file).parents[1].name for file in HISTORY.stored(warehouse).inputFiles()
    )
    assert files_per_write == {"000001-by4-partial": 3, "000002-by4-partial": 1}
    ticker_df = HISTORY.stored(warehouse, layers.load_watchlist(warehouse, ["T0"]))
    assert (
        to_sorted_tuples(ticker_df, "ticker", "close") == [("T0", 1.0)]
        and len(ticker_df.inputFiles()) == 1
    )
    assert to_sorted_tuples(
        HISTORY.uncovered(warehouse, layers.load_watchlist(warehouse, ["T5", "NEW"]))
    ) == [("NEW",)]

    replace(warehouse, dict.fromkeys(TICKERS))
    assert HISTORY.stored(warehouse).isEmpty() and HISTORY.periods(
        warehouse
    ).count() == len(TICKERS)


def test_replace_ignores_rows_for_other_tickers(spark, warehouse):
    replace(warehouse, dict.fromkeys(TICKERS, 0.0), whole=True)
    bars_df = make_df(
        spark, HISTORY.schema.lower(), [(ticker, day(0), 1.0) for ticker in TICKERS[:6]]
    )
    HISTORY.replace(
        warehouse, bars_df, layers.load_watchlist(warehouse, ["T0"]), day(0), day(1)
    )
    expected = dict.fromkeys(TICKERS, 0.0) | {"T0": 1.0}
    assert to_sorted_tuples(HISTORY.stored(warehouse), "ticker", "close") == sorted(
        expected.items()
    )


def test_failed_write_preserves_data_and_full_overwrite_can_change_bucket_count(
    spark, warehouse
):
    replace(warehouse, dict.fromkeys(TICKERS, 0.0), whole=True)
    failing_df = materialize(HISTORY.stored(warehouse)).withColumn(
        "close", F.raise_error("lost").cast("double")
    )
    with pytest.raises(Exception, match="lost"):
        HISTORY.replace(
            warehouse,
            failing_df,
            layers.load_watchlist(warehouse, TICKERS),
            day(0),
            day(1),
        )
    assert HISTORY.expire(warehouse) == [] and HISTORY.stored(warehouse).count() == len(
        TICKERS
    )

    with configured(spark, {BUCKETS_CONF: 2, RETENTION_SECONDS_CONF[0]: 3600}):
        replace(warehouse, {"ONLY": 2.0}, whole=True)
    assert to_sorted_tuples(HISTORY.stored(warehouse), "ticker") == [("ONLY",)]
    assert [Path(folder).name[:6] for folder in HISTORY.replaced(warehouse)] == [
        "000001",
        "000002",
    ]


def test_incremental_update_matches_backfill_as_downloads_watchlist_and_period_change(
    spark, warehouse, data_dir
):
    def write_downloads(tickers, days, fetch_offset):
        bars = [
            (ticker, day(n), None, None, None, float(fetch_offset))
            for ticker in tickers
            for n in days
        ]
        land(
            data_dir,
            PRICE_DOWNLOADS,
            [(*bar, None, 1.0, timestamp_at(fetch_offset)) for bar in bars],
        )

    def update_and_verify(start_offset, num_days=10):
        period = {
            "start": day(start_offset),
            "end": day(start_offset) + timedelta(num_days),
        }
        prices.update_history(warehouse, HISTORY, **period)
        expected_df = layers.load_downloaded_history(
            warehouse, layers.load_watchlist(warehouse), **period
        )
        assert_tables_equal(
            HISTORY.stored(warehouse),
            expected_df.select(*HISTORY.stored(warehouse).columns),
        )
        return set(HISTORY.stored(warehouse).inputFiles())

    land(data_dir, WATCHLIST, [(ticker,) for ticker in TICKERS])
    write_downloads([*TICKERS, "NEW"], range(-3, 40), fetch_offset=50)
    initial_files = update_and_verify(0)
    assert update_and_verify(0) == initial_files

    write_downloads(["T0"], [2, 3], fetch_offset=60)
    write_downloads(["T0"], [3, 4], fetch_offset=45)
    assert len(update_and_verify(0) - initial_files) == 1

    land(data_dir, WATCHLIST, [("NEW",)])
    for start_offset, num_days in ((2, 10), (25, 10), (25, 4), (-2, 10)):
        update_and_verify(start_offset, num_days)
