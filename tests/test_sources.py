"""Test keyed tables, price histories, topics and the shared checkpoint directory."""

import json
import os
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from riskloom.operators.scopes import touched_by
from riskloom.plans import ingestion, prices, upkeep
from riskloom.session import get_checkpoint_dir, materialize
from riskloom.sources import schemas
from riskloom.sources.database import read_database_table
from riskloom.sources.folders import write_number
from riskloom.sources.history import (
    LONG_PRICE_HISTORY,
    SHORT_PRICE_HISTORY,
    load_dataset,
    save_dataset,
)
from riskloom.sources.tables import Table
from riskloom.sources.topics import from_kafka_records
from riskloom.sources.warehouse import Warehouse
from tests.helpers import (
    NAN,
    configured,
    day,
    make_df,
    land,
    timestamp_at,
    to_sorted_tuples,
)

PAIRS = schemas.TableSpec("pairs", "key int, value double", ("key",))


@pytest.fixture
def table(spark, out_dir):
    return Table(spark, out_dir, PAIRS)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, PAIRS.schema, rows)


def test_insert_ignores_existing_keys(table, pairs):
    assert not table.exists() and to_sorted_tuples(table.read()) == []
    table.insert(pairs((1, 1.0)))
    assert to_sorted_tuples(table.insert(pairs((1, None), (2, 2.0)))) == [(2, 2.0)]
    assert to_sorted_tuples(table.create(pairs((9, 9.0))).read()) == [
        (1, 1.0),
        (2, 2.0),
    ]


def test_upsert_overwrites_with_null_and_writes_only_changed_rows(table, pairs):
    table.create(pairs((1, 1.0), (2, 2.0), (3, 3.0)))
    assert to_sorted_tuples(
        table.upsert(pairs((1, 5.0), (2, 2.0), (4, NAN))), "key"
    ) == [(1,), (4,)]
    table.upsert(pairs((1, None)))
    assert to_sorted_tuples(table.upsert(pairs((1, None), (4, NAN)))) == []
    assert to_sorted_tuples(table.read().filter("key < 4")) == [
        (1, None),
        (2, 2.0),
        (3, 3.0),
    ]
    assert to_sorted_tuples(
        table.read(touched_by(pairs((1, 0.0), (3, 0.0)), ["key"], span="key"))
    ) == [(1, None), (3, 3.0)]


def test_scope_falls_back_to_range_filter_when_batch_is_too_large_to_broadcast(
    table, pairs
):
    table.create(pairs(*((key, 0.0) for key in range(5))))
    batch_df = pairs((1, 1.0), (3, 0.0))
    scope = touched_by(batch_df, ["key"], span="key", max_keys=1)
    assert to_sorted_tuples(table.read(scope), "key") == [(1,), (2,), (3,)]
    assert to_sorted_tuples(table.upsert(batch_df, scope)) == [(1, 1.0)]
    assert table.read(touched_by(pairs(), ["key"], span="key")).isEmpty()


def test_scoped_read_prunes_quarter_partitions_not_in_batch(spark, out_dir):
    def make_bars_df(*days, close=1.0):
        return make_df(
            spark,
            schemas.BARS.schema,
            [(n, "A", day(n), None, None, None, close) for n in days],
        )

    table = Table(spark, out_dir, schemas.BARS).create(
        make_bars_df(-1000, -500, -200, 0)
    )
    for close in (2.0, 3.0):
        table.upsert(make_bars_df(-500, 0, close=close))
    stored_df = table.read(touched_by(make_bars_df(-1000, 1), ["ticker"], span="date"))
    assert to_sorted_tuples(stored_df, "date", "close") == [
        (day(-1000), 1.0),
        (day(0), 3.0),
    ]
    assert {Path(file).parent.name for file in stored_df.inputFiles()} == {
        "quarter=2022Q2",
        "quarter=2025Q1",
    }
    assert table.read(touched_by(make_bars_df(), ["ticker"], span="date")).isEmpty()


def test_accumulated_writes_are_compacted_into_tiers(spark, out_dir, monkeypatch):
    monkeypatch.setattr("riskloom.sources.tables.WRITES_PER_TIER", 2)

    def make_bar_df(offset, close):
        return make_df(
            spark, schemas.BARS.schema, [(0, "A", day(offset), None, None, None, close)]
        )

    table = Table(spark, out_dir, schemas.BARS)
    expected_closes = {}
    insert_numbers = []
    for step in range(6):
        insert_offset = 50 * step
        upsert_offset = 50 * (step // 3)
        (file,) = table.insert(make_bar_df(insert_offset, -1.0)).inputFiles()
        insert_numbers.append(write_number(Path(file).parents[1].name))
        table.upsert(make_bar_df(upsert_offset, float(step)))
        expected_closes |= {day(insert_offset): -1.0} | {day(upsert_offset): step}
        assert dict(to_sorted_tuples(table.read(), "date", "close")) == expected_closes
    write_types = sorted(
        Path(file).parents[1].name.partition("-")[2]
        for file in table.read().inputFiles()
    )
    assert (
        set(write_types) == {"insert", "upsert", "tier2-insert", "tier2-upsert"}
        and write_types.count("upsert") == 2
    )
    assert (
        table.read().count() == len(expected_closes)
        and table.additions() == insert_numbers
    )
    assert to_sorted_tuples(
        table.read(touched_by(make_bar_df(0, 0.0), ["ticker"], span="date")), "close"
    ) == [(2.0,)]


def test_read_ignores_uncommitted_writes(table, pairs, out_dir):
    table.create(pairs((1, 1.0)))
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            materialize(pairs((1, 2.0))).withColumn(
                "value", F.raise_error("lost").cast("double")
            )
        )
    # Simulate a write that failed after moving its files into place but before creating the _SUCCESS marker.
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    pairs((1, 3.0)).write.options(**no_marker_options).parquet(
        f"{out_dir}/000007-upsert"
    )
    assert to_sorted_tuples(table.read()) == [(1, 1.0)]
    table.upsert(pairs((1, 4.0)))
    assert to_sorted_tuples(table.read()) == [(1, 4.0)]


def test_tables_are_created_once_and_compaction_preserves_rows(
    spark, data_dir, out_dir
):
    land(data_dir, schemas.BARS, [(1, "A", day(0)), (2, None, None), (3, None, None)])
    counts = dict(to_sorted_tuples(upkeep.create_tables(spark, data_dir, out_dir)))
    assert counts == {
        spec.name: 3 if spec == schemas.BARS else 0 for spec in schemas.STORED_TABLES
    }
    assert to_sorted_tuples(
        prices.indicator_summary(spark, data_dir, out_dir), "ticker", "num_records"
    ) == [("A", 1)]
    macro_table = Warehouse(spark, data_dir, out_dir).table(schemas.MACRO)
    for vix in (10.0, 20.0):
        macro_table.upsert(make_df(spark, schemas.MACRO.schema, [(day(0), vix)]))

    assert (
        dict(to_sorted_tuples(upkeep.compact_tables(spark, data_dir, out_dir)))[
            schemas.BARS.name
        ]
        == 3
    )
    assert to_sorted_tuples(macro_table.read(), "vix") == [(20.0,)]
    assert len({Path(file).parent for file in macro_table.read().inputFiles()}) == 1


def test_price_history_csv_round_trip_is_lossless(spark, data_dir, out_dir):
    tickers = [
        "",
        " pad ",
        'say "x"',
        "a,b",
        "two\nlines",
        "#hash",
        "back\\slash",
        "Ünï",
        "\r%0A%",
    ]
    land(data_dir, schemas.WATCHLIST, [(ticker,) for ticker in tickers])
    bars = [
        (ticker, day(0), 1e-300, NAN, None, 0.1 + 0.2, 9.0, 7.9, timestamp_at(1))
        for ticker in tickers
    ]
    land(data_dir, schemas.PRICE_DOWNLOADS, bars)
    expected = sorted(
        (ticker, day(0), 0.1 + 0.2, None, None, 7, 1e-300) for ticker in tickers
    )
    assert (
        to_sorted_tuples(prices.backfill_five_years(spark, data_dir, out_dir))
        == expected
    )
    csv_path = next(Path(out_dir, "history", LONG_PRICE_HISTORY.name).rglob("*.csv"))
    assert csv_path.read_text().startswith("ticker,date,Close,High,Low,Volume,Open\n")


def test_single_csv_file_is_split_into_multiple_partitions(spark, tmp_path):
    lines = [f"T{i},2025-01-06,1.5,2,1,7" for i in range(2000)]
    (tmp_path / "prices.csv").write_text(
        "\n".join(["ticker,date,Close,High,Low,Volume", *lines])
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        df = SHORT_PRICE_HISTORY.read(spark, str(tmp_path / "prices.csv")).withColumn(
            "part", F.spark_partition_id()
        )
        num_tickers, num_partitions = df.agg(
            F.count_distinct("ticker"), F.count_distinct("part")
        ).first()
    assert num_tickers == 2000 and num_partitions > 8


def test_backfill_overwrites_only_its_own_history(spark, data_dir, out_dir):
    land(data_dir, schemas.WATCHLIST, [("A",)])
    bars = [
        {"ticker": "A", "date": day(n), "fetched_at": timestamp_at(9)} for n in range(3)
    ]
    land(data_dir, schemas.PRICE_DOWNLOADS, bars)
    prices.backfill_five_years(spark, data_dir, out_dir)
    prices.backfill_six_months(spark, data_dir, out_dir)
    assert to_sorted_tuples(
        prices.backfill_six_months(spark, data_dir, out_dir, start=day(1), end=day(2)),
        "date",
    ) == [(day(1),)]
    warehouse = Warehouse(spark, data_dir, out_dir)
    assert LONG_PRICE_HISTORY.stored(warehouse).count() == 3
    assert SHORT_PRICE_HISTORY.read(spark, f"{out_dir}/missing.csv").isEmpty()


def test_missing_inputs_raise_instead_of_reading_as_empty(spark, data_dir):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, f"{data_dir}/mistyped")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        prices.backfill_five_years(spark, data_dir)


def test_save_dataset_overwrites_and_preserves_column_order(spark, pairs, out_dir):
    assert load_dataset(spark, out_dir) is None
    save_dataset(pairs((1, 1.0)), out_dir)
    save_dataset(pairs((2, 2.5)).select("value", "key"), out_dir)
    assert to_sorted_tuples(load_dataset(spark, out_dir)) == [(2.5, 2)]


def test_published_json_preserves_nulls_and_microseconds(
    spark, data_dir, out_dir, caplog
):
    fetched_at = timestamp_at(0).replace(microsecond=7)
    articles = [
        {"title": "", "url": "dropped"},
        None,
        {"title": "Zürich 📈", "url": "u", "author": ""},
    ]
    responses = [
        (1, "A", fetched_at, "ok", 3, None, articles),
        (2, "A", fetched_at, "OK", 0, "try later", articles),
    ]
    land(data_dir, schemas.NEWS_RESPONSES, responses)
    with caplog.at_level("INFO", "riskloom"):
        assert to_sorted_tuples(
            ingestion.publish_news_events(spark, data_dir, out_dir),
            "response_id",
            "position",
        ) == [(1, 3)]
    assert "Sent 1 events" in caplog.text and "try later" in caplog.text
    assert json.loads(
        spark.read.parquet(f"{out_dir}/topics/news-ingestion").first().value
    ) == {
        "ticker": "A",
        "title": "Zürich 📈",
        "description": "",
        "url": "u",
        "published_at": None,
        "source": None,
        "author": "Unknown",
        "ingested_at": "2025-01-06T12:00:00.000007",
    }


def test_market_events_cover_30_days_for_requested_tickers(spark, data_dir):
    bars = [
        ("A", 0, 1.0),
        ("A", 1, 1.0),
        ("A", 1, 1.0),
        ("A", 2, NAN),
        ("A", 30, 2.9),
        ("A", 31, 1.0),
        ("B", 5, 1.0),
    ]
    rows = [
        {
            "ticker": ticker,
            "date": day(n),
            "volume": volume,
            "fetched_at": timestamp_at(30),
        }
        for ticker, n, volume in bars
    ]
    land(data_dir, schemas.PRICE_DOWNLOADS, rows)
    events_df = ingestion.publish_market_events(spark, data_dir, tickers=["A"])
    assert to_sorted_tuples(events_df, "date", "volume") == [
        ("2025-01-07", 1),
        ("2025-02-05", 2),
    ]


def test_rerun_publishes_only_new_files_regardless_of_mtime(spark, data_dir, out_dir):
    for i in range(2):
        download = {
            "ticker": "A",
            "date": day(0),
            "volume": 1.0,
            "fetched_at": timestamp_at(i),
        }
        file = land(data_dir, schemas.PRICE_DOWNLOADS, [download])
        mtime = time.time() - i * timedelta(days=400).total_seconds()
        os.utime(file, (mtime, mtime))
        ingestion.publish_market_events(spark, data_dir, out_dir, tickers=["A"])
    assert to_sorted_tuples(
        spark.read.parquet(f"{out_dir}/topics/market-data"), "arrived_at"
    ) == [(timestamp_at(0),), (timestamp_at(1),)]


def test_publishing_ticker_subset_does_not_consume_files_for_other_tickers(
    spark, data_dir, out_dir
):
    downloads = [
        {"ticker": ticker, "date": day(0), "volume": 1.0, "fetched_at": timestamp_at(0)}
        for ticker in "AB"
    ]
    land(data_dir, schemas.PRICE_DOWNLOADS, downloads)
    for ticker in "ABA":
        ingestion.publish_market_events(spark, data_dir, out_dir, tickers=[ticker])
    published = spark.read.parquet(f"{out_dir}/topics/market-data").collect()
    assert sorted(json.loads(message.value)["ticker"] for message in published) == [
        "A",
        "B",
    ]


def test_kafka_timestamps_stay_utc_regardless_of_session_time_zone(spark):
    schema = (
        "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    )
    records_df = make_df(
        spark,
        schema,
        [("t", 1, 2, datetime(2025, 3, 9, 2, 30, tzinfo=UTC), "é".encode())],
    )
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert to_sorted_tuples(from_kafka_records(records_df)) == [
            ("t", 1, 2, datetime(2025, 3, 9, 2, 30), "é")
        ]


def test_jdbc_read_is_partitioned_and_cast_to_declared_schema(spark):
    load_calls = []

    def fake_load(**options):
        load_calls.append(options)
        if "query" in options:
            return make_df(spark, "low int, high int", [(3, 900)])
        return make_df(
            spark,
            schemas.SCORES.schema.replace("bigint", "int") + ", extra string",
            [(3, 0.5)],
        )

    df = read_database_table(
        SimpleNamespace(read=SimpleNamespace(load=fake_load)),
        "jdbc:none",
        schemas.SCORES,
    )
    assert df.schema == make_df(spark, schemas.SCORES.schema, []).schema
    assert (
        load_calls[-1].items()
        >= {
            "partitionColumn": "news_id",
            "lowerBound": "3",
            "upperBound": "900",
        }.items()
    )


def test_checkpoint_dir_is_used_by_materialize_and_required_on_cluster(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
