"""Tests for storage cleanup: which files are deleted or retained, and that readers never lose rows."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskloom.plans import ingestion, live, upkeep
from riskloom.session import (
    run_concurrently,
    passing_stages,
    release_materialized,
    materialize,
)
from riskloom.settings import RETENTION_SECONDS_CONF
from riskloom.sources import schemas
from riskloom.sources.feeds import stream_committed_files
from riskloom.sources.folders import discard
from riskloom.sources.history import save_dataset
from riskloom.sources.tables import Table
from riskloom.sources.warehouse import Warehouse
from riskloom.streaming.arrivals import read_changed_rows
from riskloom.streaming.runner import for_each_batch
from tests.helpers import configured, day, make_df, land, to_sorted_tuples
from tests.payloads import make_bar_payload, make_message_rows

PAIRS = schemas.TableSpec("pairs", "key int, value int", ("key",))


@pytest.fixture(autouse=True)
def no_retention(spark):
    with configured(spark, {RETENTION_SECONDS_CONF[0]: 0}):
        yield


def make_bars_df(spark, *days, close=1.0):
    return make_df(
        spark,
        schemas.BARS.schema,
        [(n, "A", day(n), None, None, None, close) for n in days],
    )


def count_rows_on_disk(path: str) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(path).glob("[0-9]*/**/*.parquet")
    )


def is_there(rows) -> bool:
    return all(Path(file.removeprefix("file:")).exists() for file in rows.inputFiles())


def test_disk_usage_and_folder_count_stay_bounded_over_repeated_upserts(spark, out_dir):
    table = Table(spark, out_dir, PAIRS)
    total_sizes = []
    folder_counts = []
    for iteration in range(100):
        table.upsert(
            spark.range(0, 50, 1, 1).selectExpr(
                "int(id) AS key", f"{iteration} AS value"
            )
        )
        total_sizes.append(
            sum(file.stat().st_size for file in Path(out_dir).rglob("*.parquet"))
        )
        folder_counts.append(len(list(Path(out_dir).iterdir())))
    assert to_sorted_tuples(table.read()) == [(key, 99) for key in range(50)]
    assert max(folder_counts) <= 22 and max(total_sizes) <= 23 * total_sizes[0]

    table.fold()
    assert (
        table.expire() == []
        and count_rows_on_disk(out_dir) == 50
        and len(list(Path(out_dir).iterdir())) == 1
    )


def test_fold_rewrites_only_partitions_with_superseded_rows(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr("riskloom.sources.tables.WRITES_PER_TIER", 2)
    table = Table(
        spark,
        out_dir,
        schemas.TableSpec("bars", schemas.BARS.schema, ("ticker", "date"), "date"),
    )
    untouched_files = {
        file
        for file in table.create(make_bars_df(spark, -200, 0, 1)).read().inputFiles()
        if "2024Q2" in file
    }
    expected = dict.fromkeys((-200, 0, 1), 1.0)
    for close, days in enumerate([(0, 100), (1, 200), (100, 300), (0,)], 2):
        table.upsert(make_bars_df(spark, *days, close=float(close)))
        table.fold()
        table.expire()
        expected |= dict.fromkeys(days, close)
        assert to_sorted_tuples(table.read(), "id", "close") == sorted(
            expected.items()
        ) and count_rows_on_disk(out_dir) == len(expected)
    files_before = set(table.read().inputFiles())
    table.fold()
    assert untouched_files and untouched_files < files_before == set(
        table.read().inputFiles()
    )


def test_interleaved_writes_maintenance_and_restarts_preserve_rows(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr("riskloom.sources.tables.WRITES_PER_TIER", 2)
    table = Table(
        spark,
        out_dir,
        schemas.TableSpec("bars", schemas.BARS.schema, ("ticker", "date"), "date"),
    )
    rng, expected = random.Random(4), {}
    for iteration in range(24):
        days = rng.sample(range(0, 360, 45), 2)
        if iteration % 3:
            table.upsert(make_bars_df(spark, *days, close=float(iteration)))
            expected |= dict.fromkeys(days, iteration)
        else:
            table.insert(make_bars_df(spark, *days, close=float(iteration)))
            expected = dict.fromkeys(days, iteration) | expected
        rng.choices([table.fold, table.compact, table.expire], [3, 1, 4])[0]()
        if iteration % 8 == 5:
            # Simulate a restart. Earlier folders stay on disk and must not become active again
            # when the folders that superseded them are deleted.
            monkeypatch.setattr("riskloom.sources.folders._made_here", set())
        assert to_sorted_tuples(table.read(), "id", "close") == sorted(expected.items())
    undeleted_folders = table.expire()
    input_files = map(Path, table.read().inputFiles())
    assert undeleted_folders and not any(
        file.is_relative_to(folder)
        for file in input_files
        for folder in undeleted_folders
    )


def test_superseded_files_stay_readable_during_retention_period(spark, out_dir):
    table = Table(spark, out_dir, PAIRS).create(make_df(spark, PAIRS.schema, [(1, 1)]))
    snapshot_df = table.read()
    with configured(spark, {RETENTION_SECONDS_CONF[0]: 3600}):
        table.compact()
        assert table.replaced(3600) == [] and to_sorted_tuples(snapshot_df) == [(1, 1)]
    table.expire()
    assert not is_there(snapshot_df) and to_sorted_tuples(table.read()) == [(1, 1)]


def test_folders_created_by_another_process_are_listed_but_not_deleted(
    spark, data_dir, out_dir, tmp_path
):
    Warehouse(spark, data_dir, tmp_path / "elsewhere").table(schemas.MACRO).create()
    shutil.copytree(tmp_path / "elsewhere", out_dir)
    table = Warehouse(spark, data_dir, out_dir).table(schemas.MACRO)
    for _ in range(2):
        table.compact()
    assert sorted(folder.name for folder in Path(table.path).iterdir()) == [
        "000001-full",
        "000003-compacted-full",
    ]
    ((listed_path, size),) = to_sorted_tuples(
        upkeep.replaced_folders(spark, data_dir, out_dir)
    )
    assert (
        [listed_path] == table.expire()
        and listed_path.endswith("000001-full")
        and size > 0
    )

    protected_paths = [
        data_dir,
        out_dir,
        table.path,
        f"{table.path}/000003-compacted-full/..",
    ]
    assert len(discard(spark, protected_paths)) == len(protected_paths) and all(
        Path(path).exists() for path in protected_paths
    )


def test_bronze_table_retains_initial_rows_after_compaction(spark, data_dir, tmp_path):
    land(data_dir, schemas.BARS, [(1, "A", day(1))])
    adopting, importing = (
        Warehouse(spark, data_dir, tmp_path / name)
        for name in ("adopting", "importing")
    )
    tables = adopting.adopt(schemas.BARS), importing.table(schemas.BARS).create(
        make_bars_df(spark, 2)
    )
    for table in tables:
        table.append(make_bars_df(spark, 3))
        table.compact()
    assert [
        to_sorted_tuples(warehouse.starting_rows(schemas.BARS), "id")
        for warehouse in (adopting, importing)
    ] == [[(1,)], [(2,)]]
    assert [count_rows_on_disk(table.path) for table in tables] == [2, 3]


def test_late_starting_and_lagging_stream_receives_all_inserts(
    spark, data_dir, out_dir, monkeypatch
):
    monkeypatch.setattr("riskloom.sources.tables.WRITES_PER_TIER", 2)
    table = Warehouse(spark, data_dir, out_dir).adopt(schemas.BARS)
    for days in ((0, 1, 2), (3, 4, 5)):
        for offset in days:
            table.append(make_bars_df(spark, offset))
        assert count_rows_on_disk(table.path) == offset + 1
        assert to_sorted_tuples(
            live.stream_latest_indicators(spark, data_dir, out_dir), "num_bars"
        ) == [(offset + 1,)]


def test_lagging_stream_receives_all_upserts(spark, out_dir, tmp_path):
    table = Table(spark, out_dir, PAIRS).create(
        make_df(spark, PAIRS.schema, [(1, 0), (2, 0)])
    )
    replica = {}

    def apply_changes(committed_files_df, batch_id):
        replica.update(to_sorted_tuples(read_changed_rows(table, committed_files_df)))

    def sync_replica() -> dict:
        for_each_batch(
            stream_committed_files(spark, out_dir),
            apply_changes,
            str(tmp_path / "checkpoint"),
        )
        return replica

    table.upsert(make_df(spark, PAIRS.schema, [(1, 1)]))
    assert sync_replica() == {1: 1, 2: 0}
    for pair in ((2, 2), (3, 3), (2, 4)):
        table.upsert(make_df(spark, PAIRS.schema, [pair]))
        table.fold()
    assert count_rows_on_disk(out_dir) == 3 and sync_replica() == {1: 1, 2: 4, 3: 3}


def test_inbox_is_cleared_after_ingestion(spark, data_dir, out_dir):
    land(data_dir, schemas.TOPIC_MESSAGES, make_message_rows([make_bar_payload()]))
    assert ingestion.ingest_bronze_market_data(spark, data_dir, out_dir).count() == 1
    (remaining_path,) = Path(out_dir, "checkpoints").glob("*-inbox/*")
    assert remaining_path.name.endswith("settled") and not list(
        remaining_path.glob("*.parquet")
    )


def test_temporary_stages_and_superseded_datasets_are_deleted(spark, out_dir):
    retained_df = materialize(spark.range(1))
    with passing_stages(spark):
        temp_dfs = [
            materialize(retained_df),
            *run_concurrently(spark, [lambda: materialize(retained_df)]),
        ]
        assert all(map(is_there, temp_dfs))
    old_df, new_df = (save_dataset(retained_df, out_dir) for _ in range(2))
    assert (
        is_there(retained_df)
        and is_there(new_df)
        and not any(map(is_there, [*temp_dfs, old_df]))
    )
    release_materialized(retained_df)
    assert not is_there(retained_df)
