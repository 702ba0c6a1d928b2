"""Test that each option chain file is aggregated once, regardless of when it arrives or which dates it covers."""

import os
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.plans import features, live, macro, options, silver, upkeep
from riskloom.sources import schemas
from riskloom.sources.deliveries import Delivery
from riskloom.sources.history import LONG_PRICE_HISTORY
from riskloom.sources.warehouse import Warehouse
from tests.helpers import (
    assert_tables_equal,
    day,
    land,
    timestamp_at,
    run_reference_sql,
    to_sorted_tuples,
)


def make_call_option_rows(
    day_offset: int, hour: int, volume: int, strike: float = 1.0
) -> list[tuple]:
    return [
        (
            "A",
            day(day_offset),
            timestamp_at(day_offset, hour),
            day(30),
            "call",
            strike,
            volume,
            1,
            0.2,
        )
    ]


def corrupt_file(file: Path) -> None:
    """Overwrite a file with zeros, preserving its size and timestamps, so that any read of it fails the test."""
    original_stat = file.stat()
    file.write_bytes(bytes(original_stat.st_size))
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.mark.parametrize(
    "first_job", [options.options_features, live.stream_options_features]
)
def test_skips_processed_files_and_ingests_late_arriving_files(
    spark, data_dir, out_dir, first_job
):
    processed_file = land(
        data_dir,
        schemas.OPTION_CHAINS,
        make_call_option_rows(0, 12, 1)
        + make_call_option_rows(1, 12, 2)
        + make_call_option_rows(9, 12, 3),
    )
    first_job(spark, data_dir, out_dir)
    corrupt_file(processed_file)
    late_file = land(
        data_dir,
        schemas.OPTION_CHAINS,
        make_call_option_rows(-400, 12, 4)
        + make_call_option_rows(0, 15, 5)
        + make_call_option_rows(1, 9, 6),
    )
    os.utime(
        late_file := late_file.rename(late_file.with_name("restored 100%.parquet")),
        (0, 0),
    )

    expected = [(day(-400), 4), (day(0), 5), (day(1), 2), (day(9), 3)]
    warehouse = Warehouse(spark, data_dir, out_dir)
    assert (
        to_sorted_tuples(silver.load_option_features(warehouse), "date", "calls_volume")
        == expected
    )
    files = options.options_features(spark, data_dir, out_dir).inputFiles()
    corrupt_file(late_file)
    assert (
        to_sorted_tuples(silver.load_option_features(warehouse), "date", "calls_volume")
        == expected
    )
    assert sorted(
        options.options_features(spark, data_dir, out_dir).inputFiles()
    ) == sorted(files)


def test_deduplicates_snapshot_split_across_overlapping_files(spark, data_dir, out_dir):
    for contracts, expected_volume in (
        (make_call_option_rows(0, 12, 1), 1),
        (
            make_call_option_rows(0, 12, 1)
            + make_call_option_rows(0, 12, 10, strike=2.0),
            11,
        ),
    ):
        land(data_dir, schemas.OPTION_CHAINS, contracts)
        assert to_sorted_tuples(
            options.options_features(spark, data_dir, out_dir), "calls_volume"
        ) == [(expected_volume,)]


def test_jobs_do_not_reread_chain_files_processed_by_training_set(
    spark, data_root, data_dir, out_dir
):
    sample_dir = data_root / "sf0.001"
    for table_file in sample_dir.glob("*.parquet"):
        Path(data_dir, table_file.name).write_bytes(table_file.read_bytes())
    features.training_set(spark, data_dir, out_dir)
    corrupt_file(Path(data_dir, "option_chains.parquet"))
    assert_tables_equal(
        features.training_set(spark, data_dir, out_dir),
        run_reference_sql(sample_dir, "training_set"),
    )
    assert_tables_equal(
        macro.macro_features(spark, data_dir, out_dir),
        run_reference_sql(sample_dir, "macro_features"),
    )


def test_upkeep_matches_reference_after_out_of_order_deliveries_failure_and_rerun(
    spark, data_root, data_dir, out_dir, monkeypatch
):
    def land_random_split(lower_bound, upper_bound):
        for spec in (
            schemas.WATCHLIST,
            schemas.PRICE_DOWNLOADS,
            schemas.OPTION_CHAINS,
            schemas.MACRO_OBSERVATIONS,
        ):
            table = pq.read_table(data_root / "sf0.001" / f"{spec.name}.parquet")
            random_values = np.random.default_rng(0).random(len(table))
            land(
                data_dir,
                spec,
                table.filter(
                    (random_values >= lower_bound) & (random_values < upper_bound)
                ),
            )

    def fail_acknowledge(_):
        raise OSError("stopped before the ledger")

    def run_upkeep():
        return to_sorted_tuples(
            upkeep.nightly_upkeep(spark, data_dir, out_dir, retention_seconds=0)
        )

    assert run_upkeep() == [
        (store, 0, None, None, 0, 0) for store in ("history", "macro", "options")
    ]
    land_random_split(0, 0.6)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="ledger"):
        patch.setattr(Delivery, "acknowledge", fail_acknowledge)
        run_upkeep()
    land_random_split(0.6, 1)
    report = run_upkeep()
    output_paths = set(Path(out_dir).rglob("*"))
    input_paths = set(Path(data_dir).rglob("*"))

    warehouse = Warehouse(spark, data_dir, out_dir)
    assert_tables_equal(
        LONG_PRICE_HISTORY.stored(warehouse),
        run_reference_sql(data_dir, "backfill_five_years"),
    )
    assert_tables_equal(
        warehouse.read(schemas.OPTIONS), run_reference_sql(data_dir, "options_features")
    )
    assert_tables_equal(
        warehouse.read(schemas.MACRO), run_reference_sql(data_dir, "macro_features")
    )
    assert all(
        live_rows == retained_rows > 0
        for _, live_rows, _, _, retained_rows, _ in report
    )
    assert report[0][-1] == sum(
        file.stat().st_size for file in output_paths if file.suffix == ".csv"
    )
    assert (
        run_upkeep() == report
        and set(Path(out_dir).rglob("*")) == output_paths
        and len(input_paths) == 12
    )


def test_recurring_upkeep_advances_run_date_and_deletes_superseded_files(
    spark, data_dir, out_dir, monkeypatch
):
    land(data_dir, schemas.WATCHLIST, [("A",)])
    land(
        data_dir,
        schemas.PRICE_DOWNLOADS,
        [
            {"ticker": "A", "date": day(n), "fetched_at": timestamp_at(9)}
            for n in (0, 1)
        ],
    )
    warehouse = Warehouse(spark, data_dir, out_dir)
    dates_per_run = []

    def fake_sleep(seconds):
        dates_per_run.append(
            to_sorted_tuples(LONG_PRICE_HISTORY.stored(warehouse), "date")
        )
        if len(dates_per_run) == 2:
            raise InterruptedError

    monkeypatch.setattr(
        upkeep,
        "time",
        SimpleNamespace(
            monotonic=lambda: 86_400 * len(dates_per_run), sleep=fake_sleep
        ),
    )
    with pytest.raises(InterruptedError):
        upkeep.nightly_upkeep(spark, data_dir, out_dir, run_date=day(1), every=86_400)
    assert (
        dates_per_run == [[(day(0),)], [(day(0),), (day(1),)]]
        and len(list(Path(out_dir).rglob("*.csv"))) == 1
    )
