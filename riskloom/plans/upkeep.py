"""Warehouse maintenance jobs: setup, migration, compaction, cleanup and incremental updates from landed files."""

import logging
import time
from collections.abc import Iterable
from datetime import date, timedelta
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans import layers, silver
from riskloom.plans.features import LEGACY_TRAINING_SET, TRAINING_SET
from riskloom.plans.macro import upsert_macro_rows
from riskloom.plans.prices import update_history
from riskloom.session import run_concurrently, passing_stages, materialize
from riskloom.settings import DEFAULT_RUN_DATE
from riskloom.sources import folders, schemas
from riskloom.sources.database import read_database_table
from riskloom.sources.deliveries import get_file_ledger
from riskloom.sources.history import (
    LONG_PRICE_HISTORY,
    SHORT_PRICE_HISTORY,
    VIX_HISTORY,
    list_superseded_versions,
)
from riskloom.sources.tables import Table
from riskloom.sources.warehouse import Warehouse
from riskloom.streaming.ingest import list_committed_batches
from riskloom.streaming.schemas import STREAM_TABLES

log = logging.getLogger(__name__)

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def create_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create any missing bronze, silver and gold tables, seeded from the input of the same name if there is one."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return _row_counts(
        run_concurrently(
            spark, (partial(warehouse.adopt, spec) for spec in schemas.STORED_TABLES)
        )
    )


def import_database(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, url: str
) -> DataFrame:
    """Create any missing bronze and silver tables by importing them from the database at the given JDBC URL."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    specs = (
        schemas.NEWS,
        schemas.BARS,
        schemas.SCORES,
        schemas.INDICATORS,
        schemas.MACRO,
        schemas.OPTIONS,
    )
    return _row_counts(
        warehouse.table(spec).create(read_database_table(spark, url, spec))
        for spec in specs
    )


def compact_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    retention_seconds: int = 0,
) -> DataFrame:
    """Compact each table into one sorted directory and return row counts. Run periodically, with no concurrent writers.

    Superseded directories written by this process are deleted. Set ``retention_seconds`` if queries may be running.
    """
    tables = _all_tables(Warehouse(spark, data_dir, out_dir))
    run_concurrently(spark, (table.compact for table in tables if table.exists()))
    for table in tables:
        table.expire(retention_seconds)
    return _row_counts(tables)


def nightly_upkeep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    retention_seconds: int = 0,
    every: int | None = None,
) -> DataFrame:
    """Apply newly landed data to the price history and the options and macro tables, and expire superseded data.

    Each dataset then matches the output of its own job over all landed rows, regardless of arrival order. Superseded
    data written by this process is deleted after ``retention_seconds``, which should be set if queries may be running;
    ``replaced_folders`` lists the rest. If ``every`` is set, the job repeats at that interval in seconds and the run
    date advances with elapsed time. Returns the ``store_sizes`` report.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    start_time = time.monotonic()
    while True:
        current_run_date = run_date + timedelta(seconds=time.monotonic() - start_time)
        with passing_stages(spark):
            run_concurrently(
                spark,
                [
                    partial(_apply_downloads, warehouse, current_run_date),
                    partial(_apply_market_data, warehouse),
                ],
            )
        remaining_dirs = LONG_PRICE_HISTORY.expire(warehouse, retention_seconds)
        for spec in (schemas.TIMED_OPTIONS, schemas.MACRO):
            remaining_dirs += warehouse.table(spec).expire(retention_seconds)
        if remaining_dirs:
            log.warning(
                "%d replaced folders are from earlier runs and stay; replaced_folders lists them",
                len(remaining_dirs),
            )
        if not every:
            return store_sizes(spark, data_dir, warehouse.out_dir)
        time.sleep(every)


def store_sizes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare live row counts with the rows and bytes on disk for the price history and the options and macro tables.

    ``mean_value`` is the mean close for the history and the mean put/call ratio for the tables.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)

    def compute_store_stats(
        store_name: str, df: DataFrame, value_col: str, path: str, file_format: str
    ) -> DataFrame:
        def scan_files(reader_format: str, schema: str) -> DataFrame:
            options = {
                "recursiveFileLookup": True,
                "pathGlobFilter": f"*.{file_format}",
                "header": True,
            }
            return spark.read.load(
                folders.list_write_dirs(spark, path), reader_format, schema, **options
            )

        rows_on_disk = scan_files(file_format, df.schema.toDDL()).agg(F.count("*"))
        bytes_on_disk = scan_files("binaryFile", _FILE_LISTING_SCHEMA).agg(
            F.zeroifnull(F.sum("length"))
        )
        live_stats = df.selectExpr(
            "count(*) AS live_rows",
            "max(date) AS last_date",
            f"avg({value_col}) AS mean_value",
        )
        storage_cols = rows_on_disk.scalar().alias(
            "kept_rows"
        ), bytes_on_disk.scalar().alias("kept_bytes")
        return live_stats.select(F.lit(store_name).alias("store"), "*", *storage_cols)

    sizes_df = compute_store_stats(
        "history",
        LONG_PRICE_HISTORY.stored(warehouse),
        "close",
        LONG_PRICE_HISTORY.path(warehouse),
        "csv",
    )
    for store_name, table in (
        ("options", warehouse.table(schemas.OPTIONS)),
        ("macro", warehouse.table(schemas.MACRO)),
    ):
        sizes_df = sizes_df.union(
            compute_store_stats(
                store_name, table.read(), "put_call_ratio", table.path, "parquet"
            )
        )
    # Materialize now because the files may be deleted before the report is read.
    return materialize(sizes_df)


def replaced_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, age: int = 0
) -> DataFrame:
    """List directories that have been obsolete for at least ``age`` seconds, with their sizes. All are safe to delete.

    Jobs delete only what they wrote themselves, so use this list as the input to an external cleanup process.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    dataset_paths = (
        VIX_HISTORY.path(warehouse),
        warehouse.path(TRAINING_SET),
        warehouse.path(LEGACY_TRAINING_SET),
    )
    dir_lists = [
        *(table.replaced(age) for table in _all_tables(warehouse)),
        *(
            history.replaced(warehouse, age)
            for history in (LONG_PRICE_HISTORY, SHORT_PRICE_HISTORY)
        ),
        *(list_superseded_versions(spark, path, age) for path in dataset_paths),
        *(
            list_committed_batches(spark, inbox)
            for inbox in folders.glob(spark, warehouse.path("checkpoints", "*-inbox"))
        ),
    ]
    obsolete_dirs = [path for dir_list in dir_lists for path in dir_list]
    sizes = pa.table(
        {
            "folder": obsolete_dirs,
            "bytes": [folders.get_size_bytes(spark, path) for path in obsolete_dirs],
        }
    )
    return spark.createDataFrame(sizes, "folder string, bytes bigint")


def _apply_downloads(warehouse: Warehouse, run_date: date) -> None:
    if warehouse.has_landed(schemas.PRICE_DOWNLOADS):
        update_history(
            warehouse,
            LONG_PRICE_HISTORY,
            run_date - layers.LONG_HISTORY_PERIOD,
            run_date,
        )


def _apply_market_data(warehouse: Warehouse) -> None:
    """Update the options table, then the macro table, which reads market volumes from it to avoid scanning chain files."""
    options_table = warehouse.table(schemas.TIMED_OPTIONS)
    macro_table = warehouse.table(schemas.MACRO)
    silver.update_option_features(warehouse)
    options_table.fold()
    macro_df = materialize(
        silver.derive_macro_features(warehouse, options_table.read(silver.MARKET_SCOPE))
    )
    if not macro_table.changed(macro_df).isEmpty():
        upsert_macro_rows(warehouse, macro_df)
    macro_table.fold()


def _all_tables(warehouse: Warehouse) -> list[Table]:
    log_specs = schemas.QUARANTINE, schemas.MESSAGE_OUTCOMES, schemas.FAILED_RESPONSES
    state_specs = (
        schemas.INDICATOR_STATES,
        schemas.INDICATOR_COVERAGE,
        schemas.INDICATOR_REVISIONS,
    )
    data_specs = *schemas.STORED_TABLES, schemas.TIMED_OPTIONS
    specs_by_name = {
        spec.name: spec
        for spec in (*data_specs, *log_specs, *state_specs, *STREAM_TABLES)
    }
    source_target_pairs = (schemas.OPTION_CHAINS, schemas.OPTIONS.name), (
        schemas.PRICE_DOWNLOADS,
        LONG_PRICE_HISTORY.name,
    )
    return [
        *map(warehouse.table, specs_by_name.values()),
        *(get_file_ledger(warehouse, *pair) for pair in source_target_pairs),
    ]


def _row_counts(tables: Iterable[Table]) -> DataFrame:
    def count_rows(table: Table) -> DataFrame:
        return table.read().agg(
            F.lit(table.spec.name).alias("table_name"), F.count("*").alias("num_rows")
        )

    return reduce(lambda left, right: left.union(right), map(count_rows, tables))
