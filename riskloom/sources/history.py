"""Versioned storage for CSV histories and the training dataset."""

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources import folders
from riskloom.sources.buckets import (
    bucket_count,
    get_num_buckets,
    tag_with_bucket_count,
)
from riskloom.sources.feeds import publish_pending_manifests
from riskloom.sources.folders import (
    exists,
    list_committed_writes,
    get_latest_committed_write,
    reserve_write_path,
)
from riskloom.sources.schemas import MACRO_HISTORY
from riskloom.sources.tables import read_parquet, get_retention_seconds
from riskloom.sources.warehouse import Warehouse

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Percent-encode line breaks in string values, so that each line is one record and the files stay splittable.
_LINE_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))
_DATE_RANGE_SCHEMA = "ticker string, start date, end date"
_WHOLE, _PARTIAL = "whole", "partial"


@dataclass(frozen=True)
class CsvHistory:
    """A versioned CSV export. ``schema`` defines the header; DataFrames use the same column names in lowercase."""

    name: str
    schema: str

    def path(self, warehouse: Warehouse) -> str:
        """Return the base path that contains this history's write directories."""
        return warehouse.path("history", self.name)

    def export(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Write ``df`` as a new version that replaces the entire history."""
        with reserve_write_path(warehouse.spark, self.path(warehouse)) as folder:
            self._lines(df).write.csv(folder, **_CSV_OPTIONS)
        _expire_versions(warehouse.spark, self.path(warehouse))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a CSV file or directory with this schema. Return an empty DataFrame if the path does not exist."""
        return self._scan(spark, [path] if exists(spark, path) else [])

    def _scan(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        if not paths:
            return read_parquet(spark, self.schema.lower())
        df = spark.read.csv(
            paths, self.schema, recursiveFileLookup=True, **_CSV_OPTIONS
        )
        # The ticker is the only string column and is never null, so an empty field means an empty string.
        df = df.toDF(*map(str.lower, df.columns)).fillna("")
        return _replace_in_string_columns(
            df, tuple(pair[::-1] for pair in reversed(_LINE_ESCAPES))
        )

    def _lines(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        header = [*read_parquet(df.sparkSession, self.schema).columns, *extra_cols]
        return _replace_in_string_columns(
            df.select(*map(str.lower, header)), _LINE_ESCAPES
        ).toDF(*header)


class TickerHistory(CsvHistory):
    """A CSV history that is hash-partitioned into buckets by ticker and supports overwriting individual tickers.

    Each write fully rewrites the affected buckets, and a read takes each bucket from the latest write that contains it.
    This acts as a dynamic partition overwrite that commits atomically and deletes nothing beforehand. Regardless of
    the number of writes, a read is a single scan over one directory per bucket.
    """

    def replace(
        self,
        warehouse: Warehouse,
        df: DataFrame,
        tickers: DataFrame,
        start: date,
        end: date,
        whole: bool = False,
    ) -> None:
        """Overwrite the history of the distinct ``tickers`` with ``df`` for a date range, even tickers with no rows.

        Other tickers are unchanged and their rows in ``df`` are ignored, unless ``whole`` requests a full overwrite.
        """
        spark = warehouse.spark
        write_dirs = [] if whole else self._writes(warehouse)
        num_buckets = (
            bucket_count(write_dirs[-1]) if write_dirs else get_num_buckets(spark)
        )
        periods_df = tickers.select(
            "ticker", F.lit(start).alias("start"), F.lit(end).alias("end")
        )
        affected_buckets = range(num_buckets)
        if not whole:
            # A row for any other ticker could create a new version of its bucket without the bucket's existing data.
            df = df.join(tickers, "ticker", "left_semi")
        if write_dirs:
            if not (affected_buckets := self._buckets(spark, write_dirs, tickers)):
                return
            unchanged_df = self._scan(spark, list(affected_buckets.values())).join(
                tickers, "ticker", "left_anti"
            )
            df = unchanged_df.union(df.select(*unchanged_df.columns))
            periods_df = (
                self.periods(warehouse)
                .join(tickers, "ticker", "left_anti")
                .union(periods_df)
            )

        write_type = _WHOLE if whole or self.is_whole(warehouse) else _PARTIAL
        with reserve_write_path(
            spark, self.path(warehouse), tag_with_bucket_count(write_type, num_buckets)
        ) as folder:
            periods_df.write.parquet(f"{folder}/periods")
            for bucket_id in affected_buckets:
                # Spark writes no file for a bucket that is now empty, but it must still supersede its previous version.
                folders.ensure_directory(spark, f"{folder}/bucket={bucket_id}")
            csv_df = self._lines(
                df.select("*", _ticker_bucket(num_buckets)), "bucket"
            ).hint("rebalance", "bucket")
            csv_df.write.partitionBy("bucket").csv(
                folder, mode="append", **_CSV_OPTIONS
            )
        self.expire(warehouse)

    def stored(
        self, warehouse: Warehouse, tickers: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows. If distinct ``tickers`` are given, filter to them and scan only their buckets."""
        bucket_dirs = self._buckets(warehouse.spark, self._writes(warehouse), tickers)
        df = self._scan(warehouse.spark, list(bucket_dirs.values()))
        return df if tickers is None else df.join(tickers, "ticker")

    def periods(self, warehouse: Warehouse) -> DataFrame:
        """Return each written ticker with the ``start`` and exclusive ``end`` of its date range."""
        return read_parquet(
            warehouse.spark,
            _DATE_RANGE_SCHEMA,
            *(f"{write_dir}/periods" for write_dir in self._writes(warehouse)[-1:]),
        )

    def is_whole(self, warehouse: Warehouse) -> bool:
        """Return whether the history has ever had a full write covering all tickers."""
        return any(
            write_dir.endswith(_WHOLE) for write_dir in self._writes(warehouse)[-1:]
        )

    def uncovered(self, warehouse: Warehouse, tickers: DataFrame) -> DataFrame:
        """Return the subset of ``tickers`` whose history has never been written."""
        if self.is_whole(warehouse):
            return tickers.limit(0)
        return tickers.join(self.periods(warehouse), "ticker", "left_anti")

    def replaced(self, warehouse: Warehouse, age: int = 0) -> list[str]:
        """List the directories that were superseded at least ``age`` seconds ago."""
        live_paths = {}
        for bucket_dir in self._buckets(
            warehouse.spark, self._writes(warehouse, age)
        ).values():
            live_paths.setdefault(bucket_dir.rpartition("/")[0], []).append(bucket_dir)
        return folders.list_obsolete_paths(
            warehouse.spark, self.path(warehouse), live_paths
        )

    def expire(
        self, warehouse: Warehouse, retention_seconds: int | None = None
    ) -> list[str]:
        """Delete the expired directories that this process owns, and return those skipped as not owned."""
        return folders.discard(
            warehouse.spark,
            self.replaced(
                warehouse, get_retention_seconds(warehouse.spark, retention_seconds)
            ),
        )

    def _writes(self, warehouse: Warehouse, age: int = 0) -> list[str]:
        return list(
            filter(
                bucket_count,
                list_committed_writes(warehouse.spark, self.path(warehouse), age=age),
            )
        )

    @staticmethod
    def _buckets(
        spark: SparkSession, write_dirs: list[str], tickers: DataFrame | None = None
    ) -> dict[int, str]:
        """Map each bucket, or only those of ``tickers``, to its latest directory. The first write has every bucket."""
        latest_dirs = {}
        for write_dir in reversed(write_dirs):
            for bucket_dir in folders.glob(spark, f"{write_dir}/bucket=*"):
                latest_dirs.setdefault(int(bucket_dir.rpartition("=")[2]), bucket_dir)
            if len(latest_dirs) == bucket_count(write_dir):
                break
        if tickers is None or not write_dirs:
            return latest_dirs
        requested_buckets = (
            tickers.select(_ticker_bucket(len(latest_dirs))).distinct().collect()
        )
        return {bucket_id: latest_dirs[bucket_id] for (bucket_id,) in requested_buckets}


def _ticker_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("ticker"), F.lit(num_buckets)).alias("bucket")


def _replace_in_string_columns(
    df: DataFrame, replacements: tuple[tuple[str, str], ...]
) -> DataFrame:
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {
            name: reduce(
                lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
                replacements,
                F.col(name),
            )
            for name in string_cols
        }
    )


LONG_PRICE_HISTORY = TickerHistory(
    "prices_five_years",
    "ticker string, date date, Close double, High double, Low double, Volume bigint, Open double",
)
SHORT_PRICE_HISTORY = TickerHistory(
    "prices_six_months",
    "ticker string, date date, Close double, High double, Low double, Volume bigint",
)
VIX_HISTORY = CsvHistory("vix_five_years", "date date, vix double")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file's lines with a ``line_no`` sort key. Return an empty DataFrame if the file does not exist."""
    if not exists(spark, path):
        return read_parquet(spark, MACRO_HISTORY.schema)
    sort_key = F.struct(
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("within_block"),
    )
    return spark.read.text(path).select(
        sort_key.alias("line_no"), F.col("value").alias("line_text")
    )


def save_dataset(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet dataset under ``path`` and read it back, preserving column order."""
    with reserve_write_path(df.sparkSession, path) as folder:
        df.write.parquet(folder)
    publish_pending_manifests(df.sparkSession, path)
    _expire_versions(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def load_dataset(spark: SparkSession, path: str) -> DataFrame | None:
    """Load the latest version of the dataset under ``path``, or return None if there is none."""
    folder = get_latest_committed_write(spark, path)
    return spark.read.parquet(folder) if folder else None


def list_superseded_versions(spark: SparkSession, path: str, age: int = 0) -> list[str]:
    """List the versions of a dataset or export that were superseded at least ``age`` seconds ago."""
    return folders.list_obsolete_paths(
        spark,
        path,
        {
            write_dir: [write_dir]
            for write_dir in list_committed_writes(spark, path, age=age)[-1:]
        },
    )


def _expire_versions(spark: SparkSession, path: str) -> None:
    folders.discard(
        spark, list_superseded_versions(spark, path, get_retention_seconds(spark))
    )
