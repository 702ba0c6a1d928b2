"""Keyed tables with insert and upsert support on plain Parquet, which has no ``MERGE INTO``."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.calendar import is_in_epoch_days
from riskloom.operators.keyed import latest_per_key
from riskloom.operators.scopes import Scope, FULL_SCOPE, quarter_of
from riskloom.settings import BATCH_BYTES_CONF, RETENTION_SECONDS_CONF
from riskloom.sources import catalog
from riskloom.sources.buckets import (
    bucket_count,
    get_num_buckets,
    read_buckets,
    tag_with_bucket_count,
    write_buckets,
)
from riskloom.sources.feeds import publish_pending_manifests, file_stream_reader
from riskloom.sources.folders import (
    discard,
    list_committed_writes,
    glob,
    name_of,
    reserve_write_path,
    list_obsolete_paths,
    write_number,
)
from riskloom.sources.schemas import BRONZE_TABLES, TableSpec

_FULL = "full"
_ADOPTED = "landed-full"
_COMPACTED = "compacted-full"
_INSERT = "insert"
_UPSERT = "upsert"
_QUARTERS = "quarters"
# Number of inserts (or upserts) in one tier that triggers compaction into a single write in the next tier.
WRITES_PER_TIER = 16


def read_parquet(
    spark: SparkSession, schema: str, *paths: str, **options: object
) -> DataFrame:
    """Read Parquet with an explicit schema. With no paths, return a DataFrame the optimizer knows is empty."""
    if paths:
        return spark.read.schema(schema).parquet(*paths, **options)
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def stream_parquet(spark: SparkSession, schema: str, pattern: str) -> DataFrame:
    """Stream existing and new Parquet files matching a glob pattern, in size-limited micro-batches."""
    return (
        file_stream_reader(spark, schema)
        .option("maxBytesPerTrigger", spark.conf.get(*BATCH_BYTES_CONF))
        .parquet(pattern)
    )


def get_retention_seconds(spark: SparkSession, seconds: int | None = None) -> int:
    """Return the retention period for superseded data: ``seconds`` if given, otherwise the session setting."""
    return int(spark.conf.get(*RETENTION_SECONDS_CONF)) if seconds is None else seconds


def _get_compaction_level(write: str) -> int:
    """Return the compaction tier encoded in a write's path, or 0 if it has none."""
    tier_match = re.search(r"-tier(\d+)-\w+$", write)
    return int(tier_match[1]) if tier_match else 0


@dataclass(frozen=True)
class Table:
    """A table stored as one full snapshot plus later inserts and upserts, partitioned or bucketed per its spec.

    Inserts and upserts are idempotent and write only the changed rows, never the whole table.
    The rows in each write must have unique, non-null keys. Tiered compaction keeps both read amplification
    (directories opened) and write amplification (copies of a row) logarithmic in the number of writes.

    A ``scope`` prunes the stored rows to the relevant ones, such as the keys in a micro-batch. It
    must retain every stored version of those keys.
    """

    spark: SparkSession
    path: str
    spec: TableSpec

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(list_committed_writes(self.spark, self.path))

    def create(self, df: DataFrame | None = None, landed: bool = False) -> "Table":
        """Create the table if it doesn't exist, empty or from ``df``. ``landed`` marks ``df`` as a copy of an input."""
        if not self.exists():
            self._write(
                self._scan([]) if df is None else df, _ADOPTED if landed else _FULL
            )
        return self

    def read(self, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Return the latest version of each row."""
        active_writes = self._live(scope)
        base_paths = [
            path
            for write in active_writes
            if not write.endswith(_UPSERT)
            for path in active_writes[write]
        ]
        base_df = scope(self._scan(base_paths, scope.days))
        upsert_path_groups = [
            paths
            for write, paths in active_writes.items()
            if write.endswith(_UPSERT) and paths
        ]
        if not upsert_path_groups:
            return base_df
        # Inserts only add new keys, so an upserted row is always newer than a base row with the same key.
        upserts_df = self._latest_versions(upsert_path_groups, scope)
        return (
            base_df.join(upserts_df, list(self.spec.keys), "left_anti")
            .unionByName(upserts_df)
            .select(*base_df.columns)
        )

    def since(self, min_write_number: int) -> DataFrame:
        """Return the current rows for all keys written at or after ``min_write_number``, and possibly others."""
        active_writes = self._live()
        written_df = self._scan(
            [
                path
                for write in active_writes
                if write_number(write) >= min_write_number
                for path in active_writes[write]
            ]
        )
        if self.has_upserts():
            return (
                self.read()
                .join(written_df, list(self.spec.keys), "left_semi")
                .select(*written_df.columns)
            )
        return written_df

    def has_upserts(self) -> bool:
        """Return whether any retained write is an upsert, which may have overwritten rows."""
        return any(
            write.endswith(_UPSERT)
            for write in list_committed_writes(self.spark, self.path)
        )

    def starting_rows(self) -> DataFrame | None:
        """Return a bronze table's initial rows, or None if it is missing or its initial copy of an input has expired."""
        first_write = list_committed_writes(self.spark, self.path)[:1]
        if not first_write or first_write[0].endswith(_COMPACTED):
            return None
        return self._scan([write for write in first_write if write.endswith(_FULL)])

    def last_insert(self) -> DataFrame:
        """Return the rows added by the latest insert, even if since compacted, unless that write has been deleted."""
        inserts = [
            write
            for write in list_committed_writes(self.spark, self.path)
            if write.endswith(_INSERT)
        ]
        return self._scan(
            [write for write in inserts if not _get_compaction_level(write)][-1:]
        )

    def additions(self) -> list[int]:
        """Return the numbers of the writes that added new rows, excluding copies of inputs and compaction output."""
        writes = list_committed_writes(self.spark, self.path)
        initial_writes = [
            write for write in writes[:1] if not write.endswith((_ADOPTED, _COMPACTED))
        ]
        inserts = [
            write
            for write in writes[1:]
            if write.endswith(_INSERT) and not _get_compaction_level(write)
        ]
        return [write_number(write) for write in initial_writes + inserts]

    def absent(self, df: DataFrame, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        return df.join(self.read(scope), list(self.spec.keys), "left_anti")

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows and return them as stored. The caller must ensure that their keys are new."""
        self._merge(_INSERT)
        return self._write(df, _INSERT)

    def insert(self, df: DataFrame, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Insert and return the rows with new keys. Existing rows are never updated."""
        return self.append(self.absent(df, scope))

    def changed(self, df: DataFrame, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Return the rows of ``df`` that are new or differ from the stored version."""
        df = self._declared(df)
        stored_df = self.read(scope)
        # xxhash64 skips nulls, so hash each column's null flag as well.
        row_hash = F.xxhash64(
            *stored_df.columns, *map(F.isnull, stored_df.columns)
        ).alias("_content")
        stored_hashes_df = stored_df.select(*self.spec.keys, row_hash)
        return (
            df.select("*", row_hash)
            .join(stored_hashes_df, stored_hashes_df.columns, "left_anti")
            .select(*df.columns)
        )

    def upsert(self, df: DataFrame, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Upsert whole rows, including null values, and return those that were new or changed."""
        if self.exists():
            self._merge(_UPSERT)
            df = self.changed(df, scope)
        return self._write(df, _UPSERT)

    def compact(self) -> DataFrame:
        """Rewrite the table as a single sorted snapshot that supersedes all earlier writes."""
        df, keys = self.read(), self.spec.keys
        if not (self.spec.dated_by or self.spec.bucketed_by):
            df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        return self._write(df, _COMPACTED)

    def fold(self) -> None:
        """Compact only the partitions that may hold superseded rows, so that no file mixes current and stale rows."""
        if len(self._live()) < 2 or not self.has_upserts():
            return
        if not self.spec.dated_by:
            self.compact()
            return
        active_writes = self._live(self._quarters(["*"]))
        writes_per_partition = Counter(
            name_of(path) for paths in active_writes.values() for path in paths
        )
        upserted_partitions = {
            name_of(path)
            for write in active_writes
            if write.endswith(_UPSERT)
            for path in active_writes[write]
        }
        if quarters_to_compact := [
            name.partition("=")[2]
            for name in upserted_partitions
            if writes_per_partition[name] > 1
        ]:
            self._write(self.read(self._quarters(quarters_to_compact)), _QUARTERS)

    def replaced(self, age: int = 0) -> list[str]:
        """List the paths superseded at least ``age`` seconds ago, excluding a bronze table's initial import."""
        retained_writes = self._live(age=age)
        first_write = list_committed_writes(self.spark, self.path)[:1]
        if self.spec in BRONZE_TABLES:
            retained_writes |= {
                write: [write]
                for write in first_write
                if re.search(rf"\d-{_FULL}$", write)
            }
        return list_obsolete_paths(self.spark, self.path, retained_writes)

    def expire(self, retention_seconds: int | None = None) -> list[str]:
        """Delete the expired paths written by this process. Return those written by others, which are left in place."""
        return discard(
            self.spark,
            self.replaced(get_retention_seconds(self.spark, retention_seconds)),
        )

    def _live(self, scope: Scope = FULL_SCOPE, age: int = 0) -> dict[str, list[str]]:
        """Map each active write, oldest first, to its active in-scope partitions, or to its own path if unpruned.

        A full write supersedes all earlier writes, a tiered compaction supersedes lower-tier writes of the same
        type, and a partition compaction (see ``fold``) supersedes the partitions that it contains.
        """
        active_writes = {}
        max_tier_by_type = {}
        compacted_partitions = set()
        is_scoped = (
            self.spec.dated_by is not None and scope.dated_by == self.spec.dated_by
        )
        partition_glob = (
            f"quarter={{{','.join(scope.quarters)}}}" if is_scoped else "quarter=*"
        )
        for write in reversed(list_committed_writes(self.spark, self.path, age=age)):
            write_type = write.rpartition("-")[2]
            if _get_compaction_level(write) >= max_tier_by_type.get(write_type, 0):
                paths = (
                    glob(self.spark, f"{write}/{partition_glob}")
                    if is_scoped or compacted_partitions or write_type == _QUARTERS
                    else [write]
                )
                active_writes[write], max_tier_by_type[write_type] = [
                    path for path in paths if name_of(path) not in compacted_partitions
                ], _get_compaction_level(write)
                compacted_partitions.update(
                    map(name_of, paths) if write_type == _QUARTERS else ()
                )
            if write_type == _FULL:
                break
        return dict(reversed(active_writes.items()))

    def _quarters(self, quarters: list[str]) -> Scope:
        return Scope(FULL_SCOPE.narrow, self.spec.dated_by, quarters)

    def _merge(self, write_type: str, tier: int = 0) -> None:
        path_groups = [
            group
            for write, group in self._live().items()
            if write.endswith(write_type)
            and _get_compaction_level(write) <= tier
            and group
        ]
        if len(path_groups) >= WRITES_PER_TIER:
            paths = [path for group in path_groups for path in group]
            merged_df = (
                self._latest_versions(path_groups, FULL_SCOPE)
                if write_type == _UPSERT
                else self._scan(paths)
            )
            self._write(merged_df, f"tier{tier + 1}-{write_type}")
            self._merge(write_type, tier + 1)

    def _scan(self, paths: list[str], days: Sequence[int] | None = None) -> DataFrame:
        spec = self.spec
        bucket_counts = set(map(bucket_count, paths))
        if not spec.bucketed_by or len(bucket_counts) != 1 or None in bucket_counts:
            return read_parquet(
                self.spark, spec.schema, *paths, recursiveFileLookup=True
            )
        if days is None or not spec.timed_by:
            return read_buckets(self.spark, spec.schema, paths, spec.bucketed_by)
        with_day_df = read_buckets(
            self.spark, f"{spec.schema}, day date", paths, spec.bucketed_by
        )
        return with_day_df.filter(is_in_epoch_days("day", days)).drop("day")

    def _latest_versions(
        self, upsert_path_groups: list[list[str]], scope: Scope
    ) -> DataFrame:
        versions_df = self._scan(
            [path for paths in upsert_path_groups for path in paths]
        )
        if len(upsert_path_groups) == 1:
            return scope(versions_df)
        write_number_col = F.regexp_extract(
            "_metadata.file_path", rf".*/(\d+)-[\w-]*{_UPSERT}/", 1
        ).cast("long")
        return latest_per_key(
            scope(versions_df.withColumn("_write", write_number_col)),
            self.spec.keys,
            "_write",
        ).drop("_write")

    def _declared(self, df: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(self.spec.schema)
        return df.selectExpr(*schema.names).to(schema)

    def _write(self, df: DataFrame, write_type: str) -> DataFrame:
        df = self._declared(df)
        previous_write = list_committed_writes(self.spark, self.path)[-1:]
        if self.spec.bucketed_by:
            inherited_bucket_count = (
                bucket_count(previous_write[0])
                if previous_write and not write_type.endswith(_FULL)
                else None
            )
            write_type = tag_with_bucket_count(
                write_type, inherited_bucket_count or get_num_buckets(self.spark)
            )
        with reserve_write_path(self.spark, self.path, write_type) as write_path:
            self._lay_out(df, write_path)
        publish_pending_manifests(self.spark, self.path)
        catalog.refresh_views(self.spark, self.path)
        # The write that triggered a tiered compaction may still read the compacted paths, so expire them only after it.
        if write_type.endswith(_COMPACTED) or (
            any(map(_get_compaction_level, previous_write))
            and not _get_compaction_level(write_path)
        ):
            self.expire()
        return self._scan([write_path])

    def _lay_out(self, df: DataFrame, write_path: str) -> None:
        if self.spec.dated_by:
            # Rebalance to avoid small files in each quarter and to split quarters that are too large for one task.
            rebalanced_df = df.withColumn(
                "quarter", quarter_of(self.spec.dated_by)
            ).hint("rebalance", "quarter")
            rebalanced_df.sortWithinPartitions(
                "quarter", *self.spec.keys
            ).write.parquet(write_path, partitionBy="quarter")
        elif self.spec.bucketed_by:
            if self.spec.timed_by:
                df = df.withColumn("day", F.to_date(self.spec.timed_by))
            write_buckets(df, write_path, self.spec.bucketed_by, *self.spec.keys)
        else:
            df.write.parquet(write_path)
