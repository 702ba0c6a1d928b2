"""Change feed for insert-only tables, covering their input files, initial writes and later inserts."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.feeds import stream_committed_files
from riskloom.sources.folders import list_committed_writes, write_number
from riskloom.sources.schemas import TableSpec
from riskloom.sources.tables import Table, read_parquet
from riskloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ChangeFeed:
    """An at-least-once change feed over tables, each with a transform that selects the data the stream needs."""

    warehouse: Warehouse
    tables: Mapping[TableSpec, Callable[[DataFrame], DataFrame]]

    def stream(self) -> DataFrame:
        """Stream the input rows, plus a file notification (the ``notice`` column) for each committed file."""
        input_streams = [
            transform(self.warehouse.stream(spec))
            for spec, transform in self.tables.items()
        ]
        notification_streams = [
            stream_committed_files(
                self.warehouse.spark, self.warehouse.table(spec).path
            ).select(
                F.struct(F.lit(spec.name).alias("table_name"), "write", "file").alias(
                    "notice"
                )
            )
            for spec in self.tables
        ]
        return _union_by_name(input_streams + notification_streams)

    def rows(self, batch_df: DataFrame) -> DataFrame:
        """Replace the file notifications in a cached micro-batch with the rows that they reference."""
        dfs = [batch_df.filter("notice IS NULL").drop("notice")]
        notifications_df = batch_df.select("notice.*")
        for spec, transform in self.tables.items():
            table_notifications_df = notifications_df.filter(
                F.col("table_name") == spec.name
            )
            dfs.append(
                transform(
                    read_changed_rows(
                        self.warehouse.table(spec), table_notifications_df
                    )
                )
            )
        return _union_by_name(dfs)


def read_changed_rows(table: Table, notifications_df: DataFrame) -> DataFrame:
    """Read the rows referenced by file notifications.

    If a write was deleted or its rows may have been overwritten, return the current rows for all keys written since.
    """
    new_data_writes = table.additions()
    notified_writes = {
        number for (number,) in notifications_df.select("write").distinct().collect()
    }
    deleted_writes = notified_writes.difference(
        map(write_number, list_committed_writes(table.spark, table.path))
    )
    if deleted_writes or (notified_writes and table.has_upserts()):
        return table.since(min(notified_writes))
    return read_batch_files(notifications_df, table.spec.schema, new_data_writes)


def read_batch_files(
    notifications_df: DataFrame, schema: str, write_numbers: list[int]
) -> DataFrame:
    """Read a micro-batch's files that belong to the given writes. The file list is bounded, so it is safe to collect."""
    file_paths = {
        row.file
        for row in notifications_df.filter(F.col("write").isin(write_numbers)).collect()
    }
    return read_parquet(notifications_df.sparkSession, schema, *file_paths)


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
