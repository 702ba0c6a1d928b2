"""Incremental file ingestion: track which files of a landing table each target store has processed.

A ledger records the processed files. Any file not in the ledger is new, regardless of the dates it contains or its
modification time. New files are read with a filter on ``_metadata``, which Spark pushes down to the file listing, so no
other files are opened.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.scopes import is_in_values
from riskloom.sources.schemas import TableSpec
from riskloom.sources.tables import Table
from riskloom.sources.warehouse import Warehouse

# A file that lands again at the same path has a different size or modification time, so it is treated as new.
_FILE_METADATA_FIELDS = {
    "file_path": "string",
    "file_size": "bigint",
    "file_modification_time": "timestamp",
}


def source_file() -> Column:
    """Return a struct column identifying each row's source file, using the ledger's fields."""
    return F.struct(*(f"_metadata.{name}" for name in _FILE_METADATA_FIELDS)).alias(
        "file"
    )


def get_file_ledger(
    warehouse: Warehouse, landing_spec: TableSpec, store_name: str
) -> Table:
    """Return the ledger of a landing table's files that have been processed into the given store."""
    schema = ", ".join(map(" ".join, _FILE_METADATA_FIELDS.items()))
    return warehouse.table(
        TableSpec(
            f"ledgers/{store_name}/{landing_spec.name}",
            schema,
            tuple(_FILE_METADATA_FIELDS),
        )
    )


@dataclass(frozen=True)
class Delivery:
    """A batch of landing files that a target store has not processed yet. Falsy when empty."""

    warehouse: Warehouse
    landed: TableSpec
    applied: Table
    files: pa.Table

    @classmethod
    def pending(
        cls, warehouse: Warehouse, landing_spec: TableSpec, store_name: str
    ) -> "Delivery":
        """List unprocessed files without opening them. Paths are collected to the driver, as when planning any scan."""
        ledger = get_file_ledger(warehouse, landing_spec, store_name)
        if not warehouse.has_landed(landing_spec):
            return cls(warehouse, landing_spec, ledger, pa.table({"file_path": []}))
        files_df = warehouse.spark.read.load(
            warehouse.landing(landing_spec), "binaryFile"
        ).select(source_file())
        return cls(
            warehouse,
            landing_spec,
            ledger,
            ledger.absent(files_df.select("file.*")).toArrow(),
        )

    def __bool__(self) -> bool:
        return self.files.num_rows > 0

    def rows(self) -> DataFrame:
        """Read the unprocessed files. The initial load reads the whole table."""
        df = self.warehouse.landed(self.landed, optional=True)
        if not self.applied.exists():
            return df
        return df.filter(
            is_in_values("_metadata.file_path", self.files["file_path"].to_pylist())
        )

    def acknowledge(self) -> None:
        """Record the files in the ledger after processing. If the job fails before this, they are redelivered."""
        if self:
            self.applied.append(
                self.warehouse.spark.createDataFrame(self.files).coalesce(1)
            )
