"""A job's input and output directories, and SQL access to the stored tables."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.scopes import Scope, FULL_SCOPE
from riskloom.session import new_scratch_path
from riskloom.sources import catalog
from riskloom.sources.folders import exists
from riskloom.sources.schemas import STORED_TABLES, TableSpec
from riskloom.sources.tables import Table, read_parquet, stream_parquet


class Warehouse:
    """Provides access to read-only inputs (``<table>.parquet`` in ``data_dir``) and job outputs (in ``out_dir``).

    Jobs that share an ``out_dir`` reuse each other's results and resume where they stopped. If it is
    omitted, the job gets a new directory in the cluster's shared scratch space.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        if not exists(spark, str(data_dir)):
            raise FileNotFoundError(f"There is no input folder {data_dir}")
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.out_dir = (
            str(out_dir).rstrip("/") if out_dir else new_scratch_path(spark, "run")
        )

    def path(self, *parts: str) -> str:
        """Build a path under the output directory."""
        return "/".join((self.out_dir, *parts))

    def checkpoint(self, name: str, **settings: object) -> str:
        """Return a stream's checkpoint location, unique to the ``settings`` that affect its input or output."""
        explicit_settings = sorted(
            (key, value) for key, value in settings.items() if value is not None
        )
        suffix = (
            f"-{hashlib.sha256(repr(explicit_settings).encode()).hexdigest()[:12]}"
            if explicit_settings
            else ""
        )
        return self.path("checkpoints", name + suffix)

    def landing(self, spec: TableSpec) -> str:
        """Return the path of an input table's file or directory."""
        return f"{self.data_dir}/{spec.name}.parquet"

    def has_landed(self, spec: TableSpec) -> bool:
        """Return whether an input table exists."""
        return exists(self.spark, self.landing(spec))

    def landed(self, spec: TableSpec, optional: bool = False) -> DataFrame:
        """Read an input table. Return an empty DataFrame if it is optional and missing."""
        if optional and not self.has_landed(spec):
            return read_parquet(self.spark, spec.schema)
        return read_parquet(self.spark, spec.schema, self.landing(spec))

    def stream(self, spec: TableSpec) -> DataFrame:
        """Stream the existing and new files of an input table."""
        # The file source rejects a single-file path but accepts a glob, which also matches a directory.
        return stream_parquet(
            self.spark, spec.schema, f"{self.data_dir}/{{{spec.name}.parquet}}"
        )

    def table(self, spec: TableSpec) -> Table:
        """Return an output table, which may not exist yet."""
        return Table(self.spark, self.path(spec.name), spec)

    def adopt(self, spec: TableSpec) -> Table:
        """Return an output table, initializing it on first use from the input of the same name."""
        return self.table(spec).create(self.landed(spec, optional=True), landed=True)

    def read(
        self, spec: TableSpec, optional: bool = False, scope: Scope = FULL_SCOPE
    ) -> DataFrame:
        """Read the latest state of a table: the output if it exists, otherwise the input."""
        table = self.table(spec)
        return (
            table.read(scope) if table.exists() else scope(self.landed(spec, optional))
        )

    def starting_rows(self, spec: TableSpec) -> DataFrame:
        """Read a table's initial snapshot, as copied or imported, falling back to the input if there is one."""
        initial_df = self.table(spec).starting_rows()
        return self.landed(spec, optional=True) if initial_df is None else initial_df


def register_views(spark: SparkSession, out_dir: str) -> None:
    """Register the eight bronze, silver and gold tables in ``out_dir`` as SQL views. Missing tables read as empty.

    The views refresh after each write committed by this application, but not after uncommitted or external writes.
    """
    for spec in STORED_TABLES:
        table = Table(spark, f"{str(out_dir).rstrip('/')}/{spec.name}", spec)
        catalog.register_view(spark, spec.name, table.path, table.read)


def drop_views(spark: SparkSession) -> None:
    """Drop the views created by ``register_views``."""
    for spec in STORED_TABLES:
        catalog.unregister_view(spark, spec.name)


def run_sql(spark: SparkSession, out_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement on the current tables in ``out_dir``, including writes by other applications."""
    if not exists(spark, str(out_dir)):
        raise FileNotFoundError(f"There is no warehouse {out_dir}")
    register_views(spark, out_dir)
    return spark.sql(statement)
