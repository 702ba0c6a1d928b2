"""Spark session setup, shared scratch storage and concurrent submission of independent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.folders import discard, resolve_hadoop_path, own_folder

T = TypeVar("T")

ADAPTIVE_SETTINGS = {
    # Optimize skewed joins even at the cost of an extra shuffle: one ticker may account for a third of the rows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of cached plans too, so that small micro-batches don't produce many tiny files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_DEFAULTS = ADAPTIVE_SETTINGS | {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site per expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# In local mode, run time is dominated by the startup overhead of many small jobs. These settings reduce it.
_LOCAL_DEFAULTS = {
    "spark.broadcast.blockSize": "256k",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xms1g",
}

_stage_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temp_folders: ContextVar[list[str]] = ContextVar("passing_folders")


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Resource sizing is left to the cluster; jobs also run on any other session."""
    builder = SparkSession.builder.appName("riskloom").config(map=_DEFAULTS)
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_DEFAULTS if master.startswith("local") else {}
        )
    return builder.config(map=overrides or {}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/riskloom-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet under the checkpoint directory and read them back.

    Unlike caching, this survives executor loss. Unlike ``checkpoint()``, it preserves column pruning and
    gives the planner accurate size statistics. The output is deleted on application exit at the latest.
    """
    spark = rows.sparkSession
    with own_folder(spark, new_scratch_path(spark, "stage")) as path:
        _temp_folders.get([]).append(path)
        rows.write.parquet(path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _stage_folders[materialized_df] = path
    return materialized_df


def release_materialized(materialized_df: DataFrame) -> None:
    """Delete the files backing a ``materialize`` result. The DataFrame must not be read afterwards."""
    discard(materialized_df.sparkSession, [_stage_folders.pop(materialized_df)])


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized in the ``with`` block on exit, so long-running jobs don't fill the disk."""
    temp_dirs: list[str] = []
    token = _temp_folders.set(temp_dirs)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        discard(spark, temp_dirs)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, truncating lineage while preserving partitioning and order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lineage is kept, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], T]], at_most: int | None = None
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    tasks = list(tasks)
    with ThreadPoolExecutor(max_workers=at_most or max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return [future.result() for future in futures]
