"""Stream the committed writes under a path using file manifests.

Streaming the write directories directly would also pick up uncommitted writes. Instead, once a path has a consumer,
each committed write publishes a manifest to the path's ``feed``, which streams read. A file may be listed twice.
Consumers never block cleanup of superseded writes: if a listed write has been deleted, they read its successors.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from riskloom.settings import BATCH_BYTES_CONF
from riskloom.sources.folders import (
    list_write_dirs,
    exists,
    list_committed_writes,
    glob,
    ensure_directory,
    write_number,
)

_FILES_PER_MANIFEST = 16
_TYPICAL_FILE_BYTES = 128 << 20


def file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a file stream reader that accepts files of any age."""
    # By default Spark ignores files over a week older than the newest one, which could skip a restored backfill.
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def stream_committed_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream the ``write`` number and ``file`` path of each data file in existing and future committed writes."""
    ensure_directory(spark, f"{path}/feed")
    write_numbers = set(map(write_number, list_write_dirs(spark, path)))
    first_missing = min(
        set(range(1, len(write_numbers) + 1)) - write_numbers, default=None
    )
    if first_missing and not exists(
        spark, f"{_manifest_path(path, first_missing)}/_SUCCESS"
    ):
        # Some writes were deleted before the feed existed. Publish a placeholder so the consumer detects the gap.
        _write_manifest(spark, path, first_missing, [None])
    publish_pending_manifests(spark, path)
    max_manifests = math.ceil(
        int(spark.conf.get(*BATCH_BYTES_CONF))
        / _TYPICAL_FILE_BYTES
        / _FILES_PER_MANIFEST
    )
    return (
        file_stream_reader(spark, "write bigint, file string")
        .option("maxFilesPerTrigger", max_manifests)
        .parquet(f"{path}/feed/*")
    )


def publish_pending_manifests(spark: SparkSession, path: str) -> None:
    """Publish a manifest for each committed write that lacks one. Does nothing if the path has no feed."""
    if not exists(spark, f"{path}/feed"):
        return
    published = set(map(write_number, list_committed_writes(spark, f"{path}/feed")))
    for write_dir in list_committed_writes(spark, path):
        number = write_number(write_dir)
        if number not in published:
            _write_manifest(
                spark,
                path,
                number,
                glob(spark, f"{write_dir}/*.parquet")
                + glob(spark, f"{write_dir}/*=*/*.parquet"),
            )


def _manifest_path(path: str, number: int) -> str:
    return f"{path}/feed/{number:06d}-files"


def _write_manifest(
    spark: SparkSession, path: str, number: int, files: list[str | None]
) -> None:
    manifest = pa.table(
        {"write": pa.repeat(number, len(files)), "file": pa.array(files, pa.string())}
    )
    writer = (
        spark.createDataFrame(manifest)
        .coalesce(1)
        .write.option("maxRecordsPerFile", _FILES_PER_MANIFEST)
    )
    writer.parquet(_manifest_path(path, number), mode="append")
