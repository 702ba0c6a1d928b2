"""Atomic writes using sequentially numbered output directories.

Nothing is overwritten in place. Each write goes to a new ``000007-<type>`` directory, and readers only consider
directories that contain Spark's success marker. A job that fails midway therefore has no visible effect,
on any file system that Spark can write to. A single writer per path is assumed.

A process only deletes directories that it created. Pre-existing data is never touched, so a
mistyped path cannot cause data loss.
"""

import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_made_here: set[str] = set()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path with any URI scheme."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of a path: absolute and with a URI scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str, age: int = 0) -> list[str]:
    """Return the paths that match a glob pattern and were last modified at least ``age`` seconds ago."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    if age:
        statuses = [
            status
            for status in statuses
            if status.getModificationTime() <= 1000 * (time.time() - age)
        ]
    return [status.getPath().toString() for status in statuses]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def name_of(path: str) -> str:
    """Return the basename of a path."""
    return path.rpartition("/")[2]


def write_number(folder: str) -> int:
    """Parse a write directory's sequence number, which orders the writes under a path."""
    return int(name_of(folder).partition("-")[0])


def list_write_dirs(spark: SparkSession, path: str) -> list[str]:
    """List all write directories under ``path``, committed or not, oldest first."""
    return sorted(glob(spark, f"{path}/[0-9]*-*"), key=write_number)


def list_committed_writes(
    spark: SparkSession, path: str, marker: str = "_SUCCESS", age: int = 0
) -> list[str]:
    """List the write directories under ``path`` committed at least ``age`` seconds ago, oldest first."""
    marker_paths = glob(spark, f"{path}/[0-9]*-*/{marker}", age)
    return sorted(
        (marker_path.removesuffix(f"/{marker}") for marker_path in marker_paths),
        key=write_number,
    )


def get_latest_committed_write(
    spark: SparkSession, path: str, marker: str = "_SUCCESS"
) -> str | None:
    """Return the latest committed write directory under ``path``, or None if there is none."""
    committed_writes = list_committed_writes(spark, path, marker)
    return committed_writes[-1] if committed_writes else None


def next_write_path(spark: SparkSession, path: str, write_type: str = "full") -> str:
    """Return the next write directory under ``path``, numbered after all existing writes, committed or not."""
    last_number = max(map(write_number, list_write_dirs(spark, path)), default=0)
    return f"{path}/{last_number + 1:06d}-{write_type}"


@contextmanager
def own_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an unused path and mark the directory created there as owned, so this process may delete it later."""
    if exists(spark, path):
        raise FileExistsError(f"{path} is there already")
    try:
        yield path
    finally:
        if exists(spark, path):
            _made_here.add(qualify_path(spark, path))


def reserve_write_path(
    spark: SparkSession, path: str, write_type: str = "full"
) -> AbstractContextManager[str]:
    """Return a context manager for the next write directory under ``path``, owned by this process."""
    return own_folder(spark, next_write_path(spark, path, write_type))


def discard(spark: SparkSession, folders: Iterable[str]) -> list[str]:
    """Delete the given directories or partitions that this process owns, and return the skipped ones."""
    skipped = []
    for folder in (qualify_path(spark, folder) for folder in folders):
        if _made_here.isdisjoint((folder, folder.rpartition("/")[0])):
            skipped.append(folder)
            continue
        # Delete the success marker first, so that a partially deleted directory never appears committed.
        for path in (f"{folder}/_SUCCESS", folder):
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
        _made_here.discard(folder)
    return skipped


def list_obsolete_paths(
    spark: SparkSession, path: str, live_paths: Mapping[str, Sequence[str]]
) -> list[str]:
    """List the directories and partitions that readers no longer reference, including aborted writes.

    ``live_paths`` maps each live write to its live partitions, or to itself if the entire write is live.
    """
    latest_number = max(map(write_number, live_paths), default=0)
    obsolete_paths = []
    for write_dir in (
        write_dir
        for write_dir in list_write_dirs(spark, path)
        if write_number(write_dir) < latest_number
    ):
        if not live_paths.get(write_dir):
            obsolete_paths.append(write_dir)
        elif write_dir not in live_paths[write_dir]:
            obsolete_paths += sorted(
                set(glob(spark, f"{write_dir}/*=*")).difference(live_paths[write_dir])
            )
    return obsolete_paths


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_marker(
    spark: SparkSession, path: str, write_type: str, note: str = ""
) -> None:
    """Commit a marker directory containing only a short note, to record that a step was reached."""
    with reserve_write_path(spark, path, write_type) as folder:
        for file_name, content in (("note", note), ("_SUCCESS", "")):
            fs, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{file_name}")
            stream = fs.create(hadoop_path, False)
            stream.write(content.encode())
            stream.close()


def read_marker_note(spark: SparkSession, folder: str) -> str:
    """Return the note stored in a marker directory, or an empty string if there is none."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{folder}/note")
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()
