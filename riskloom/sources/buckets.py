"""Parquet layout optimized for joins and lookups: bucketed and sorted by an id, with a Bloom filter on a key.

Tables with the same bucket count can be joined on their ids without a shuffle. Selective id filters skip row groups
and pages using min/max statistics, and selective key filters skip row groups using Bloom filters.

Spark only tracks bucketing in its catalog, so each read and write registers a short-lived external table.
The bucket count is encoded in the directory name, so no catalog metadata has to outlive the session.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.settings import BUCKETS_CONF, ROW_GROUP_ROWS_CONF
from riskloom.sources.folders import name_of, qualify_path

# A false positive on any key causes an unnecessary row group read, and one lookup may have thousands of keys.
_FALSE_POSITIVE_RATE = 1e-6
# A page is the smallest unit that a lookup by id or date reads from a bucket.
_PAGE_ROWS = 1000


def bucket_count(folder: str) -> int | None:
    """Parse the bucket count from a write directory's name, or return None if it is not bucketed."""
    match = re.match(r"\d+-by(\d+)-", name_of(folder))
    return int(match[1]) if match else None


def tag_with_bucket_count(write_type: str, num_buckets: int) -> str:
    """Prefix a write type with its bucket count, for use in a directory name."""
    return f"by{num_buckets}-{write_type}"


def get_num_buckets(spark: SparkSession) -> int:
    """Return the configured bucket count to use for a full write."""
    return int(
        spark.conf.get(BUCKETS_CONF, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def write_buckets(df: DataFrame, folder: str, bucket_col: str, key_col: str) -> None:
    """Write one sorted file per bucket, taking the bucket count from the directory name."""
    num_buckets = bucket_count(folder)
    row_group_rows = int(df.sparkSession.conf.get(*ROW_GROUP_ROWS_CONF))
    options = {
        "parquet.block.row.count.limit": row_group_rows,
        "parquet.page.row.count.limit": _PAGE_ROWS,
        f"parquet.bloom.filter.enabled#{key_col}": True,
        f"parquet.bloom.filter.fpp#{key_col}": _FALSE_POSITIVE_RATE,
        # Candidate filters halve in size. Per row group, Parquet keeps the smallest that meets the false positive rate.
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.candidates.number#{key_col}": 10,
        "parquet.bloom.filter.max.bytes": max(16 * row_group_rows, 1 << 16),
    }
    writer = (
        df.repartition(num_buckets, bucket_col)
        .write.bucketBy(num_buckets, bucket_col)
        .sortBy(bucket_col)
        .options(**options)
    )
    with _temp_external_table(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=qualify_path(df.sparkSession, folder)
        )


def read_buckets(
    spark: SparkSession, schema: str, folders: Sequence[str], bucket_col: str
) -> DataFrame:
    """Read sibling directories with the same bucket count as a single bucketed table."""
    parent = qualify_path(spark, folders[0]).rpartition("/")[0]
    location = f"{parent}/{{{','.join(map(name_of, folders))}}}".replace(
        "\\", "\\\\"
    ).replace("'", "\\'")
    with _temp_external_table(spark) as table_name:
        # The option makes this relation unique. Otherwise dropping the table would evict the cache of identical reads.
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet OPTIONS (reader '{table_name}') "
            f"CLUSTERED BY ({bucket_col}) INTO {bucket_count(folders[0])} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its data files in place."""
    table_name = f"spark_catalog.default.riskloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
