"""JDBC reader for tables that are still stored in a relational database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.sources.schemas import TableSpec

# Candidate partition columns for parallel JDBC reads, in order of preference.
_JDBC_PARTITION_COLUMNS = ("id", "news_id", "date")


def read_database_table(
    spark: SparkSession, url: str, spec: TableSpec, num_partitions: int = 16
) -> DataFrame:
    """Read a table over JDBC in up to ``num_partitions`` parallel partitions and cast it to its declared schema."""
    schema = StructType.fromDDL(spec.schema)
    partition_options = {}
    partition_col = next(
        (name for name in _JDBC_PARTITION_COLUMNS if name in schema.names), None
    )
    if partition_col:
        bounds_query = f"SELECT min({partition_col}) AS low, max({partition_col}) AS high FROM {spec.name}"
        lower_bound, upper_bound = spark.read.load(
            format="jdbc", url=url, query=bounds_query
        ).first()
        if lower_bound is not None:
            partition_options = {
                "partitionColumn": partition_col,
                "lowerBound": str(lower_bound),
                "upperBound": str(upper_bound),
                "numPartitions": num_partitions,
            }
    df = spark.read.load(
        format="jdbc", url=url, dbtable=spec.name, fetchsize=10_000, **partition_options
    )
    return df.select(
        *(F.col(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )
