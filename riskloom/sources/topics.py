"""Message transport: Kafka, or a file-based equivalent for deployments without a broker.

Both use the envelope ``topic, partition_no, offset_no, arrived_at, value``, where ``value`` is a JSON string.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.settings import BATCH_MESSAGES_CONF
from riskloom.sources.folders import glob
from riskloom.sources.schemas import TOPIC_MESSAGES
from riskloom.sources.tables import read_parquet, stream_parquet
from riskloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as one Parquet directory each. Messages keep the partition and offset set by the producer."""

    path: str

    def publish(self, messages_df: DataFrame, topic: str) -> None:
        """Append messages to a topic."""
        envelope_df = messages_df.select(
            F.lit(topic).alias("topic"),
            "partition_no",
            "offset_no",
            "arrived_at",
            "value",
        )
        envelope_df.write.parquet(f"{self.path}/{topic}", mode="append")

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read the topics as a single stream, starting from the earliest message."""
        return stream_parquet(spark, TOPIC_MESSAGES.schema, self._pattern(topics))

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read all messages currently in the topics as a batch DataFrame."""
        return read_parquet(
            spark, TOPIC_MESSAGES.schema, *glob(spark, self._pattern(topics))
        )

    def _pattern(self, topics: Sequence[str]) -> str:
        return f"{self.path}/{{{','.join(topics)}}}"


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster, which assigns partitions and offsets. Requires Spark's Kafka connector."""

    servers: str

    def publish(self, messages_df: DataFrame, topic: str) -> None:
        """Send messages to a topic, waiting for acknowledgement from all in-sync replicas."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.retries": "3",
        }
        messages_df.select("value").write.format("kafka").options(
            topic=topic, **options
        ).save()

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read the topics as a single stream, starting from the earliest message."""
        reader = spark.readStream.option(
            "maxOffsetsPerTrigger", spark.conf.get(*BATCH_MESSAGES_CONF)
        )
        return from_kafka_records(reader.load(format="kafka", **self._options(topics)))

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read all messages currently in the topics as a batch DataFrame."""
        return from_kafka_records(
            spark.read.load(format="kafka", **self._options(topics))
        )

    def _options(self, topics: Sequence[str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
        }


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the common envelope schema, with timestamps in UTC."""
    utc_timestamp = F.expr(
        "timestampadd(MICROSECOND, unix_micros(timestamp), TIMESTAMP_NTZ '1970-01-01')"
    )
    return records_df.select(
        "topic",
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        utc_timestamp.alias("arrived_at"),
        F.col("value").cast("string"),
    )


def open_topics(
    warehouse: Warehouse, kafka_servers: str | None = None
) -> FolderTopics | KafkaTopics:
    """Return the Kafka transport if servers are given, otherwise one backed by the warehouse's ``topics`` directory."""
    return (
        KafkaTopics(kafka_servers)
        if kafka_servers
        else FolderTopics(warehouse.path("topics"))
    )
