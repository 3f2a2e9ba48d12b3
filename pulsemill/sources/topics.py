"""Message topics backed by Kafka or by a folder of Parquet files that emulates it."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.runtime import files
from pulsemill.sources.tables import stream_table

# Schema of the messages read from either topic type.
MESSAGE_SCHEMA = "message_id bigint, topic_lane int, arrived_at timestamp, msg_key string, msg_value string"
# Default maximum number of messages per micro-batch.
MAX_MESSAGES_PER_TRIGGER = 10_000_000

# A message ID stores the partition in this many low bits and the offset in the remaining high bits.
_PARTITION_BITS = 22
_MAX_MESSAGES_PER_FILE = 1_000_000
# Keep row groups small: files split across tasks only by row group, and a micro-batch may be a single file.
_ROW_GROUP_BYTES = 2**20


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files. Supports one publisher at a time.

    Each micro-batch reads as many whole files as fit within ``max_messages``, based on the largest file
    present when the stream starts. Publishing keeps every file within that limit; a larger file written
    externally forms its own micro-batch.
    """

    path: str
    max_messages: int = MAX_MESSAGES_PER_TRIGGER

    def publish(self, messages: DataFrame) -> None:
        """Append ``(msg_key, msg_value)`` rows, adding a partition, a timestamp and an ID above all existing IDs."""
        spark = messages.sparkSession
        last_id = (
            self.read(spark).agg(F.max("message_id")).first()[0]
            if files.exists(spark, self.path)
            else None
        )
        first_offset = 0 if last_id is None else (last_id >> _PARTITION_BITS) + 1
        # The low 33 bits of monotonically_increasing_id() are the row index within the partition.
        offset = first_offset + F.monotonically_increasing_id() % 2**33
        records = messages.select(
            _message_id(offset, F.spark_partition_id()),
            F.spark_partition_id().alias("topic_lane"),
            F.current_timestamp().alias("arrived_at"),
            "msg_key",
            "msg_value",
        )
        options = {
            "maxRecordsPerFile": self._file_limit,
            "parquet.block.size": _ROW_GROUP_BYTES,
        }
        records.write.mode("append").options(**options).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all messages published so far."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from its earliest message."""
        max_file_rows = (
            self.read(spark)
            .groupBy("_metadata.file_path")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        max_files = max(self.max_messages // (max_file_rows or self._file_limit), 1)
        return stream_table(spark, self.path, MESSAGE_SCHEMA, max_files)

    @property
    def _file_limit(self) -> int:
        return min(self.max_messages, _MAX_MESSAGES_PER_FILE)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector.

    Each micro-batch reads at most ``max_messages`` in total across all partitions.
    """

    servers: str
    name: str
    max_messages: int = MAX_MESSAGES_PER_TRIGGER
    starting_offsets: str = "latest"

    def publish(self, messages: DataFrame) -> None:
        """Send ``(msg_key, msg_value)`` rows as UTF-8."""
        records = messages.selectExpr(
            "encode(msg_key, 'UTF-8') AS key", "encode(msg_value, 'UTF-8') AS value"
        )
        records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).option("topic", self.name).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all messages that the brokers still retain."""
        return from_kafka_records(
            spark.read.format("kafka").options(**self._subscription()).load()
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from ``starting_offsets``."""
        options = {
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": self.max_messages,
        }
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**self._subscription(), **options)
            .load()
        )

    def _subscription(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}


Topic = FolderTopic | KafkaTopic


def open_topic(uri: str, max_messages: int = MAX_MESSAGES_PER_TRIGGER) -> Topic:
    """Return the topic at ``kafka://host:port/name``, or the folder topic at any other address."""
    if max_messages < 1:
        raise ValueError(f"the intake limit must be positive, got {max_messages}")
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme != "kafka":
        return FolderTopic(uri, max_messages)
    name = parsed_uri.path.strip("/")
    if not parsed_uri.netloc or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {uri!r}")
    return KafkaTopic(parsed_uri.netloc, name, max_messages)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert the Kafka connector's records to ``MESSAGE_SCHEMA``."""
    return records.select(
        _message_id(F.col("offset"), F.col("partition")),
        F.col("partition").alias("topic_lane"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def _message_id(offset: Column, partition: Column) -> Column:
    return (offset * 2**_PARTITION_BITS + partition).alias("message_id")
