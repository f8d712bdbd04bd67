"""Message transport: a Kafka cluster, or Parquet files with the same columns.

Both transports deliver ``key, value, topic, partition, offset, timestamp``, the columns of
Spark's Kafka source, so decoding and ingestion do not depend on which one is in use.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from plover.schemas import MESSAGE_SCHEMA
from plover.sources.store import make_folder

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]
# Columns inside a topic folder's files; the topic is the folder.
_LOG_FILE_SCHEMA = T.StructType([f for f in MESSAGE_SCHEMA.fields if f.name != "topic"])

# Producer settings: wait for every in-sync replica, retry three times, and keep one
# request in flight so retries cannot reorder messages.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.max.in.flight.requests.per.connection": "1",
}


@dataclass(frozen=True)
class KafkaTransport:
    """Topics on a Kafka cluster. Connection settings are supplied by the caller."""

    bootstrap_servers: str
    options: dict[str, str] = field(default_factory=dict)  # extra kafka.* client settings
    max_offsets_per_trigger: int | None = None

    def _reader(self, reader, topic: str):
        reader = reader.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return reader.option("subscribe", topic).option("startingOffsets", "earliest")

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return self._reader(spark.read, topic).option("endingOffsets", "latest").load().select(*MESSAGE_COLUMNS)

    def read_stream(self, spark: SparkSession, topic: str) -> DataFrame:
        reader = self._reader(spark.readStream, topic).option("failOnDataLoss", "true")
        if self.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(self.max_offsets_per_trigger))
        return reader.load().select(*MESSAGE_COLUMNS)

    def publish(self, messages: DataFrame) -> None:
        """Send ``topic, key, value`` rows; the ``topic`` column routes each row."""
        writer = messages.select("topic", "key", "value").write.format("kafka")
        writer = writer.option("kafka.bootstrap.servers", self.bootstrap_servers)
        for k, v in {**PRODUCER_OPTIONS, **self.options}.items():
            writer = writer.option(k, v)
        writer.save()


@dataclass(frozen=True)
class FileTransport:
    """A message log kept as Parquet files under ``root``, one folder per topic.

    A topic folder may hold many files; a stream takes them in modification order,
    ``max_files_per_trigger`` at a time.
    """

    root: str
    partitions: int = 4
    max_files_per_trigger: int | None = None

    def topic_path(self, topic: str) -> str:
        return f"{self.root}/topic={topic}"

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        df = spark.read.schema(_LOG_FILE_SCHEMA).parquet(self.topic_path(topic))
        return df.withColumn("topic", F.lit(topic)).select(*MESSAGE_COLUMNS)

    def read_stream(self, spark: SparkSession, topic: str) -> DataFrame:
        make_folder(spark, self.topic_path(topic))  # a topic may be followed before its first message
        reader = spark.readStream.schema(_LOG_FILE_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        df = reader.parquet(self.topic_path(topic))
        return df.withColumn("topic", F.lit(topic)).select(*MESSAGE_COLUMNS)

    def append_log(self, messages: DataFrame) -> None:
        """Append rows that already carry every message column, one folder per topic.

        Each log partition's messages of one append go to one file, in offset order, so a
        stream that takes files in order reads every partition in order, as from a broker.
        """
        ordered = messages.select(*MESSAGE_COLUMNS).repartition("topic", "partition")
        ordered.sortWithinPartitions("topic", "partition", "offset").write.mode("append").partitionBy("topic").parquet(
            self.root
        )

    def publish(self, messages: DataFrame) -> None:
        """Append ``topic, key, value`` rows as a log.

        The log partition is a hash of the key, so one key stays in one partition, and
        each log partition is written as one ordered file per call, offsets increasing in
        write order: like a broker's partition, it is the unit of order and of parallelism,
        so a large topic needs correspondingly many partitions. Every message is written
        once per call; nothing is deduplicated.
        """
        logged = (
            messages.select(
                F.col("topic"),
                F.col("key").cast("binary").alias("key"),
                F.col("value").cast("binary").alias("value"),
            )
            .withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(self.partitions)).cast("int"))
            .repartition("topic", "partition")
            .withColumn("offset", F.monotonically_increasing_id())
            .withColumn("timestamp", F.current_timestamp())
        )
        logged.write.mode("append").partitionBy("topic").parquet(self.root)


Transport = KafkaTransport | FileTransport


def read_topic(spark: SparkSession, transport: Transport, topic: str, stream: bool = True) -> DataFrame:
    """One topic from its earliest message: as a stream, or as a bounded batch."""
    return transport.read_stream(spark, topic) if stream else transport.read(spark, topic)


def publish_messages(messages: DataFrame, transport: Transport) -> None:
    """Send ``topic, key, value`` rows, each to its own topic."""
    transport.publish(messages)
