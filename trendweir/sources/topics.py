"""Message topics backed by Kafka or by a file-based substitute.

Both backends expose the columns message_id, topic_partition, sent_at, key and value.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    to_json,
)
from pyspark.sql.types import BinaryType

from trendweir.schemas import MESSAGE, TEXT, merge_schemas, struct
from trendweir.sources.tables import AppendOnlyTable

KAFKA_SCHEME = "kafka://"

# Columns required to publish a message.
MESSAGE_COLUMNS = ("topic", "key", "value")

_KEYED_MESSAGE_SCHEMA = merge_schemas(MESSAGE, struct(key=BinaryType()))

# A Kafka message ID packs the offset into the high bits and the partition into this many low bits.
_PARTITION_BITS = 16


class Broker(ABC):
    """Interface for publishing to and reading from named topics."""

    @abstractmethod
    def publish(self, messages: DataFrame, batch: str) -> None:
        """Publish a named batch with the string columns topic, key and value, encoded as UTF-8."""

    @abstractmethod
    def read_topic(self, topic: str, batch_limit: int | None = None) -> DataFrame:
        """Stream a topic from its earliest message, or resume from a checkpoint."""

    @abstractmethod
    def replay_topic(self, topic: str) -> DataFrame:
        """Read an entire topic as a batch, without affecting any checkpoint."""


class KafkaBroker(Broker):
    """A broker backed by Spark's Kafka connector.

    Spark's Kafka writes are at-least-once, so a retried task can produce duplicates. Message keys
    identify the record, which lets consumers deduplicate.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def publish(self, messages: DataFrame, batch: str) -> None:
        messages.select(*MESSAGE_COLUMNS).write.save(format="kafka", **self.options)

    def read_topic(self, topic: str, batch_limit: int | None = None) -> DataFrame:
        options = self.subscription(topic, batch_limit)
        return from_kafka(self.spark.readStream.load(format="kafka", **options))

    def replay_topic(self, topic: str) -> DataFrame:
        return from_kafka(
            self.spark.read.load(format="kafka", **self.subscription(topic))
        )

    def subscription(
        self, topic: str, batch_limit: int | None = None
    ) -> dict[str, str]:
        """Build the connector options for a topic, with at most `batch_limit` messages per batch."""
        options = {"subscribe": topic, "startingOffsets": "earliest", **self.options}
        if batch_limit:
            options["maxOffsetsPerTrigger"] = str(batch_limit)
        return options


class FolderBroker(Broker):
    """A Parquet-backed broker. Batches are published exactly once; `batch_limit` counts files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.messages = AppendOnlyTable(
            spark,
            path,
            merge_schemas(_KEYED_MESSAGE_SCHEMA, struct(topic=TEXT)),
            partition_by=["topic"],
        )

    def publish(self, messages: DataFrame, batch: str) -> None:
        encoded_df = messages.select(
            (monotonically_increasing_id() + self._next_id()).alias("message_id"),
            spark_partition_id().alias("topic_partition"),
            current_timestamp().alias("sent_at"),
            col("value").cast("binary"),
            col("key").cast("binary"),
            "topic",
        )
        self.messages.append(encoded_df, batch)

    def read_topic(self, topic: str, batch_limit: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(_KEYED_MESSAGE_SCHEMA)
        if batch_limit:
            reader = reader.option("maxFilesPerTrigger", batch_limit)
        return reader.parquet(f"{self.messages.path}/*/topic={topic}")

    def replay_topic(self, topic: str) -> DataFrame:
        return self.messages.read().filter(col("topic") == topic).drop("topic")

    def _next_id(self) -> int:
        self.messages.finish_move()
        for batch_number in reversed(range(self.messages.batch_count())):
            batch_df = self.messages.read([self.messages.entry(batch_number)["name"]])
            max_id = batch_df.agg(F.max("message_id")).first()[0]
            if max_id is not None:
                return max_id + 1
        return 0


def open_broker(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> Broker:
    """Return a `KafkaBroker` for `kafka://host:port[,host:port]`, otherwise a `FolderBroker`."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaBroker(spark, location.removeprefix(KAFKA_SCHEME), options)
    return FolderBroker(spark, location)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message schema that the jobs expect."""
    return kafka_df.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        col("partition").alias("topic_partition"),
        col("timestamp").alias("sent_at"),
        "value",
        "key",
    )


def publish_records(
    records_df: DataFrame, broker: Broker, topic: str, batch: str, key: Sequence[str]
) -> None:
    """Publish each row as JSON, with the `key` columns as its key and the rest as its value."""
    value_columns = [name for name in records_df.columns if name not in key]
    messages = records_df.select(
        lit(topic).alias("topic"),
        to_json(F.struct(*key)).alias("key"),
        to_json(F.struct(*value_columns), {"ignoreNullFields": "false"}).alias("value"),
    )
    broker.publish(messages, batch)
