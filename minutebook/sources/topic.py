"""Message queues between jobs, backed by Parquet folders or Kafka topics."""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from minutebook.functions.messages import message_attribute
from minutebook.schemas import ID_ATTRIBUTE, MESSAGE, STRING, optional, record
from minutebook.session import file_stream_reader, empty_dataframe
from minutebook.sources.folders import Folder
from minutebook.sources.loads import Load


class FolderTopic:
    """A folder-backed queue. ``send`` is idempotent per load and publishes files only after all are written."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = MESSAGE
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.root = Folder(spark, path)

    def send(self, df: DataFrame, load: Load | None = None) -> None:
        """Publish ``df`` to the queue, unless ``load`` has already been published."""
        folder = f"load={(load or Load.fresh()).name}"
        self.root.write_once(
            folder, df.select(self.schema.names).write.parquet, self.root / folder
        )

    def read(self) -> DataFrame:
        """Read all rows published so far."""
        self.root.create()
        return self.spark.read.schema(self.schema).parquet(
            self.root.path, recursiveFileLookup=True
        )

    def read_loads(self, loads: Iterable[Load]) -> DataFrame:
        """Read the rows published by ``loads``."""
        paths = [f"{self.root.path}/load={load.name}" for load in loads]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )

    def read_stream(self, **options: str | int) -> DataFrame:
        """Stream the queue, oldest files first. ``options`` are passed to Spark's file source."""
        self.root.create()
        reader = file_stream_reader(self.spark).schema(self.schema).options(**options)
        return reader.parquet(self.root.path, recursiveFileLookup=True)


class KafkaTopic:
    """A Kafka topic that stores message attributes as headers. Requires the Spark Kafka connector.

    Delivery is at-least-once: a retried load is published again, and consumers deduplicate by event ID.
    """

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str) -> None:
        self.spark = spark
        self.name = name
        self._connection = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "includeHeaders": "true",
        }

    def send(self, df: DataFrame, load: Load | None = None) -> None:
        """Publish messages to the topic."""
        to_kafka_records(df).write.format("kafka").options(
            **self._connection, topic=self.name
        ).save()

    def read(self) -> DataFrame:
        """Read all messages that the topic still retains."""
        reader = self.spark.read.format("kafka").options(
            **self._connection, subscribe=self.name
        )
        return from_kafka_records(reader.load())

    def read_stream(self, **options: str | int) -> DataFrame:
        """Stream the topic. ``options`` are passed to Spark's Kafka source."""
        options = {
            **self._connection,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **options,
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, uri: str, schema: StructType = MESSAGE) -> Topic:
    """Open the topic at ``uri``, which is either ``kafka://host:port/name`` or a folder path."""
    parts = urlsplit(uri)
    if parts.scheme != "kafka":
        return FolderTopic(spark, uri, schema)
    if schema != MESSAGE:
        raise ValueError(f"{uri} can only carry messages")
    return KafkaTopic(spark, parts.netloc, parts.path.strip("/"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages, deriving the message ID from topic, partition and offset."""
    attributes = F.transform(
        "headers",
        lambda header: header.withField("value", header["value"].cast("string")),
    )
    return records.select(
        F.concat_ws(
            "-", "topic", "partition", F.lpad(F.col("offset").cast("string"), 19, "0")
        ).alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        attributes.alias("attributes"),
        F.coalesce("value", F.lit(b"")).alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records, keyed by event ID so that duplicates stay in order."""
    headers = F.transform(
        "attributes",
        lambda entry: entry.withField("value", entry["value"].cast("binary")),
    )
    return messages.select(
        message_attribute(ID_ATTRIBUTE).alias("key"),
        F.col("payload").alias("value"),
        headers.alias("headers"),
    )


class SubscriberFolders:
    """One folder topic per subscription, at ``path/subscription=<name>``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Folder(spark, path)

    def send(self, routed_messages: DataFrame, load: Load) -> None:
        """Stage all subscriptions in one pass, then publish to each one that doesn't already have ``load``."""
        messages = routed_messages.select(
            "subscription", F.lit(load.name).alias("load"), *MESSAGE.names
        )
        writer = messages.hint("rebalance", "subscription").write.partitionBy(
            "subscription", "load"
        )
        self.root.write_once(load.name, writer.parquet, self.root)

    def read(self) -> DataFrame:
        """Read the messages of all subscriptions, including the ``subscription`` column."""
        self.root.create()
        df = self.spark.read.schema(
            record(*MESSAGE, optional("subscription", STRING))
        ).parquet(self.root.path)
        # Spark reads an empty-string partition value back as null.
        return df.select(
            F.coalesce("subscription", F.lit("")).alias("subscription"), *MESSAGE.names
        )
