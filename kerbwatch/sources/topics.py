"""The readings topic, backed by Kafka or by a directory of Parquet files with the same schema."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)

from kerbwatch import schemas
from kerbwatch.sources.files import Location
from kerbwatch.warehouse.loads import Load

# Limit the micro-batch size so that progress is checkpointed while processing a backlog.
BYTES_PER_BATCH = 4 << 30
MESSAGES_PER_BATCH = 100_000_000

_KAFKA_SCHEME = "kafka://"
_RECEIPT_FILE = "_receipt"
_ROW_NUMBER_BITS = 33


class Topic(Protocol):
    """A message log with the ``schemas.MESSAGES`` schema."""

    def create(self) -> None:
        """Ensure the topic is readable before its first message is published."""

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset."""

    def publish(self, payloads: DataFrame, load: Load, receipt: str = "") -> None:
        """Publish each ``value`` in ``payloads`` as a message without a key."""

    def receipt(self, load: Load) -> str | None:
        """Return the receipt stored with ``load``, or None if the load is not known to be published."""


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/name``, otherwise a ``FolderTopic``."""
    if not uri.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, uri)
    brokers, _, name = uri.removeprefix(_KAFKA_SCHEME).partition("/")
    if not brokers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/name, not {uri}")
    return KafkaTopic(spark, brokers, name)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream files recursively from ``path``, which may also be a single file."""
    location = Location(spark, path)
    if location.is_file():
        # The file source requires a directory or a glob, so express the file name as a glob.
        parent_dir, _, name = location.uri.rpartition("/")
        path = f"{parent_dir}/{{{name}}}"
    return spark.readStream.load(
        path,
        file_format,
        schema,
        recursiveFileLookup=True,
        maxBytesPerTrigger=BYTES_PER_BATCH,
        **options,
    )


class FolderTopic:
    """A topic backed by Parquet files. Each load is committed atomically and only once, as its own subdirectory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def create(self) -> None:
        Location(self.spark, self.path).make_folder()

    def read(self) -> DataFrame:
        return self.spark.read.schema(schemas.MESSAGES).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        return stream_files(self.spark, self.path, schemas.MESSAGES)

    def publish(self, payloads: DataFrame, load: Load, receipt: str = "") -> None:
        """Publish ``payloads``. Offsets increase with the load number, so they are unique for a single publisher."""
        row_number = monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS)
        messages = payloads.select(
            spark_partition_id().alias("topic_partition"),
            (row_number + (load.number << _ROW_NUMBER_BITS)).alias("topic_offset"),
            current_timestamp().alias("received_at"),
            "value",
        )
        self.deliver(messages, load, receipt)

    def deliver(self, messages: DataFrame, load: Load, receipt: str = "") -> None:
        """Append messages that already have a partition, offset and timestamp, e.g. from another topic."""
        topic_dir = Location(self.spark, self.path)
        if (topic_dir / load.id).exists():
            return
        with topic_dir.temporary_child() as staging_dir:
            messages.write.parquet(staging_dir.path)
            (staging_dir / _RECEIPT_FILE).create(f"{receipt}\n")
            staging_dir.rename(topic_dir / load.id)

    def receipt(self, load: Load) -> str | None:
        receipt_file = Location(self.spark, f"{self.path}/{load.id}/{_RECEIPT_FILE}")
        return receipt_file.first_line() if receipt_file.exists() else None


class KafkaTopic:
    """A Kafka topic accessed through Spark's ``spark-sql-kafka-0-10`` connector.

    The connector is not transactional, so delivery is at-least-once: retrying an interrupted load
    can produce duplicates. ``streaming.deduplication`` removes them.
    """

    def __init__(self, spark: SparkSession, brokers: str, name: str):
        self.spark = spark
        self.name = name
        self.connection = {"kafka.bootstrap.servers": brokers}

    @property
    def read_options(self) -> dict[str, str]:
        """Kafka source options. ``minPartitions`` allows more read tasks than the topic has partitions."""
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        return {
            **self.connection,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": parallelism,
        }

    def create(self) -> None:
        """Do nothing, as Kafka topics are provisioned by the cluster's administrators."""

    def read(self) -> DataFrame:
        return kafka_records_to_messages(
            self.spark.read.load(format="kafka", **self.read_options)
        )

    def stream(self) -> DataFrame:
        records = self.spark.readStream.load(
            format="kafka", maxOffsetsPerTrigger=MESSAGES_PER_BATCH, **self.read_options
        )
        return kafka_records_to_messages(records)

    def publish(self, payloads: DataFrame, load: Load, receipt: str = "") -> None:
        payloads.select("value").write.save(
            format="kafka", topic=self.name, **self.connection
        )

    def receipt(self, load: Load) -> None:
        return None


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Map Kafka connector records to the ``schemas.MESSAGES`` schema."""
    return records.select(
        col("partition").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").alias("received_at"),
        "value",
    )
