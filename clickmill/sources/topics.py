"""Message topics backed by Kafka or a file system.

Both backends read and write rows of ``message_id``, ``topic``, ``received_at`` and ``body``, so every
job can run on either.
"""

import logging
import re
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, crc32, lit, regexp_replace, shiftleft

from clickmill.schemas import MESSAGE_SCHEMA, STRING, record
from clickmill.sources import files
from clickmill.sources.committed import CommittedStream, CommittedTable, Stream

log = logging.getLogger(__name__)

# Default names of the two input topics and the two routing output topics.
RAW_TOPIC = "tracking.raw"
CHANGE_TOPIC = "tracking.cdc"
VALID_TOPIC = "tracking.validated"
INVALID_TOPIC = "tracking.invalid"


class Topics(ABC):
    """Publish/subscribe interface for a set of topics."""

    @abstractmethod
    def exists(self, topic: str) -> bool:
        """Return whether the topic exists."""

    @abstractmethod
    def stream(self, *topics: str) -> Stream:
        """Read messages from the given topics as a single stream."""

    @abstractmethod
    def publish(self, messages_df: DataFrame, batch: str | None = None) -> None:
        """Publish each message, without a key, to the topic named in its ``topic`` column."""

    def stream_existing(self, topics: Sequence[str]) -> Stream:
        """Stream the given topics, skipping missing ones. Raise ``LookupError`` if none exist."""
        existing_topics = [topic for topic in topics if self.exists(topic)]
        if not existing_topics:
            raise LookupError(f"None of the topics exists: {', '.join(topics)}")
        for topic in set(topics).difference(existing_topics):
            log.warning("Skipping missing topic %s", topic)
        return self.stream(*existing_topics)


class FolderTopics(Topics):
    """Topics stored as partitions of one table. Publishing is atomic across topics and idempotent per batch name."""

    _UNSAFE_IN_FOLDER = "[^A-Za-z0-9._-]"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.table = CommittedTable(
            spark, root, record(MESSAGE_SCHEMA, folder=STRING), ["folder"]
        )

    def exists(self, topic: str) -> bool:
        return files.exists(self.spark, f"{self.root}/{self._folder(topic)}")

    def stream(self, *topics: str) -> CommittedStream:
        """Stream the given topics, creating any that are missing. Defaults to all topics."""
        self._create(map(self._folder, topics))
        return self.table.stream().transform(self._only, topics)

    def read(self, *topics: str) -> DataFrame:
        """Read the messages published so far to the given topics as a batch DataFrame. Defaults to all topics."""
        return self._only(self.table.read(), topics)

    def publish(self, messages_df: DataFrame, batch: str | None = None) -> None:
        folder_col = concat(
            lit("topic-"), regexp_replace("topic", self._UNSAFE_IN_FOLDER, "_")
        )
        batch_path = self.table.append(
            messages_df.withColumn("folder", folder_col), batch
        )
        self._create(files.list_partition_values(self.spark, batch_path, "folder"))

    def _create(self, folders: Iterable[str]) -> None:
        for folder in folders:
            files.make_folder(self.spark, f"{self.root}/{folder}")

    def _folder(self, topic: str) -> str:
        return "topic-" + re.sub(self._UNSAFE_IN_FOLDER, "_", topic)

    def _only(self, df: DataFrame, topics: Sequence[str]) -> DataFrame:
        if topics:
            df = df.filter(
                col("folder").isin(*map(self._folder, topics))
                & col("topic").isin(*topics)
            )
        return df.drop("folder")


class KafkaTopics(Topics):
    """Kafka-backed topics. Requires Spark's Kafka connector, whose sink provides at-least-once delivery."""

    _PARTITION_BITS = 14
    _TOPIC_BITS = 8

    def __init__(self, spark: SparkSession, servers: str, **read_options: str):
        self.spark = spark
        self.servers = servers
        self.read_options = {"startingOffsets": "latest", **read_options}

    def exists(self, topic: str) -> bool:
        admin_client_class = self.spark._jvm.org.apache.kafka.clients.admin.AdminClient
        admin_client = admin_client_class.create({"bootstrap.servers": self.servers})
        try:
            return admin_client.listTopics().names().get().contains(topic)
        finally:
            admin_client.close()

    def stream(self, *topics: str) -> DataFrame:
        if len(
            {zlib.crc32(topic.encode()) % (1 << self._TOPIC_BITS) for topic in topics}
        ) < len(set(topics)):
            raise ValueError(
                f"Message ids cannot tell these topics apart; read them separately: {', '.join(topics)}"
            )
        reader = self.spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        return self.as_messages(
            reader.options(subscribe=",".join(topics), **self.read_options).load()
        )

    def publish(self, messages_df: DataFrame, batch: str | None = None) -> None:
        writer = messages_df.select("topic", col("body").alias("value")).write.format(
            "kafka"
        )
        writer.option("kafka.bootstrap.servers", self.servers).save()

    @classmethod
    def as_messages(cls, kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka records to messages.

        Message IDs encode the offset, topic hash and partition, so they increase within each partition.
        """
        id_prefix = shiftleft("offset", cls._TOPIC_BITS) + crc32("topic") % (
            1 << cls._TOPIC_BITS
        )
        return kafka_df.select(
            (shiftleft(id_prefix, cls._PARTITION_BITS) + col("partition")).alias(
                "message_id"
            ),
            "topic",
            col("timestamp").alias("received_at"),
            col("value").cast("string").alias("body"),
        )


def open_topics(spark: SparkSession, uri: str) -> Topics:
    """Open Kafka topics for ``kafka://host:port[,host:port][?readOption=value]``; treat other URIs as folders."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "kafka":
        return KafkaTopics(
            spark, parsed_uri.netloc, **dict(parse_qsl(parsed_uri.query))
        )
    return FolderTopics(spark, uri)
