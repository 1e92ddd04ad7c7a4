"""Message topic backends, all read as a stream of deliveries with a common schema.

``DELIVERY_DDL`` defines the schema. A redelivery has the same values in all three columns, and
``message_id`` together with ``publish_time`` identifies a message.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from gaugeworks.folders import Folder

DELIVERY_DDL = "message_id bigint, publish_time timestamp, payload binary"
# By default, a file stream ignores files more than a week older than the newest it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}
_HASHED = "hashed"


class Topic(ABC):
    """A message log that can be replayed from any saved offset."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Read deliveries as a streaming DataFrame."""

    @abstractmethod
    def publish(self, messages: DataFrame, segment: str | None = None) -> None:
        """Publish the ``payload`` of each row.

        Folder topics skip a ``segment`` that is already published, making retries idempotent.
        """


@dataclass(frozen=True)
class _FolderTopic(Topic):
    """A folder-backed topic with one subfolder (segment) per publish call.

    ``options`` are passed to Spark's file stream; ``maxBytesPerTrigger`` limits micro-batch size.
    """

    spark: SparkSession
    location: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self) -> DataFrame:
        return self._open(
            self.spark.readStream.options(
                **{**NO_FILE_AGE_LIMIT_OPTIONS, **self.options}
            )
        )

    def read(self) -> DataFrame:
        """Read all deliveries published so far as a batch DataFrame."""
        return self._open(self.spark.read)

    def publish(self, messages: DataFrame, segment: str | None = None) -> None:
        folder = self._segment(segment)
        if not folder.is_complete():
            self._write(messages, folder.uri)
            folder.mark_complete()

    def _segment(self, name: str | None) -> Folder:
        return Folder(self.spark, self.location) / f"segment-{name or uuid.uuid4().hex}"

    def _open(self, reader) -> DataFrame:
        Folder(self.spark, self.location).create()
        return self._deliveries(reader.option("recursiveFileLookup", True))

    @abstractmethod
    def _deliveries(self, reader) -> DataFrame:
        """Load the folder with a batch or stream reader."""

    @abstractmethod
    def _write(self, messages: DataFrame, segment_uri: str) -> None:
        """Write one segment."""


class JsonLinesTopic(_FolderTopic):
    """A text-file topic with one message per line, using file modification time as publish time.

    Message IDs are a hash of the file path and line content. Identical lines in a file therefore
    count as deliveries of the same message, and IDs are unordered; see ``has_ordered_ids``.
    """

    def _deliveries(self, reader) -> DataFrame:
        message_id = xxhash64("_metadata.file_path", "value")
        return reader.text(self.location).select(
            message_id.alias("message_id", metadata={_HASHED: True}),
            col("_metadata.file_modification_time").alias("publish_time"),
            col("value").cast("binary").alias("payload"),
        )

    def _write(self, messages: DataFrame, segment_uri: str) -> None:
        messages.select(col("payload").cast("string")).write.mode("overwrite").text(
            segment_uri
        )


class ParquetTopic(_FolderTopic):
    """A Parquet-backed topic that preserves binary payloads, message IDs and publish times."""

    def deliver(self, deliveries: DataFrame) -> None:
        """Append recorded deliveries with their original IDs and publish times."""
        deliveries.write.parquet(self._segment(None).uri)

    def adopt(self, source_folder: Folder) -> None:
        """Like ``deliver``, but move an existing folder of Parquet files into the topic."""
        Folder(self.spark, self.location).create()
        source_folder.move_to(self._segment(None))

    def _deliveries(self, reader) -> DataFrame:
        return reader.schema(DELIVERY_DDL).parquet(self.location)

    def _write(self, messages: DataFrame, segment_uri: str) -> None:
        # Start each segment's IDs at a 62-bit hash of its URI to make collisions unlikely.
        first_id = shiftrightunsigned(xxhash64(lit(segment_uri)), 2)
        deliveries = messages.select(
            (first_id + monotonically_increasing_id()).alias("message_id"),
            current_timestamp().alias("publish_time"),
            "payload",
        )
        deliveries.write.mode("overwrite").parquet(segment_uri)


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").option(
            "startingOffsets", "earliest"
        )
        return kafka_records_to_deliveries(
            reader.options(subscribe=self.name, **self._settings()).load()
        )

    def publish(self, messages: DataFrame, segment: str | None = None) -> None:
        writer = messages.select(col("payload").alias("value")).write.format("kafka")
        writer.options(topic=self.name, **self._settings()).save()

    def _settings(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def kafka_records_to_deliveries(records: DataFrame) -> DataFrame:
    """Convert Kafka records to deliveries, packing the partition and 48-bit offset into the ID."""
    return records.select(
        (shiftleft(col("partition").cast("bigint"), 48) + col("offset")).alias(
            "message_id"
        ),
        col("timestamp").alias("publish_time"),
        coalesce("value", lit(b"")).alias("payload"),
    )


def has_ordered_ids(deliveries: DataFrame) -> bool:
    """Return whether IDs increase in publish order among messages with the same publish time."""
    return _HASHED not in deliveries.schema["message_id"].metadata


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open the topic at ``kafka://SERVERS/NAME``, ``parquet:FOLDER`` or ``FOLDER``.

    Spark reader options can be passed as a query string: ``FOLDER?maxBytesPerTrigger=1000000``.
    """
    location, _, query = uri.partition("?")
    options = dict(parse_qsl(query))
    if location.startswith("kafka://"):
        url = urlsplit(location)
        return KafkaTopic(spark, url.netloc, url.path.lstrip("/"), options)
    if location.startswith("parquet:"):
        return ParquetTopic(spark, location.removeprefix("parquet:"), options)
    return JsonLinesTopic(spark, location, options)
