"""Backfill a topic with typed JSON messages from logger CSV files or the archive."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, unix_millis, when

from gaugeworks.functions.times import MAX_EPOCH_MILLIS
from gaugeworks.jobs.quarantine import RowCounts, Quarantine
from gaugeworks.operators import csv_lines
from gaugeworks.operators.messages import encode_messages
from gaugeworks.schemas import MESSAGE_SCHEMA, VALUE_COLUMNS
from gaugeworks.sources.csv_files import numbered_lines, scan_lines
from gaugeworks.sources.topics import Topic


@contextmanager
def checked_files(scanned: DataFrame) -> Iterator[DataFrame]:
    """Validate ``scan_lines`` output as ``validate_lines`` does, parsing it once per context."""

    def parse(lines: DataFrame) -> DataFrame:
        text_if_invalid = when(col("verdict") != csv_lines.GOOD, col("line"))
        return csv_lines.parse_lines(lines).withColumn("line", text_if_invalid)

    with numbered_lines(scanned, parse) as lines:
        yield csv_lines.mark_headers(lines)


def publish_csv(
    spark: SparkSession,
    source: str,
    topic: Topic,
    quarantine: Quarantine,
    *,
    devices: DataFrame | None = None,
    segment: str | None = None,
) -> RowCounts:
    """Publish one message per valid line of the CSV files at ``source``, in no particular order.

    Invalid lines are quarantined with their file, line number and reason before publishing starts.
    ``devices`` limits the messages to its ``sensor`` values. See ``Topic.publish`` for ``segment``.
    """
    with checked_files(scan_lines(spark.read, source)) as lines:
        invalid_lines = csv_lines.bad_lines(lines).select(
            "file", "line_no", "reason", "line"
        )
        rejects = quarantine.keep(invalid_lines)
        readings = csv_lines.filter_devices(
            csv_lines.filter_valid_lines(lines), devices
        )
        topic.publish(encode_messages(readings), segment)
        read_count = lines.filter(col("verdict") != csv_lines.HEADER).count()
        return RowCounts(read_count, written=readings.count(), rejected=rejects.count())


def publish_readings(readings: DataFrame, topic: Topic, quarantine: Quarantine) -> None:
    """Republish archived readings, for example to backfill a new consumer.

    Timestamps are truncated to milliseconds. Readings that would produce an invalid message, due
    to a null field or a timestamp outside the years 1970 to 9999, are quarantined.
    """
    with_millis = readings.select(
        "sensor", "ts", *VALUE_COLUMNS, unix_millis("ts").alias("timestamp")
    )
    reason = coalesce(
        *(when(isnull(name), f"no {name}") for name in MESSAGE_SCHEMA.names),
        when(~col("timestamp").between(0, MAX_EPOCH_MILLIS), "time out of range"),
    )
    validated = with_millis.withColumn("reason", reason)
    quarantine.keep(validated.filter(isnotnull("reason")).drop("timestamp"))
    topic.publish(encode_messages(validated.filter(isnull("reason"))))
