"""Streaming ingestion jobs that persist individual messages from the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.functions.times import HOUR, period_number
from gaugeworks.operators import messages
from gaugeworks.operators.frames import cached, conform_to_schema
from gaugeworks.operators.joins import fits_broadcast
from gaugeworks.schemas import ARCHIVED_MESSAGE_SCHEMA, VALUE_COLUMNS, VALUES_DDL
from gaugeworks.sources.avro import AVRO_FORMAT, to_avro_schema
from gaugeworks.sources.tables import TableLayout, Table
from gaugeworks.sources.topics import DELIVERY_DDL
from gaugeworks.streaming.runtime import MicroBatch, StreamRun, all_or_none

REJECTED_MESSAGES_LAYOUT = TableLayout(f"{DELIVERY_DDL}, reason string")
TIMESTAMPED_READINGS_LAYOUT = TableLayout(
    f"message_id bigint, sensor string, event_timestamp bigint, {VALUES_DDL}, "
    "processing_timestamp string"
)
UNIQUE_READINGS_LAYOUT = TableLayout(
    f"sensor string, timestamp timestamp, message_id bigint, {VALUES_DDL}, copies bigint, "
    "hour bigint, batch string",
    ("hour", "batch"),
)
LATE_DUPLICATES_LAYOUT = TableLayout(
    "sensor string, timestamp timestamp, copies bigint, batch string", ("batch",)
)

_READING_KEY = ["sensor", "timestamp"]


def start_quarantine(
    deliveries: DataFrame, run: StreamRun, table: str
) -> list[StreamingQuery]:
    """Append every invalid delivery to a table, with its raw payload and rejection reason."""
    rejected = messages.filter_rejected_messages(messages.validate_messages(deliveries))
    return [run.append("quarantine", rejected, table, REJECTED_MESSAGES_LAYOUT)]


def start_stamping(
    deliveries: DataFrame, run: StreamRun, table: str
) -> list[StreamingQuery]:
    """Append every valid delivery to a table, with its processing timestamp."""
    accepted = messages.filter_accepted_messages(messages.validate_messages(deliveries))
    timestamped = messages.add_processing_timestamp(accepted)
    return [run.append("stamped", timestamped, table, TIMESTAMPED_READINGS_LAYOUT)]


def start_avro_archive(
    deliveries: DataFrame, run: StreamRun, target: str, quarantine_table: str
) -> list[StreamingQuery]:
    """Append every valid delivery to a directory of Avro files, exactly once."""
    records = conform_to_schema(
        messages.decode_readings(deliveries), ARCHIVED_MESSAGE_SCHEMA
    )
    writer = run.writer("archive", records).format(AVRO_FORMAT)
    writer = writer.option(
        "avroSchema", to_avro_schema(ARCHIVED_MESSAGE_SCHEMA, "Reading")
    )
    with all_or_none() as queries:
        queries.append(writer.start(target))
        queries += start_quarantine(deliveries, run, quarantine_table)
    return queries


def start_deduplication(
    deliveries: DataFrame, run: StreamRun, table: str, copies_table: str
) -> list[StreamingQuery]:
    """Deduplicate readings by sensor and timestamp, storing the first message for each key.

    Duplicates are detected however late they arrive, because the target table acts as the state:
    each batch looks up the existing keys for the minutes it covers. Stored rows are never
    rewritten. Duplicates that arrive in later batches are counted in ``copies_table``; see
    ``with_total_delivery_counts``.
    """
    unique_readings = Table(
        deliveries.sparkSession, table, UNIQUE_READINGS_LAYOUT
    ).create()
    late_duplicates = Table(
        deliveries.sparkSession, copies_table, LATE_DUPLICATES_LAYOUT
    ).create()

    def process_batch(batch: MicroBatch) -> None:
        earliest = F.min(struct("publish_time", "message_id", *VALUE_COLUMNS)).alias(
            "first"
        )
        grouped = batch.rows.groupBy(*_READING_KEY).agg(
            earliest, count("*").alias("copies")
        )
        hour = period_number("timestamp", HOUR).alias("hour")
        incoming = grouped.select(*_READING_KEY, "first.*", "copies", hour)
        with cached(incoming), batch.known_keys(
            unique_readings, incoming, _READING_KEY
        ) as existing_keys:
            batch.append_once(
                late_duplicates, incoming.join(existing_keys, _READING_KEY, "left_semi")
            )
            new_readings = incoming.join(existing_keys, _READING_KEY, "left_anti")
            batch.append_once(unique_readings, new_readings.hint("rebalance", "hour"))

    return [
        run.each_batch("unique", messages.decode_readings(deliveries), process_batch)
    ]


def with_total_delivery_counts(
    unique_readings: DataFrame, late_duplicates: DataFrame
) -> DataFrame:
    """Return the unique readings, with ``copies`` set to the delivery count across all batches."""
    late_counts = late_duplicates.groupBy(*_READING_KEY).agg(
        F.sum("copies").alias("later")
    )
    # Broadcast explicitly: Spark has no size statistics for a partitioned table and would shuffle
    # all readings before learning its size.
    if fits_broadcast(late_duplicates):
        late_counts = broadcast(late_counts)
    total_count = col("copies") + zeroifnull("later")
    joined = unique_readings.join(late_counts, _READING_KEY, "left")
    return joined.select(
        *_READING_KEY, "message_id", *VALUE_COLUMNS, total_count.alias("copies")
    )
