"""Temperature monitor that writes a topic's hot readings, window averages and rejected messages."""

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.errors import JobError
from gaugeworks.functions.measures import HOT_THRESHOLD, is_hot, merged_avg_and_count
from gaugeworks.functions.times import MICROS, MINUTE, utc_month
from gaugeworks.jobs.backfill import publish_csv
from gaugeworks.jobs.quarantine import RowCounts, Quarantine
from gaugeworks.jobs.window_tables import HOT_TABLE
from gaugeworks.operators import messages
from gaugeworks.operators.frames import cached
from gaugeworks.operators.windows import filter_hot_readings, compute_window_averages
from gaugeworks.sources.tables import TableLayout
from gaugeworks.sources.topics import Topic
from gaugeworks.streaming.intake import REJECTED_MESSAGES_LAYOUT
from gaugeworks.streaming.reading_windows import CORRECTED_WINDOWS_LAYOUT
from gaugeworks.streaming.runtime import (
    MAX_EPOCH_MICROS,
    INPUT_AFTER_END_ERROR,
    CheckpointedState,
    MicroBatch,
    StreamRun,
    await_all,
)

WINDOW_TABLE_LAYOUT = TableLayout("avg double, timestamp timestamp, count bigint")

_QUERY_NAME = "monitor"
_TOTALS_DDL = (
    "timestamp timestamp, avg double, count bigint, hot_count bigint, changed boolean"
)


@dataclass(frozen=True)
class Monitor:
    """Appends readings above ``threshold`` to one table and averages of all readings to another.

    Windows use publish time and are appended once, when they close. With ``by_reading_time`` they
    use event time (the sensor timestamp) and are upserted as late readings arrive, which suits
    historical data that is published out of order.

    Invalid messages go to ``quarantine_table``. If it is unset, the query fails on the first
    invalid message and writes no output for that micro-batch.
    """

    hot_table: str
    window_table: str
    quarantine_table: str | None = None
    window_seconds: int = MINUTE
    threshold: float = HOT_THRESHOLD
    by_reading_time: bool = False

    def start(self, deliveries: DataFrame, run: StreamRun) -> list[StreamingQuery]:
        """Start one query, which reads and validates each message once for all three tables."""
        open_table = partial(run.own_table, deliveries.sparkSession, _QUERY_NAME)
        hot_readings = open_table(self.hot_table, HOT_TABLE)
        layout = (
            CORRECTED_WINDOWS_LAYOUT if self.by_reading_time else WINDOW_TABLE_LAYOUT
        )
        windows = open_table(self.window_table, layout)
        quarantine = self.quarantine_table and open_table(
            self.quarantine_table, REJECTED_MESSAGES_LAYOUT
        )
        state = CheckpointedState(run, _TOTALS_DDL)

        def process_batch(batch: MicroBatch) -> None:
            with cached(batch.rows) as batch_df:
                stats = _compute_batch_stats(batch_df, run.wait_seconds)
                prev_watermark, watermark = state.advance_clock(
                    batch, stats.by_messages, stats.by_ticks
                )
                if (
                    stats.deliveries
                    and prev_watermark == MAX_EPOCH_MICROS
                    and not self.by_reading_time
                ):
                    raise JobError(INPUT_AFTER_END_ERROR)
                if stats.first_invalid and not quarantine:
                    raise JobError(
                        "message {} is invalid: {}".format(*stats.first_invalid)
                    )
                batch_messages = batch_df.filter(isnull("tick"))
                readings = messages.as_readings(batch_messages)
                if stats.first_invalid:
                    quarantine.append_once(
                        messages.filter_rejected_messages(batch_messages), batch.tag
                    )
                if stats.deliveries:
                    hot_readings.append_once(
                        filter_hot_readings(readings, self.threshold), batch.tag
                    )
                totals = self._add_up(state.before(batch), readings)
                if self.by_reading_time:
                    updated_windows = state.save(batch, totals).filter("changed")
                    with_month = updated_windows.withColumn(
                        "month", utc_month("timestamp")
                    )
                    windows.upsert(with_month, ["timestamp"])
                else:
                    window_end = unix_micros("timestamp") + self.window_seconds * MICROS
                    pending_windows = state.save(
                        batch, totals.filter(window_end > prev_watermark)
                    )
                    windows.append_once(
                        pending_windows.filter(window_end <= watermark), batch.tag
                    )

        validated = messages.validate_messages(deliveries)
        invalid_payload = when(col("verdict") != messages.VALID, col("payload"))
        stream = run.with_ticks(validated.withColumn("payload", invalid_payload))
        return [run.each_batch(_QUERY_NAME, stream, process_batch)]

    def _add_up(self, totals: DataFrame, readings: DataFrame) -> DataFrame:
        """Merge new readings into the running window aggregates.

        There is one row per window, so state size is bounded by the time range, not message volume.
        """
        time_col = "timestamp" if self.by_reading_time else "publish_time"
        hot_count = count_if(is_hot(self.threshold)).alias("hot_count")
        batch_totals = compute_window_averages(
            readings, time_col, self.window_seconds, hot_count
        )
        combined = batch_totals.withColumn("changed", lit(True)).unionByName(
            totals.withColumn("changed", lit(False))
        )
        return combined.groupBy("timestamp").agg(
            *merged_avg_and_count(),
            F.sum("hot_count").alias("hot_count"),
            bool_or("changed").alias("changed"),
        )


def _compute_batch_stats(batch_df: DataFrame, wait_seconds: int) -> Row:
    """Return the delivery count, first invalid message, and message- and tick-based watermarks."""
    invalid = when(col("verdict") != messages.VALID, struct("message_id", "verdict"))
    return batch_df.agg(
        count("verdict").alias("deliveries"),
        F.min(invalid).alias("first_invalid"),
        (F.max(unix_micros("publish_time")) - wait_seconds * MICROS).alias(
            "by_messages"
        ),
        F.max("tick").alias("by_ticks"),
    ).first()


def backfill_and_monitor(
    spark: SparkSession,
    source: str,
    topic: Topic,
    quarantine: Quarantine,
    monitor: Monitor,
    checkpoint: str,
) -> RowCounts:
    """Publish historical CSV data and run the monitor until it has consumed the whole topic.

    Rerunning with the same checkpoint does not publish duplicates to a directory-backed topic.
    """
    segment = uuid.uuid5(uuid.NAMESPACE_URL, f"{checkpoint} {source}").hex
    counts = publish_csv(spark, source, topic, quarantine, segment=segment)
    await_all(monitor.start(topic.stream(), StreamRun(checkpoint)))
    return counts
