"""Sessionize each sensor's motion readings to track room occupancy."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.functions.times import HOUR, MINUTE, period_number
from gaugeworks.operators.frames import cached
from gaugeworks.operators.messages import decode_readings
from gaugeworks.operators.runs import RunSpec
from gaugeworks.sources.tables import TableLayout, Table
from gaugeworks.streaming.runtime import MicroBatch, StreamRun

MOTION_EVENTS_LAYOUT = TableLayout(
    "sensor string, timestamp timestamp, lit int, period bigint, batch string",
    ("period", "batch"),
)
PARTIAL_SESSIONS_LAYOUT = TableLayout(
    "sensor string, start timestamp, end timestamp, points bigint, lit bigint, period bigint",
    ("period",),
)


@dataclass(frozen=True)
class MotionSessions:
    """Groups motion readings at most ``max_gap_seconds`` apart in event time into sessions.

    An arbitrarily late reading may extend or merge sessions, which Spark's session windows cannot
    support without keeping every session in memory. Instead, motion events are partitioned by
    period, and each batch recomputes sessions for the affected periods only.
    """

    motion_table: str
    session_table: str
    max_gap_seconds: int = 20 * MINUTE
    period_seconds: int = HOUR

    def start(self, deliveries: DataFrame, run: StreamRun) -> list[StreamingQuery]:
        """Keep both tables up to date. Stored sessions are split at period boundaries."""
        motion_events = Table(
            deliveries.sparkSession, self.motion_table, MOTION_EVENTS_LAYOUT
        ).create()
        sessions = Table(
            deliveries.sparkSession, self.session_table, PARTIAL_SESSIONS_LAYOUT
        ).create()

        def process_batch(batch: MicroBatch) -> None:
            with cached(_deduplicate_motion_events(batch.rows)) as incoming:
                batch.append_once(motion_events, incoming.hint("rebalance", "period"))
                affected_events = _deduplicate_motion_events(
                    motion_events.read_partitions_of(incoming)
                )
            partial_sessions = self._rule("period").find(affected_events, "timestamp")
            sessions.replace_partitions(partial_sessions.hint("rebalance", "period"))

        motion_readings = (
            decode_readings(deliveries)
            .filter("motion")
            .select("sensor", "timestamp", col("light").cast("int").alias("lit"))
            .withColumn("period", period_number("timestamp", self.period_seconds))
        )
        return [run.each_batch("sessions", motion_readings, process_batch)]

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all sessions so far, merged across period boundaries."""
        partial_sessions = Table(
            spark, self.session_table, PARTIAL_SESSIONS_LAYOUT
        ).read()
        return (
            self._rule()
            .merge(partial_sessions)
            .select(
                "sensor",
                col("start").alias("session_start"),
                col("end").alias("session_end"),
                col("points").alias("readings"),
                col("lit").alias("lit_readings"),
            )
        )

    def _rule(self, *extra_keys: str) -> RunSpec:
        return RunSpec(
            ["sensor", *extra_keys], (), self.max_gap_seconds, {"lit": F.sum}
        )


def _deduplicate_motion_events(events: DataFrame) -> DataFrame:
    return events.groupBy("sensor", "timestamp", "period").agg(
        F.max("lit").alias("lit")
    )
