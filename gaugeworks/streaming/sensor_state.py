"""Streaming jobs that track per-sensor state. Messages must arrive in publish order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lead,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.functions.measures import HOT_THRESHOLD, is_hot
from gaugeworks.functions.times import (
    DAY,
    MICROS,
    MINUTE,
    micros_between,
    millis_between,
    period_number,
)
from gaugeworks.operators.frames import cached
from gaugeworks.operators.joins import lookup
from gaugeworks.operators.messages import decode_readings
from gaugeworks.operators.ordered import Series
from gaugeworks.schemas import VALUE_COLUMNS, VALUES_DDL
from gaugeworks.sources.tables import TableLayout, Table
from gaugeworks.sources.topics import has_ordered_ids
from gaugeworks.streaming.runtime import CheckpointedState, MicroBatch, StreamRun

# Alerts clear at or below this temperature. The gap to the hot threshold (hysteresis) prevents
# flapping.
ALERT_CLEAR_THRESHOLD = 25.0

LATEST_READINGS_LAYOUT = TableLayout(
    f"sensor string, message_id bigint, timestamp timestamp, {VALUES_DDL}, is_hot boolean, "
    "shard int",
    ("shard",),
)
HEAT_ALERTS_LAYOUT = TableLayout(
    "message_id bigint, sensor string, publish_time timestamp, temp double, change string, "
    "alert_no bigint, batch string",
    ("batch",),
)
_ORDER_COLUMNS = ("publish_time", "tie_breaker", "message_id")
_LAST_CHANGE_DDL = (
    "sensor string, publish_time timestamp, tie_breaker bigint, message_id bigint, hot boolean, "
    "alert_no bigint"
)
SILENCES_LAYOUT = TableLayout(
    "sensor string, last_heard timestamp, resumed_at timestamp, silent_ms bigint, batch string",
    ("batch",),
)
# Partition value for ongoing silences. This is the only partition that is ever rewritten.
_STILL_OPEN = "open"


def start_latest_readings(
    deliveries: DataFrame,
    run: StreamRun,
    table: str,
    max_lead_seconds: int = DAY,
    shards: int = 4,
) -> list[StreamingQuery]:
    """Upsert each sensor's latest reading by event time.

    A reading timestamped more than ``max_lead_seconds`` after its publish time is ignored, since it
    would mask all valid readings until that timestamp. Each batch rewrites the shards of the
    sensors it contains, so use more ``shards`` for a fleet that reports infrequently. The shard
    count must stay fixed for the lifetime of the table.
    """
    latest_struct = F.max(struct("timestamp", "message_id", *VALUE_COLUMNS))
    latest_readings = (
        decode_readings(deliveries)
        .filter(
            micros_between("publish_time", "timestamp") <= max_lead_seconds * MICROS
        )
        .groupBy("sensor")
        .agg(latest_struct.alias("newest"))
        .select("sensor", "newest.*")
        .withColumns({"is_hot": is_hot(), "shard": pmod(F.hash("sensor"), lit(shards))})
    )
    return [
        run.upsert("latest", latest_readings, table, LATEST_READINGS_LAYOUT, ["sensor"])
    ]


def start_heat_alerts(
    deliveries: DataFrame,
    run: StreamRun,
    table: str,
    raise_above: float = HOT_THRESHOLD,
    clear_at: float = ALERT_CLEAR_THRESHOLD,
) -> list[StreamingQuery]:
    """Append a row whenever a sensor's alert is ``raised`` or ``cleared``.

    Readings between the two thresholds leave the alert state unchanged and are filtered out. Each
    remaining reading determines the state on its own, so changes are detected by comparing it with
    the previous one, without scanning all of a sensor's messages in a single task.

    Ties on publish time are broken by message ID, or by event time if IDs are unordered. Late
    messages published before their sensor's last state change are ignored.
    """
    alerts = Table(deliveries.sparkSession, table, HEAT_ALERTS_LAYOUT).create()
    state = CheckpointedState(run, _LAST_CHANGE_DDL)

    def process_batch(batch: MicroBatch) -> None:
        prev_state = state.before(batch)
        with cached(batch.rows.distinct()) as candidates:
            series = Series.by_volume(candidates, "sensor", *_ORDER_COLUMNS)
            detected = _detect_alert_changes(candidates, prev_state, series)
            with cached(detected, fill=True), cached(
                _assign_alert_numbers(detected, series)
            ) as changes:
                batch.append_once(alerts, changes)
                last_change = F.max(struct(*prev_state.columns[1:])).alias("last")
                new_state = (
                    prev_state.union(changes.select(*prev_state.columns))
                    .groupBy("sensor")
                    .agg(last_change)
                )
                state.save(batch, new_state.select("sensor", "last.*"))

    tie_breaker = lit(0) if has_ordered_ids(deliveries) else unix_micros("timestamp")
    candidates = (
        decode_readings(deliveries)
        .withColumn("tie_breaker", tie_breaker.cast("bigint"))
        .select("sensor", *_ORDER_COLUMNS, "temp", is_hot(raise_above).alias("hot"))
        .filter(col("hot") | (col("temp") <= clear_at))
    )
    return [run.each_batch("alerts", candidates, process_batch)]


def _detect_alert_changes(
    candidates: DataFrame, last_changes: DataFrame, series: Series
) -> DataFrame:
    """Return the alert state changes in a batch, given each sensor's last change before it."""
    sort_key = struct(*series.order)
    last_change = struct(sort_key.alias("position"), "hot", "alert_no").alias("last")
    joined = lookup(
        candidates, last_changes.select("sensor", last_change), "sensor", how="left"
    )
    new_readings = joined.filter(isnull("last") | (sort_key > col("last.position")))
    was_hot = coalesce("previous.hot", "last.hot", lit(False))
    return series.with_previous(new_readings, "hot").filter(col("hot") != was_hot)


def _assign_alert_numbers(changes: DataFrame, series: Series) -> DataFrame:
    with_raised_count = series.with_running_sum(
        changes, "raised", col("hot").cast("bigint")
    )
    return with_raised_count.withColumns(
        {
            "change": when(col("hot"), "raised").otherwise("cleared"),
            "alert_no": zeroifnull("last.alert_no") + col("raised"),
        }
    )


def start_silence_alerts(
    deliveries: DataFrame,
    run: StreamRun,
    table: str,
    max_gap_seconds: int = 30 * MINUTE,
) -> list[StreamingQuery]:
    """Maintain a table of silences: gaps longer than ``max_gap_seconds`` in a sensor's messages.

    A silence is recorded with a null ``resumed_at`` as soon as other sensors' publish times show
    that the timeout has passed, and is closed when the sensor reports again. Wall-clock time is
    not used.
    """
    silences = Table(deliveries.sparkSession, table, SILENCES_LAYOUT).create()
    state = CheckpointedState(run, "sensor string, last_heard timestamp")

    def process_batch(batch: MicroBatch) -> None:
        # A silence cannot fit within a period of max_gap_seconds, so only the first and last
        # publish times of each period are needed.
        spans = (
            batch.rows.groupBy("sensor", period_number("publish_time", max_gap_seconds))
            .agg(
                F.min("publish_time").alias("heard"),
                F.max("publish_time").alias("last_heard"),
            )
            .select("sensor", "last_heard", "heard")
            .union(state.before(batch).withColumn("heard", col("last_heard")))
        )
        partition = when(isnull("resumed_at"), _STILL_OPEN).otherwise(batch.tag)
        with cached(spans), cached(
            _detect_silences(spans, max_gap_seconds)
        ) as detected:
            silences.replace_partitions(detected.withColumn("batch", partition))
            if detected.filter(isnull("resumed_at")).isEmpty():
                silences.clear_partitions_of(
                    silences.read().filter(col("batch") == _STILL_OPEN)
                )
            state.save(
                batch,
                spans.groupBy("sensor").agg(F.max("last_heard").alias("last_heard")),
            )

    sensor_activity = decode_readings(deliveries).select("sensor", "publish_time")
    return [run.each_batch("silences", sensor_activity, process_batch)]


def _detect_silences(spans: DataFrame, max_gap_seconds: int) -> DataFrame:
    max_publish_time = timestamp_micros(
        lit(spans.agg(F.max(unix_micros("last_heard"))).first()[0] or 0)
    )
    sensor_window = Window.partitionBy("sensor").orderBy("heard", "last_heard")
    gap_end = coalesce("resumed_at", max_publish_time)
    return (
        spans.select(
            "sensor",
            F.max("last_heard").over(sensor_window).alias("last_heard"),
            lead("heard").over(sensor_window).alias("resumed_at"),
        )
        .filter(micros_between("last_heard", gap_end) > max_gap_seconds * MICROS)
        .withColumn("silent_ms", millis_between("last_heard", gap_end))
    )
