"""Run the streaming jobs against a replay of the recorded topic."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros

from gaugeworks.functions.times import HOUR, MICROS, MINUTE
from gaugeworks.models.outliers import GAUSSIAN_MODELS, fit_gaussian_models
from gaugeworks.schemas import VALUE_COLUMNS
from gaugeworks.scratch import Workspace, materialize
from gaugeworks.sources.avro import read_avro
from gaugeworks.sources.datasets import MESSAGES, READINGS, ROSTER
from gaugeworks.sources.tables import Table
from gaugeworks.streaming import (
    intake,
    reading_windows,
    sensor_state,
    sites,
    topic_health,
)
from gaugeworks.streaming.monitor import Monitor
from gaugeworks.streaming.replay import Replay, get_period_batch_boundaries
from gaugeworks.streaming.scoring import start_outlier_scores
from gaugeworks.streaming.sessions import MotionSessions

MONITOR_STOPPED_AT = datetime(2025, 3, 31, 12, 0, 30, tzinfo=UTC)
CLOCK_PAUSE_TIMES = (MONITOR_STOPPED_AT, datetime(2025, 4, 1, 13, 15, tzinfo=UTC))


def monitor_telemetry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the temperature monitor and return the union of its hot and window tables."""
    workspace = Workspace(spark)
    monitor = Monitor(
        workspace.table("hot"), workspace.table("windows"), workspace.table("rejects")
    )
    Replay(workspace, monitor.start).play(MESSAGES.read(spark, data_dir))
    return _union_monitor_tables(workspace, monitor, *VALUE_COLUMNS)


def monitor_restart_after_stop(
    spark: SparkSession, data_dir: str, stop_time: datetime = MONITOR_STOPPED_AT
) -> DataFrame:
    """Stop the monitor mid-window, restart it twice, and return its hot and window tables."""
    workspace = Workspace(spark)
    monitor = Monitor(
        workspace.table("hot"), workspace.table("windows"), workspace.table("rejects")
    )
    replay = Replay(workspace, monitor.start)
    replay.play(
        MESSAGES.read(spark, data_dir), cuts=[int(stop_time.timestamp() * MICROS)]
    )
    replay.run_job(final=True)
    return _union_monitor_tables(workspace, monitor, "temp")


def monitor_quiet_topic(
    spark: SparkSession,
    data_dir: str,
    pause_times: Sequence[datetime] = CLOCK_PAUSE_TIMES,
) -> DataFrame:
    """Snapshot the monitor's window table at each clock pause and after the topic goes idle."""
    workspace = Workspace(spark)
    deliveries = MESSAGES.read(spark, data_dir)
    monitor = Monitor(
        workspace.table("hot"), workspace.table("windows"), workspace.table("rejects")
    )
    pause_micros = [int(pause_time.timestamp() * MICROS) for pause_time in pause_times]
    last_publish_micros = (
        deliveries.agg(F.max(unix_micros("publish_time"))).first()[0] or 0
    )
    pause_micros.append(max([*pause_micros, last_publish_micros]) + 5 * MINUTE * MICROS)
    snapshots = [
        materialize(workspace.read(monitor.window_table).withColumn("halt", lit(pause)))
        for pause in Replay(workspace, monitor.start).play_with_halts(
            deliveries, pause_micros
        )
    ]
    return reduce(DataFrame.union, snapshots).select(
        "halt", "timestamp", "avg", "count"
    )


def processing_time_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid message with its processing timestamp."""
    workspace = Workspace(spark)
    table = workspace.table("stamped")
    Replay(workspace, partial(intake.start_stamping, table=table)).feed(
        MESSAGES.stream(spark, data_dir)
    )
    return workspace.read(table)


def messages_to_avro_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic as Avro with 32-bit measures, and return the archive."""
    workspace = Workspace(spark)
    archive_path = workspace.path("archive")
    job = partial(
        intake.start_avro_archive,
        target=archive_path,
        quarantine_table=workspace.table("rejects"),
    )
    Replay(workspace, job).feed(MESSAGES.stream(spark, data_dir))
    return read_avro(spark, archive_path)


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated readings with their total delivery counts."""
    workspace = Workspace(spark)
    readings_table = workspace.table("readings")
    duplicates_table = workspace.table("later_copies")
    job = partial(
        intake.start_deduplication, table=readings_table, copies_table=duplicates_table
    )
    Replay(workspace, job).play(MESSAGES.read(spark, data_dir))
    return intake.with_total_delivery_counts(
        workspace.read(readings_table), workspace.read(duplicates_table)
    )


def stream_event_time_windows(
    spark: SparkSession, data_dir: str, window_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Return event-time windows, updated to include all late messages."""
    job = partial(
        reading_windows.start_corrected_windows, window_seconds=window_seconds
    )
    return _replay_into_table(Workspace(spark), data_dir, job).drop("month")


def stream_windows_drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute event-time windows with no grace period; late rows go to a side table."""
    workspace = Workspace(spark)
    job = partial(
        reading_windows.start_punctual_windows, late_table=workspace.table("late")
    )
    return _replay_into_table(workspace, data_dir, job).drop("month")


def stream_watermark_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute windows closed by the event-time watermark, using 12-hour batches."""
    workspace = Workspace(spark)
    deliveries = MESSAGES.read(spark, data_dir)
    table = workspace.table("windows")
    ahead_table = workspace.table("ahead")
    job = partial(
        reading_windows.start_watermarked_windows, table=table, ahead_table=ahead_table
    )
    Replay(workspace, job).play(
        deliveries, get_period_batch_boundaries(deliveries, 12 * HOUR)
    )
    return workspace.read(table)


def stream_sliding_site_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's average temperature over a 15-minute sliding window."""
    job = partial(sites.start_site_averages, roster=ROSTER.read(spark, data_dir))
    return _replay_into_table(Workspace(spark), data_dir, job)


def stream_heat_smoke_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which a site reported smoke shortly after a high temperature."""
    job = partial(sites.start_fire_warnings, roster=ROSTER.read(spark, data_dir))
    return _replay_into_table(Workspace(spark), data_dir, job)


def stream_latest_sensor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each sensor."""
    job = sensor_state.start_latest_readings
    return _replay_into_table(Workspace(spark), data_dir, job).drop("shard")


def stream_heat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an event for each time a sensor's heat alert is raised or cleared."""
    job = sensor_state.start_heat_alerts
    return _replay_into_table(Workspace(spark), data_dir, job).drop("batch")


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for sensors that published nothing for more than 30 minutes."""
    job = sensor_state.start_silence_alerts
    return _replay_into_table(Workspace(spark), data_dir, job).drop("batch")


def stream_motion_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the room occupancy sessions for each sensor."""
    workspace = Workspace(spark)
    sessions = MotionSessions(workspace.table("motions"), workspace.table("sessions"))
    Replay(workspace, sessions.start).play(MESSAGES.read(spark, data_dir))
    return sessions.read(spark)


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, redeliveries and rejects per minute, including minutes with no traffic."""
    traffic = _replay_into_table(
        Workspace(spark), data_dir, topic_health.start_traffic_counts
    )
    return topic_health.fill_missing_minutes(traffic)


def stream_chatty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensors with excessive message volume in each hour."""
    return _replay_into_table(
        Workspace(spark), data_dir, topic_health.start_chatty_sensors
    )


def stream_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Gaussian model per sensor on archived readings and use it to score live messages."""
    workspace = Workspace(spark)
    model_table = workspace.table("models")
    scores_table = workspace.table("scores")
    Table(spark, model_table, GAUSSIAN_MODELS).replace(
        fit_gaussian_models(READINGS.read(spark, data_dir))
    )
    job = partial(start_outlier_scores, model_table=model_table, table=scores_table)
    Replay(workspace, job).feed(MESSAGES.stream(spark, data_dir))
    return workspace.read(scores_table).select(
        "message_id", "sensor", "timestamp", "score", "is_outlier"
    )


def _replay_into_table(
    workspace: Workspace, data_dir: str, start_job: Callable
) -> DataFrame:
    table = workspace.table("result")
    Replay(workspace, partial(start_job, table=table)).play(
        MESSAGES.read(workspace.spark, data_dir)
    )
    return workspace.read(table)


def _union_monitor_tables(
    workspace: Workspace, monitor: Monitor, *hot_columns: str
) -> DataFrame:
    hot_readings = workspace.read(monitor.hot_table).select(
        lit("hot").alias("target"), "sensor", "timestamp", *hot_columns
    )
    windows = workspace.read(monitor.window_table).withColumn("target", lit("window"))
    return hot_readings.unionByName(windows, allowMissingColumns=True)
