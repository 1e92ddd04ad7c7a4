"""Batch jobs that rebuild and maintain tables from the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when

from gaugeworks.analytics.summaries import build_labeled_windows
from gaugeworks.functions.measures import HOT_THRESHOLD
from gaugeworks.functions.times import DAY, HOUR, MINUTE, period_start, utc_day
from gaugeworks.jobs import window_tables
from gaugeworks.jobs.archive import compact_archive, store_readings
from gaugeworks.jobs.backfill import publish_readings
from gaugeworks.jobs.erasure import SensorErasure
from gaugeworks.jobs.quarantine import Quarantine
from gaugeworks.jobs.retention import ArchiveRetention
from gaugeworks.operators.messages import decode_readings
from gaugeworks.schemas import MESSAGE_SCHEMA
from gaugeworks.scratch import Workspace
from gaugeworks.sources.datasets import MESSAGES, READINGS, ROSTER
from gaugeworks.sources.topics import JsonLinesTopic


def batch_hot_readings(
    spark: SparkSession, data_dir: str, threshold: float = HOT_THRESHOLD
) -> DataFrame:
    """Rebuild the hot readings table from the archive and return it."""
    workspace = Workspace(spark)
    table = workspace.table("hot")
    window_tables.rebuild_hot_table(READINGS.read(spark, data_dir), table, threshold)
    return workspace.read(table)


def batch_minute_avg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature and reading count per minute across all sensors."""
    return build_labeled_windows(READINGS.read(spark, data_dir))


def window_rollup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the minute table and derive 15-minute, hourly and daily rollups from it alone."""
    workspace = Workspace(spark)
    table = workspace.table("minutes")
    window_tables.store_minutes(READINGS.read(spark, data_dir), table)
    return window_tables.roll_up(workspace.read(table), [15 * MINUTE, HOUR, DAY])


def merge_messages_into_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day's messages into the minute table and return each row with its merge action."""
    workspace = Workspace(spark)
    archive_df = READINGS.read(spark, data_dir)
    table = workspace.table("minutes")
    window_tables.store_minutes(archive_df, table)
    window_tables.merge_messages(MESSAGES.read(spark, data_dir), archive_df, table)
    added_count = col("added")
    action = when(added_count == 0, "kept").when(
        added_count == col("count"), "inserted"
    )
    return workspace.read(table).select(
        "timestamp",
        "avg",
        "count",
        added_count,
        action.otherwise("updated").alias("action"),
    )


def compact_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive by day, dropping exact duplicates, and return a per-day manifest."""
    workspace = Workspace(spark)
    quarantine = Quarantine(workspace.table("undated"))
    return compact_archive(
        READINGS.read(spark, data_dir), workspace.table("archive"), quarantine
    )


def roll_archive_with_retention(
    spark: SparkSession, data_dir: str, retention_days: int = 3
) -> DataFrame:
    """Run nightly retention for each day of messages and return daily sensor metrics by tier."""
    workspace = Workspace(spark)
    readings_df = READINGS.read(spark, data_dir)
    messages_df = MESSAGES.read(spark, data_dir)
    retention_job = ArchiveRetention(
        *map(workspace.table, ["archive", "summary", "rejects"]), retention_days
    )
    reason = when(isnull("sensor"), "no sensor").when(isnull("ts"), "no time")
    incomplete_df = readings_df.withColumn("reason", reason).dropna(subset="reason")
    Quarantine(workspace.table("incomplete")).keep(incomplete_df)
    store_readings(
        readings_df.dropna(subset=["sensor", "ts"]), retention_job.archive_table
    )
    for (day,) in sorted(
        messages_df.select(utc_day("publish_time")).distinct().collect()
    ):
        retention_job.run(messages_df, day)
    metric_cols = ("readings", "temps", "avg_temp", "min_temp", "max_temp")
    return retention_job.read(spark).select("sensor", "day", "tier", *metric_cols)


def purge_unlisted_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete data for sensors missing from the roster and return the resulting per-minute metrics."""
    workspace = Workspace(spark)
    readings_df = READINGS.read(spark, data_dir)
    archive_table, hot_table, window_table = map(
        workspace.table, ["archive", "hot", "windows"]
    )
    store_readings(readings_df, archive_table)
    window_tables.rebuild_hot_table(readings_df, hot_table)
    window_tables.rebuild_window_table(readings_df, window_table)
    SensorErasure(archive_table, hot_table, window_table).erase_unlisted(
        ROSTER.read(spark, data_dir)
    )

    def count_per_minute(df: DataFrame, time_col: str, count_col: str) -> DataFrame:
        grouped = df.dropna(subset=time_col).groupBy(
            period_start(time_col, MINUTE).alias("timestamp")
        )
        return grouped.agg(count("*").alias(count_col))

    metrics_df = (
        count_per_minute(readings_df, "ts", "original")
        .join(
            count_per_minute(workspace.read(archive_table), "ts", "archive_rows"),
            "timestamp",
            "left",
        )
        .join(
            count_per_minute(workspace.read(hot_table), "timestamp", "hot_rows"),
            "timestamp",
            "left",
        )
        .join(workspace.read(window_table), "timestamp", "left")
        .fillna(0, ["archive_rows", "hot_rows", "count"])
    )
    erased_count = (col("original") - col("archive_rows")).alias("erased")
    return metrics_df.select(
        "timestamp", erased_count, "archive_rows", "hot_rows", "avg", "count"
    )


def republish_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive's complete readings to a topic and return the parsed messages."""
    workspace = Workspace(spark)
    topic = JsonLinesTopic(spark, workspace.path("topic"))
    publish_readings(
        READINGS.read(spark, data_dir), topic, Quarantine(workspace.table("incomplete"))
    )
    return decode_readings(topic.read(), strict=True).select(*MESSAGE_SCHEMA.names)
