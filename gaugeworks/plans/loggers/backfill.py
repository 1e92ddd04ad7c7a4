"""Validate the data loggers' CSV history and backfill it into the topic and the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gaugeworks.functions.times import MINUTE, period_start
from gaugeworks.jobs.archive import merge_csv_history, store_readings
from gaugeworks.jobs.backfill import publish_csv
from gaugeworks.jobs.quarantine import Quarantine
from gaugeworks.jobs.reconcile import reconcile
from gaugeworks.operators.csv_lines import (
    validate_lines,
    filter_valid_lines,
    filter_devices,
)
from gaugeworks.operators.frames import repartition_small_scan
from gaugeworks.operators.messages import filter_accepted_messages, validate_messages
from gaugeworks.schemas import MESSAGE_SCHEMA
from gaugeworks.scratch import Workspace
from gaugeworks.session import local_tuning
from gaugeworks.sources.csv_files import extract_file_id, write_csv_files
from gaugeworks.sources.datasets import CSV_LINES, MESSAGES, READINGS, ROSTER
from gaugeworks.sources.topics import JsonLinesTopic
from gaugeworks.streaming.csv_folder import start_csv_watch
from gaugeworks.streaming.monitor import Monitor, backfill_and_monitor
from gaugeworks.streaming.runtime import StreamRun, await_all


def csv_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each CSV line."""
    validated_df = validate_lines(
        repartition_small_scan(CSV_LINES.read(spark, data_dir))
    )
    return validated_df.select("file_id", "line_no", "verdict")


def csv_device_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed readings of devices flagged for replay in the roster."""
    readings_df = filter_valid_lines(
        validate_lines(repartition_small_scan(CSV_LINES.read(spark, data_dir)))
    )
    return filter_devices(readings_df, ROSTER.read(spark, data_dir).filter("replay"))


def backfill_csv_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV files to a topic as JSON and return the parsed messages."""
    workspace = Workspace(spark)
    csv_dir = workspace.path("csv")
    topic = JsonLinesTopic(spark, workspace.path("topic"))
    write_csv_files(CSV_LINES.read(spark, data_dir), csv_dir)
    publish_csv(spark, csv_dir, topic, Quarantine(workspace.table("bad_lines")))
    return filter_accepted_messages(validate_messages(topic.read())).select(
        *MESSAGE_SCHEMA.names
    )


def backfill_then_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the CSV files to a topic, run the monitor on it, and return per-minute metrics."""
    workspace = Workspace(spark)
    csv_dir = workspace.path("csv")
    topic = JsonLinesTopic(spark, workspace.path("topic"))
    monitor = Monitor(
        workspace.table("hot"), workspace.table("windows"), by_reading_time=True
    )
    quarantine = Quarantine(workspace.table("bad_lines"))
    write_csv_files(CSV_LINES.read(spark, data_dir), csv_dir)
    with local_tuning(spark):
        backfill_and_monitor(
            spark, csv_dir, topic, quarantine, monitor, workspace.path("checkpoint")
        )

    minute = period_start("timestamp", MINUTE).alias("timestamp")
    hot_counts_df = (
        workspace.read(monitor.hot_table)
        .groupBy(minute)
        .agg(count("*").alias("hot_count"))
    )
    windows_df = workspace.read(monitor.window_table).select(
        "timestamp", "avg", "count"
    )
    return windows_df.join(hot_counts_df, "timestamp", "left").fillna({"hot_count": 0})


def stream_csv_folder_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream from a directory that receives CSV files in two batches and return the file ledger."""
    workspace = Workspace(spark)
    lines_df = CSV_LINES.read(spark, data_dir)
    csv_dir = workspace.path("csv")
    topic = JsonLinesTopic(spark, workspace.path("topic"))
    stream_run = StreamRun(workspace.path("checkpoint"))
    ledger_table = workspace.table("ledger")
    min_file_id, max_file_id = (
        lines_df.agg(F.min("file_id"), F.max("file_id")).fillna(0).first()
    )
    in_first_batch = col("file_id") <= (min_file_id + max_file_id) // 2
    for batch_filter in (in_first_batch, ~in_first_batch):
        write_csv_files(lines_df.filter(batch_filter), csv_dir)
        with local_tuning(spark):
            await_all(
                start_csv_watch(
                    spark,
                    csv_dir,
                    stream_run,
                    topic,
                    ledger_table,
                    workspace.table("bad_lines"),
                )
            )
    file_id = extract_file_id("file").alias("file_id")
    return workspace.read(ledger_table).select(
        file_id, "published", "rejected", "first_ts", "last_ts"
    )


def merge_backfill_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV history into the archive and return each row with its merge action."""
    workspace = Workspace(spark)
    table = workspace.table("archive")
    store_readings(READINGS.read(spark, data_dir), table)
    merge_csv_history(
        CSV_LINES.read(spark, data_dir), table, Quarantine(workspace.table("bad_lines"))
    )
    return workspace.read(table).drop("day")


def reconcile_csv_with_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store logged readings that were never delivered and return counts per sensor and day."""
    workspace = Workspace(spark)
    report_table = workspace.table("report")
    input_dfs = (
        dataset.read(spark, data_dir) for dataset in (CSV_LINES, READINGS, MESSAGES)
    )
    reconcile(*input_dfs, workspace.table("lost"), report_table)
    return workspace.read(report_table)
