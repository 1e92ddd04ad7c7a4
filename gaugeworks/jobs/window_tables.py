"""Batch jobs that build and maintain the hot-readings and minute tables from the archive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)

from gaugeworks.functions.measures import (
    HOT_THRESHOLD,
    avg_and_count,
    is_finite,
    merged_avg_and_count,
)
from gaugeworks.functions.times import DAY, MINUTE, period_start, utc_day, utc_month
from gaugeworks.operators.frames import repartition_small_scan
from gaugeworks.operators.messages import decode_readings
from gaugeworks.operators.pruning import build_time_range_filter
from gaugeworks.operators.windows import filter_hot_readings, compute_window_averages
from gaugeworks.schemas import VALUES_DDL
from gaugeworks.scratch import materialize
from gaugeworks.sources.tables import TableLayout, Table

HOT_TABLE = TableLayout(f"{VALUES_DDL}, timestamp timestamp, sensor string")
DAILY_WINDOWS = TableLayout(
    "timestamp timestamp, avg double, count bigint, day date", ("day",)
)
# added counts the merged messages, and merged_days lists their publish dates.
MINUTE_TABLE = TableLayout(
    "timestamp timestamp, avg double, count bigint, added bigint, merged_days array<date>, "
    "month date",
    ("month",),
)


def rebuild_hot_table(
    archive_df: DataFrame, table: str, threshold: float = HOT_THRESHOLD
) -> None:
    """Overwrite the hot-readings table with the archived readings above the threshold."""
    hot_df = filter_hot_readings(
        archive_df.withColumnRenamed("ts", "timestamp"), threshold
    )
    Table(archive_df.sparkSession, table, HOT_TABLE).replace(hot_df)


def compute_daily_windows(archive_df: DataFrame) -> DataFrame:
    """Compute the monitor's one-minute windows over non-null temperatures and add ``day``."""
    windows_df = compute_window_averages(archive_df.filter(isnotnull("temp")), "ts")
    return windows_df.withColumn("day", utc_day("timestamp")).hint("rebalance", "day")


def rebuild_window_table(archive_df: DataFrame, table: str) -> None:
    """Write ``compute_daily_windows`` output, overwriting the affected day partitions."""
    target = Table(archive_df.sparkSession, table, DAILY_WINDOWS).create()
    target.replace_partitions(compute_daily_windows(archive_df))


def store_minutes(archive_df: DataFrame, table: str) -> None:
    """Write the mean and count of finite temperatures per minute, overwriting affected months."""
    minutes_df = compute_window_averages(
        archive_df.filter(is_finite("temp")), "ts"
    ).withColumns({"added": lit(0), "merged_days": array().cast("array<date>")})
    Table(archive_df.sparkSession, table, MINUTE_TABLE).create().replace_partitions(
        _with_month(minutes_df)
    )


def roll_up(minutes_df: DataFrame, lengths_seconds: Sequence[int]) -> DataFrame:
    """Roll up minute aggregates into epoch-aligned windows of each given length, in one pass."""
    if any(seconds % MINUTE for seconds in lengths_seconds):
        raise ValueError("window lengths must be whole minutes")
    windows = [
        struct(
            lit(seconds).alias("seconds"),
            period_start("timestamp", seconds).alias("start"),
        )
        for seconds in lengths_seconds
    ]
    return (
        minutes_df.select("avg", "count", inline(array(*windows)))
        .groupBy(
            col("seconds").alias("window_seconds"), col("start").alias("timestamp")
        )
        .agg(*merged_avg_and_count(), F.count("*").alias("minutes"))
    )


def merge_messages(deliveries_df: DataFrame, archive_df: DataFrame, table: str) -> None:
    """Merge complete UTC days of messages into the minute table by event time.

    Messages are deduplicated, and skipped if their sensor and timestamp are already archived.
    Each row tracks its merged publish dates, so days can be merged in any order and safely rerun.
    """
    minute_table = Table(deliveries_df.sparkSession, table, MINUTE_TABLE).create()
    readings_df = decode_readings(repartition_small_scan(deliveries_df)).filter(
        is_finite("temp")
    )
    ts = col("timestamp").alias("ts")
    messages_df = readings_df.select(
        "message_id", "publish_time", "sensor", ts, "temp"
    ).distinct()
    updates_df = materialize(
        _aggregate_new_minutes(materialize(messages_df), archive_df)
    )
    for (day,) in sorted(updates_df.select("published").distinct().collect()):
        _merge_day(minute_table, updates_df.filter(col("published") == day), day)


def _aggregate_new_minutes(messages_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    pruned_df = archive_df.filter(build_time_range_filter(messages_df, "ts", DAY))
    archived_keys_df = pruned_df.select("sensor", "ts").distinct()
    publish_date = utc_day("publish_time").alias("published")
    return _with_month(
        messages_df.join(archived_keys_df, ["sensor", "ts"], "left_anti")
        .groupBy(publish_date, period_start("ts", MINUTE).alias("timestamp"))
        .agg(*avg_and_count())
    )


def _merge_day(minute_table: Table, updates_df: DataFrame, day: date) -> None:
    old_values = struct("avg", "count", "added", "merged_days").alias("old")
    existing_df = minute_table.read_partitions_of(updates_df).select(
        "timestamp", old_values
    )
    old_days = coalesce("old.merged_days", array())
    count = col("count") + zeroifnull("old.count")
    total = col("avg") * col("count") + zeroifnull(col("old.avg") * col("old.count"))
    merged_columns = {
        "avg": total / count,
        "count": count,
        "added": col("count") + zeroifnull("old.added"),
        "merged_days": array_append(old_days, day),
    }
    pending_df = updates_df.join(existing_df, "timestamp", "left").filter(
        ~array_contains(old_days, day)
    )
    minute_table.upsert(pending_df.withColumns(merged_columns), ["timestamp"])


def _with_month(minutes_df: DataFrame) -> DataFrame:
    return minutes_df.withColumn("month", utc_month("timestamp"))
