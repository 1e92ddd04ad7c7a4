"""Streaming jobs that monitor topic health rather than room conditions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.functions.times import MINUTE
from gaugeworks.operators.messages import VALID, validate_messages, decode_readings
from gaugeworks.sources.tables import TableLayout
from gaugeworks.streaming.runtime import StreamRun, use_rocksdb_state_store

TRAFFIC_LAYOUT = TableLayout(
    "minute_start timestamp, deliveries bigint, messages bigint, invalid bigint, "
    "payload_bytes bigint"
)
CHATTY_SENSORS_LAYOUT = TableLayout(
    "hour_start timestamp, sensor string, estimated_count bigint, hour_total bigint"
)

# The error of a frequent-items sketch with k counters is at most 3.5 / k of the total count.
_SKETCH_ERROR_FACTOR = 3.5


def start_traffic_counts(
    deliveries: DataFrame, run: StreamRun, table: str
) -> list[StreamingQuery]:
    """Append per-minute delivery counts and deduplicated message, invalid and byte counts."""
    per_message = (
        validate_messages(run.clocked(deliveries))
        .groupBy(window("publish_time", "1 minute"), "message_id")
        .agg(
            count("*").alias("deliveries"),
            bool_or(col("verdict") != VALID).alias("is_invalid"),
            F.max(octet_length("payload")).alias("bytes"),
        )
    )
    per_minute = per_message.groupBy("window").agg(
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("messages"),
        count_if("is_invalid").alias("invalid"),
        F.sum("bytes").alias("payload_bytes"),
    )
    traffic = per_minute.withColumn("minute_start", col("window.start"))
    with use_rocksdb_state_store(deliveries.sparkSession):
        return [run.append("traffic", traffic, table, TRAFFIC_LAYOUT)]


def fill_missing_minutes(traffic: DataFrame) -> DataFrame:
    """Fill gaps in the stored traffic counts with a row of zeros for each missing minute."""
    epoch_seconds = unix_seconds("minute_start")
    min_epoch, max_epoch = traffic.agg(
        F.min(epoch_seconds), F.max(epoch_seconds)
    ).first()
    if min_epoch is None:
        return traffic
    epoch_range = traffic.sparkSession.range(min_epoch, max_epoch + 1, MINUTE)
    minutes = epoch_range.select(timestamp_seconds("id").alias("minute_start"))
    return minutes.join(traffic, "minute_start", "left").fillna(0)


def start_chatty_sensors(
    deliveries: DataFrame,
    run: StreamRun,
    table: str,
    share: float = 0.05,
    tolerance: float = 0.01,
) -> list[StreamingQuery]:
    """Append heavy hitters: sensors that sent at least ``share`` of an hour's valid deliveries.

    State is one fixed-size sketch per hourly window, regardless of sensor cardinality. Every sensor
    at or above ``share`` is reported, none below ``share - tolerance`` is reported, and the count
    error is less than ``tolerance`` times the hourly total.
    """
    num_counters = math.ceil(_SKETCH_ERROR_FACTOR / (tolerance / 2))
    num_candidates = math.ceil(1 / (share - tolerance))
    top_k = call_function(
        "approx_top_k", "sensor", lit(num_candidates), lit(num_counters)
    )
    heavy_hitters = (
        decode_readings(run.clocked(deliveries))
        .groupBy(window("publish_time", "1 hour"))
        .agg(top_k.alias("busiest"), count("*").alias("hour_total"))
        .select(
            col("window.start").alias("hour_start"),
            inline("busiest").alias("sensor", "estimated_count"),
            "hour_total",
        )
        .filter(col("estimated_count") >= (share - tolerance / 2) * col("hour_total"))
    )
    return [run.append("chatty", heavy_hitters, table, CHATTY_SENSORS_LAYOUT)]
