"""Reports on sensor publish lag, out-of-order messages and schema drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    inline,
    is_valid_utf8,
    lit,
    struct,
    unix_millis,
    when,
)

from gaugeworks.functions import json_values as J
from gaugeworks.functions.binding import let
from gaugeworks.functions.times import (
    MICROS,
    MINUTE,
    micros_between,
    period_start,
    utc_day,
)
from gaugeworks.operators.frames import repartition_small_scan
from gaugeworks.operators.messages import decode_readings, is_canonical_message
from gaugeworks.operators.order_statistics import order_statistics, percentile_position
from gaugeworks.operators.ordered import Series
from gaugeworks.schemas import FLAGS, MEASURES
from gaugeworks.scratch import materialize

# Expected JSON type of each message key.
EXPECTED_TYPES = {
    "sensor": "string",
    "timestamp": "number",
    **dict.fromkeys(MEASURES, "number"),
    **dict.fromkeys(FLAGS, "boolean"),
}


def compute_publish_lag(deliveries: DataFrame) -> DataFrame:
    """Compute exact publish lag percentiles and the out-of-order message count per sensor.

    Lag is publish time minus event time; a negative lag means the sensor's clock is ahead. A
    message is out of order if the sensor had already published one with a later event time.
    """
    messages = materialize(
        decode_readings(repartition_small_scan(deliveries))
        .select("sensor", "publish_time", "message_id", "timestamp")
        .distinct()
    )
    lags = order_statistics(
        messages.withColumn(
            "lag", unix_millis("publish_time") - unix_millis("timestamp")
        ),
        ["sensor"],
        "lag",
        {
            "min_lag_ms": lit(1),
            "median_lag_ms": percentile_position(50),
            "p95_lag_ms": percentile_position(95),
            "max_lag_ms": col("n"),
        },
        bands_per_octave=8,
    )
    out_of_order = (
        Series.by_volume(messages, "sensor", "publish_time", "message_id")
        .with_running_max(messages, "latest", col("timestamp"))
        .groupBy("sensor")
        .agg(count_if(col("timestamp") < col("latest")).alias("out_of_order"))
    )
    return (
        lags.drop("distinct_values")
        .withColumnRenamed("n", "messages")
        .join(out_of_order, "sensor")
    )


def compute_late_rate_by_wait(
    deliveries: DataFrame,
    grace_periods_seconds: Sequence[int],
    window_seconds: int = MINUTE,
) -> DataFrame:
    """Compute the count and fraction of late deliveries per UTC day for each grace period.

    Windows use event time. A delivery is late if it is published at or after the end of its window
    plus the grace period.
    """
    since_start = micros_between(
        period_start("timestamp", window_seconds), "publish_time"
    )
    late_counts = (
        struct(
            lit(grace).alias("wait_seconds"),
            count_if(col("since_start") >= (window_seconds + grace) * MICROS).alias(
                "late"
            ),
        )
        for grace in grace_periods_seconds
    )
    return (
        decode_readings(repartition_small_scan(deliveries))
        .withColumn("since_start", since_start)
        .groupBy(utc_day("publish_time").alias("day"))
        .agg(array(*late_counts).alias("tallies"), count("*").alias("deliveries"))
        .select("day", inline("tallies"), "deliveries")
        .withColumn("late_share", col("late") / col("deliveries"))
    )


def profile_schema_drift(deliveries: DataFrame) -> DataFrame:
    """Profile top-level keys and their JSON types per UTC day, including invalid messages."""
    text = col("payload").cast("string")
    is_canonical = is_canonical_message(text)
    # Canonical messages all have the expected fields, so expand those only after aggregating.
    fields = when(~is_canonical, let(J.parse_object(text), J.member_types))
    schema_counts = (
        repartition_small_scan(deliveries)
        .filter(is_valid_utf8(text))
        .select(
            "message_id",
            "publish_time",
            is_canonical.alias("usual"),
            fields.alias("members"),
        )
        .distinct()
        .groupBy(utc_day("publish_time").alias("day"), "usual", "members")
        .agg(*_occurrence_aggregates(lit(1), "publish_time", "publish_time"))
    )
    expected = array(
        *(
            _key_type_struct(lit(key), lit(json_type))
            for key, json_type in EXPECTED_TYPES.items()
        )
    )
    is_expected = array_contains(
        expected, _key_type_struct(col("key_name"), col("json_type"))
    )
    return (
        schema_counts.select(
            "*", inline(when(col("usual"), expected).otherwise(col("members")))
        )
        .groupBy("day", "key_name", "json_type")
        .agg(*_occurrence_aggregates(col("messages"), "first_seen", "last_seen"))
        .withColumn("expected", is_expected)
    )


def _key_type_struct(key: Column, json_type: Column) -> Column:
    return struct(key.alias("key_name"), json_type.alias("json_type"))


def _occurrence_aggregates(
    message_count: Column, first_col: str, last_col: str
) -> tuple[Column, Column, Column]:
    return (
        F.sum(message_count).alias("messages"),
        F.min(first_col).alias("first_seen"),
        F.max(last_col).alias("last_seen"),
    )
