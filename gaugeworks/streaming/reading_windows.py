"""Event-time temperature windows, with three policies for handling late readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.functions.measures import HOT_THRESHOLD, is_hot
from gaugeworks.functions.times import (
    MICROS,
    MINUTE,
    micros_between,
    period_number,
    utc_month,
)
from gaugeworks.operators.messages import decode_readings
from gaugeworks.operators.windows import compute_window_averages
from gaugeworks.schemas import VALUES_DDL
from gaugeworks.sources.tables import TableLayout
from gaugeworks.streaming.runtime import StreamRun, all_or_none

_WINDOW_DDL = "timestamp timestamp, avg double, count bigint"
CORRECTED_WINDOWS_LAYOUT = TableLayout(
    f"{_WINDOW_DDL}, hot_count bigint, month date", ("month",)
)
ON_TIME_WINDOWS_LAYOUT = TableLayout(
    f"{_WINDOW_DDL}, late_count bigint, month date", ("month",)
)
CLOSED_WINDOWS_LAYOUT = TableLayout(_WINDOW_DDL)
LATE_READINGS_LAYOUT = TableLayout(
    f"message_id bigint, publish_time timestamp, sensor string, timestamp timestamp, {VALUES_DDL}"
)


def start_corrected_windows(
    deliveries: DataFrame,
    run: StreamRun,
    table: str,
    window_seconds: int = MINUTE,
    threshold: float = HOT_THRESHOLD,
) -> list[StreamingQuery]:
    """Upsert every window that a batch changes, allowing unbounded lateness.

    The state is one small row per window, so it grows with the time range, not message volume.
    """
    hot_count = count_if(is_hot(threshold)).alias("hot_count")
    readings = decode_readings(deliveries)
    windows = compute_window_averages(readings, "timestamp", window_seconds, hot_count)
    return [_upsert_windows(windows, run, table, CORRECTED_WINDOWS_LAYOUT)]


def start_punctual_windows(
    deliveries: DataFrame,
    run: StreamRun,
    table: str,
    late_table: str,
    window_seconds: int = MINUTE,
) -> list[StreamingQuery]:
    """Aggregate on-time readings; route those published after their window ends to ``late_table``.

    ``avg`` and ``count`` are final once the publish-time watermark has passed the window; only
    ``late_count`` can still increase. Windows that contain only late readings are not stored.
    """
    readings = decode_readings(deliveries)
    event_period = period_number("timestamp", window_seconds)
    is_late = period_number("publish_time", window_seconds) > event_period
    masked_readings = readings.withColumn("temp", when(~is_late, col("temp")))
    late_count = count_if(is_late).alias("late_count")
    windows = compute_window_averages(
        masked_readings, "timestamp", window_seconds, late_count
    )
    with all_or_none() as queries:
        queries.append(
            _upsert_windows(
                windows.filter("count > 0"), run, table, ON_TIME_WINDOWS_LAYOUT
            )
        )
        queries.append(
            run.append(
                "late", readings.filter(is_late), late_table, LATE_READINGS_LAYOUT
            )
        )
    return queries


def start_watermarked_windows(
    deliveries: DataFrame,
    run: StreamRun,
    table: str,
    ahead_table: str,
    window_seconds: int = MINUTE,
    max_lead_seconds: int = 5 * MINUTE,
) -> list[StreamingQuery]:
    """Append each window once, when a reading ``run.wait_seconds`` past its end has been seen.

    Readings for a closed window are dropped. Clock skew on a single sensor could close every window
    early, so readings timestamped more than ``max_lead_seconds`` after their publish time go to
    ``ahead_table`` and do not advance the watermark.
    """
    readings = decode_readings(deliveries)
    is_future_dated = (
        micros_between("publish_time", "timestamp") > max_lead_seconds * MICROS
    )
    watermarked = readings.filter(~is_future_dated).withWatermark(
        "timestamp", f"{run.wait_seconds} seconds"
    )
    windows = compute_window_averages(watermarked, "timestamp", window_seconds)
    future_dated = readings.filter(is_future_dated)
    with all_or_none() as queries:
        queries.append(run.append("windows", windows, table, CLOSED_WINDOWS_LAYOUT))
        queries.append(
            run.append("ahead", future_dated, ahead_table, LATE_READINGS_LAYOUT)
        )
    return queries


def _upsert_windows(
    windows: DataFrame, run: StreamRun, table: str, layout: TableLayout
) -> StreamingQuery:
    with_month = windows.withColumn("month", utc_month("timestamp"))
    return run.upsert("windows", with_month, table, layout, ["timestamp"])
