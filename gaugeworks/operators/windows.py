"""Transformations for the temperature monitor's two outputs, shared by batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, window

from gaugeworks.functions.measures import HOT_THRESHOLD, avg_and_count, is_hot
from gaugeworks.functions.times import MINUTE
from gaugeworks.schemas import VALUE_COLUMNS


def filter_hot_readings(
    readings_df: DataFrame, threshold: float = HOT_THRESHOLD
) -> DataFrame:
    """Return readings with ``temp`` strictly above the threshold, in the hot table's column order."""
    return readings_df.filter(is_hot(threshold)).select(
        *VALUE_COLUMNS, "timestamp", "sensor"
    )


def compute_window_averages(
    readings_df: DataFrame,
    time_col: str,
    window_seconds: int = MINUTE,
    *extra_aggs: Column,
    measure: str = "temp",
) -> DataFrame:
    """Compute a measure's ``avg``, ``count`` and extra aggregates per tumbling window, across sensors.

    Windows are epoch-aligned, start-inclusive and end-exclusive. The start is returned as
    ``timestamp``, and empty windows produce no row. Partial aggregation emits one row per window
    per task, so high-volume windows do not cause skew.
    """
    grouped = readings_df.groupBy(window(time_col, f"{window_seconds} seconds"))
    aggregated_df = grouped.agg(*avg_and_count(measure), *extra_aggs)
    return aggregated_df.select(
        col("window.start").alias("timestamp"), *aggregated_df.columns[1:]
    )
