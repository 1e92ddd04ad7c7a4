"""Enrich and compare readings with data from other sensors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, expr, isnotnull, rint, when

from gaugeworks.functions.measures import (
    avg_and_count,
    is_finite,
    is_hot,
    merged_avg_and_count,
)
from gaugeworks.functions.times import MINUTE, millis_between, period_start, utc_day
from gaugeworks.operators.joins import skew_aware_join, lookup
from gaugeworks.operators.order_statistics import order_statistics
from gaugeworks.operators.ordered import Series
from gaugeworks.operators.roster import with_known_site
from gaugeworks.scratch import materialize

# Each minute's distinct temperatures are split into 0.01-degree buckets for ranking.
_BUCKETS_PER_DEGREE = 100


def enrich_hot_readings(readings: DataFrame) -> DataFrame:
    """Return each hot reading with its one-minute window's mean, count and temperature rank."""
    valid = readings.filter(isnotnull("ts") & is_finite("temp")).select(
        "sensor", "ts", "temp", period_start("ts", MINUTE).alias("window_start")
    )
    # Per minute, aggregate to one row per hot temperature plus one row for all other readings.
    negated_temp = when(is_hot(), -col("temp")).alias("coolness")
    temp_stats = materialize(
        valid.groupBy("window_start", negated_temp).agg(*avg_and_count())
    )
    window_stats = temp_stats.groupBy("window_start").agg(*merged_avg_and_count())
    window_stats = window_stats.toDF("window_start", "window_avg", "window_count")

    by_temp = Series(
        ["window_start"], ["coolness"], rint(col("coolness") * _BUCKETS_PER_DEGREE)
    )
    ranks = by_temp.with_running_sum(
        temp_stats.dropna(subset="coolness"), "as_hot", col("count")
    )
    ranks = ranks.select(
        "window_start",
        (-col("coolness")).alias("temp"),
        (col("as_hot") - col("count") + 1).alias("heat_rank"),
    )
    ranks_with_stats = lookup(ranks, window_stats, "window_start")
    return skew_aware_join(
        valid.filter(is_hot()), ranks_with_stats, "window_start", "temp"
    ).select(*valid.columns, "window_avg", "window_count", "heat_rank")


def join_latest_site_motion(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Join each hot reading to the latest motion event at its site, at or before its timestamp.

    This as-of join is implemented as a running maximum over one series of motion events and hot
    readings.
    """
    hot_temp = when(is_finite("temp") & is_hot(), col("temp"))
    events = (
        readings.filter(isnotnull("ts") & (col("motion") | hot_temp.isNotNull()))
        .groupBy("sensor", "ts")
        .agg(F.max(hot_temp).alias("temp"), bool_or("motion").alias("motion"))
    )
    with_motion = Series.over_time("site", "ts").with_running_max(
        with_known_site(events, roster),
        "last_motion_ts",
        when(col("motion"), col("ts")),
    )
    idle_ms = millis_between("last_motion_ts", "ts").alias("idle_ms")
    hot_readings = with_motion.filter(isnotnull("temp"))
    return hot_readings.select(
        "sensor", "ts", "site", "temp", "last_motion_ts", idle_ms
    )


def compute_peer_drift(
    readings: DataFrame, roster: DataFrame, tolerance: float = 3.0
) -> DataFrame:
    """Compare each sensor's daily mean temperature with the median of its peers at the same site.

    Sensors with fewer than two peers are excluded. No self-join is needed: every leave-one-out
    median can be derived from the same three middle values of the site's sorted means.
    """
    daily_means = (
        readings.filter(isnotnull("ts") & is_finite("temp"))
        .groupBy("sensor", utc_day("ts").alias("day"))
        .agg(avg("temp").alias("sensor_avg"))
    )
    # Materialize because recomputing a floating-point mean can change its last digit.
    means = materialize(with_known_site(daily_means, roster))
    middle_values = order_statistics(
        means,
        ["site", "day"],
        "sensor_avg",
        {
            "low": expr("n div 2"),
            "after_low": expr("n div 2 + 1"),
            "high": expr("(n + 1) div 2"),
            "after_high": expr("(n + 1) div 2 + 1"),
        },
    )
    median = (
        _leave_one_out_value("low", "after_low")
        + _leave_one_out_value("high", "after_high")
    ) / 2
    return skew_aware_join(means, middle_values.filter("n > 2"), "site", "day").select(
        "sensor",
        "day",
        "site",
        "sensor_avg",
        (col("n") - 1).alias("peers"),
        median.alias("peer_median"),
        (F.abs(col("sensor_avg") - median) > tolerance).alias("drifting"),
    )


def _leave_one_out_value(value_col: str, next_col: str) -> Column:
    """Return the value at the rank of ``value_col`` after excluding the sensor's own mean."""
    return when(col("sensor_avg") > col(value_col), col(value_col)).otherwise(
        col(next_col)
    )
