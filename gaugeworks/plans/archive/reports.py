"""Reports on the archived readings."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.analytics import context, profiles, series, summaries
from gaugeworks.scratch import Workspace
from gaugeworks.sources.datasets import READINGS, ROSTER
from gaugeworks.sources.tables import Table


def roster_avg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature and count per sensor and overall.

    Includes sensors with no readings and sensors missing from the roster.
    """
    return summaries.compute_roster_averages(
        READINGS.read(spark, data_dir), ROSTER.read(spark, data_dir)
    )


def sensor_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all measures by sensor and hour."""
    return summaries.summarize_hourly(READINGS.read(spark, data_dir))


def site_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up temperature and hot readings by site and day, with subtotals and a grand total."""
    return summaries.compute_site_day_totals(
        READINGS.read(spark, data_dir), ROSTER.read(spark, data_dir)
    )


def top_hot_sensors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sensors with the most hot readings on each day."""
    return summaries.rank_hottest_sensors(READINGS.read(spark, data_dir))


def hot_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive hot readings into runs with a start, end and peak temperature."""
    return series.hot_spells(_read_temperature_points(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a sensor repeatedly reported an identical temperature."""
    return series.find_stuck_runs(_read_temperature_points(spark, data_dir))


def resample_temp_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's temperatures to five-minute intervals."""
    return series.resample(_read_temperature_points(spark, data_dir))


def time_weighted_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's daily uptime, time spent hot and time-weighted temperature."""
    return series.compute_daily_time_weighted_stats(
        _read_temperature_points(spark, data_dir)
    )


def smoothed_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average of temperature over each sensor's full history."""
    return series.add_exponential_moving_average(
        _read_temperature_points(spark, data_dir)
    )


def rolling_temp_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature spikes relative to each sensor's trailing two-hour window."""
    return series.detect_spikes(_read_temperature_points(spark, data_dir))


def hot_readings_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each hot reading with the average, count and its rank within its one-minute window."""
    return context.enrich_hot_readings(READINGS.read(spark, data_dir))


def hot_reading_last_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time since motion was last detected at the site for each hot reading."""
    return context.join_latest_site_motion(
        READINGS.read(spark, data_dir), ROSTER.read(spark, data_dir)
    )


def site_peer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's daily temperature with the other sensors at the same site."""
    return context.compute_peer_drift(
        READINGS.read(spark, data_dir), ROSTER.read(spark, data_dir)
    )


def reading_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the five measures: missing values, range, spread and exact median."""
    return profiles.profile_measures(READINGS.read(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the five measures for each sensor."""
    return profiles.correlate_measures(READINGS.read(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of each measure across all sensors."""
    return profiles.estimate_daily_quantiles(READINGS.read(spark, data_dir))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly sketches and estimate active and hot sensor counts per hour, day and overall."""
    table = Table(spark, Workspace(spark).table("sketches"), profiles.ACTIVITY_SKETCHES)
    table.replace(profiles.sketch_activity(READINGS.read(spark, data_dir)))
    return profiles.estimate_activity(table.read())


def _read_temperature_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.get_temperature_points(READINGS.read(spark, data_dir))
