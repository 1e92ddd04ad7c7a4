"""Models fitted to the archived readings."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.models.calibration import fit_linear_regressions
from gaugeworks.models.change_points import find_change_points, compute_hourly_levels
from gaugeworks.models.climate import cluster_profiles, compute_daily_profiles
from gaugeworks.models.forecast import forecast_next_hour, compute_hourly_means
from gaugeworks.models.motion import predict_motion
from gaugeworks.schemas import MEASURES
from gaugeworks.sources.datasets import READINGS

# Readings at or after this timestamp are excluded from training and used for prediction.
HOLDOUT_START = datetime(2025, 3, 29, tzinfo=UTC)


def smoke_calibration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of smoke on carbon monoxide for each sensor."""
    return fit_linear_regressions(READINGS.read(spark, data_dir))


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the daily sensor profiles into four room climate types."""
    return cluster_profiles(compute_daily_profiles(READINGS.read(spark, data_dir)))


def temp_forecast_next_hour(
    spark: SparkSession, data_dir: str, train_before: datetime = HOLDOUT_START
) -> DataFrame:
    """Return one-hour-ahead temperature forecasts and actual values for the holdout period."""
    return forecast_next_hour(
        compute_hourly_means(READINGS.read(spark, data_dir)), train_before
    )


def motion_classifier(
    spark: SparkSession, data_dir: str, train_before: datetime = HOLDOUT_START
) -> DataFrame:
    """Return the predicted motion probability and actual label for the holdout readings."""
    return predict_motion(READINGS.read(spark, data_dir), train_before)


def sensor_change_points(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Detect the hours with a persistent level or trend shift in any of a sensor's measures."""
    return find_change_points(
        compute_hourly_levels(READINGS.read(spark, data_dir), measures), measures
    )
