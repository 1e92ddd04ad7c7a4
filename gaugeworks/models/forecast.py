"""Forecast each sensor's mean temperature one hour ahead.

A single fleet-wide linear model predicts the change from the previous hour. Its features are the
time of day, the sensor's median change at that hour, its most recent change, and the previous
hour's deviation from the rolling median.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, isnotnull, lag, lit, when, zeroifnull

from gaugeworks.functions.measures import is_plausible
from gaugeworks.functions.times import (
    HOUR,
    MICROS,
    hour_of_day,
    micros_between,
    period_start,
)
from gaugeworks.models.features import (
    clip,
    encode_cyclical_hour,
    frame_median,
    linear_score,
)
from gaugeworks.scratch import materialize

# Maximum hourly change in room temperature under normal conditions, in degrees.
_MAX_HOURLY_CHANGE = 1.0
_LOOKBACK_DAYS = 7


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Average the plausible ``temp`` values per ``sensor`` and ``hour_start``."""
    valid_df = readings.filter(
        isnotnull("sensor") & isnotnull("ts") & is_plausible("temp")
    )
    grouped = valid_df.groupBy("sensor", period_start("ts", HOUR).alias("hour_start"))
    return grouped.agg(avg("temp").alias("temp"))


def forecast_next_hour(hourly_df: DataFrame, train_before: datetime) -> DataFrame:
    """Train on hours before ``train_before`` and return one-step-ahead forecasts for the rest."""
    examples = materialize(_build_examples(hourly_df))
    is_training = col("hour_start") < train_before
    training = examples.filter(is_training).select(
        array_to_vector("features").alias("features"),
        (col("actual") - col("previous")).alias("label"),
    )
    predicted = col("previous") + _fit_change_model(training)
    return (
        examples.filter(~is_training)
        .withColumn("predicted", predicted)
        .drop("features")
    )


def _fit_change_model(training: DataFrame) -> Column:
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(min_label or 0.0)
    model = LinearRegression(solver="normal", regParam=0.01).fit(training)
    return linear_score(col("features"), model.coefficients, model.intercept)


def _build_examples(hourly_df: DataFrame) -> DataFrame:
    """Build features for each hour that has data for the preceding hour.

    All window frames end before the current row to prevent target leakage.
    """
    sensor_window = Window.partitionBy("sensor").orderBy("hour_start")
    is_consecutive = (
        micros_between(lag("hour_start").over(sensor_window), "hour_start")
        == HOUR * MICROS
    )
    lagged_df = hourly_df.select(
        "sensor",
        "hour_start",
        when(is_consecutive, lag("temp").over(sensor_window)).alias("previous"),
        col("temp").alias("actual"),
    )
    change = col("actual") - col("previous")
    same_hour_window = Window.partitionBy("sensor", hour_of_day("hour_start")).orderBy(
        "hour_start"
    )
    median_change = frame_median(
        change, same_hour_window.rowsBetween(-_LOOKBACK_DAYS, -1)
    )
    last_change = lag(change).over(sensor_window)
    deviation = col("previous") - frame_median(
        col("actual"), sensor_window.rowsBetween(-3, -1)
    )
    features = array(
        *encode_cyclical_hour(hour_of_day("hour_start"), harmonics=2),
        _clip_change(median_change),
        _clip_change(last_change),
        deviation - _clip_change(deviation),
    )
    return lagged_df.withColumn("features", features).filter(isnotnull("previous"))


def _clip_change(change: Column) -> Column:
    return clip(zeroifnull(change), -_MAX_HOURLY_CHANGE, _MAX_HOURLY_CHANGE)
