"""Detect per-sensor outliers in temperature, humidity and smoke using Mahalanobis distance."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_samp,
    isnotnull,
    stddev_samp,
    try_divide,
    when,
)

from gaugeworks.functions.measures import all_vary, is_plausible
from gaugeworks.operators.joins import lookup
from gaugeworks.sources.tables import TableLayout

FEATURE_COLUMNS = ("temp", "humidity", "smoke")
# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
OUTLIER_THRESHOLD = 16.27

# mean and stddev are in FEATURE_COLUMNS order; correlation holds pairs (0, 1), (0, 2) and (1, 2).
GAUSSIAN_MODELS = TableLayout(
    "sensor string, readings bigint, mean array<double>, stddev array<double>, "
    "correlation array<double>, determinant double"
)


def fit_gaussian_models(
    readings: DataFrame, min_readings: int = 30, min_determinant: float = 1e-6
) -> DataFrame:
    """Fit a multivariate Gaussian per sensor.

    Sensors with too few readings, or with constant or nearly collinear measures, are skipped.
    """
    correlations = [
        try_divide(covar_samp(a, b), stddev_samp(a) * stddev_samp(b))
        for a, b in combinations(FEATURE_COLUMNS, 2)
    ]
    xy, xz, yz = (col("correlation")[index] for index in range(3))
    return (
        readings.filter(isnotnull("sensor") & is_plausible(*FEATURE_COLUMNS))
        .groupBy("sensor")
        .agg(
            count("*").alias("readings"),
            array(*map(avg, FEATURE_COLUMNS)).alias("mean"),
            array(*map(stddev_samp, FEATURE_COLUMNS)).alias("stddev"),
            when(all_vary(*FEATURE_COLUMNS), array(*correlations)).alias("correlation"),
        )
        .withColumn("determinant", 1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz)
        .filter(
            (col("readings") >= min_readings) & (col("determinant") >= min_determinant)
        )
    )


def score_readings(
    readings: DataFrame, models: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Add ``score`` (squared Mahalanobis distance) and ``is_outlier``; null if no model matches."""
    x, y, z = (
        (col(name) - col("mean")[i]) / col("stddev")[i]
        for i, name in enumerate(FEATURE_COLUMNS)
    )
    xy, xz, yz = (col("correlation")[index] for index in range(3))
    # Invert the correlation matrix by dividing its cofactors by its determinant.
    squared_terms = (
        x * x * (1 - yz * yz) + y * y * (1 - xz * xz) + z * z * (1 - xy * xy)
    )
    cross_terms = (
        x * y * (xz * yz - xy) + x * z * (xy * yz - xz) + y * z * (xy * xz - yz)
    )
    score = (squared_terms + 2 * cross_terms) / col("determinant")
    return (
        lookup(readings, models, "sensor", how="left")
        .select(*readings.columns, score.alias("score"))
        .withColumn("is_outlier", col("score") > threshold)
    )
