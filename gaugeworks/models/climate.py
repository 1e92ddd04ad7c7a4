"""Cluster daily sensor profiles into room climate types using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, isnotnull, lit, stddev_pop

from gaugeworks.functions.measures import is_finite
from gaugeworks.functions.times import utc_day
from gaugeworks.scratch import materialize

_MEASURES = ("temp", "humidity", "co")


def compute_daily_profiles(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Compute mean temperature, humidity and carbon monoxide per sensor and UTC day."""
    valid_df = readings.filter(
        isnotnull("sensor") & isnotnull("ts") & is_finite(*_MEASURES)
    )
    return (
        valid_df.groupBy("sensor", utc_day("ts").alias("day"))
        .agg(
            *(avg(name).alias(f"avg_{name}") for name in _MEASURES),
            count("*").alias("n"),
        )
        .filter(col("n") >= min_readings)
        .drop("n")
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, n_init: int = 2
) -> DataFrame:
    """Add ``cluster`` from the lowest-cost of ``n_init`` k-means fits on standardized features."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster", lit(0))
    features_df = profiles.withColumn("features", _standardize_features(profiles))
    k_means = KMeans(k=n_clusters, maxIter=100, tol=1e-6, predictionCol="cluster")
    models = (k_means.setSeed(seed).fit(features_df) for seed in range(n_init))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def _standardize_features(profiles: DataFrame) -> Column:
    columns = [col(f"avg_{name}") for name in _MEASURES]
    moments = profiles.agg(*(array(avg(c), stddev_pop(c)) for c in columns)).first()
    scaled = [
        # Treat a stddev this small as zero: it is floating-point error from summation order.
        (column - mean) / stddev if stddev > 1e-12 * abs(mean) else lit(0.0)
        for column, (mean, stddev) in zip(columns, moments, strict=True)
    ]
    return array_to_vector(array(*scaled))
