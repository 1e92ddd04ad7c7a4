"""Predict room occupancy from air measures, light and time of day using logistic regression.

Readings are aggregated into bins by hour, light and discretized measures, and the model is fitted
on the weighted bins. The bin count is bounded, so iteration cost is independent of archive size.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, lit, rint, stddev_pop

from gaugeworks.functions.measures import is_finite
from gaugeworks.functions.times import hour_of_day
from gaugeworks.models.features import clip, encode_cyclical_hour, linear_score
from gaugeworks.schemas import MEASURES
from gaugeworks.scratch import materialize

# Each measure is converted to a z-score, rounded to the nearest third of a standard deviation and
# clipped at two standard deviations.
_BINS_PER_STDDEV = 3
_MAX_DEVIATIONS = 2.0


def predict_motion(readings: DataFrame, train_before: datetime) -> DataFrame:
    """Train on complete readings before the cutoff and predict ``probability`` for later ones."""
    valid_df = readings.dropna().filter(is_finite(*MEASURES))
    is_training = col("ts") < train_before
    bin_columns = {
        "hour": hour_of_day("ts"),
        **_discretize_features(valid_df.filter(is_training)),
    }
    binned_df = valid_df.withColumns(bin_columns)
    bin_stats = (
        binned_df.filter(is_training)
        .groupBy("light", *bin_columns)
        .agg(
            avg(col("motion").cast("double")).alias("label"), count("*").alias("weight")
        )
    )
    probability = _fit_motion_model(materialize(bin_stats)).alias("probability")
    return binned_df.filter(~is_training).select("sensor", "ts", "motion", probability)


def _discretize_features(training: DataFrame) -> dict[str, Column]:
    moments = training.agg(*(array(avg(m), stddev_pop(m)) for m in MEASURES)).first()
    z_scores = {}
    for name, (mean, stddev) in zip(MEASURES, moments, strict=True):
        bin_index = rint(
            (col(name) - (mean or 0.0)) * (_BINS_PER_STDDEV / (stddev or 1.0))
        )
        z_scores[name] = clip(
            bin_index / _BINS_PER_STDDEV, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )
    return z_scores


def _fit_motion_model(bin_stats: DataFrame) -> Column:
    """Fit the model and return the motion probability as an expression over the binned columns."""
    min_label, max_label = bin_stats.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(0.5 if min_label is None else min_label)

    light = col("light").cast("double")
    hour_terms = encode_cyclical_hour(col("hour"), harmonics=3)
    z_scores = [col(name) for name in MEASURES]
    features = [
        light,
        *hour_terms,
        *(light * c for c in hour_terms),
        *z_scores,
        *(x * x for x in z_scores),
    ]
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=1e-3, tol=1e-2
    )
    model = regression.fit(
        bin_stats.withColumn("features", array_to_vector(array(*features)))
    )
    return 1 / (1 + exp(-linear_score(features, model.coefficients, model.intercept)))
