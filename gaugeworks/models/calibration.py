"""Compare gas sensor calibration across the fleet."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    regr_sxx,
    regr_sxy,
    regr_syy,
    try_divide,
)

from gaugeworks.functions.measures import all_vary, is_finite


def fit_linear_regressions(
    readings: DataFrame,
    response: str = "smoke",
    predictor: str = "co",
    min_readings: int = 10,
) -> DataFrame:
    """Fit a least-squares line per sensor, skipping sensors where either measure is constant."""
    sxy = regr_sxy(response, predictor)
    sxx = regr_sxx(response, predictor)
    slope = try_divide(sxy, sxx)
    return (
        readings.filter(isnotnull("sensor") & is_finite(response, predictor))
        .groupBy("sensor")
        .agg(
            count("*").alias("readings"),
            slope.alias("slope"),
            (avg(response) - slope * avg(predictor)).alias("intercept"),
            try_divide(slope * sxy, regr_syy(response, predictor)).alias("r_squared"),
            all_vary(response, predictor).alias("both_vary"),
        )
        .filter(col("both_vary") & (col("readings") >= min_readings))
        .drop("both_vary")
    )
