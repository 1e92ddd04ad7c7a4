"""Predicates and aggregates over measures, which may be null, NaN or infinite."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lit, try_divide, when

# Readings strictly above this temperature, in degrees Celsius, are considered hot.
HOT_THRESHOLD = 26.0

# Expected ranges for a working room sensor. Fault codes such as 85, -127 and 255 are out of range.
PLAUSIBLE_RANGES = {
    "temp": (-40.0, 80.0),
    "humidity": (0.0, 100.0),
    **dict.fromkeys(["co", "lpg", "smoke"], (0.0, 1.0)),
}


def is_finite(*measures: str) -> Column:
    """Check that all measures are finite; not true for null. Uses a range for predicate pushdown."""
    return reduce(
        and_, ((col(name) > -math.inf) & (col(name) < math.inf) for name in measures)
    )


def is_above(measure: str, threshold: float) -> Column:
    """Check ``measure > threshold``, excluding NaN, which Spark orders above every number."""
    return (col(measure) > threshold) & ~isnan(measure)


def is_hot(threshold: float = HOT_THRESHOLD) -> Column:
    """Check that ``temp`` is above the threshold."""
    return is_above("temp", threshold)


def is_plausible(*measures: str) -> Column:
    """Check that all measures are within their ``PLAUSIBLE_RANGES``; not true for null."""
    return reduce(
        and_, (col(name).between(*PLAUSIBLE_RANGES[name]) for name in measures)
    )


def finite_or_null(measure: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates ignore them."""
    return when(is_finite(measure), col(measure))


def all_vary(*measures: str) -> Column:
    """Check that min < max for every measure. A constant's computed variance may not be exactly 0."""
    return reduce(and_, (F.min(name) < F.max(name) for name in measures))


def avg_and_count(measure: str = "temp") -> tuple[Column, Column]:
    """Return ``avg`` and ``count`` aggregates, defaulting to 0.0 and 0 when there are no values."""
    return coalesce(F.avg(measure), lit(0.0)).alias("avg"), F.count(measure).alias(
        "count"
    )


def merged_avg_and_count() -> tuple[Column, Column]:
    """Merge partial ``avg`` and ``count`` aggregates into a weighted average and total count."""
    count = F.sum("count")
    avg = try_divide(F.sum(col("avg") * col("count")), count)
    return coalesce(avg, lit(0.0)).alias("avg"), coalesce(count, lit(0)).alias("count")
