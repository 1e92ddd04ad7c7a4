"""Feature engineering and scoring helpers shared by the models."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import (
    collect_list,
    cos,
    get,
    greatest,
    least,
    lit,
    shiftright,
    sin,
    size,
    sort_array,
)


def encode_cyclical_hour(hour: Column, harmonics: int) -> list[Column]:
    """Encode the hour of day as sine and cosine terms to avoid a discontinuity at midnight."""
    angle = hour * (2 * math.pi / 24)
    return [
        trig_fn(angle * k) for k in range(1, harmonics + 1) for trig_fn in (sin, cos)
    ]


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]`` so that fault codes cannot dominate a fit."""
    return least(greatest(value, lit(low)), lit(high))


def frame_median(value: Column, frame: WindowSpec) -> Column:
    """Return a small window frame's median, or null if empty. Much cheaper than ``percentile``."""
    values = sort_array(collect_list(value).over(frame))
    last_idx = size(values) - 1
    return (
        get(values, shiftright(last_idx, 1)) + get(values, shiftright(last_idx + 1, 1))
    ) / 2


def linear_score(
    features: Column | Sequence[Column], coefficients: Sequence[float], intercept: float
) -> Column:
    """Build a linear model's scoring expression over an array column or a list of columns."""
    terms = (
        features[index] * float(weight) for index, weight in enumerate(coefficients)
    )
    return sum(terms, lit(float(intercept)))
