"""Avoid full table scans when only a few time ranges are needed."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds

from gaugeworks.functions.times import period_number

_MAX_RANGES = 16


def build_time_range_filter(
    df: DataFrame, time_col: str, period_seconds: int
) -> Column:
    """Build a predicate on ``time_col`` that covers at least every period present in ``df``.

    The predicate is a few ranges, which can be pushed down to Parquet statistics. A single range is
    not enough, since one clock stuck in 1970 would widen it to the whole archive.
    """
    periods = sorted(
        n
        for (n,) in df.select(period_number(time_col, period_seconds))
        .distinct()
        .collect()
    )
    gaps = [
        (before, after) for before, after in pairwise(periods) if after - before > 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    range_starts = periods[:1] + [after for _, after in widest_gaps]
    range_ends = [before for before, _ in widest_gaps] + periods[-1:]
    predicate = lit(False)
    for first, last in zip(range_starts, range_ends, strict=True):
        start, end = (
            timestamp_seconds(lit(period * period_seconds))
            for period in (first, last + 1)
        )
        predicate |= (col(time_col) >= start) & (col(time_col) < end)
    return predicate
