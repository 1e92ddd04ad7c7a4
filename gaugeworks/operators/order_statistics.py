"""Exact medians and other order statistics of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    col,
    count,
    expr,
    floor,
    log2,
    try_divide,
    when,
    zeroifnull,
)

from gaugeworks.operators import joins
from gaugeworks.scratch import materialize

# Offset that keeps log2 positive even for the smallest positive double.
_OCTAVE_OFFSET = 1100
_BUCKETS_PER_BAND = 1024


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Column],
    bands_per_octave: int = 1024,
) -> DataFrame:
    """Return the values at the given 1-based positions in each sorted group.

    ``positions`` maps output names to expressions of ``n``, the group size. Each output row also
    has ``n`` and ``distinct_values``. Values must be finite and keys non-null.

    Value counts are aggregated into a histogram of logarithmic bands, and only the bands containing
    the requested positions are sorted. By default the values in a band differ by less than 0.07%;
    data spanning many powers of two needs far fewer bands per octave. A target band with too many
    distinct values is subdivided until it is small enough.
    """
    band_keys = [*keys, "_band"]
    stat_cols = ["_below", "n", "distinct_values"]
    position_checks = {
        name: position.between(col("_below") + 1, col("_below") + col("_copies"))
        for name, position in positions.items()
    }
    df = df.select(
        *keys, value_col, array(_band(col(value_col), bands_per_octave)).alias("_band")
    )
    group_window = Window.partitionBy(*keys)
    bands = _summarize_value_counts(df, band_keys, value_col).withColumns(
        {
            "_below": _count_preceding_rows(keys, "_band"),
            "n": F.sum("_copies").over(group_window),
            "distinct_values": F.sum("_values").over(group_window),
        }
    )
    while True:
        target_bands = materialize(
            bands.filter(array_contains(array(*position_checks.values()), True))
        )
        candidates = joins.lookup(df, target_bands, *band_keys)
        if target_bands.filter(col("_values") > joins.HOT_KEY_ROWS).isEmpty():
            break
        fraction = try_divide(col(value_col) - col("_low"), col("_high") - col("_low"))
        bucket = floor(zeroifnull(fraction) * _BUCKETS_PER_BAND)
        bucketed_df = candidates.withColumn("_whole", col("_band"))
        bucketed_df = bucketed_df.withColumn("_band", array_append("_whole", bucket))
        rank_offset = col("_below") + _count_preceding_rows([*keys, "_whole"], "_band")
        bands = _summarize_value_counts(
            bucketed_df, [*band_keys, "_whole", *stat_cols], value_col
        ).withColumn("_below", rank_offset)
        df = bucketed_df.select(*df.columns)
    return (
        candidates.groupBy(*band_keys, *stat_cols, value_col)
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_below", col("_below") + _count_preceding_rows(band_keys, value_col)
        )
        .groupBy(*keys, "n", "distinct_values")
        .agg(
            *(
                F.max(when(check, col(value_col))).alias(name)
                for name, check in position_checks.items()
            )
        )
    )


def percentile_position(percent: int) -> Column:
    """Return the nearest-rank position ``ceiling(percent * n / 100)`` for ``order_statistics``."""
    return expr(f"({percent} * n + 99) div 100")


def _summarize_value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("_copies"))
    return value_counts.groupBy(*keys).agg(
        F.sum("_copies").alias("_copies"),
        count("*").alias("_values"),
        F.min(value_col).alias("_low"),
        F.max(value_col).alias("_high"),
    )


def _count_preceding_rows(keys: Sequence[str], order_col: str) -> Column:
    return F.sum("_copies").over(Window.partitionBy(*keys).orderBy(order_col)) - col(
        "_copies"
    )


def _band(value: Column, bands_per_octave: int) -> Column:
    """Return a logarithmic band index that is non-decreasing in ``value``."""
    magnitude = floor((log2(F.abs(value)) + _OCTAVE_OFFSET) * bands_per_octave)
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
