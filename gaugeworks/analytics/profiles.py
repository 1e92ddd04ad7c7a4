"""Exact and sketch-based profiles of the measure distributions."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    nanvl,
    percentile_approx,
    posexplode,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from gaugeworks.functions.measures import all_vary, finite_or_null, is_finite, is_hot
from gaugeworks.functions.times import DAY, HOUR, period_start, utc_day
from gaugeworks.operators.order_statistics import order_statistics, percentile_position
from gaugeworks.schemas import MEASURES
from gaugeworks.sources.tables import TableLayout

ACTIVITY_SKETCHES = TableLayout(
    "period_start timestamp, readings bigint, active binary, hot binary"
)
# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_measures(readings: DataFrame) -> DataFrame:
    """Profile each measure: null and non-finite counts, summary statistics and exact median."""
    profiles = readings.agg(
        array(*map(_profile_measure, MEASURES)).alias("all")
    ).select(inline("all"))
    values = readings.unpivot([], list(MEASURES), "measure", "value").filter(
        is_finite("value")
    )
    median_positions = {"low": percentile_position(50), "high": expr("n div 2 + 1")}
    medians = order_statistics(values, ["measure"], "value", median_positions)
    return profiles.join(medians, "measure", "left").select(
        "measure",
        "null_count",
        "non_finite_count",
        "finite_count",
        zeroifnull("distinct_values").alias("distinct_count"),
        "min_value",
        "max_value",
        "mean_value",
        (col("low") / 2 + col("high") / 2).alias("median_value"),
        "stddev_value",
    )


def _profile_measure(measure: str) -> Column:
    finite_value = finite_or_null(measure)
    return struct(
        lit(measure).alias("measure"),
        (count("*") - count(measure)).alias("null_count"),
        (count(measure) - count(finite_value)).alias("non_finite_count"),
        count(finite_value).alias("finite_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        avg(finite_value).alias("mean_value"),
        stddev_samp(finite_value).alias("stddev_value"),
    )


def correlate_measures(readings: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Compute the Pearson correlation per sensor and measure pair, over rows where both are finite.

    The correlation is null if there are fewer than ``min_pairs`` rows or a measure is constant.
    """
    measure_pairs = [list(pair) for pair in combinations(MEASURES, 2)]
    values = array(
        *(struct(col(a).alias("a"), col(b).alias("b")) for a, b in measure_pairs)
    )
    both_finite = is_finite("pair.a", "pair.b")
    # Computed manually because corr() fails the query when a measure is constant.
    coefficient = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    correlation = when((count("a") >= min_pairs) & all_vary("a", "b"), coefficient)
    measure_names = get(lit(measure_pairs), "index")
    return (
        readings.filter(isnotnull("sensor"))
        .select("sensor", posexplode(values).alias("index", "pair"))
        .withColumns({field: when(both_finite, col("pair")[field]) for field in "ab"})
        .groupBy("sensor", "index")
        .agg(
            count("a").alias("pairs"),
            nanvl(correlation, lit(None)).alias("correlation"),
        )
        .withColumns({"measure_a": measure_names[0], "measure_b": measure_names[1]})
        .select("sensor", "measure_a", "measure_b", "pairs", "correlation")
    )


def estimate_daily_quantiles(
    readings: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of each measure per UTC day using bounded-size sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("value", probabilities, int(1 / rank_error))
    return (
        readings.filter(isnotnull("ts"))
        .withColumn("day", utc_day("ts"))
        .unpivot("day", list(MEASURES), "measure", "value")
        .filter(is_finite("value"))
        .groupBy("day", "measure")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .withColumn("percentile", get(lit(list(percentiles)), "index"))
        .select("day", "measure", "percentile", "value_count", "estimate")
    )


def sketch_activity(readings: DataFrame) -> DataFrame:
    """Count readings and build HyperLogLog sketches of active and hot sensors per UTC hour."""
    # Hash first because the sketch would skip a sensor whose name is an empty string.
    sensor_hash = xxhash64("sensor")
    hot_sensor_hash = when(is_finite("temp") & is_hot(), sensor_hash)
    return (
        readings.filter(isnotnull("sensor") & isnotnull("ts"))
        .groupBy(period_start("ts", HOUR).alias("period_start"))
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg(sensor_hash, _SKETCH_BITS).alias("active"),
            hll_sketch_agg(hot_sensor_hash, _SKETCH_BITS).alias("hot"),
        )
    )


def estimate_activity(hourly: DataFrame) -> DataFrame:
    """Roll up hourly sketches into active and hot sensor estimates by hour, by day and overall."""
    merge_aggs = (
        F.sum("readings").alias("readings"),
        hll_union_agg("active").alias("active"),
        hll_union_agg("hot").alias("hot"),
    )
    daily = hourly.groupBy(period_start("period_start", DAY).alias("period_start")).agg(
        *merge_aggs
    )
    overall = daily.agg(
        F.min("period_start").alias("period_start"), *merge_aggs
    ).filter("readings > 0")

    def estimate(level: str, sketches: DataFrame) -> DataFrame:
        return sketches.select(
            lit(level).alias("level"),
            "period_start",
            "readings",
            hll_sketch_estimate("active").alias("active_sensors"),
            hll_sketch_estimate("hot").alias("hot_sensors"),
        )

    return (
        estimate("hour", hourly)
        .union(estimate("day", daily))
        .union(estimate("all", overall))
    )
