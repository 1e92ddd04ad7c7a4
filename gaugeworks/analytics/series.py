"""Reports on each sensor's temperature over time.

All start from ``temperature_points``. None sorts a whole sensor in one task, so a sensor that sends
a large share of the readings is no bottleneck.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from gaugeworks.functions.measures import HOT_THRESHOLD, is_finite, is_hot
from gaugeworks.functions.times import (
    DAY,
    HOUR,
    MICROS,
    MINUTE,
    micros_between,
    period_number,
)
from gaugeworks.operators.joins import HotKeys
from gaugeworks.operators.ordered import Series, with_next_within
from gaugeworks.operators.runs import RunSpec
from gaugeworks.operators.smoothing import smooth_exponentially
from gaugeworks.session import get_shuffle_partitions

# Points farther apart than this say nothing about the time between them.
MAX_GAP_SECONDS = 30 * MINUTE
# Tasks are added beyond the session's shuffle partitions so that each holds about this many.
READINGS_PER_TASK = 200_000


def get_temperature_points(readings: DataFrame) -> DataFrame:
    """One point per ``sensor`` and ``ts``, with the highest finite ``temp`` reported for it.

    Nearly every reading is a point of its own, so reducing them before the shuffle would hold a
    whole input split in memory for nothing. They are dealt out by sensor and hour first, where
    windows over hourly slices need no further shuffle. Only crowded hours are reduced beforehand,
    so that countless repeats of one instant never reach one task. This runs two jobs.
    """
    hour = period_number("ts", HOUR)
    highest = F.max("temp").alias("temp")
    is_usable = isnotnull("sensor") & isnotnull("ts") & is_finite("temp")
    usable = readings.filter(is_usable).select("sensor", "ts", "temp")
    if crowded := HotKeys.of(usable.withColumn("hour", hour), "sensor", "hour").hashes:
        is_crowded = xxhash64("sensor", hour).isin(crowded)
        reduced = usable.filter(is_crowded).groupBy("sensor", "ts").agg(highest)
        usable = usable.filter(~is_crowded).union(reduced)
    tasks = max(
        get_shuffle_partitions(readings.sparkSession),
        readings.count() // READINGS_PER_TASK,
    )
    by_hour = usable.repartition(tasks, "sensor", hour)
    return (
        by_hour.groupBy("sensor", hour, "ts")
        .agg(highest)
        .select("sensor", "ts", "temp")
    )


def hot_spells(
    points: DataFrame,
    threshold: float = HOT_THRESHOLD,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """One row per run of hot points, with its mean and the first time it reached its peak."""
    peak = struct("temp", (-unix_micros("ts")).alias("earliness"))
    rule = RunSpec(["sensor"], ["hot"], max_gap_seconds, {"temp": F.sum, "peak": F.max})
    marked = points.withColumns({"hot": is_hot(threshold), "peak": peak})
    return rule.find(marked, "ts", keep=col("hot")).select(
        "sensor",
        col("start").alias("spell_start"),
        col("end").alias("spell_end"),
        "points",
        (col("temp") / col("points")).alias("avg_temp"),
        col("peak.temp").alias("peak_temp"),
        timestamp_micros(-col("peak.earliness")).alias("peak_ts"),
    )


def find_stuck_runs(
    points: DataFrame, min_points: int = 6, min_seconds: int = HOUR
) -> DataFrame:
    """The stretches in which a sensor kept reporting the very same temperature."""
    lasting = micros_between("start", "end") >= min_seconds * MICROS
    rule = RunSpec(["sensor"], same=["temp"])
    return rule.find(points, "ts", keep=lasting & (col("points") >= min_points)).select(
        "sensor",
        col("start").alias("run_start"),
        col("end").alias("run_end"),
        "points",
        "temp",
    )


def resample(
    points: DataFrame,
    step_seconds: int = 5 * MINUTE,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Temperatures on an epoch-aligned grid, interpolated linearly across short gaps."""
    step = step_seconds * MICROS
    now = unix_micros("ts")
    gap = micros_between("ts", "next.ts")
    # A point answers for the grid times from itself up to, but not including, the next point.
    first = now + pmod(-now, lit(step))
    last = coalesce(now + gap - 1, now)
    grid = explode(when(first <= last, sequence(first, last, lit(step))))
    elapsed = col("grid") - now
    between = col("temp") + (col("next.temp") - col("temp")) * (elapsed / gap)
    paired = with_next_within(points, "sensor", "ts", max_gap_seconds, "temp")
    return paired.withColumn("grid", grid).select(
        "sensor",
        timestamp_micros("grid").alias("grid_ts"),
        when(elapsed > 0, between).otherwise(col("temp")).alias("temp"),
        (elapsed > 0).alias("interpolated"),
    )


def compute_daily_time_weighted_stats(
    points: DataFrame,
    threshold: float = HOT_THRESHOLD,
    max_hold_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Per sensor and UTC day: the time covered, the time spent hot and the time-weighted mean.

    A temperature holds until the next point, but for ``max_hold_seconds`` at most.
    """
    limit = timestamp_micros(unix_micros("ts") + max_hold_seconds * MICROS)
    paired = with_next_within(points, "sensor", "ts", max_hold_seconds)
    holds = paired.withColumn("until", coalesce("next.ts", limit))
    days = explode(sequence(period_number("ts", DAY), period_number("until", DAY)))
    midnight = col("day") * (DAY * MICROS)
    held_from = greatest(unix_micros("ts"), midnight)
    held_until = least(unix_micros("until"), midnight + DAY * MICROS)
    held = col("held")
    return (
        holds.withColumn("day", days)
        .withColumn("held", held_until - held_from)
        .filter(held > 0)
        .groupBy("sensor", date_from_unix_date(col("day").cast("int")).alias("day"))
        .agg(
            (F.sum(held) / MICROS).alias("covered_seconds"),
            (F.sum(when(is_hot(threshold), held).otherwise(0)) / MICROS).alias(
                "hot_seconds"
            ),
            (F.sum(col("temp") * held) / F.sum(held)).alias("weighted_avg"),
        )
    )


def add_exponential_moving_average(points: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Add ``smoothed``, the exponential moving average over the sensor's whole history."""
    return smooth_exponentially(points, Series.over_time("sensor", "ts"), "temp", alpha)


def detect_spikes(
    points: DataFrame,
    baseline_seconds: int = 2 * HOUR,
    min_points: int = 5,
    deviations: float = 4.0,
    margin: float = 0.24,
) -> DataFrame:
    """The points that are over ``margin + deviations * stddev`` from the mean of those just before.

    A sliding frame would be summed anew for every point. With time cut into slices as long as the
    baseline, a baseline is instead the tail of one slice and the head of the next, and both are
    running totals. The margin keeps a sensor's last digit from being a spike in a steady room.
    """
    slice_no = period_number("ts", baseline_seconds)
    placed = points.select(
        "*",
        pmod(unix_micros("ts"), lit(baseline_seconds * MICROS)).alias("offset"),
        posexplode(array(slice_no, slice_no + 1)).alias("age", "slice"),
    )
    in_slice = Window.partitionBy("sensor", "slice")
    head = in_slice.orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    tail = in_slice.orderBy(desc("offset"))
    parts = placed.withColumns(
        {"head": _slice_moments(0, head), "tail": _slice_moments(1, tail)}
    )

    n_head, n_tail = col("head.n"), col("tail.n")
    n = n_head + n_tail
    step = col("tail.mean") - col("head.mean")
    mean = col("head.mean") + step * try_divide(n_tail, n)
    between_parts = step * step * n_head * try_divide(n_tail, n)
    squares = col("head.squares") + col("tail.squares") + between_parts
    limit = margin + deviations * sqrt(try_divide(squares, n - 1))
    is_spike = (
        (col("age") == 0) & (n >= min_points) & (F.abs(col("temp") - mean) > limit)
    )
    return parts.filter(is_spike).select(
        *points.columns,
        n.alias("baseline_points"),
        mean.alias("baseline_avg"),
        when(col("temp") > mean, "up").otherwise("down").alias("direction"),
    )


def _slice_moments(age: int, frame: WindowSpec) -> Column:
    """Count, mean and squared deviations of the frame's points from ``age`` slices back."""
    temp = when(col("age") == age, col("temp"))
    n = count(temp).over(frame)
    return struct(
        n.alias("n"),
        zeroifnull(avg(temp).over(frame)).alias("mean"),
        (zeroifnull(var_pop(temp).over(frame)) * n).alias("squares"),
    )
