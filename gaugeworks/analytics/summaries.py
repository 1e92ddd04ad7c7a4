"""Dashboard aggregates over the reading archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from gaugeworks.functions.measures import (
    avg_and_count,
    finite_or_null,
    is_finite,
    is_hot,
    merged_avg_and_count,
)
from gaugeworks.functions.times import HOUR, MINUTE, format_utc, period_start, utc_day
from gaugeworks.operators.roster import with_site
from gaugeworks.operators.windows import compute_window_averages
from gaugeworks.schemas import FLAGS, MEASURES


def build_labeled_windows(
    readings: DataFrame, window_seconds: int = MINUTE
) -> DataFrame:
    """Rebuild the monitor's window table from the archive, adding a UTC start time label."""
    windows = compute_window_averages(
        readings.filter(isnotnull("temp")), "ts", window_seconds
    )
    return windows.select(
        "timestamp", format_utc("timestamp").alias("label"), "avg", "count"
    )


def compute_roster_averages(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute the mean and count of finite temperatures per sensor and overall.

    ``scope`` is ``listed`` or ``unlisted`` for sensors and ``all`` for the grand total. A listed
    sensor with no readings gets a mean of 0.0 and a count of 0.
    """
    per_sensor = (
        readings.filter(is_finite("temp")).groupBy("sensor").agg(*avg_and_count())
    )
    sensors = (
        roster.select("sensor", lit("listed").alias("scope"))
        .join(per_sensor, "sensor", "full")
        .filter(isnotnull("sensor"))
        .fillna({"scope": "unlisted", "avg": 0.0, "count": 0})
    )
    overall = per_sensor.agg(
        lit("all").alias("scope"), lit("").alias("sensor"), *merged_avg_and_count()
    )
    return overall.unionByName(sensors)


def summarize_hourly(readings: DataFrame) -> DataFrame:
    """Aggregate readings by sensor and UTC hour, ignoring non-finite values per measure."""
    temp = col("temp")
    return (
        readings.filter(isnotnull("sensor") & isnotnull("ts"))
        .withColumns({name: finite_or_null(name) for name in MEASURES})
        .groupBy("sensor", period_start("ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("readings"),
            *(avg(name).alias(f"avg_{name}") for name in MEASURES),
            F.min(temp).alias("min_temp"),
            F.max(temp).alias("max_temp"),
            F.max(when(temp.isNotNull(), struct("ts", "temp")))["temp"].alias(
                "last_temp"
            ),
            count_if(is_hot()).alias("hot_count"),
            *(count_if(name).alias(f"{name}_count") for name in FLAGS),
        )
    )


def compute_site_day_totals(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Aggregate temperature, hot readings and sensors by site and UTC day, with all subtotals.

    Readings are pre-aggregated to one row per sensor and day before the roster join and the cube.
    """
    sensor_days = (
        readings.filter(isnotnull("sensor") & isnotnull("ts") & is_finite("temp"))
        .groupBy("sensor", utc_day("ts").alias("day"))
        .agg(*avg_and_count(), count_if(is_hot()).alias("hot_count"))
    )
    level = get(lit(["site_day", "site", "day", "all"]), grouping_id().cast("int"))
    return (
        with_site(sensor_days, roster)
        .cube("site", "day")
        .agg(
            level.alias("level"),
            *merged_avg_and_count(),
            F.sum("hot_count").alias("hot_count"),
            count_distinct("sensor").alias("sensors"),
        )
        .select("level", "site", "day", "avg", "count", "hot_count", "sensors")
    )


def rank_hottest_sensors(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top sensors per UTC day by number of distinct timestamps with a hot reading.

    Ties are broken by highest temperature, then by sensor name.
    """
    hot = readings.filter(
        isnotnull("sensor") & isnotnull("ts") & is_finite("temp") & is_hot()
    )
    sensor_days = hot.groupBy(utc_day("ts").alias("day"), "sensor").agg(
        count_distinct("ts").alias("hot_count"), F.max("temp").alias("max_temp")
    )
    window = Window.partitionBy("day").orderBy(
        desc("hot_count"), desc("max_temp"), "sensor"
    )
    rank = row_number().over(window).alias("place")
    ranked = sensor_days.select("day", rank, "sensor", "hot_count", "max_temp")
    return ranked.filter(col("place") <= top_n)
