"""Per-site streaming aggregations, using the roster to map sensors to sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when, window
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.functions.measures import avg_and_count, is_above, is_finite, is_hot
from gaugeworks.operators.messages import decode_readings
from gaugeworks.operators.roster import with_known_site, with_site
from gaugeworks.sources.tables import TableLayout
from gaugeworks.streaming.runtime import StreamRun, use_rocksdb_state_store

SMOKE_THRESHOLD = 0.04

SITE_AVERAGES_LAYOUT = TableLayout(
    "site string, window_start timestamp, avg double, max_temp double, count bigint"
)
FIRE_WARNINGS_LAYOUT = TableLayout(
    "site string, minute_start timestamp, smoky_count bigint, max_smoke double, "
    "hot_count bigint, max_temp double"
)


def start_site_averages(
    deliveries: DataFrame,
    run: StreamRun,
    roster: DataFrame,
    table: str,
    length: str = "15 minutes",
    step: str = "5 minutes",
) -> list[StreamingQuery]:
    """Append the moving average of finite temperatures per site, by publish time."""
    readings = decode_readings(run.clocked(deliveries)).filter(is_finite("temp"))
    averages = (
        with_site(readings.select("publish_time", "sensor", "temp"), roster)
        .groupBy("site", window("publish_time", length, step))
        .agg(*avg_and_count(), F.max("temp").alias("max_temp"))
        .withColumn("window_start", col("window.start"))
    )
    return [run.append("averages", averages, table, SITE_AVERAGES_LAYOUT)]


def start_fire_warnings(
    deliveries: DataFrame,
    run: StreamRun,
    roster: DataFrame,
    table: str,
    smoke_threshold: float = SMOKE_THRESHOLD,
    lookback_minutes: int = 5,
) -> list[StreamingQuery]:
    """Append a warning for each minute in which a site has smoke and a recent hot reading.

    Joining smoke readings to hot readings would produce a cross product within each site. A single
    sliding window avoids that: temperature is aggregated over the whole window, and smoke over its
    last minute only.
    """
    fire_signals = decode_readings(run.clocked(deliveries)).select(
        "publish_time",
        "message_id",
        "sensor",
        when(is_above("smoke", smoke_threshold), col("smoke")).alias("smoke"),
        when(is_hot(), col("temp")).alias("temp"),
    )
    deduplicated = (
        with_known_site(
            fire_signals.dropna(how="all", subset=["smoke", "temp"]), roster
        )
        .groupBy(
            window("publish_time", "1 minute").alias("minute"), "message_id", "site"
        )
        .agg(F.max("smoke").alias("smoke"), F.max("temp").alias("temp"))
    )
    lookback_window = window("minute", f"{lookback_minutes + 1} minutes", "1 minute")
    last_minute_smoke = when(col("minute.end") == col("recent.end"), col("smoke"))
    warnings = (
        deduplicated.withColumn("recent", lookback_window)
        .select("site", "recent", "temp", last_minute_smoke.alias("smoke"))
        .groupBy("site", "recent")
        .agg(
            count("smoke").alias("smoky_count"),
            F.max("smoke").alias("max_smoke"),
            count("temp").alias("hot_count"),
            F.max("temp").alias("max_temp"),
        )
        .filter("smoky_count > 0 AND hot_count > 0")
        .withColumn("minute_start", expr("recent.end - INTERVAL 1 MINUTE"))
    )
    with use_rocksdb_state_store(deliveries.sparkSession):
        return [run.append("warnings", warnings, table, FIRE_WARNINGS_LAYOUT)]
