"""Find logged readings that were never delivered or were delivered with a different value."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from gaugeworks.functions.times import DAY, utc_day
from gaugeworks.jobs.archive import (
    READING_KEY,
    deduplicate_logged_readings,
    get_valid_logged_readings,
)
from gaugeworks.operators.csv_lines import validate_lines
from gaugeworks.operators.frames import cached, repartition_small_scan
from gaugeworks.operators.messages import decode_readings
from gaugeworks.operators.pruning import build_time_range_filter
from gaugeworks.schemas import VALUES_DDL
from gaugeworks.sources.tables import TableLayout, Table

# Matches the input schema of publish_readings.
LOST_READINGS = TableLayout(f"sensor string, ts timestamp, {VALUES_DDL}")
DELIVERY_REPORT = TableLayout(
    "sensor string, day date, logged bigint, delivered bigint, lost bigint, differing bigint"
)


def reconcile(
    lines: DataFrame,
    archive: DataFrame,
    deliveries: DataFrame,
    lost_table: str,
    report_table: str,
) -> None:
    """Reconcile logger CSV lines against the archive and the topic.

    Readings are keyed by sensor and timestamp. A logged reading is *lost* if it is missing from
    both, and *differing* if it was delivered but never with a temperature logged for that key.
    Overwrites ``lost_table`` with lost readings and ``report_table`` with counts per sensor and day.
    """
    spark = lines.sparkSession
    published = decode_readings(repartition_small_scan(deliveries)).withColumnRenamed(
        "timestamp", "ts"
    )
    with cached(
        get_valid_logged_readings(validate_lines(repartition_small_scan(lines)))
    ) as logged:
        delivered = _tag_reading_source(archive, logged=False).union(
            _tag_reading_source(published, logged=False)
        )
        delivered_in_range = delivered.filter(
            build_time_range_filter(logged, "ts", DAY)
        )
        tagged_readings = _tag_reading_source(logged, logged=True).union(
            delivered_in_range
        )
        with cached(_aggregate_delivery_status(tagged_readings)) as delivery_status:
            lost_keys = delivery_status.filter(~col("delivered"))
            lost = deduplicate_logged_readings(logged).join(
                lost_keys, list(READING_KEY), "left_semi"
            )
            Table(spark, lost_table, LOST_READINGS).replace(lost)
            Table(spark, report_table, DELIVERY_REPORT).replace(
                _build_delivery_report(delivery_status)
            )


def _tag_reading_source(readings: DataFrame, logged: bool) -> DataFrame:
    return readings.select(*READING_KEY, "temp", lit(logged).alias("in_log"))


def _aggregate_delivery_status(tagged_readings: DataFrame) -> DataFrame:
    """Return one status row per logged reading. Aggregating avoids join fan-out on duplicates."""
    return (
        tagged_readings.groupBy(*READING_KEY, "temp")
        .agg(
            bool_or("in_log").alias("logged"),
            bool_or(~col("in_log")).alias("delivered"),
        )
        .groupBy(*READING_KEY)
        .agg(
            bool_or(col("logged") & col("delivered")).alias("agrees"),
            bool_or("logged").alias("logged"),
            bool_or("delivered").alias("delivered"),
        )
        .filter("logged")
    )


def _build_delivery_report(delivery_status: DataFrame) -> DataFrame:
    is_delivered = col("delivered")
    return delivery_status.groupBy("sensor", utc_day("ts").alias("day")).agg(
        count("*").alias("logged"),
        count_if(is_delivered).alias("delivered"),
        count_if(~is_delivered).alias("lost"),
        count_if(is_delivered & ~col("agrees")).alias("differing"),
    )
