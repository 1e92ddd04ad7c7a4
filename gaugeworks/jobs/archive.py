"""Maintenance jobs for the reading archive, a table partitioned by UTC day."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    timestamp_millis,
)

from gaugeworks.functions.times import utc_day
from gaugeworks.jobs.quarantine import Quarantine
from gaugeworks.operators import csv_lines
from gaugeworks.operators.frames import cached, repartition_small_scan
from gaugeworks.schemas import VALUE_COLUMNS, VALUES_DDL
from gaugeworks.scratch import materialize
from gaugeworks.sources.tables import TableLayout, Table

READING_KEY = ("sensor", "ts")

# The action column records the outcome of the last merge that affected the row.
ARCHIVE = TableLayout(
    f"sensor string, ts timestamp, {VALUES_DDL}, action string, day date", ("day",)
)


def store_readings(readings: DataFrame, table: str) -> None:
    """Write readings to the archive as is, overwriting the affected day partitions."""
    archive = Table(readings.sparkSession, table, ARCHIVE).create()
    archive.replace_partitions(to_archive_schema(readings).hint("rebalance", "day"))


def compact_archive(
    readings: DataFrame,
    table: str,
    quarantine: Quarantine,
    days: list[date] | None = None,
) -> DataFrame:
    """Write readings to the archive without exact duplicates and return a per-day manifest.

    Only partitions with input rows are overwritten, limited to ``days`` if given. Readings with a
    null timestamp are quarantined. Output files are evenly sized and sorted by sensor and time.
    """
    archive = Table(readings.sparkSession, table, ARCHIVE).create()
    quarantine.keep(readings.filter(isnull("ts")).withColumn("reason", lit("no time")))
    valid_readings = to_archive_schema(readings.filter(isnotnull("ts")))
    if days is not None:
        valid_readings = valid_readings.filter(col("day").isin(days))
    # Materialize the counts first: the input may be read from the partitions being overwritten.
    input_counts = materialize(
        valid_readings.groupBy("day").agg(count("*").alias("rows_in"))
    )
    compacted = (
        valid_readings.distinct()
        .hint("rebalance", "day")
        .sortWithinPartitions("day", *READING_KEY)
    )
    if set(readings.inputFiles()).isdisjoint(archive.read().inputFiles()):
        archive.replace_partitions(compacted)
    else:
        archive.rewrite_partitions(compacted)
    output_stats = (
        archive.read_partitions_of(input_counts)
        .groupBy("day")
        .agg(
            count("*").alias("rows_out"),
            count_distinct("sensor").alias("sensors"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return input_counts.join(output_stats, "day")


def merge_csv_history(lines: DataFrame, table: str, quarantine: Quarantine) -> None:
    """Upsert logged readings into the archive, rewriting only the affected day partitions.

    A logged reading replaces all existing rows with the same sensor and timestamp (``replaced``)
    or is added (``inserted``). Merging the same lines again leaves the reading values unchanged.
    """
    archive = Table(lines.sparkSession, table, ARCHIVE).create()
    with cached(
        csv_lines.validate_lines(repartition_small_scan(lines))
    ) as validated_lines:
        quarantine.keep(csv_lines.bad_lines(validated_lines))
        logged_readings = get_valid_logged_readings(validated_lines)
        existing_keys = (
            archive.read_partitions_of(logged_readings).select(*READING_KEY).distinct()
        )
        changes = (
            deduplicate_logged_readings(logged_readings)
            .join(
                existing_keys.withColumn("action", lit("replaced")),
                list(READING_KEY),
                "left",
            )
            .fillna({"action": "inserted"})
        )
        archive.upsert(changes, READING_KEY)


def get_valid_logged_readings(validated_lines: DataFrame) -> DataFrame:
    """Return the valid lines, with the epoch ``timestamp`` converted to ``ts`` and ``day``."""
    readings = csv_lines.filter_valid_lines(validated_lines).withColumn(
        "ts", timestamp_millis("timestamp")
    )
    return readings.withColumn("day", utc_day("ts")).drop("timestamp")


def deduplicate_logged_readings(readings: DataFrame) -> DataFrame:
    """Keep the last row per sensor and timestamp, by file then line; later rows are corrections."""
    latest_first = Window.partitionBy(*READING_KEY).orderBy(
        desc("file_id"), desc("line_no")
    )
    ranked = readings.withColumn("place", row_number().over(latest_first))
    return ranked.filter("place = 1").drop("place")


def to_archive_schema(readings: DataFrame) -> DataFrame:
    """Project readings onto the archive schema."""
    action = lit("kept").alias("action")
    day = utc_day("ts").alias("day")
    return readings.select(*READING_KEY, *VALUE_COLUMNS, action, day)
