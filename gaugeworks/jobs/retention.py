"""Nightly archive retention job: ingest a day's messages and summarize expired readings."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    isnull,
    lit,
    try_divide,
    when,
)

from gaugeworks.functions.measures import finite_or_null
from gaugeworks.jobs.archive import ARCHIVE, to_archive_schema
from gaugeworks.operators import messages
from gaugeworks.operators.frames import cached, repartition_small_scan
from gaugeworks.sources.tables import TableLayout, Table
from gaugeworks.sources.topics import DELIVERY_DDL

# last_run is the date of the most recent run that updated the row.
DAILY_SUMMARY = TableLayout(
    "sensor string, readings bigint, temps bigint, avg_temp double, min_temp double, "
    "max_temp double, last_run date, day date",
    ("day",),
)
REJECTS_BY_DAY = TableLayout(f"{DELIVERY_DDL}, reason string, day date", ("day",))


@dataclass(frozen=True)
class ArchiveRetention:
    """Keeps ``retention_days`` of readings in the archive, and daily summaries of older ones.

    Process days in order. Reruns are idempotent, and an interrupted day must be rerun before the
    next one. Every archived reading must have a sensor and a timestamp.
    """

    archive_table: str
    summary_table: str
    quarantine_table: str
    retention_days: int = 3

    def run(self, deliveries_df: DataFrame, day: date) -> None:
        """Deduplicate and archive messages published on a UTC day, then roll up expired days."""
        archive, summary = self._tables(deliveries_df.sparkSession)
        self._take_in(deliveries_df, day, archive)
        is_expired = col("day") < day + timedelta(days=1 - self.retention_days)
        expired_days_df = archive.partitions().filter(is_expired).coalesce(1)
        existing_df = summary.read_partitions_of(expired_days_df)
        # Without the cache, one task would hold the state of both aggregations at once.
        with cached(
            compute_daily_summaries(archive.read().filter(is_expired))
        ) as updates_df:
            summary.upsert(
                _merge_summary_updates(existing_df, updates_df, day), ["sensor", "day"]
            )
        archive.clear_partitions_of(expired_days_df)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return daily summaries per sensor from both tables, tagged with their source ``tier``."""
        archive, summary = self._tables(spark)
        recent_df = compute_daily_summaries(archive.read()).withColumn(
            "tier", lit("archive")
        )
        historical_df = (
            summary.read().drop("last_run").withColumn("tier", lit("summary"))
        )
        return recent_df.unionByName(historical_df)

    def _tables(self, spark: SparkSession) -> tuple[Table, Table]:
        archive = Table(spark, self.archive_table, ARCHIVE).create()
        return archive, Table(spark, self.summary_table, DAILY_SUMMARY).create()

    def _take_in(self, deliveries_df: DataFrame, day: date, archive: Table) -> None:
        start = datetime.combine(day, time(), UTC)
        publish_ts = col("publish_time")
        daily_df = deliveries_df.filter(
            (publish_ts >= start) & (publish_ts < start + timedelta(days=1))
        )
        quarantine = Table(
            archive.spark, self.quarantine_table, REJECTS_BY_DAY
        ).create()
        parsed_df = messages.validate_messages(repartition_small_scan(daily_df))
        # Only quarantined rows need the raw payload, which would otherwise dominate the cache.
        rejected_payload = when(col("verdict") != messages.VALID, col("payload"))
        with cached(parsed_df.withColumn("payload", rejected_payload)) as validated_df:
            rejected_df = messages.filter_rejected_messages(validated_df)
            quarantine.replace_partitions(rejected_df.withColumn("day", lit(day)))
            deduped_df = messages.as_readings(validated_df).dropDuplicates(
                ["message_id", "publish_time"]
            )
            readings_df = to_archive_schema(
                deduped_df.withColumnRenamed("timestamp", "ts")
            )
            archive.append_once(
                readings_df.hint("rebalance", "day"), f"published-{day}"
            )


def compute_daily_summaries(archive_df: DataFrame) -> DataFrame:
    """Count readings per sensor and day, with the count, mean, min and max of finite temps."""
    temp = finite_or_null("temp")
    return archive_df.groupBy("sensor", "day").agg(
        count("*").alias("readings"),
        count(temp).alias("temps"),
        avg(temp).alias("avg_temp"),
        F.min(temp).alias("min_temp"),
        F.max(temp).alias("max_temp"),
    )


def _merge_summary_updates(
    existing_df: DataFrame, updates_df: DataFrame, run_date: date
) -> DataFrame:
    """Return merged rows to upsert, skipping those updated by an earlier attempt of this run."""
    combined_df = existing_df.unionByName(updates_df, allowMissingColumns=True)
    merged_df = combined_df.groupBy("sensor", "day").agg(
        F.sum("readings").alias("readings"),
        F.sum("temps").alias("temps"),
        try_divide(F.sum(col("avg_temp") * col("temps")), F.sum("temps")).alias(
            "avg_temp"
        ),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        bool_or(isnull("last_run")).alias("has_addition"),
        bool_or(col("last_run").eqNullSafe(run_date)).alias("already_added"),
    )
    return merged_df.filter("has_addition AND NOT already_added").withColumn(
        "last_run", lit(run_date)
    )
