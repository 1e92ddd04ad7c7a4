"""Batch audits of the recorded topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from gaugeworks.analytics import publishers
from gaugeworks.functions.times import DAY, HOUR, MINUTE
from gaugeworks.jobs.dead_letters import republish_repaired, split_messages
from gaugeworks.jobs.quarantine import Quarantine
from gaugeworks.operators.frames import repartition_small_scan
from gaugeworks.operators.messages import (
    VALID,
    validate_messages,
    filter_rejected_messages,
)
from gaugeworks.scratch import Workspace
from gaugeworks.sources.datasets import MESSAGES
from gaugeworks.sources.topics import JsonLinesTopic


def message_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split messages into accepted and rejected tables and return each one's validation result."""
    workspace = Workspace(spark)
    accepted_table = workspace.table("accepted")
    rejected_table = workspace.table("rejected")
    split_messages(
        MESSAGES.read(spark, data_dir), accepted_table, Quarantine(rejected_table)
    )
    return (
        workspace.read(accepted_table)
        .select("message_id", lit(VALID).alias("verdict"))
        .union(workspace.read(rejected_table).select("message_id", "reason"))
        .groupBy("message_id", "verdict")
        .agg(count("*").alias("deliveries"))
        .select("message_id", "deliveries", "verdict")
    )


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and republish rejected messages, and return those that were repaired."""
    workspace = Workspace(spark)
    topic = JsonLinesTopic(spark, workspace.path("topic"))
    repaired_table = workspace.table("repaired")
    rejected_df = filter_rejected_messages(
        validate_messages(repartition_small_scan(MESSAGES.read(spark, data_dir)))
    )
    republish_repaired(
        rejected_df, topic, repaired_table, Quarantine(workspace.table("beyond_repair"))
    )
    return workspace.read(repaired_table).drop("publish_time")


def message_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift as the keys and value types observed in each day's messages."""
    return publishers.profile_schema_drift(MESSAGES.read(spark, data_dir))


def sensor_publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's publish lag, clock offset and out-of-order messages."""
    return publishers.compute_publish_lag(MESSAGES.read(spark, data_dir))


def window_wait_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late-reading drop rate of one-minute windows, for zero to two days' allowed lateness."""
    allowed_lateness_seconds = [0, 10, MINUTE, 5 * MINUTE, HOUR, 6 * HOUR, 2 * DAY]
    return publishers.compute_late_rate_by_wait(
        MESSAGES.read(spark, data_dir), allowed_lateness_seconds
    )
