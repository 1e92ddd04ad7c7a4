"""Maintain an SCD Type 2 history table of each character's status and location."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lag, lit, max_by, struct, when

from gaugeworks.errors import JobError
from gaugeworks.operators.snapshots import snapshot_dates, with_next_date
from gaugeworks.sources.tables import TableLayout, Table

HISTORY = TableLayout(
    "id bigint, valid_from date, valid_to date, status string, location_url string, "
    "is_current boolean"
)


def rebuild_history(snapshots: DataFrame, table: str) -> None:
    """Rebuild the history table from snapshots identified by ``snapshot_date``.

    A version spans consecutive snapshots in which the id has the same state. ``valid_to`` is the
    date of the first snapshot in which the id is changed or missing, or null for a current version.
    """
    states = with_next_date(
        _deduplicate_states(snapshots, "snapshot_date"), snapshot_dates(snapshots)
    )
    id_window = Window.partitionBy("id").orderBy("snapshot_date")
    is_same_version = (lag("next_date").over(id_window) == col("snapshot_date")) & (
        lag("state").over(id_window) == col("state")
    )
    versions = (
        states.withColumn(
            "opened", when(is_same_version, None).otherwise(col("snapshot_date"))
        )
        .withColumn("valid_from", F.max("opened").over(id_window))
        .groupBy("id", "valid_from", "state")
        .agg(max_by("next_date", "snapshot_date").alias("valid_to"))
    )
    _write_history(versions, table)


def merge_extract(extract: DataFrame, snapshot_date: date, table: str) -> None:
    """Merge one full extract into the history table. The merge is idempotent."""
    existing = Table(extract.sparkSession, table, HISTORY).create().read()
    latest_date = existing.agg(F.max(coalesce("valid_to", "valid_from"))).first()[0]
    if latest_date is not None and snapshot_date < latest_date:
        raise JobError(
            f"{table} already covers {latest_date}; rebuild it to add {snapshot_date}"
        )

    state = struct("status", "location_url").alias("state")
    history = existing.select("id", "valid_from", "valid_to", state)
    is_current = col("valid_to").isNull()
    incoming_states = _deduplicate_states(extract).withColumn("seen", lit(True))
    merged_versions = (
        history.filter(is_current)
        .join(incoming_states, ["id", "state"], "full")
        .select(
            "id",
            coalesce("valid_from", lit(snapshot_date)).alias("valid_from"),
            when(col("seen").isNull(), lit(snapshot_date)).alias("valid_to"),
            "state",
        )
    )
    _write_history(history.filter(~is_current).unionByName(merged_versions), table)


def _deduplicate_states(characters: DataFrame, *keys: str) -> DataFrame:
    """Return one state per id and ``keys``, resolving conflicts by lowest status, then URL."""
    state = struct("status", coalesce("location.url", lit("")).alias("location_url"))
    return characters.groupBy("id", *keys).agg(F.min(state).alias("state"))


def _write_history(versions: DataFrame, table: str) -> None:
    history = versions.select("*", "state.*", isnull("valid_to").alias("is_current"))
    Table(versions.sparkSession, table, HISTORY).replace(history)
