"""Erase sensor data from the archive and its derived tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugeworks.jobs.archive import ARCHIVE
from gaugeworks.jobs.window_tables import (
    DAILY_WINDOWS,
    HOT_TABLE,
    compute_daily_windows,
)
from gaugeworks.operators.joins import lookup
from gaugeworks.scratch import materialize
from gaugeworks.sources.tables import Table


@dataclass(frozen=True)
class SensorErasure:
    """Rewrites the three tables as if they had been built without the erased sensors' readings.

    Only day partitions containing those sensors are rewritten. The archive identifies those days,
    so it is updated last: an interrupted run can be retried, and rerunning a completed one is a
    no-op. Earlier versions of the hot table remain on disk until the storage layer expires them.
    """

    archive_table: str
    hot_table: str
    window_table: str

    def erase_unlisted(self, roster: DataFrame) -> None:
        """Erase sensors that are not in ``roster``. Readings with a null sensor are retained."""
        archive = Table(roster.sparkSession, self.archive_table, ARCHIVE).create()
        archived_sensors = archive.read().select("sensor").distinct().dropna()
        self.erase(archived_sensors.join(roster, "sensor", "left_anti"))

    def erase(self, sensors: DataFrame) -> None:
        """Erase every reading whose ``sensor`` exactly matches one in ``sensors``."""
        spark, sensors = sensors.sparkSession, materialize(sensors.select("sensor"))
        archive = Table(spark, self.archive_table, ARCHIVE).create()
        hot_table = Table(spark, self.hot_table, HOT_TABLE).create()
        window_table = Table(spark, self.window_table, DAILY_WINDOWS).create()

        def filter_to_sensors(df: DataFrame) -> DataFrame:
            return lookup(df, sensors, "sensor", how="left_semi")

        def exclude_sensors(df: DataFrame) -> DataFrame:
            return lookup(df, sensors, "sensor", how="left_anti")

        if not filter_to_sensors(hot_table.read()).isEmpty():
            hot_table.replace(exclude_sensors(hot_table.read()))
        affected_days = materialize(
            filter_to_sensors(archive.read()).select("day").distinct()
        )
        if not affected_days.isEmpty():
            remaining = exclude_sensors(archive.read_partitions_of(affected_days))
            # Recompute the windows: a mean that includes a NaN cannot be corrected by subtraction.
            _rewrite_days(window_table, affected_days, compute_daily_windows(remaining))
            _rewrite_days(archive, affected_days, remaining)


def _rewrite_days(table: Table, days: DataFrame, df: DataFrame) -> None:
    non_empty_days = df.select("day").distinct()
    empty_days = materialize(days.subtract(non_empty_days))
    table.rewrite_partitions(df)
    table.clear_partitions_of(empty_days)
