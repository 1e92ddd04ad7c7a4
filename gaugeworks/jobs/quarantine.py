"""Quarantine handling for invalid batch job input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugeworks.errors import BadInputError
from gaugeworks.sources.tables import TableLayout, Table


@dataclass(frozen=True)
class RowCounts:
    """Row counts for a job run. Each is measured independently so that data loss is detectable."""

    read: int
    written: int
    rejected: int


@dataclass(frozen=True)
class Quarantine:
    """A table of the latest run's rejected rows. In strict mode, any rejected row fails the job."""

    table: str
    strict: bool = False

    def keep(self, rejects: DataFrame) -> DataFrame:
        """Overwrite the table with ``rejects`` and read it back. Call before writing any target."""
        layout = TableLayout(rejects.schema.toNullable().toDDL())
        table = Table(rejects.sparkSession, self.table, layout)
        table.replace(rejects)
        quarantined = table.read()
        if self.strict and (count := quarantined.count()):
            raise BadInputError(count, self.table)
        return quarantined
