"""End-to-end catalog refresh: saved API responses to Avro staging to the typed table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeworks.errors import JobError
from gaugeworks.folders import Folder
from gaugeworks.jobs.extract import extract_catalog
from gaugeworks.jobs.load import load_catalog
from gaugeworks.jobs.quarantine import RowCounts, Quarantine
from gaugeworks.jobs.scan import read_responses
from gaugeworks.operators.frames import create_literal_df
from gaugeworks.sources.tables import TableLayout, Table

STAGE_LOG = TableLayout(
    "run_id string, stage string, rows_read bigint, rows_written bigint, rows_rejected bigint"
)


@dataclass(frozen=True)
class CatalogRefresh:
    """Extract ``source`` into the Avro folder ``staging``, then load that into ``table``.

    The job maintains three auxiliary tables, named by adding a suffix to the target table:
    ``_extract_rejects``, ``_load_rejects`` and ``_stages`` (the log of completed stages).
    """

    spark: SparkSession
    source: str
    staging: str
    table: str
    strict: bool = False

    def run(self, run_id: str) -> DataFrame:
        """Run the stages not yet logged under ``run_id`` and return the run's log entries."""
        stage_log = Table(self.spark, f"{self.table}_stages", STAGE_LOG).create()
        is_current_run = col("run_id") == run_id
        completed_stages = {
            row.stage for row in stage_log.read().filter(is_current_run).collect()
        }
        for stage, run_stage in (("extract", self._extract), ("load", self._load)):
            if stage not in completed_stages:
                counts = run_stage()
                entry = (run_id, stage, counts.read, counts.written, counts.rejected)
                stage_log.append(create_literal_df(self.spark, [entry], STAGE_LOG.ddl))
        return stage_log.read().filter(is_current_run)

    def _extract(self) -> RowCounts:
        responses_df = read_responses(self.spark, self.source)
        return extract_catalog(responses_df, self.staging, self._quarantine("extract"))

    def _load(self) -> RowCounts:
        if not Folder(self.spark, self.staging).is_complete():
            raise JobError(f"{self.staging} does not hold a finished extract")
        return load_catalog(
            self.spark, self.staging, self.table, self._quarantine("load")
        )

    def _quarantine(self, stage: str) -> Quarantine:
        return Quarantine(f"{self.table}_{stage}_rejects", self.strict)
