"""Recorded datasets, each stored as one Parquet file or folder under a common data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.schemas import VALUES_DDL, build_character_ddl
from gaugeworks.sources.topics import DELIVERY_DDL


@dataclass(frozen=True)
class Dataset:
    """A dataset with an explicit schema, which avoids reading files for schema inference."""

    name: str
    ddl: str

    def location(self, data_dir: str) -> str:
        """Return the dataset's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset as a batch DataFrame."""
        return spark.read.schema(self.ddl).parquet(self.location(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset as a streaming DataFrame, with no ordering guarantee."""
        # The file stream source rejects a single file path but accepts a glob that matches one.
        return spark.readStream.schema(self.ddl).parquet(
            f"{data_dir}/{{{self.name}}}.parquet"
        )


READINGS = Dataset("sensor_readings", f"sensor string, ts timestamp, {VALUES_DDL}")
MESSAGES = Dataset("sensor_messages", DELIVERY_DDL)
CSV_LINES = Dataset("sensor_csv_lines", "file_id bigint, line_no bigint, line string")
ROSTER = Dataset("sensor_roster", "sensor string, site string, replay boolean")
PAGES = Dataset(
    "character_pages",
    "fetch_id bigint, page bigint, fetched_at timestamp, http_status int, body string",
)
CHARACTERS = Dataset("staged_characters", build_character_ddl(id="bigint"))
SNAPSHOTS = Dataset("character_snapshots", f"{CHARACTERS.ddl}, snapshot_date date")

ALL_DATASETS = (READINGS, MESSAGES, CSV_LINES, ROSTER, PAGES, CHARACTERS, SNAPSHOTS)
