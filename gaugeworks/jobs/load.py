"""Load Avro extracts into the typed character table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from gaugeworks.errors import BadInputError, JobError
from gaugeworks.functions.times import parse_instant
from gaugeworks.jobs.quarantine import RowCounts, Quarantine
from gaugeworks.operators.frames import (
    conform_to_schema,
    observe_row_count,
    create_literal_df,
    expand_struct,
)
from gaugeworks.schemas import CHARACTER_SCHEMA, build_character_ddl
from gaugeworks.sources.avro import read_avro
from gaugeworks.sources.tables import TableLayout, Table

CHARACTER_TABLE = TableLayout(build_character_ddl(id="bigint", created="timestamp"))

_LOAD_REPORT_DDL = (
    "snapshot_date date, records bigint, bad_records bigint, outcome string, "
    "table_rows bigint, table_date date"
)


def load_catalog(
    spark: SparkSession, source: str, table: str, quarantine: Quarantine
) -> RowCounts:
    """Overwrite the table with the Avro records at ``source``.

    Fields are matched by name and ``created`` is parsed as a timestamp; records where parsing fails
    are quarantined. Blocks until the load completes. On failure, raises and leaves the table
    unchanged.
    """
    parsed_created = struct(parse_instant(col("created")).alias("instant"))
    records = expand_struct(_read_extract(spark, source), parsed_created)
    is_valid = col("instant").isNotNull()
    invalid_records = records.filter(~is_valid).drop("instant")
    rejects = quarantine.keep(
        invalid_records.withColumn("reason", lit("unreadable created"))
    )
    target = Table(spark, table, CHARACTER_TABLE)
    records, get_read_count = observe_row_count(records)
    target.replace(records.filter(is_valid).withColumn("created", col("instant")))
    return RowCounts(
        get_read_count(), written=target.read().count(), rejected=rejects.count()
    )


def load_snapshots(
    spark: SparkSession, extracts: Mapping[date, str], table: str, quarantine_table: str
) -> DataFrame:
    """Load extracts in date order, each atomically, and return one report row per attempt.

    A single invalid record fails its extract. The table retains the last successful load, whose
    date and row count appear in the report, and loading continues with the next extract.
    """
    target = Table(spark, table, CHARACTER_TABLE)
    report, last_loaded_date = [], None
    for snapshot_date, source in sorted(extracts.items()):
        try:
            counts = load_catalog(
                spark, source, table, Quarantine(quarantine_table, strict=True)
            )
            result, last_loaded_date = (counts.read, 0, "loaded"), snapshot_date
        except BadInputError as error:
            result = (read_avro(spark, source).count(), error.rejected, "failed")
        report.append(
            (
                snapshot_date,
                *result,
                target.read().count() if target.exists() else 0,
                last_loaded_date,
            )
        )
    return create_literal_df(spark, report, _LOAD_REPORT_DDL)


def _read_extract(spark: SparkSession, source: str) -> DataFrame:
    records = read_avro(spark, source)
    missing = [
        f.name
        for f in CHARACTER_SCHEMA
        if not f.nullable and f.name not in records.columns
    ]
    if missing:
        raise JobError(f"the records at {source} lack the fields {', '.join(missing)}")
    return conform_to_schema(
        records, StructType.fromDDL(build_character_ddl(id="bigint"))
    )
