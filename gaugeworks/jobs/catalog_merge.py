"""Upsert a crawl into the character table by id, so that failed pages never cause deletions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_and, col, desc, lit, row_number, struct, when

from gaugeworks.jobs.quarantine import Quarantine
from gaugeworks.operators import pages
from gaugeworks.operators.frames import repartition_small_scan
from gaugeworks.operators.joins import HotKeys
from gaugeworks.schemas import CHARACTER_SCHEMA, build_character_ddl
from gaugeworks.sources.tables import TableLayout, Table

# The action column records the outcome of the latest merge for each row.
MERGED_CHARACTERS = TableLayout(f"{build_character_ddl(id='bigint')}, action string")


def store_characters(characters: DataFrame, table: str) -> None:
    """Overwrite the table with the given records, using the schema ``merge_crawl`` expects."""
    target = Table(characters.sparkSession, table, MERGED_CHARACTERS)
    target.replace(characters.withColumn("action", lit("kept")))


def merge_crawl(responses: DataFrame, table: str, quarantine: Quarantine) -> None:
    """Upsert the valid records from each page's first usable response into the table.

    Records are deduplicated by id, keeping the last one on the highest page. Each replaces all
    existing rows with its id and is marked ``unchanged`` if they all equal it, ``updated`` if any
    differ, or ``inserted`` if there are none. Other rows are ``kept``. A failed merge leaves the
    table unchanged.
    """
    target = Table(responses.sparkSession, table, MERGED_CHARACTERS).create()
    existing = target.read().drop("action")
    with pages.first_answers(repartition_small_scan(responses)) as page_records:
        quarantine.keep(pages.rejects(page_records))
        updates = _get_latest_per_id(pages.filter_valid_records(page_records)).to(
            existing.schema
        )
        target.replace(_upsert_characters(existing, updates))


def _get_latest_per_id(records: DataFrame) -> DataFrame:
    latest_first = Window.partitionBy("id").orderBy(desc("page"), desc("position"))
    return records.withColumn("place", row_number().over(latest_first)).filter(
        "place = 1"
    )


def _upsert_characters(existing: DataFrame, updates: DataFrame) -> DataFrame:
    record = struct(*CHARACTER_SCHEMA.names)
    hot_keys = HotKeys.of(existing, "id")
    comparison = (
        hot_keys.join(existing, updates.select("id", record.alias("winner")))
        .groupBy("id")
        .agg(bool_and(record.eqNullSafe(col("winner"))).alias("same"))
    )
    action = when(col("same"), "unchanged").when(~col("same"), "updated")
    upserted = updates.join(comparison, "id", "left").withColumn(
        "action", action.otherwise("inserted")
    )
    unmatched = hot_keys.join(existing, updates.select("id"), "left_anti").withColumn(
        "action", lit("kept")
    )
    return unmatched.unionByName(upserted.drop("same"))
