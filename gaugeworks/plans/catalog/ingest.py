"""Ingest data from the paginated API into the character table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from gaugeworks.analytics.catalog import (
    crawl_outcomes,
    flatten_characters,
    page_coverage,
)
from gaugeworks.jobs.catalog_merge import merge_crawl, store_characters
from gaugeworks.jobs.extract import extract_catalog, resume_extract
from gaugeworks.jobs.history import merge_extract, rebuild_history
from gaugeworks.jobs.load import load_catalog, load_snapshots
from gaugeworks.jobs.quarantine import Quarantine
from gaugeworks.jobs.refresh import CatalogRefresh
from gaugeworks.jobs.scan import scan_pages
from gaugeworks.operators.frames import repartition_small_scan
from gaugeworks.operators.pages import validate_records
from gaugeworks.operators.snapshots import snapshot_dates
from gaugeworks.scratch import Workspace
from gaugeworks.sources.avro import AVRO_FORMAT, read_avro
from gaugeworks.sources.datasets import CHARACTERS, PAGES, SNAPSHOTS
from gaugeworks.sources.paged_api import PageRange, create_replay_transport

CATALOG_URL = "https://catalog.example/api/character?page="
CRAWL_INTERRUPTED_AT = datetime(2025, 3, 31, 3, tzinfo=UTC)


def paged_scan_with_retries(
    spark: SparkSession, data_dir: str, attempts: int = 3
) -> DataFrame:
    """Scan all pages with retries, replaying recorded responses, and return each page's outcome."""
    pages_df = PAGES.read(spark, data_dir)
    return scan_pages(
        spark,
        _get_crawled_page_range(pages_df),
        Workspace(spark).path("responses"),
        attempts=attempts,
        transport=create_replay_transport(pages_df, attempts),
    )


def page_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every page URL in the crawl and whether it needs to be refetched."""
    pages_df = PAGES.read(spark, data_dir)
    return page_coverage(pages_df, _get_crawled_page_range(pages_df))


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize crawl responses by hour, HTTP status and outcome."""
    return crawl_outcomes(PAGES.read(spark, data_dir))


def character_record_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first invalid field and any unexpected keys for each fetched record."""
    records_df = validate_records(
        repartition_small_scan(PAGES.read(spark, data_dir))
    ).filter(isnotnull("position"))
    return records_df.select("fetch_id", "position", "bad_field", "extra_keys")


def extract_pages_to_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the recorded pages to Avro and read the records back."""
    workspace = Workspace(spark)
    output_path = workspace.path("extract")
    extract_catalog(
        PAGES.read(spark, data_dir), output_path, Quarantine(workspace.table("rejects"))
    )
    return flatten_characters(read_avro(spark, output_path))


def extract_resume_after_stop(
    spark: SparkSession, data_dir: str, interrupted_at: datetime = CRAWL_INTERRUPTED_AT
) -> DataFrame:
    """Extract pages fetched before an interruption, resume with the rest, and return the ledger."""
    workspace = Workspace(spark)
    pages_df = PAGES.read(spark, data_dir)
    outputs = (
        workspace.path("extract"),
        workspace.table("ledger"),
        workspace.table("rejects"),
    )
    resume_extract(pages_df.filter(col("fetched_at") < interrupted_at), *outputs)
    return resume_extract(pages_df, *outputs)


def load_avro_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged extract as Avro, load it, and return the character table."""
    workspace = Workspace(spark)
    source_path = workspace.path("extract")
    table = workspace.table("characters")
    CHARACTERS.read(spark, data_dir).write.format(AVRO_FORMAT).save(source_path)
    load_catalog(spark, source_path, table, Quarantine(workspace.table("rejects")))
    return flatten_characters(workspace.read(table))


def extract_then_load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restartable refresh from recorded pages via Avro and return the character table."""
    workspace = Workspace(spark)
    table = workspace.table("characters")
    CatalogRefresh(
        spark, PAGES.location(data_dir), workspace.path("extract"), table
    ).run("refresh")
    return flatten_characters(workspace.read(table))


def strict_refresh_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical snapshots in order, each atomically, and return every attempt's outcome."""
    workspace = Workspace(spark)
    snapshots_df = SNAPSHOTS.read(spark, data_dir)
    staging_dir = workspace.path("extracts")
    snapshots_df.write.format(AVRO_FORMAT).partitionBy("snapshot_date").save(
        staging_dir
    )
    paths_by_date = {
        day: f"{staging_dir}/snapshot_date={day}"
        for day in snapshot_dates(snapshots_df)
    }
    return load_snapshots(
        spark, paths_by_date, workspace.table("characters"), workspace.table("rejects")
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crawl into the staged characters by id and return each row with its merge action."""
    workspace = Workspace(spark)
    table = workspace.table("characters")
    store_characters(CHARACTERS.read(spark, data_dir), table)
    merge_crawl(
        PAGES.read(spark, data_dir), table, Quarantine(workspace.table("rejects"))
    )
    return flatten_characters(workspace.read(table))


def character_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status and location history, merge in the latest snapshot, and return the table."""
    workspace = Workspace(spark)
    snapshots_df = SNAPSHOTS.read(spark, data_dir)
    table = workspace.table("history")
    latest_date = snapshots_df.agg(F.max("snapshot_date")).first()[0]
    rebuild_history(snapshots_df.filter(col("snapshot_date") < lit(latest_date)), table)
    if latest_date is not None:
        merge_extract(
            snapshots_df.filter(col("snapshot_date") == latest_date), latest_date, table
        )
    return workspace.read(table)


def _get_crawled_page_range(pages_df: DataFrame) -> PageRange:
    return PageRange(CATALOG_URL, pages_df.agg(F.max("page")).first()[0] or 0)
