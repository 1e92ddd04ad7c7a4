"""Fetch a range of API pages in parallel and save the responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gaugeworks.errors import JobError
from gaugeworks.folders import Folder
from gaugeworks.operators.pages import count_records
from gaugeworks.sources.paged_api import PageRange, Transport, http_transport

_SAVED_DDL = "page bigint, url string, fetch_id bigint, body string, records int"


def scan_pages(
    spark: SparkSession,
    page_range: PageRange,
    target: str,
    *,
    attempts: int = 3,
    timeout_seconds: float = 30.0,
    connections: int | None = None,
    transport: Transport = http_transport,
) -> DataFrame:
    """Request each page until it returns a valid response, at most ``attempts`` times.

    Each attempt is one pass over the pending pages, saved to its own subfolder of ``target``.
    This gives an overloaded service time between retries and lets an interrupted scan resume
    after its last completed pass, so use a new target for each new crawl.
    ``connections`` limits concurrent requests and defaults to one per core.

    Returns one row per page: the ``attempts`` made, and the valid response's ``fetch_id`` and
    number of ``records``, which are null if every attempt failed.
    """
    if attempts < 1:
        raise ValueError("attempts must be at least 1")
    pending_df = page_range.addresses(spark)
    for attempt in range(1, attempts + 1):
        folder = Folder(spark, target) / f"attempt={attempt}"
        if not folder.is_complete():
            partitioned_df = pending_df.repartition(
                connections or spark.sparkContext.defaultParallelism
            )
            responses_df = transport(
                partitioned_df.withColumn("attempt", lit(attempt)), timeout_seconds
            )
            count_records(responses_df).drop("attempt").write.mode("overwrite").parquet(
                folder.uri
            )
            folder.mark_complete()
        saved_df = spark.read.schema(_SAVED_DDL).parquet(folder.uri)
        pending_df = saved_df.filter(col("records").isNull()).select("page", "url")
        if pending_df.isEmpty():
            break
    Folder(spark, target).mark_complete()
    return (
        read_responses(spark, target)
        .groupBy("page")
        .agg(
            F.max("attempt").alias("attempts"),
            F.max(when(col("records").isNotNull(), col("fetch_id"))).alias("fetch_id"),
            F.max("records").alias("records"),
        )
    )


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read responses from a completed scan, or from any Parquet data with the same columns."""
    folder = Folder(spark, path)
    if "attempt=1" in folder.names() and not folder.is_complete():
        raise JobError(f"the scan into {path} has not finished")
    return spark.read.parquet(path)
