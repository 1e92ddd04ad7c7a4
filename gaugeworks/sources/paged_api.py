"""Page ranges and request transports for paginated APIs.

A transport takes request rows with ``page``, ``url`` and ``attempt``, and adds ``fetch_id``,
``fetched_at``, ``http_status`` and ``body``. The last two are null if there was no response.
"""

from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat, lit, row_number, shiftleft
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeworks import __version__

Transport = Callable[[DataFrame, float], DataFrame]

_HEADERS = {"Accept": "application/json", "User-Agent": f"gaugeworks/{__version__}"}
# Limit the response bodies per Arrow batch to keep task memory usage low.
_BODIES_PER_BATCH = 32
_RESPONSE_DDL = "fetched_at timestamp, http_status int, body string"


@dataclass(frozen=True)
class PageRange:
    """Pages 1 through ``pages``. Each URL is ``base_url`` followed by the page number."""

    base_url: str
    pages: int

    def addresses(self, spark: SparkSession) -> DataFrame:
        """Return one row per page with ``page`` and ``url`` columns."""
        page_numbers = spark.range(1, self.pages + 1).toDF("page")
        return page_numbers.withColumn("url", concat(lit(self.base_url), "page"))


def http_transport(requests: DataFrame, timeout_seconds: float) -> DataFrame:
    """Fetch pages on the executors, one request at a time per task."""
    # Pack the attempt into the high bits so a page's fetch ID increases with each retry.
    fetch_id = shiftleft(col("attempt").cast("bigint"), 48) + col("page")
    requests_with_id = requests.withColumn("fetch_id", fetch_id)
    output_schema = StructType.fromDDL(
        f"{requests_with_id.schema.toNullable().toDDL()}, {_RESPONSE_DDL}"
    )

    def fetch_page(url: str) -> dict:
        result = {"fetched_at": datetime.now(UTC)}
        with suppress(OSError, HTTPException, UnicodeDecodeError):
            try:
                response = urlopen(
                    Request(url, headers=_HEADERS), timeout=timeout_seconds
                )
            except HTTPError as error_response:
                response = error_response
            with response:
                result["http_status"] = response.status
                result["body"] = response.read().decode("utf-8")
        return result

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _BODIES_PER_BATCH):
                chunk = batch.slice(offset, _BODIES_PER_BATCH).to_pylist()
                rows = [request | fetch_page(request["url"]) for request in chunk]
                yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(output_schema))

    return requests_with_id.mapInArrow(fetch_batches, output_schema)


def create_replay_transport(responses: DataFrame, max_attempts: int) -> Transport:
    """Replay a recorded crawl: a page's nth request gets its nth response by ``fetch_id``."""
    attempt = row_number().over(Window.partitionBy("page").orderBy("fetch_id"))
    ranked_responses = responses.select(
        "page",
        attempt.alias("attempt"),
        "fetch_id",
        "fetched_at",
        "http_status",
        "body",
    )
    eligible_responses = ranked_responses.filter(col("attempt") <= max_attempts)
    return lambda requests, _timeout: requests.join(
        eligible_responses, ["page", "attempt"], "left"
    )
