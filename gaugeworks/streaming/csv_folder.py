"""Watch a folder of logger CSV files and publish each new file once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_millis, when
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.jobs.backfill import checked_files
from gaugeworks.operators.csv_lines import GOOD, HEADER, bad_lines, filter_valid_lines
from gaugeworks.operators.messages import encode_messages
from gaugeworks.sources.csv_files import scan_lines
from gaugeworks.sources.tables import TableLayout, Table
from gaugeworks.sources.topics import NO_FILE_AGE_LIMIT_OPTIONS, Topic
from gaugeworks.streaming.runtime import MicroBatch, StreamRun

FILE_LEDGER_LAYOUT = TableLayout(
    "file string, published bigint, rejected bigint, first_ts timestamp, last_ts timestamp, "
    "batch string",
    ("batch",),
)
REJECTED_LINES_LAYOUT = TableLayout(
    "file string, line_no bigint, reason string, line string, batch string", ("batch",)
)


def start_csv_watch(
    spark: SparkSession,
    folder: str,
    run: StreamRun,
    topic: Topic,
    ledger_table: str,
    quarantine_table: str,
) -> list[StreamingQuery]:
    """Publish the valid lines of each new file and record the file in the ledger table.

    A file must be complete when it appears; later changes to it are not read.
    """
    ledger = Table(spark, ledger_table, FILE_LEDGER_LAYOUT).create()
    quarantine = Table(spark, quarantine_table, REJECTED_LINES_LAYOUT).create()

    def publish_batch(batch: MicroBatch) -> None:
        with checked_files(batch.rows) as lines:
            topic.publish(encode_messages(filter_valid_lines(lines)), segment=batch.tag)
            batch.append_once(quarantine, bad_lines(lines))
            batch.append_once(ledger, _build_ledger_entries(lines))

    # A logger may upload files weeks late with their original modification times.
    reader = spark.readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS)
    return [run.each_batch("files", scan_lines(reader, folder), publish_batch)]


def _build_ledger_entries(lines: DataFrame) -> DataFrame:
    valid_event_time = when(col("verdict") == GOOD, timestamp_millis("timestamp"))
    return lines.groupBy("file").agg(
        count(valid_event_time).alias("published"),
        count_if(~col("verdict").isin(GOOD, HEADER)).alias("rejected"),
        F.min(valid_event_time).alias("first_ts"),
        F.max(valid_event_time).alias("last_ts"),
    )
