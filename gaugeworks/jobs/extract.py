"""Extract records from saved catalog pages into a directory of Avro files."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from gaugeworks.jobs.quarantine import RowCounts, Quarantine
from gaugeworks.operators import pages
from gaugeworks.operators.frames import (
    observe_row_count,
    create_literal_df,
    repartition_small_scan,
)
from gaugeworks.operators.joins import lookup
from gaugeworks.schemas import CHARACTER_SCHEMA
from gaugeworks.sources.avro import write_avro
from gaugeworks.sources.tables import TableLayout, Table

RECORD_NAME = "Character"

PAGE_LEDGER = TableLayout(
    "page bigint, finished_in int, fetch_id bigint, written bigint, rejected bigint"
)
REJECTS_BY_RUN = TableLayout(
    "page bigint, fetch_id bigint, position int, reason string, content string, run int",
    ("run",),
)
COMPLETED_RUNS = TableLayout("run int")


@dataclass(frozen=True)
class ParsedCrawl:
    """Validated records from each page's selected response, as yielded by ``parsed_crawl``."""

    answers: DataFrame


@contextmanager
def parsed_crawl(responses: DataFrame | ParsedCrawl) -> Iterator[ParsedCrawl]:
    """Read and parse a crawl once, for reuse by all extract attempts within the context."""
    if isinstance(responses, ParsedCrawl):
        yield responses
    else:
        with pages.first_answers(repartition_small_scan(responses)) as page_records:
            yield ParsedCrawl(page_records)


def extract_catalog(
    responses: DataFrame | ParsedCrawl,
    target: str,
    quarantine: Quarantine,
    on_the_way: Callable[[DataFrame], DataFrame] = lambda records: records,
) -> RowCounts:
    """Write the valid records from each page's first usable response to ``target``.

    A rerun either overwrites the directory or raises and leaves it unchanged. Invalid records and
    pages without a usable response are quarantined; the returned counts cover records only.
    ``on_the_way`` is an optional transform applied before writing, such as masking a field. To
    retry without reparsing the pages, pass a ``parsed_crawl`` of the responses.
    """
    with parsed_crawl(responses) as crawl:
        page_records = crawl.answers
        quarantine.keep(pages.rejects(page_records))
        records, get_written_count = observe_row_count(
            on_the_way(pages.filter_valid_records(page_records))
        )
        write_avro(records, target, CHARACTER_SCHEMA, RECORD_NAME)
        read_count, rejected_count = page_records.agg(
            count("position"), count("bad_field")
        ).first()
        return RowCounts(read_count, get_written_count(), rejected_count)


def resume_extract(
    responses: DataFrame, target: str, ledger_table: str, quarantine_table: str
) -> DataFrame:
    """Incrementally extract pages not completed by an earlier run and return the page ledger.

    Each run writes to ``run=N`` under ``target``, then commits by swapping in a new ledger. If a
    run fails before committing, the next one reuses its number and overwrites its files, so every
    page is extracted exactly once. Completed runs, including those with no pages to process, are
    recorded in the ``<ledger_table>_runs`` table.
    """
    spark = responses.sparkSession
    ledger = Table(spark, ledger_table, PAGE_LEDGER).create()
    quarantine = Table(spark, quarantine_table, REJECTS_BY_RUN).create()
    runs = Table(spark, f"{ledger_table}_runs", COMPLETED_RUNS).create()
    previous_ledger = ledger.read()
    # Also check the ledger, in case a run committed but failed before updating the runs table.
    run_id = (
        runs.read()
        .union(previous_ledger.select("finished_in"))
        .agg(F.max("run"))
        .first()[0]
        or 0
    ) + 1
    completed_pages = previous_ledger.filter(col("finished_in").isNotNull()).select(
        "page"
    )
    pending_responses = lookup(
        repartition_small_scan(responses), completed_pages, "page", how="left_anti"
    )

    with pages.first_answers(pending_responses) as page_records:
        progress = page_records.groupBy("page").agg(
            F.max(when(col("usable"), run_id)).alias("finished_in"),
            F.max(when(col("usable"), col("fetch_id"))).alias("fetch_id"),
            count_if(pages.is_valid_record()).alias("written"),
            count("bad_field").alias("rejected"),
        )
        usable = page_records.filter("usable")
        if not usable.isEmpty():
            write_avro(
                pages.filter_valid_records(usable),
                f"{target}/run={run_id}",
                CHARACTER_SCHEMA,
                RECORD_NAME,
            )
            quarantine.replace_partitions(
                pages.rejects(usable).withColumn("run", lit(run_id))
            )
        ledger.replace(
            previous_ledger.join(progress, "page", "left_anti").unionByName(progress)
        )
    runs.append(create_literal_df(spark, [(run_id,)], COMPLETED_RUNS.ddl))
    return ledger.read()
