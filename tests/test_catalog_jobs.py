"""Tests for ETL from pages to the character table. All responses, valid or malformed, are synthetic."""

import json
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, udf
from gaugeworks.errors import BadInputError, JobError
from gaugeworks.folders import Folder
from gaugeworks.jobs.catalog_merge import merge_crawl, store_characters
from gaugeworks.jobs.extract import extract_catalog, parsed_crawl, resume_extract
from gaugeworks.jobs.history import merge_extract
from gaugeworks.jobs.load import load_catalog
from gaugeworks.jobs.quarantine import RowCounts, Quarantine
from gaugeworks.jobs.refresh import CatalogRefresh
from gaugeworks.operators.pages import validate_records, count_records
from gaugeworks.sources.avro import AVRO_FORMAT, read_avro
from tests.crashes import crash_in, evict_cached_blocks
from tests.samples import (
    make_character,
    create_characters_df,
    make_response,
    create_responses_df,
    collect_sorted_rows,
)


def omit_key(record, key):
    return {name: value for name, value in record.items() if name != key}


def test_validation_reports_first_invalid_field_and_extra_keys(spark):
    cases = [
        (make_character(1, type=None), None, ""),
        (omit_key(make_character(-(2**31)), "type"), None, ""),
        (
            make_character(
                1, origin={"url": "u", "x": [], "name": "n"}, é=1, Z=2, a=None
            ),
            None,
            "Z,a,é",
        ),
        *((element, "record", "") for element in (None, 5, "{}", [make_character(1)])),
        *((make_character(value), "id", "") for value in ("1", 1.0, 2**31, True, None)),
        (make_character(1, name=5, created=None), "name", ""),
        (make_character(1, type=False), "type", ""),
        (omit_key(make_character(1, Gender="none"), "gender"), "gender", "Gender"),
        (make_character(1, origin={"name": "n", "url": None}), "origin", ""),
        (make_character(1, location='{"name": "n", "url": "u"}'), "location", ""),
        *(
            (make_character(1, episode=value), "episode", "")
            for value in (["a", None], [1], "[]", {})
        ),
    ]
    validated_df = validate_records(
        create_responses_df(spark, [make_response(1, 1, [c[0] for c in cases])])
    )
    assert collect_sorted_rows(validated_df, "position", "bad_field", "extra_keys") == [
        (position, *case[1:]) for position, case in enumerate(cases, start=1)
    ]


def test_fuzzed_pages_parse_identically_with_leading_whitespace(spark):
    rng = random.Random(13)
    records = [
        make_character(1, name='"Ær"\n\\🦋', type=None),
        omit_key(make_character(2, episode=[]), "type"),
    ]
    canonical_body = json.dumps(
        {"info": {"next": None, "pages": 2}, "results": records}
    )
    bodies = [canonical_body]
    for offset in rng.choices(range(len(canonical_body)), k=1500):
        token = rng.choice(['"', ",", "\\", "\n", "0", "9" * 9, "]", "}", "null", ""])
        bodies.append(
            canonical_body[:offset]
            + token
            + canonical_body[offset + rng.choice([0, 1]) :]
        )

    def collect_validated_rows(padding):
        rows = [
            make_response(n, 1, body=padding + body) for n, body in enumerate(bodies)
        ]
        return (
            validate_records(create_responses_df(spark, rows))
            .drop("content")
            .toArrow()
            .to_pylist()
        )

    unpadded_rows = collect_validated_rows("")
    assert unpadded_rows == collect_validated_rows(" ")
    assert [row["record"] for row in unpadded_rows[:2]] == [
        r | {"type": None} for r in records
    ]


def test_response_must_be_single_object_with_results_array(spark):
    expected_counts = {
        '{"results": [null, NaN, [1, 2]]}': 3,
        '{"results": 1, "results": []}': 0,
        '{"info": {"results": 5}, "results": []}': 0,
        '{"results": [], "results": 1}': None,
        '{"results": "[]"}': None,
        '{"results": []} trailing': None,
        '[{"results": []}]': None,
        '{"Results": []}': None,
        None: None,
    }
    responses_df = create_responses_df(
        spark, [make_response(1, 1, body=body) for body in expected_counts]
    )
    assert (
        dict(collect_sorted_rows(count_records(responses_df), "body", "records"))
        == expected_counts
    )


def extract_ids(work, *ids, **options):
    responses_df = create_responses_df(
        work.spark,
        [make_response(1, 1, [make_character(character_id) for character_id in ids])],
    )
    return extract_catalog(
        responses_df, work.path("avro"), Quarantine(work.table("bad")), **options
    )


def test_extract_recovers_from_failed_write_and_interrupted_swap(spark, work):
    def read_stored_ids():
        return collect_sorted_rows(read_avro(spark, work.path("avro")), "id")

    extract_ids(work, 1)
    with pytest.raises(PySparkException, match="disk full"):
        failing_col = raise_error("disk full").cast("string")
        extract_ids(work, 2, on_the_way=lambda df: df.withColumn("name", failing_col))
    assert read_stored_ids() == [(1,)]
    output_dir = Folder(spark, work.path("avro"))
    output_dir.move_to(output_dir.hidden_sibling("outgoing"))
    assert read_stored_ids() == [(1,)]
    extract_ids(work, 3)
    assert read_stored_ids() == [(3,)]
    assert extract_ids(work) == RowCounts(0, 0, 0)
    assert read_stored_ids() == []


def test_row_counts_reflect_records_dropped_by_transform(work):
    assert extract_ids(
        work, 1, 2, on_the_way=lambda df: df.filter("id = 1")
    ) == RowCounts(2, 1, 0)


def test_empty_run_still_increments_run_number(spark, work):
    outputs = work.path("avro"), work.table("ledger"), work.table("bad")
    responses_df = create_responses_df(
        spark, [make_response(5, 1, [make_character(1)])]
    )
    assert resume_extract(responses_df.limit(0), *outputs).isEmpty()
    for _ in range(2):
        assert collect_sorted_rows(resume_extract(responses_df, *outputs)) == [
            (1, 2, 5, 1, 0)
        ]


def test_rerun_overwrites_extract_unless_strict_validation_fails(spark, work):
    output_path = work.path("extract")
    quarantine_table = work.table("rejects")
    initial_df = create_responses_df(spark, [make_response(1, 1, [make_character(9)])])
    extract_catalog(initial_df, output_path, Quarantine(quarantine_table))
    responses = [
        make_response(1, 1, body="<html>"),
        make_response(3, 1, [make_character(5)]),
        make_response(2, 1, [make_character(1), {"id": "~x"}]),
        make_response(4, 2, [make_character(1)]),
        make_response(5, 3),
        make_response(6, 3, body="<html>"),
    ]
    counts = extract_catalog(
        create_responses_df(spark, responses), output_path, Quarantine(quarantine_table)
    )
    assert counts == RowCounts(read=3, written=2, rejected=1)
    assert collect_sorted_rows(work.read(quarantine_table)) == [
        (1, 2, 2, "invalid id", '{"id":"~x"}'),
        (3, 6, None, "unusable response", "<html>"),
    ]
    with pytest.raises(BadInputError):
        extract_catalog(
            create_responses_df(spark, responses[:1]),
            output_path,
            Quarantine(quarantine_table, strict=True),
        )
    assert collect_sorted_rows(read_avro(spark, output_path), "id") == [(1,), (1,)]


def test_parsed_crawl_reads_each_response_once_across_retries(spark, work):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(body):
        read_count.add(1)
        return body

    def inject_failure(df):
        return df.withColumn("name", raise_error("disk full").cast("string"))

    output_path = work.path("extract")
    quarantine_table = work.table("rejects")
    responses_df = create_responses_df(
        spark, [make_response(1, 1, [make_character(1)]), make_response(2, 2)]
    )
    with parsed_crawl(responses_df.withColumn("body", count_reads("body"))) as crawl:
        with pytest.raises(PySparkException, match="disk full"):
            extract_catalog(
                crawl, output_path, Quarantine(quarantine_table), inject_failure
            )
        with pytest.raises(BadInputError):
            extract_catalog(
                crawl, output_path, Quarantine(quarantine_table, strict=True)
            )
        assert extract_catalog(
            crawl, output_path, Quarantine(quarantine_table)
        ) == RowCounts(1, 1, 0)
    assert read_count.value == 2
    assert collect_sorted_rows(read_avro(spark, output_path), "id") == [(1,)]


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_parsed_and_raw_crawl_extracts_match_even_after_cache_eviction(
    spark, work, copies
):
    def run_extract(source):
        counts = extract_catalog(
            source, work.path("avro"), Quarantine(work.table("bad"))
        )
        ids = collect_sorted_rows(read_avro(spark, work.path("avro")), "id")
        return (
            counts,
            ids,
            collect_sorted_rows(work.read(work.table("bad")), "fetch_id", "reason"),
        )

    rows = [
        make_response(1, 1, [make_character(1), make_character(1), None]),
        make_response(2, 1, [make_character(2)]),
        make_response(3, None, [make_character(3)]),
        make_response(4, 2, []),
        make_response(None, 3),
    ]
    expected = (
        RowCounts(read=4 * copies, written=3 * copies, rejected=copies),
        sorted([(1,), (1,), (3,)] * copies),
        [(1, "invalid record")] * copies + [(None, "unusable response")] * copies,
    )
    responses_df = create_responses_df(spark, rows * copies)
    assert run_extract(responses_df) == expected
    with parsed_crawl(responses_df) as crawl:
        assert run_extract(crawl) == expected
        evict_cached_blocks(spark)
        assert run_extract(crawl) == expected


def test_resumed_extract_writes_each_page_once(spark, work):
    outputs = output_path, ledger_table, quarantine_table = (
        work.path("avro"),
        work.table("ledger"),
        work.table("bad"),
    )
    first_batch = [make_response(5, 1, [make_character(1), None]), make_response(6, 2)]
    second_batch = [
        make_response(1, 1, [make_character(7)]),
        make_response(7, 2, [make_character(2)]),
        make_response(8, 3),
    ]
    responses_df = create_responses_df(spark, first_batch + second_batch)
    resume_extract(create_responses_df(spark, first_batch), *outputs)
    initial_files = set(read_avro(spark, output_path).inputFiles())
    with crash_in("gaugeworks.sources.tables.Table.replace"):
        resume_extract(responses_df, *outputs)
    resume_extract(responses_df, *outputs)
    all_files = set(read_avro(spark, output_path).inputFiles())
    resume_extract(responses_df, *outputs)

    assert initial_files < all_files == set(read_avro(spark, output_path).inputFiles())
    assert collect_sorted_rows(read_avro(spark, output_path), "id") == [(1,), (2,)]
    assert collect_sorted_rows(work.read(ledger_table)) == [
        (1, 1, 5, 1, 1),
        (2, 2, 7, 1, 0),
        (3, None, None, 0, 0),
    ]
    assert collect_sorted_rows(work.read(quarantine_table), "fetch_id", "reason") == [
        (5, "invalid record")
    ]


def test_load_overwrites_nested_table_only_on_success(spark, work):
    table = work.table("characters")
    quarantine_table = work.table("rejects")

    def run_load(dir_name, records, strict):
        reordered_df = create_characters_df(spark, records).select(*sorted(records[0]))
        reordered_df.write.format(AVRO_FORMAT).save(work.path(dir_name))
        return load_catalog(
            spark, work.path(dir_name), table, Quarantine(quarantine_table, strict)
        )

    run_load("first", [make_character(8), make_character(9)], strict=True)
    assert run_load(
        "second", [make_character(1), make_character(2, created="soon")], False
    ) == RowCounts(2, 1, 1)
    assert collect_sorted_rows(work.read(quarantine_table), "id", "reason") == [
        (2, "unreadable created")
    ]
    with pytest.raises(BadInputError):
        run_load(
            "third", [make_character(3), make_character(4, created="")], strict=True
        )
    spark.range(1).write.format(AVRO_FORMAT).save(work.path("other"))
    with pytest.raises(JobError, match="lack the fields name"):
        load_catalog(spark, work.path("other"), table, Quarantine(quarantine_table))
    created = datetime(2020, 1, 2, 3, 4, 5, 678000, UTC)
    assert work.read(table).toArrow().to_pylist() == [
        make_character(1, created=created)
    ]


def test_refresh_resumes_after_last_completed_stage(spark, work):
    records = [make_character(1), make_character(2, created=""), make_character(None)]
    create_responses_df(spark, [make_response(1, 1, records)]).write.parquet(
        work.path("pages")
    )
    refresh = CatalogRefresh(
        spark, work.path("pages"), work.path("avro"), work.table("characters")
    )
    with crash_in("gaugeworks.jobs.refresh.load_catalog"):
        refresh.run("monday")
    staged_files = read_avro(spark, refresh.staging).inputFiles()

    run_log = collect_sorted_rows(refresh.run("monday"))
    assert run_log == [("monday", "extract", 3, 2, 1), ("monday", "load", 2, 1, 1)]
    assert read_avro(spark, refresh.staging).inputFiles() == staged_files
    assert collect_sorted_rows(work.read(refresh.table), "id") == [(1,)]


def test_crawl_merge_is_idempotent(spark, work):
    table = work.table("characters")
    quarantine = Quarantine(work.table("rejects"))
    existing_records = [
        make_character(1),
        make_character(1),
        make_character(2, type=None),
        make_character(3),
        make_character(3),
    ]
    store_characters(create_characters_df(spark, existing_records), table)
    responses_df = create_responses_df(
        spark,
        [
            make_response(1, 2, [make_character(1), make_character(2)]),
            make_response(2, 1, [make_character(1, name="x")]),
        ],
    )
    merge_crawl(responses_df, table, quarantine)
    expected_actions = [(1, "unchanged"), (2, "updated"), (3, "kept"), (3, "kept")]
    assert collect_sorted_rows(work.read(table), "id", "action") == expected_actions
    merged_records = work.read(table).drop("action").orderBy("id").collect()
    merge_crawl(responses_df, table, quarantine)
    assert work.read(table).drop("action").orderBy("id").collect() == merged_records


def test_history_merge_is_idempotent_and_rejects_older_extracts(spark, work):
    table = work.table("history")
    first_day, second_day, third_day = (date(2025, 3, day) for day in (1, 8, 15))
    extracts = {
        first_day: [make_character(1), make_character(2)],
        second_day: [make_character(1, name="renamed")],
        third_day: [make_character(1, status="gone"), make_character(2)],
    }
    for day in (first_day, second_day, third_day, third_day):
        merge_extract(create_characters_df(spark, extracts[day]), day, table)
    assert collect_sorted_rows(
        work.read(table), "id", "valid_from", "valid_to", "status"
    ) == [
        (1, first_day, third_day, "active"),
        (1, third_day, None, "gone"),
        (2, first_day, second_day, "active"),
        (2, third_day, None, "active"),
    ]
    with pytest.raises(JobError):
        merge_extract(
            create_characters_df(spark, extracts[first_day]), first_day, table
        )
