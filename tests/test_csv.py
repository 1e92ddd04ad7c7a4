"""Tests for CSV parsing and file ingestion. The malformed lines are synthetic."""

import csv
import gzip
import math
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

from gaugeworks.errors import BadInputError
from gaugeworks.functions.csv_fields import split_fields, to_flag, to_number
from gaugeworks.jobs.backfill import publish_csv
from gaugeworks.jobs.quarantine import RowCounts, Quarantine
from gaugeworks.operators.csv_lines import (
    validate_lines,
    filter_valid_lines,
    filter_devices,
)
from gaugeworks.operators.frames import create_literal_df
from gaugeworks.operators.messages import decode_readings
from gaugeworks.sources import csv_files
from gaugeworks.sources.csv_files import (
    extract_file_id,
    numbered_lines,
    scan_lines,
    write_csv_files,
)
from gaugeworks.sources.topics import JsonLinesTopic
from gaugeworks.streaming.csv_folder import start_csv_watch
from gaugeworks.streaming.monitor import Monitor, backfill_and_monitor
from gaugeworks.streaming.runtime import StreamRun, await_all
from tests.comparing import assert_same_rows
from tests.crashes import delete_last_commit, evict_cached_blocks
from tests.samples import CSV_HEADER, at, make_csv_line, collect_sorted_rows


def apply(spark, column_fn, texts):
    df = create_literal_df(spark, [[text] for text in texts], "text string")
    return df.select("text", column_fn(col("text"))).collect()


def create_lines_df(spark, lines):
    return create_literal_df(
        spark, list(enumerate(lines, start=1)), "line_no bigint, line string"
    )


def test_split_fields_matches_python_csv_module(spark):
    rng = random.Random(2)
    lines = [
        "".join(rng.choices('"",,a \\ó', k=rng.randint(1, 12))) for _ in range(5000)
    ]
    assert apply(spark, split_fields, lines) == [
        (line, next(csv.reader([line]))) for line in lines
    ]


def test_to_number_parses_floats_and_returns_null_for_invalid_input(spark):
    valid = [
        "1",
        " -2.5 ",
        "+.5",
        "5.",
        "1E3",
        "1e-400",
        "1e999",
        "-NaN",
        " inf",
        "-Infinity",
    ]
    invalid = [
        "",
        " ",
        "n/a",
        "72.5F",
        "1d",
        "0x1p3",
        "2,5",
        "1_0",
        "e5",
        ".",
        "- 1",
        "infinit",
    ]
    expected = [(text, float(text)) for text in valid] + [
        (text, None) for text in invalid
    ]
    assert_same_rows(apply(spark, to_number, valid + invalid), expected)


def test_to_flag_is_true_only_for_recognized_values(spark):
    truthy = ["yes", "TRUE", "t", "1"]
    falsy = ["y", " true", "on", "", "1.0", "true\n", None]
    assert apply(spark, to_flag, truthy + falsy) == [
        (text, text in truthy) for text in truthy + falsy
    ]


def test_validate_lines_reports_first_failed_check(spark):
    other_fields = make_csv_line(0).partition(",")[2]
    cases = [
        (make_csv_line(0), "header"),
        ("", "short"),
        ("x,a,1,2", "short"),
        ('1,"a,0,0,t,0,t,0,0', "short"),
        (CSV_HEADER, "time"),
        *(
            (f"{ts},{other_fields}", "time")
            for ts in ("nan", "inf", "-0.001", "253402300800", "")
        ),
        (make_csv_line(0, temp=""), "number"),
        (make_csv_line(0, temp='"2,5"'), "number"),
        (f"-0.0004,{other_fields}", "good"),
        (make_csv_line(0, math.nan, device="") + ',"extra', "good"),
    ]
    validated_df = validate_lines(create_lines_df(spark, [line for line, _ in cases]))
    assert collect_sorted_rows(validated_df, "line", "verdict") == sorted(cases)


def test_timestamps_round_half_to_even_millisecond(spark):
    other_fields = make_csv_line(0).partition(",")[2]
    lines = [
        CSV_HEADER,
        *(f"{ts},{other_fields}" for ts in ("0.0625", "0.1875", "1.70406723E9")),
    ]
    readings_df = filter_valid_lines(validate_lines(create_lines_df(spark, lines)))
    assert collect_sorted_rows(readings_df, "timestamp") == [
        (62,),
        (188,),
        (1704067230000,),
    ]


@pytest.mark.parametrize(
    ("chosen", "kept"), [(["a"] * 2, ["a"] * 2), ([], [" a", "A", "a", "a"])]
)
def test_device_filter_matches_exactly_and_is_disabled_when_empty(spark, chosen, kept):
    lines = [
        CSV_HEADER,
        *(make_csv_line(0, device=name) for name in ("a", '"a"', "A", " a")),
    ]
    devices_df = create_literal_df(spark, list(zip(chosen)), "sensor string")
    readings_df = filter_devices(
        filter_valid_lines(validate_lines(create_lines_df(spark, lines))), devices_df
    )
    assert collect_sorted_rows(readings_df, "sensor") == list(zip(kept))


def test_rejected_lines_keep_line_numbers_across_file_splits(
    spark, work, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    lines = [
        "" if line_no % 70 == 1 else make_csv_line(line_no) for line_no in range(1, 301)
    ]
    (tmp_path / "long.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f"{CSV_HEADER}\nbroken\n".encode())
    )
    topic = JsonLinesTopic(spark, work.path("topic"))
    quarantine = Quarantine(work.table("bad"))

    assert publish_csv(spark, str(tmp_path), topic, quarantine) == RowCounts(
        300, 295, 5
    )
    rejected_rows = collect_sorted_rows(
        work.read(quarantine.table), "file", "line_no", "line"
    )
    assert [
        (Path(file).name, line_no, line) for file, line_no, line in rejected_rows
    ] == [
        *(("long.csv", line_no, "") for line_no in (71, 141, 211, 281)),
        ("packed.csv.gz", 2, "broken"),
    ]
    assert decode_readings(topic.read()).count() == 295


def test_line_numbers_are_stable_after_cache_eviction(spark, tmp_path, configure):
    (tmp_path / "a.csv").write_text(
        "\n".join(str(line_no) for line_no in range(1, 501))
    )
    configure("spark.sql.files.maxPartitionBytes", "500")
    with numbered_lines(
        scan_lines(spark.read, str(tmp_path)), lambda df: df
    ) as lines_df:
        evict_cached_blocks(spark)
        configure("spark.sql.files.maxPartitionBytes", "700")
        assert collect_sorted_rows(lines_df, "line_no", "line") == [
            (n, str(n)) for n in range(1, 501)
        ]


def test_strict_backfill_publishes_nothing_on_invalid_input(spark, work, tmp_path):
    (tmp_path / "a.csv").write_text(f"{CSV_HEADER}\n{make_csv_line(0)}\nbroken\n")
    topic = JsonLinesTopic(spark, work.path("topic"))
    with pytest.raises(BadInputError):
        publish_csv(
            spark, str(tmp_path), topic, Quarantine(work.table("bad"), strict=True)
        )
    assert topic.read().isEmpty()


def test_backfill_is_idempotent_for_both_monitor_tables(spark, work, tmp_path):
    history = [(180.0625, 30.0), (0, 20.0), (30, 26.0), (59.999, 29.0), (60, 26.5)]
    (tmp_path / "a.csv").write_text(
        "\n".join([CSV_HEADER, *(make_csv_line(*row) for row in history)])
    )
    topic = JsonLinesTopic(spark, work.path("topic"))
    quarantine = Quarantine(work.table("bad"))
    monitor = Monitor(work.table("hot"), work.table("windows"), by_reading_time=True)
    for _ in range(2):
        backfill_and_monitor(
            spark, str(tmp_path), topic, quarantine, monitor, work.path("saved")
        )

    assert collect_sorted_rows(work.read(monitor.hot_table), "temp") == [
        (26.5,),
        (29.0,),
        (30.0,),
    ]
    assert collect_sorted_rows(
        work.read(monitor.window_table), "timestamp", "avg", "count"
    ) == [
        (at(0), 25.0, 3),
        (at(60), 26.5, 1),
        (at(180), 30.0, 1),
    ]


def test_watched_files_are_published_exactly_once_after_crash(spark, work, tmp_path):
    topic = JsonLinesTopic(spark, work.path("topic"))
    run = StreamRun(work.path("progress"))
    ledger_table = work.table("ledger")
    quarantine_table = work.table("bad")

    def run_csv_watch():
        await_all(
            start_csv_watch(
                spark, str(tmp_path), run, topic, ledger_table, quarantine_table
            )
        )

    (tmp_path / "1.csv").write_text(
        f"{CSV_HEADER}\n{make_csv_line(5)}\n\n{make_csv_line(1)}\n"
    )
    run_csv_watch()
    delete_last_commit(run.checkpoint)
    (tmp_path / "2.csv").write_text(CSV_HEADER)
    run_csv_watch()

    assert collect_sorted_rows(decode_readings(topic.read()), "timestamp") == [
        (at(1),),
        (at(5),),
    ]
    assert collect_sorted_rows(work.read(quarantine_table), "line_no", "reason") == [
        (3, "short")
    ]
    assert collect_sorted_rows(
        work.read(ledger_table), "published", "rejected", "first_ts", "last_ts"
    ) == [
        (0, 0, None, None),
        (2, 1, at(1), at(5)),
    ]


def test_multipart_file_has_one_ledger_row_and_original_line_numbers(spark, work):
    bad_line_no = csv_files.LINES_PER_PART + 5
    line_col = (
        when(col("id") == bad_line_no, "broken")
        .otherwise(make_csv_line(0))
        .alias("line")
    )
    lines_df = spark.range(1, bad_line_no + 2).select(
        lit(7).alias("file_id"), col("id"), line_col
    )
    write_csv_files(lines_df.withColumnRenamed("id", "line_no"), work.path("csv"))
    topic = JsonLinesTopic(spark, work.path("topic"))
    run = StreamRun(work.path("progress"))
    ledger_table = work.table("ledger")
    quarantine_table = work.table("bad")
    await_all(
        start_csv_watch(
            spark, work.path("csv"), run, topic, ledger_table, quarantine_table
        )
    )

    assert len(spark.read.text(work.path("csv")).inputFiles()) == 2
    assert collect_sorted_rows(
        work.read(quarantine_table), extract_file_id("file"), "line_no"
    ) == [(7, bad_line_no)]
    assert collect_sorted_rows(work.read(ledger_table), "published", "rejected") == [
        (bad_line_no - 1, 1)
    ]
