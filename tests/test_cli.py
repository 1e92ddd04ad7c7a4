import json

import pytest

from gaugeworks.cli import main
from tests.samples import (
    CSV_HEADER,
    make_character,
    make_csv_line,
    payload,
    reading,
    create_readings_df,
    make_response,
    create_responses_df,
    collect_sorted_rows,
)


def run(command):
    return main(command.split())


def test_scanned_pages_are_loaded_into_table(spark, work, tmp_path, capsys):
    records = [make_character(1), make_character(2, created="soon")]
    (tmp_path / "page1").write_text(json.dumps({"results": records}))
    pages_path = work.path("pages")
    staging_path = work.path("avro")
    table = work.table("characters")

    assert (
        run(f"scan {tmp_path.as_uri()}/page {pages_path} --pages 2 --attempts 1") == 0
    )
    assert "1 of 2 pages answered" in capsys.readouterr().out
    assert run(f"refresh {pages_path} {staging_path} {table} --run-id monday") == 0
    assert (
        run(f"load {staging_path} {table} --quarantine {work.table('bad')} --strict")
        == 1
    )
    assert "1 bad input rows" in capsys.readouterr().err
    assert collect_sorted_rows(work.read(table), "id") == [(1,)]


def test_monitor_consumes_csv_backfill_and_repaired_messages(spark, work, tmp_path):
    lines = [
        CSV_HEADER,
        make_csv_line(0, 30.0),
        make_csv_line(1, 20.0),
        make_csv_line(2, 90.0, "other"),
    ]
    (tmp_path / "log.csv").write_text("\n".join(lines))
    topic = tmp_path / "topic"
    hot_table, window_table, quarantine_table, unrepaired_table = map(
        work.table, ["hot", "windows", "bad", "rest"]
    )
    monitor_command = f"monitor {topic} {hot_table} {window_table} --quarantine {quarantine_table} --checkpoint {work.path('c')}"

    assert (
        run(
            f"backfill {tmp_path}/log.csv {topic} --quarantine {quarantine_table}_lines --device a"
        )
        == 0
    )
    (topic / "by-hand.jsonl").write_bytes(payload(3, "31"))
    assert run(monitor_command) == 0
    assert (
        run(
            f"repair {quarantine_table} {topic} --ledger {work.table('repaired')} --quarantine {unrepaired_table}"
        )
        == 0
    )
    assert run(f"{monitor_command} --final") == 0
    assert collect_sorted_rows(work.read(hot_table), "temp") == [(30.0,), (31.0,)]
    assert (
        sum(count for (count,) in collect_sorted_rows(work.read(window_table), "count"))
        == 3
    )


@pytest.mark.parametrize(
    "command",
    [
        "extract {pages} {folder}",
        "resume-extract {pages} {folder} --ledger {table}",
        "merge-crawl {pages} {table}",
        "watch-csv {csv} {folder} --ledger {table} --checkpoint {folder}-progress",
        "backfill-and-monitor {csv} {folder} {table}_hot {table} --checkpoint {folder}-progress",
        "compact {readings} {table} --day 2025-03-31",
    ],
    ids=lambda command: command.split()[0],
)
def test_job_quarantines_invalid_row(spark, work, tmp_path, command):
    paths = {name: work.path(name) for name in ("pages", "readings", "folder")}
    create_responses_df(
        spark, [make_response(1, 1, [make_character(1), None])]
    ).write.parquet(paths["pages"])
    create_readings_df(spark, [reading(0), reading(None)]).write.parquet(
        paths["readings"]
    )
    (tmp_path / "log.csv").write_text(f"{CSV_HEADER}\n\n{make_csv_line(0)}")

    formatted_command = command.format(csv=tmp_path, table=work.table("t"), **paths)
    assert run(f"{formatted_command} --quarantine {work.table('bad')}") == 0
    assert work.read(work.table("bad")).count() == 1


def test_single_table_stream(spark, work, tmp_path):
    (tmp_path / "messages.jsonl").write_bytes(
        payload(9, 30.0) + b"\n" + payload(1, 20.0)
    )
    table = work.table("latest")
    assert (
        run(f"stream latest-readings {tmp_path} {table} --checkpoint {work.path('c')}")
        == 0
    )
    assert collect_sorted_rows(work.read(table), "temp", "is_hot") == [(30.0, True)]
