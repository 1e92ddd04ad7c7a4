import math
from datetime import date
from unittest.mock import patch

import pytest

from gaugeworks.functions.times import DAY
from gaugeworks.jobs import window_tables
from gaugeworks.jobs.archive import compact_archive, merge_csv_history, store_readings
from gaugeworks.jobs.dead_letters import republish_repaired
from gaugeworks.jobs.erasure import SensorErasure
from gaugeworks.jobs.quarantine import Quarantine
from gaugeworks.jobs.reconcile import reconcile
from gaugeworks.jobs.retention import ArchiveRetention
from gaugeworks.operators import messages
from gaugeworks.operators.frames import create_literal_df
from gaugeworks.operators.messages import decode_readings
from gaugeworks.sources.datasets import CSV_LINES
from gaugeworks.sources.tables import Table
from gaugeworks.sources.topics import JsonLinesTopic
from tests.crashes import crash_in
from tests.samples import (
    CSV_HEADER,
    at,
    make_csv_line,
    create_deliveries_df,
    delivery,
    reading,
    create_readings_df,
    collect_sorted_rows,
)


def create_csv_lines_df(spark, *lines):
    rows = [
        (1, line_no, line) for line_no, line in enumerate([CSV_HEADER, *lines], start=1)
    ]
    return create_literal_df(spark, rows, CSV_LINES.ddl)


def test_in_place_compaction_preserves_other_partitions(spark, work):
    table = work.table("archive")
    quarantine = Quarantine(work.table("undated"))
    rows = (
        [reading(0, math.nan, None)] * 3
        + [reading(0, 1.0), reading(None)]
        + [reading(DAY)] * 2
    )
    store_readings(create_readings_df(spark, rows), table)
    day = date(2025, 3, 31)

    manifest_df = compact_archive(work.read(table), table, quarantine, [day])
    assert collect_sorted_rows(manifest_df) == [(day, 4, 2, 1, at(0), at(0))]
    assert collect_sorted_rows(work.read(table), "ts") == [(at(0),)] * 2 + [
        (at(DAY),)
    ] * 2 + [(None,)]
    assert collect_sorted_rows(work.read(quarantine.table), "reason") == [("no time",)]
    rerun_manifest_df = compact_archive(work.read(table), table, quarantine, [day])
    assert collect_sorted_rows(rerun_manifest_df, "rows_in", "rows_out") == [(2, 2)]


def test_csv_merge_can_be_retried_after_crash(spark, work):
    table = work.table("archive")
    quarantine = Quarantine(work.table("bad"))
    rows = [reading(0, 1.0), reading(0, 2.0), reading(5, 3.0), reading(0, 4.0, None)]
    store_readings(create_readings_df(spark, rows), table)
    lines_df = create_csv_lines_df(
        spark,
        make_csv_line(0, 8.0),
        make_csv_line(0, 9.0),
        make_csv_line(DAY, 7.0),
        "broken",
    )
    with crash_in("gaugeworks.sources.tables.Table.replace_partitions"):
        merge_csv_history(lines_df, table, quarantine)
    merge_csv_history(lines_df, table, quarantine)
    assert collect_sorted_rows(work.read(table), "temp") == [
        (3.0,),
        (4.0,),
        (7.0,),
        (9.0,),
    ]
    assert collect_sorted_rows(work.read(quarantine.table), "line_no", "reason") == [
        (5, "short")
    ]


def test_out_of_order_message_batches_merge_exactly_once(spark, work):
    table = work.table("minutes")
    archive_df = create_readings_df(spark, [reading(0, 10.0)])
    first_day = [
        delivery(1, 5, 20.0),
        delivery(1, 5, 20.0),
        delivery(2, 6, 99.0, taken=0),
    ]
    second_day = [delivery(3, DAY, 60.0, taken=9)]
    window_tables.store_minutes(archive_df, table)
    for deliveries in (second_day, first_day + second_day):
        window_tables.merge_messages(
            create_deliveries_df(spark, deliveries), archive_df, table
        )
    assert collect_sorted_rows(
        work.read(table), "timestamp", "avg", "count", "added"
    ) == [(at(0), 30.0, 3, 2)]


def test_rebuild_overwrites_hot_table(spark, work):
    archive_df = create_readings_df(
        spark, [reading(None, 27.0, None), reading(0, 31.0)]
    )
    for threshold in (26.0, 30.0):
        window_tables.rebuild_hot_table(archive_df, work.table("hot"), threshold)
    assert collect_sorted_rows(work.read(work.table("hot")), "temp") == [(31.0,)]


def test_reconcile_stores_missing_readings_once_with_corrected_values(spark, work):
    lines_df = create_csv_lines_df(
        spark,
        make_csv_line(1),
        make_csv_line(2),
        make_csv_line(3, 5.0),
        make_csv_line(3, 6.0),
    )
    archive_df = create_readings_df(spark, [reading(1, None)])
    deliveries = [delivery(1, 9, taken=2)]
    missing_table = work.table("lost")
    report_table = work.table("report")
    reconcile(
        lines_df,
        archive_df,
        create_deliveries_df(spark, deliveries),
        missing_table,
        report_table,
    )
    assert collect_sorted_rows(work.read(missing_table), "ts", "temp") == [(at(3), 6.0)]
    assert collect_sorted_rows(work.read(report_table)) == [
        ("a", date(2025, 3, 31), 3, 2, 1, 1)
    ]


def test_repaired_messages_are_republished_with_valid_payloads(spark, work):
    topic = JsonLinesTopic(spark, work.path("topic"))
    quarantine = Quarantine(work.table("bad"))
    dead_letters_df = create_deliveries_df(
        spark, [delivery(1, 0, "27.5")] * 2 + [(2, at(0), b"\xff")]
    )
    republish_repaired(dead_letters_df, topic, work.table("repaired"), quarantine)
    assert collect_sorted_rows(decode_readings(topic.read(), strict=True), "temp") == [
        (27.5,)
    ]
    assert collect_sorted_rows(work.read(quarantine.table), "payload") == [(b"\xff",)]


@pytest.mark.parametrize(
    "step", ["folders.Folder.move_to", "sources.tables.Table.clear_partitions_of"]
)
def test_retention_recovers_from_crash_without_data_loss_or_duplicates(
    spark, work, step
):
    retention = ArchiveRetention(
        *map(work.table, ["archive", "summary", "bad"]), retention_days=1
    )
    archived_rows = [reading(-1, 10.0), reading(-2, math.nan), reading(-3, 20.0)]
    store_readings(create_readings_df(spark, archived_rows), retention.archive_table)
    late = delivery(2, DAY, 60.0, taken=-9)
    malformed = (4, at(5), b"made up")
    deliveries_df = create_deliveries_df(
        spark, [delivery(1, 0), late, late, delivery(3, DAY), malformed]
    )
    days = date(2025, 3, 30), date(2025, 3, 31), date(2025, 4, 1)
    for day in days[1:]:
        with crash_in(f"gaugeworks.{step}"):
            retention.run(deliveries_df, day)
        retention.run(deliveries_df, day)
    retention.run(deliveries_df, days[1])

    assert collect_sorted_rows(
        retention.read(spark), "day", "tier", "readings", "temps", "avg_temp"
    ) == [
        (days[0], "summary", 4, 3, 30.0),
        (days[1], "summary", 1, 1, 20.0),
        (days[2], "archive", 1, 1, 20.0),
    ]
    assert collect_sorted_rows(work.read(retention.quarantine_table), "message_id") == [
        (4,)
    ]


def test_retention_finds_expired_partitions_without_scanning_rows(spark, work):
    retention = ArchiveRetention(
        *map(work.table, ["archive", "summary", "bad"]), retention_days=1
    )
    archived_rows = [
        reading(-DAY - 1),
        reading(-1),
        reading(-1, sensor="b"),
        reading(0),
    ]
    store_readings(create_readings_df(spark, archived_rows), retention.archive_table)
    with patch.object(Table, "clear_partitions_of") as mock_clear:
        retention.run(create_deliveries_df(spark, []), date(2025, 3, 31))
    (expired_days_df,) = mock_clear.call_args.args
    assert expired_days_df.inputFiles() == []
    assert collect_sorted_rows(expired_days_df) == [
        (date(2025, 3, 29),),
        (date(2025, 3, 30),),
    ]


def test_retention_keeps_payloads_only_for_rejected_messages(spark, work):
    retention = ArchiveRetention(*map(work.table, ["archive", "summary", "bad"]))
    # The malformed message is synthetic.
    deliveries_df = create_deliveries_df(spark, [delivery(1, 0), (2, at(1), b"\xff")])
    with patch.object(
        messages, "as_readings", wraps=messages.as_readings
    ) as mock_as_readings:
        retention.run(deliveries_df, date(2025, 3, 31))
    (messages_df,) = mock_as_readings.call_args.args
    assert collect_sorted_rows(messages_df, "message_id", "payload") == [
        (1, None),
        (2, b"\xff"),
    ]
    rejected_df = work.read(retention.quarantine_table)
    assert collect_sorted_rows(rejected_df, "payload", "reason") == [
        (b"\xff", "encoding")
    ]


def test_retention_handles_nulls_duplicates_zero_timestamps_and_empty_input(
    spark, work
):
    retention = ArchiveRetention(
        *map(work.table, ["archive", "summary", "bad"]), retention_days=1
    )
    retention.run(create_deliveries_df(spark, []), date(2025, 3, 30))
    assert retention.read(spark).isEmpty()

    archived_rows = [reading(-1, None)] * 2 + [reading(-1, sensor=None), reading(None)]
    store_readings(create_readings_df(spark, archived_rows), retention.archive_table)
    # The malformed messages are synthetic.
    malformed = [(3, at(5), b"made up")] * 2 + [(4, at(6), b"")]
    valid = [delivery(1, 0)] * 2 + [delivery(2, 1, timestamp=0), delivery(None, 2)]
    retention.run(create_deliveries_df(spark, valid + malformed), date(2025, 3, 31))
    assert collect_sorted_rows(
        retention.read(spark), "sensor", "day", "tier", "readings", "avg_temp"
    ) == [
        ("a", date(1970, 1, 1), "summary", 1, 20.0),
        ("a", date(2025, 3, 30), "summary", 2, None),
        ("a", date(2025, 3, 31), "archive", 2, 20.0),
        ("a", None, "archive", 1, 20.0),
        (None, date(2025, 3, 30), "summary", 1, 20.0),
    ]
    rejected_df = work.read(retention.quarantine_table)
    assert (
        collect_sorted_rows(rejected_df, "message_id", "publish_time", "payload")
        == malformed
    )


def test_erasure_resumes_after_crash_and_is_idempotent(spark, work):
    tables = archive_table, hot_table, window_table = [
        work.table(name) for name in ("archive", "hot", "windows")
    ]
    unlisted_rows = [
        reading(0, math.nan, "A"),
        reading(DAY, 40.0, "A"),
        reading(None, 40.0, "A"),
    ]
    readings_df = create_readings_df(
        spark, [reading(1, 30.0), reading(2, 20.0, None), *unlisted_rows]
    )
    store_readings(readings_df, archive_table)
    window_tables.rebuild_hot_table(readings_df, hot_table)
    window_tables.rebuild_window_table(readings_df, window_table)
    erasure = SensorErasure(*tables)
    roster_df = create_literal_df(spark, [["a"]], "sensor string")
    with crash_in("gaugeworks.sources.tables.Table.clear_partitions_of"):
        erasure.erase_unlisted(roster_df)
    erasure.erase_unlisted(roster_df)
    files_before_rerun = [sorted(work.read(table).inputFiles()) for table in tables]
    erasure.erase_unlisted(roster_df)

    assert collect_sorted_rows(work.read(archive_table), "sensor") == [("a",), (None,)]
    assert collect_sorted_rows(work.read(hot_table), "temp") == [(30.0,)]
    assert collect_sorted_rows(work.read(window_table).drop("day")) == [
        (at(0), 25.0, 2)
    ]
    assert files_before_rerun == [
        sorted(work.read(table).inputFiles()) for table in tables
    ]
    assert spark.read.parquet(work.path("tables/archive/v0")).count() == 2
