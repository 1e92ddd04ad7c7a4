"""Test streaming jobs across micro-batches, restarts and crashes. Malformed messages are synthetic."""

import math
import os
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from gaugeworks.errors import JobError
from gaugeworks.functions.times import DAY, HOUR, MICROS
from gaugeworks.jobs.window_tables import rebuild_hot_table
from gaugeworks.models.outliers import GAUSSIAN_MODELS
from gaugeworks.operators import joins
from gaugeworks.scratch import Workspace
from gaugeworks.sources.avro import read_avro
from gaugeworks.sources.tables import Table
from gaugeworks.sources.topics import JsonLinesTopic
from gaugeworks.streaming import (
    intake,
    reading_windows,
    sensor_state,
    sites,
    topic_health,
)
from gaugeworks.streaming.monitor import Monitor
from gaugeworks.streaming.replay import Replay
from gaugeworks.streaming.runtime import MicroBatch, StreamRun
from gaugeworks.streaming.scoring import start_outlier_scores
from gaugeworks.streaming.sessions import MotionSessions
from tests.crashes import delete_last_commit
from tests.samples import (
    at,
    create_deliveries_df,
    delivery,
    epoch_millis_at,
    payload,
    create_readings_df,
    collect_sorted_rows,
)


def replay_with_crashes(work, job, *batches):
    """Run the job once per input batch, deleting the last commit each time to simulate a crash."""
    replay = Replay(work, job)
    for batch in batches:
        replay.topic.deliver(create_deliveries_df(work.spark, batch))
        replay.run_job()
        delete_last_commit(replay.checkpoint)
    replay.run_job(final=True)


def test_monitor_writes_exactly_once_across_crashes(work):
    monitor = Monitor(work.table("hot"), work.table("windows"), work.table("bad"), 120)
    first_batch = [
        delivery(1, 0, 20.0),
        delivery(2, 250, 30.0, taken=7),
        (3, at(251), b"\xff"),
    ]
    replay_with_crashes(work, monitor.start, first_batch, [delivery(4, 300, 27.0)] * 2)

    hot_rows = collect_sorted_rows(work.read(monitor.hot_table), "timestamp", "temp")
    assert hot_rows == [(at(7), 30.0), (at(300), 27.0), (at(300), 27.0)]
    assert collect_sorted_rows(work.read(monitor.window_table)) == [
        (20.0, at(0), 1),
        (28.0, at(240), 3),
    ]
    assert collect_sorted_rows(work.read(monitor.quarantine_table)) == [
        (3, at(251), b"\xff", "encoding")
    ]


def test_running_monitor_does_not_emit_open_window(spark, work):
    monitor = Monitor(work.table("hot"), work.table("windows"), work.table("bad"))
    replay = Replay(work, monitor.start)
    queries = monitor.start(
        replay.topic.stream(), StreamRun(replay.checkpoint, "100 milliseconds")
    )
    replay.topic.deliver(
        create_deliveries_df(spark, [delivery(1, 0), delivery(2, 120)]).coalesce(1)
    )
    for query in queries:
        query.processAllAvailable()
        query.stop()
    assert collect_sorted_rows(work.read(monitor.window_table)) == [(20.0, at(0), 1)]


def test_streaming_sink_table_rejects_other_writers(spark, work):
    monitor = Monitor(work.table("hot"), work.table("windows"))
    replay = Replay(work, monitor.start)
    replay.play(create_deliveries_df(spark, [delivery(1, 0, 30.0)]), cuts=[])
    with pytest.raises(JobError, match="not filled from checkpoint"):
        monitor.start(replay.topic.stream(), StreamRun(work.path("new")))
    with pytest.raises(JobError, match="a stream appends"):
        rebuild_hot_table(create_readings_df(spark, []), monitor.hot_table)


def test_strict_monitor_fails_on_invalid_message(spark, work):
    monitor = Monitor(work.table("hot"), work.table("windows"))
    deliveries_df = create_deliveries_df(
        spark, [delivery(1, 0, 30.0), (2, at(1), b"{}")]
    )
    with pytest.raises(StreamingQueryException, match="message 2 is invalid: keys"):
        Replay(work, monitor.start).play(deliveries_df, cuts=[])
    assert not spark.streams.active
    assert work.read(monitor.hot_table).isEmpty()


def test_watermark_drops_late_readings_and_ignores_future_timestamps(work):
    table = work.table("windows")
    ahead_table = work.table("ahead")
    replay_with_crashes(
        work,
        partial(
            reading_windows.start_watermarked_windows,
            table=table,
            ahead_table=ahead_table,
        ),
        [delivery(1, 0, 20.0), delivery(2, 120, 30.0), delivery(3, 121, taken=DAY)],
        [
            delivery(4, 130, 99.0, taken=59),
            delivery(5, 131, 25.0, taken=60),
            delivery(6, 239),
        ],
    )
    assert collect_sorted_rows(work.read(table)) == [
        (at(0), 20.0, 1),
        (at(60), 25.0, 1),
    ]
    assert collect_sorted_rows(work.read(ahead_table), "message_id") == [(3,)]


def test_late_reading_updates_window_aggregate(work):
    table = work.table("windows")
    job = partial(reading_windows.start_corrected_windows, table=table)
    replay_with_crashes(
        work, job, [delivery(1, 0, 20.0)], [delivery(2, 9 * DAY, 30.0, taken=1)]
    )
    assert collect_sorted_rows(work.read(table).drop("month")) == [(at(0), 25.0, 2, 1)]


def test_late_readings_are_routed_to_late_table(work):
    table = work.table("windows")
    late_table = work.table("late")
    job = partial(
        reading_windows.start_punctual_windows, table=table, late_table=late_table
    )
    late_batch = [delivery(2, 60, taken=1), delivery(3, 600, taken=300)]
    replay_with_crashes(work, job, [delivery(1, 59.999, taken=0)], late_batch)
    assert collect_sorted_rows(work.read(table).drop("month")) == [(at(0), 20.0, 1, 1)]
    assert collect_sorted_rows(work.read(late_table), "message_id") == [(2,), (3,)]


def test_duplicates_are_detected_across_batches(work):
    unique_table = work.table("unique")
    duplicates_table = work.table("copies")
    replay_with_crashes(
        work,
        partial(
            intake.start_deduplication,
            table=unique_table,
            copies_table=duplicates_table,
        ),
        [delivery(7, 0, 21.0), delivery(5, 0, 22.0), delivery(1, 1, 23.0, taken=0)],
        [
            delivery(2, 30 * DAY, 24.0, taken=0),
            delivery(3, 30 * DAY, taken=0, sensor="A"),
        ],
    )
    readings_df = intake.with_total_delivery_counts(
        work.read(unique_table), work.read(duplicates_table)
    )
    assert collect_sorted_rows(readings_df, "message_id", "temp", "copies") == [
        (3, 20.0, 1),
        (5, 22.0, 4),
    ]


def test_second_stream_deduplicates_against_existing_readings(spark, work):
    unique_table = work.table("unique")
    duplicates_table = work.table("copies")
    job = partial(
        intake.start_deduplication, table=unique_table, copies_table=duplicates_table
    )
    for rows in ([delivery(1, 0)], [delivery(2, 5, taken=0), delivery(3, 5)]):
        Replay(Workspace(spark), job).play(create_deliveries_df(spark, rows), cuts=[])
    assert collect_sorted_rows(work.read(unique_table), "message_id") == [(1,), (3,)]


def test_heat_alerts_match_reference_state_machine(work):
    rng = random.Random(3)
    temps = [24.0, 25.0, 25.5, 26.0, 26.5, math.nan]
    messages = [
        (n, n // 2 * 400, rng.choice(temps), rng.choice("ab")) for n in range(150)
    ]
    alerting_sensors = set()
    alert_counts = Counter()
    expected = []
    for message_id, _, temp, sensor in messages:
        if sensor not in alerting_sensors and temp > 26:
            alerting_sensors.add(sensor)
            alert_counts[sensor] += 1
            expected.append((message_id, "raised", alert_counts[sensor]))
        elif sensor in alerting_sensors and temp <= 25:
            alerting_sensors.remove(sensor)
            expected.append((message_id, "cleared", alert_counts[sensor]))

    rows = [delivery(*message[:3], sensor=message[3]) for message in messages]
    job = partial(sensor_state.start_heat_alerts, table=work.table("alerts"))
    replay_with_crashes(work, job, rows[:50], rows[40:100] * 2, rows[100:])
    assert (
        collect_sorted_rows(
            work.read(work.table("alerts")), "message_id", "change", "alert_no"
        )
        == expected
    )


def test_silence_alert_is_opened_then_closed_when_sensor_resumes(work):
    table = work.table("silences")
    replay_with_crashes(
        work,
        partial(sensor_state.start_silence_alerts, table=table),
        [delivery(1, 0), delivery(2, 200, sensor="b"), delivery(3, 2000, sensor="b")],
        [delivery(4, 4000)],
    )
    assert collect_sorted_rows(work.read(table).drop("batch")) == [
        ("a", at(0), at(4000), 4_000_000),
        ("b", at(2000), None, 2_000_000),
    ]


def test_late_motion_merges_two_sessions_across_midnight(spark, work):
    sessions = MotionSessions(work.table("motions"), work.table("sessions"))
    motion_delivery = partial(delivery, motion=True)
    on_time_batch = [
        motion_delivery(1, -1200),
        motion_delivery(2, 1200),
        motion_delivery(3, 2401),
    ]
    late_batch = [
        motion_delivery(4, DAY, taken=0),
        motion_delivery(5, DAY, taken=1200, light=True),
    ]
    replay_with_crashes(work, sessions.start, on_time_batch, late_batch)
    assert collect_sorted_rows(sessions.read(spark)) == [
        ("a", at(-1200), at(1200), 3, 1),
        ("a", at(2401), at(2401), 1, 0),
    ]


def test_avro_archive_has_32_bit_measurements_and_no_duplicates(spark, work):
    archive_path = work.path("archive")
    quarantine_table = work.table("bad")
    job = partial(
        intake.start_avro_archive,
        target=archive_path,
        quarantine_table=quarantine_table,
    )
    replay_with_crashes(work, job, [delivery(1, 0.001, 26.0000001), (2, at(0), b"")])
    assert collect_sorted_rows(read_avro(spark, archive_path), "timestamp", "temp") == [
        (at(0.001), 26.0)
    ]
    assert collect_sorted_rows(work.read(quarantine_table), "reason") == [("syntax",)]


def test_processing_timestamp_is_between_run_start_and_end(spark, work):
    table = work.table("stamped")
    started_at = datetime.now(UTC).replace(microsecond=0)
    job = partial(intake.start_stamping, table=table)
    Replay(work, job).play(
        create_deliveries_df(spark, [delivery(1, 5), (2, at(0), b"")]), cuts=[]
    )
    ((event_time, processing_time),) = collect_sorted_rows(
        work.read(table), "event_timestamp", "processing_timestamp"
    )
    assert event_time == epoch_millis_at(5)
    assert (
        started_at <= datetime.fromisoformat(f"{processing_time}Z") <= datetime.now(UTC)
    )


def test_heavy_hitters_are_detected_when_sensor_count_exceeds_sketch_capacity(
    spark, work
):
    sensor_ids = (
        ["loud"] * 3000 + [""] * 500 + ["quiet"] * 399 + [str(n) for n in range(6101)]
    )
    random.Random(4).shuffle(sensor_ids)
    rows = [delivery(n, n % HOUR, sensor=sensor) for n, sensor in enumerate(sensor_ids)]
    table = work.table("chatty")
    job = partial(topic_health.start_chatty_sensors, table=table)
    Replay(work, job).play(create_deliveries_df(spark, rows))

    assert collect_sorted_rows(work.read(table), "sensor", "hour_total") == [
        ("", 10_000),
        ("loud", 10_000),
    ]
    counts = dict(collect_sorted_rows(work.read(table), "sensor", "estimated_count"))
    assert counts == pytest.approx({"": 500, "loud": 3000}, abs=100)


def test_clock_tick_closes_windows_on_idle_topic_and_monitor_continues(spark, work):
    monitor = Monitor(work.table("hot"), work.table("windows"), work.table("bad"))
    deliveries_df = create_deliveries_df(
        spark, [delivery(1, 5), delivery(2, 70), delivery(3, 100, 30.0)]
    )
    pause_times = [epoch_millis_at(seconds) * 1000 for seconds in (59, 90, 120)]
    replay = Replay(work, monitor.start).play_with_halts(deliveries_df, pause_times)
    first_window = (20.0, at(0), 1)
    second_window = (25.0, at(60), 2)
    snapshots = [collect_sorted_rows(work.read(monitor.window_table)) for _ in replay]
    assert snapshots == [[], [first_window], [first_window, second_window]]


def test_running_monitor_closes_the_last_window_when_idle(spark, work):
    monitor = Monitor(work.table("hot"), work.table("windows"), work.table("bad"))
    replay = Replay(work, monitor.start)
    replay.topic.deliver(create_deliveries_df(spark, [delivery(1, 0)]))
    run = StreamRun(replay.checkpoint, "200 milliseconds")
    (query,) = monitor.start(replay.topic.stream(), run)
    with ThreadPoolExecutor() as pool:
        pool.submit(run.tick_while_idle, spark, [query], 1)
        deadline = time.monotonic() + 120
        while work.read(monitor.window_table).isEmpty() and time.monotonic() < deadline:
            time.sleep(0.5)
        query.stop()
    assert collect_sorted_rows(work.read(monitor.window_table)) == [(20.0, at(0), 1)]


@pytest.mark.parametrize("kind", ["monitor", "watermarked"])
def test_input_after_final_run_is_rejected(spark, work, kind):
    monitor_job = Monitor(work.table("hot"), work.table("t"), work.table("bad")).start
    heavy_hitters_job = partial(
        topic_health.start_chatty_sensors, table=work.table("t")
    )
    replay = Replay(work, monitor_job if kind == "monitor" else heavy_hitters_job)
    replay.play(create_deliveries_df(spark, [delivery(1, 0)]), cuts=[])
    replay.run_job(final=True)
    replay.topic.deliver(create_deliveries_df(spark, [delivery(2, DAY)]))
    with pytest.raises(JobError, match="after a final run"):
        replay.run_job(final=True)
    assert work.read(work.table("t")).count() == 1


def test_topic_file_with_month_old_mtime_is_still_read(spark, work, tmp_path):
    monitor = Monitor(work.table("hot"), work.table("windows"), work.table("bad"))
    for age_days in (0, 30):
        file = tmp_path / f"{age_days}.jsonl"
        file.write_bytes(payload(temp=30.0 + age_days))
        os.utime(file, (at(-age_days * DAY).timestamp(),) * 2)
        Replay(work, monitor.start).feed(
            JsonLinesTopic(spark, str(tmp_path)).stream(), final=False
        )
    assert collect_sorted_rows(work.read(monitor.hot_table), "temp") == [
        (30.0,),
        (60.0,),
    ]


def test_messages_in_single_file_raise_and_clear_one_alert(spark, work, tmp_path):
    lines = [payload(second, 30.0 if second < 20 else 20.0) for second in range(40)]
    (tmp_path / "messages.jsonl").write_bytes(b"\n".join(lines))
    job = partial(sensor_state.start_heat_alerts, table=work.table("alerts"))
    Replay(work, job).feed(JsonLinesTopic(spark, str(tmp_path)).stream())
    assert collect_sorted_rows(work.read(work.table("alerts")), "change") == [
        ("cleared",),
        ("raised",),
    ]


def test_traffic_counts_include_all_publishes_after_window_closes(spark, work):
    replay = Replay(
        work, partial(topic_health.start_traffic_counts, table=work.table("t"))
    )
    for _ in range(3):
        replay.topic.publish(
            create_deliveries_df(spark, [delivery(n, n) for n in range(5)])
        )
    replay.run_job()
    delete_last_commit(replay.checkpoint)
    StreamRun(replay.checkpoint).tick(spark, int(time.time() + 61) * MICROS)
    replay.run_job()
    assert collect_sorted_rows(
        work.read(work.table("t")).groupBy().sum("deliveries", "messages")
    ) == [(15, 15)]


@pytest.mark.parametrize(
    ("start", "columns", "expected"),
    [
        (sensor_state.start_latest_readings, ["message_id"], [(2,)]),
        (sites.start_site_averages, ["avg", "count"], [(25.0, 4)] * 3),
        (
            sites.start_fire_warnings,
            ["minute_start", "smoky_count", "hot_count"],
            [(at(60), 1, 2)],
        ),
        (start_outlier_scores, ["message_id"], [(1,), (2,), (3,)]),
    ],
)
def test_batch_replay_is_idempotent(spark, work, start, columns, expected):
    job = partial(start, table=work.table("t"))
    if start is start_outlier_scores:
        job = partial(
            job,
            model_table=Table(spark, work.table("models"), GAUSSIAN_MODELS)
            .create()
            .name,
        )
    elif start is not sensor_state.start_latest_readings:
        job = partial(job, roster=spark.sql("SELECT 'a' AS sensor, 'hall' AS site"))
    smoke_delivery = delivery(2, 70, 20.0, smoke=0.5)
    replay_with_crashes(
        work,
        job,
        [delivery(1, 0, 30.0), smoke_delivery],
        [smoke_delivery, delivery(3, 80, 30.0, 1)],
    )
    assert collect_sorted_rows(work.read(work.table("t")), *columns) == expected


def test_resumed_sensor_has_no_open_silence_alert(spark, work):
    job = partial(sensor_state.start_silence_alerts, table=work.table("t"))
    rows = [delivery(1, 0), delivery(2, 2000, sensor="b"), delivery(3, 2100)]
    Replay(work, job).play(
        create_deliveries_df(spark, rows), [epoch_millis_at(2050) * 1000]
    )
    assert collect_sorted_rows(work.read(work.table("t")), "sensor", "resumed_at") == [
        ("a", at(2100))
    ]


def test_stored_keys_read_per_batch_stay_bounded(spark, work, monkeypatch):
    row_counts = []
    original_earlier_rows = MicroBatch.earlier_rows

    def earlier_rows_spy(*args):
        df = original_earlier_rows(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(MicroBatch, "earlier_rows", earlier_rows_spy)
    job = partial(
        intake.start_deduplication, table=work.table("t"), copies_table=work.table("c")
    )
    deliveries_df = create_deliveries_df(
        spark, [delivery(n, 20 * n) for n in range(600)]
    )
    Replay(work, job).play(
        deliveries_df, [epoch_millis_at(2400 * n + 30) * 1000 for n in range(1, 5)]
    )
    assert row_counts == [0, 2, 2, 2, 2]


def test_deduplication_looks_up_only_readings_in_stored_hours(spark, work, monkeypatch):
    lookup_timestamps = []

    def lookup_spy(df, lookup_df, *join_keys, how):
        lookup_timestamps.append(collect_sorted_rows(lookup_df, "timestamp"))
        return joins.lookup(df, lookup_df, *join_keys, how=how)

    monkeypatch.setattr("gaugeworks.streaming.runtime.lookup", lookup_spy)
    job = partial(
        intake.start_deduplication, table=work.table("t"), copies_table=work.table("c")
    )
    rows = [
        delivery(1, 0),
        delivery(2, HOUR),
        delivery(3, HOUR, taken=0),
        delivery(4, 2 * HOUR),
    ]
    Replay(work, job).play(
        create_deliveries_df(spark, rows), [epoch_millis_at(HOUR) * 1000]
    )
    assert lookup_timestamps == [[], [(at(0),)]]
    assert collect_sorted_rows(work.read(work.table("t")), "message_id") == [
        (1,),
        (2,),
        (4,),
    ]


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_deduplication_handles_nulls_duplicates_and_empty_batches(
    work, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    unique_table = work.table("unique")
    duplicates_table = work.table("copies")
    epoch_zero_delivery = delivery(3, 2, timestamp=0)
    replay_with_crashes(
        work,
        partial(
            intake.start_deduplication,
            table=unique_table,
            copies_table=duplicates_table,
        ),
        [delivery(1, 0, sensor=None), (2, at(1), None), (2, at(1), b"")],
        [epoch_zero_delivery, epoch_zero_delivery, delivery(None, 3, sensor="")],
        [epoch_zero_delivery, delivery(3, DAY), delivery(4, DAY, taken=3, sensor="")],
    )
    readings_df = intake.with_total_delivery_counts(
        work.read(unique_table), work.read(duplicates_table)
    )
    assert collect_sorted_rows(
        readings_df, "sensor", "timestamp", "message_id", "copies"
    ) == [
        ("", at(3), None, 2),
        ("a", datetime(1970, 1, 1, tzinfo=UTC), 3, 3),
        ("a", at(DAY), 3, 1),
    ]
