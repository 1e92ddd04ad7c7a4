"""Boundary tests for plans, using small synthetic inputs and hand-computed expected results."""

import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeworks.functions.times import DAY, HOUR
from gaugeworks.plans.index import discover_plans
from gaugeworks.sources.datasets import ALL_DATASETS
from tests.comparing import assert_same_rows
from tests.samples import at, delivery, reading, make_response, collect_sorted_rows

PLANS = discover_plans()
DATASETS = {dataset.name: dataset for dataset in ALL_DATASETS}
YESTERDAY = date(2025, 3, 30)
TODAY = date(2025, 3, 31)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a plan on given datasets and collects space-separated columns."""

    def run_plan(plan_name, columns, **datasets):
        for dataset, rows in datasets.items():
            schema = to_arrow_schema(StructType.fromDDL(DATASETS[dataset].ddl))
            records = [
                r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in rows
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{dataset}.parquet"
            )
        return collect_sorted_rows(
            PLANS[plan_name](spark, str(tmp_path)), *columns.split()
        )

    return run_plan


def test_roster_summary_includes_unlisted_sensors_and_those_without_valid_readings(run):
    rows = [reading(None, 10.0, "A"), reading(0, 30.0, None), reading(0, math.inf)]
    actual = run(
        "roster_avg_count",
        "scope sensor avg count",
        sensor_readings=rows,
        sensor_roster=[["a"]],
    )
    assert actual == [
        ("all", "", 20.0, 2),
        ("listed", "a", 0.0, 0),
        ("unlisted", "A", 10.0, 1),
    ]


def test_hourly_last_temp_is_finite_and_breaks_ties_by_highest_value(run):
    rows = [
        reading(9, 26.0),
        reading(9, 28.0),
        reading(3599, math.inf),
        reading(HOUR, None),
    ]
    columns = "hour_start readings avg_temp last_temp hot_count"
    actual = run("sensor_hourly_summary", columns, sensor_readings=rows)
    assert actual == [(at(0), 3, 27.0, 28.0, 1), (at(HOUR), 1, None, None, 0)]


def test_rollup_counts_distinct_sensors_across_days(run):
    datasets = {
        "sensor_readings": [reading(-1), reading(0)],
        "sensor_roster": [("a", None)],
    }
    assert run("site_day_rollup", "level site count sensors", **datasets) == [
        ("all", None, 2, 1),
        *[("day", None, 1, 1)] * 2,
        ("site", "unassigned", 2, 1),
        *[("site_day", "unassigned", 1, 1)] * 2,
    ]


def test_hot_sensors_rank_by_distinct_timestamps_then_temp_then_name(run):
    rows = [reading(0, 27.0, sensor) for sensor in "abcdefghZ"] + [
        reading(0, 28.0, "y")
    ] * 3
    rows += [reading(0, 26.5, "z"), reading(1, 26.5, "z")]
    actual = run("top_hot_sensors_per_day", "place sensor", sensor_readings=rows)
    assert actual == list(enumerate("zyZabcdefg", start=1))


def test_hot_spell_ends_at_threshold_or_after_gap_over_30_minutes(run):
    temps = {0: 29.0, 1800: 29.0, 3601: 27.0, 3602: 26.0, 3603: 28.0}
    rows = [reading(*point) for point in temps.items()]
    actual = run("hot_spells", "spell_start points peak_ts", sensor_readings=rows)
    assert actual == [
        (at(0), 2, at(0)),
        (at(3601), 1, at(3601)),
        (at(3603), 1, at(3603)),
    ]


def test_stuck_sensor_detection_requires_six_points_spanning_one_hour(run):
    offsets = {
        "a": [0, 1, 2, 3, 4, HOUR],
        "b": [1, 2, 3, 4, 5, HOUR],
        "c": [0, 0, 1, 2, 3, DAY],
    }
    rows = [
        reading(seconds, 20.0, sensor)
        for sensor in offsets
        for seconds in offsets[sensor]
    ]
    assert run("stuck_sensor_runs", "sensor points", sensor_readings=rows) == [("a", 6)]


def test_resampling_interpolates_gaps_up_to_30_minutes(run):
    rows = [reading(0, 10.0), reading(1800, 16.0), reading(3601, 0.0)]
    actual = run(
        "resample_temp_grid", "grid_ts temp interpolated", sensor_readings=rows
    )
    assert_same_rows(actual, [(at(300 * n), 10.0 + n, 0 < n < 6) for n in range(7)])


def test_time_weighted_average_splits_intervals_at_midnight(run):
    rows = [reading(-600, 30.0), reading(5000, 20.0)]
    columns = "day covered_seconds hot_seconds weighted_avg"
    actual = run("time_weighted_temp", columns, sensor_readings=rows)
    assert_same_rows(
        actual, [(YESTERDAY, 600.0, 600.0, 30.0), (TODAY, 3000.0, 1200.0, 24.0)]
    )


def test_spike_baseline_lookback_is_exactly_two_hours(run):
    rows = [reading(n, 20.0, sensor) for n in range(5) for sensor in "ab"]
    rows += [reading(2 * HOUR, 19.75, "a"), reading(2 * HOUR + 0.001, 50.0, "b")]
    actual = run(
        "rolling_temp_spikes", "sensor baseline_points direction", sensor_readings=rows
    )
    assert actual == [("a", 5, "down")]


def test_readings_with_equal_temps_share_a_rank(run):
    rows = [
        reading(0, 30.0),
        reading(1, 30.0, None),
        reading(59, 27.0),
        reading(2, 13.0),
    ]
    actual = run(
        "hot_readings_in_context", "heat_rank window_avg", sensor_readings=rows
    )
    assert actual == [(1, 25.0), (1, 25.0), (3, 25.0)]


def test_last_motion_handles_simultaneous_old_and_missing_events(run):
    rows = [reading(seconds, 30.0) for seconds in (-1, 0, 9 * DAY)] + [
        reading(0, None, "b", motion=True)
    ]
    datasets = {
        "sensor_readings": rows,
        "sensor_roster": [("a", "hall"), ("b", "hall")],
    }
    assert run("hot_reading_last_motion", "idle_ms", **datasets) == [
        (0,),
        (9000 * DAY,),
        (None,),
    ]


def test_peer_median_excludes_current_sensor(run):
    rows = [
        reading(0, temp, sensor)
        for sensor, temp in zip("abcd", [20.0, 21.0, 26.5, 90.0])
    ]
    datasets = {"sensor_readings": rows, "sensor_roster": list(zip("abcd", "xxxy"))}
    actual = run("site_peer_drift", "sensor peer_median drifting", **datasets)
    assert actual == [("a", 23.75, True), ("b", 23.25, False), ("c", 20.5, True)]


def test_profile_counts_signed_zeros_as_one_distinct_value(run):
    rows = [
        reading(None, temp) for temp in (0.0, -0.0, 3.0, 9.0, None, math.nan, -math.inf)
    ]
    columns = "measure null_count non_finite_count distinct_count median_value"
    actual = run("reading_column_profile", columns, sensor_readings=rows)
    assert actual[-1] == ("temp", 1, 2, 3, 1.5)


def test_calibration_requires_ten_readings(run):
    rows = [
        reading(0, sensor="ab"[n > 9], co=float(n), smoke=1.0 + 2 * n)
        for n in range(19)
    ]
    actual = run(
        "smoke_calibration_fit",
        "sensor slope intercept r_squared",
        sensor_readings=rows,
    )
    assert_same_rows(actual, [("a", 2.0, 1.0, 1.0)])


def test_window_rollup_weights_averages_by_reading_count(run):
    rows = [reading(0, 10.0)] * 3 + [reading(899, 30.0), reading(900, 40.0)]
    actual = run(
        "window_rollup_merge", "window_seconds avg minutes", sensor_readings=rows
    )
    assert actual == [(900, 15.0, 2), (900, 40.0, 1), (HOUR, 20.0, 3), (DAY, 20.0, 3)]


def test_republish_truncates_to_milliseconds_and_drops_nulls(run):
    rows = [reading(0.0019), reading(1, None), reading(None)]
    assert run("republish_archive", "timestamp", sensor_readings=rows) == [(at(0.001),)]


def test_publish_lag_deduplicates_messages_and_allows_negative_values(run):
    rows = [
        delivery(1, 10, taken=12),
        delivery(2, 10, taken=9),
        *[delivery(3, 20, taken=12)] * 3,
    ]
    columns = "messages min_lag_ms median_lag_ms p95_lag_ms out_of_order"
    assert run("sensor_publish_lag", columns, sensor_messages=rows) == [
        (3, -2000, 1000, 8000, 1)
    ]


def test_message_published_exactly_at_wait_deadline_is_late(run):
    rows = [
        delivery(1, 70, taken=0),
        delivery(2, 69.999, taken=59),
        delivery(3, 59.999, taken=0),
    ]
    actual = run("window_wait_tradeoff", "wait_seconds late", sensor_messages=rows)
    assert actual[:3] == [(0, 2), (10, 1), (60, 0)]


def test_key_drift_uses_last_value_of_duplicate_json_key(run):
    rows = [(1, at(0), b'{"temp": 1, "te\\u006dp": "1", "co": NaN}')] * 2 + [
        (2, at(0), b"[]")
    ]
    actual = run(
        "message_key_drift",
        "key_name json_type messages expected",
        sensor_messages=rows,
    )
    assert actual == [("co", "number", 1, True), ("temp", "string", 1, False)]


def test_page_state_is_based_on_first_usable_response(run):
    rows = [
        make_response(2, 1, [None]),
        make_response(1, 1, []),
        make_response(3, 3),
        make_response(4, 4, [7, 7]),
    ]
    coverage = run("page_coverage_audit", "page state records", character_pages=rows)
    assert coverage == [
        (1, "empty", 0),
        (2, "missing", None),
        (3, "failed", None),
        (4, "ok", 2),
    ]
    health = run("crawl_health", "outcome responses records")
    assert health == [("empty", 1, 0), ("no answer", 1, 0), ("records", 2, 3)]
