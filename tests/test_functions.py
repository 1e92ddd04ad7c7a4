import math
from datetime import UTC, date, datetime

from pyspark.sql.functions import col

from gaugeworks.functions.measures import avg_and_count, is_finite, is_hot
from gaugeworks.functions.times import format_utc, parse_instant, period_start, utc_day
from gaugeworks.operators.frames import create_literal_df
from gaugeworks.operators.windows import compute_window_averages
from tests.samples import at, reading, create_readings_df, collect_sorted_rows


def test_parse_instant_accepts_only_strict_iso_format(spark):
    valid = [
        "2020-01-02T03:04:05.678Z",
        "2020-02-29T23:59:59.000001-00:30",
        "2020-01-02T03:04:05+23:59",
        "2025-03-09T02:30:00",
        "1500-01-01T00:00:00Z",
    ]
    invalid = [
        "",
        "2020-01-02",
        "2020-01-02 03:04:05",
        "2021-02-29T00:00:00Z",
        "2020-01-02T24:00:00Z",
        "2020-01-02T03:04:60Z",
        "2020-01-02T03:04:05.1234567Z",
        "2020-01-02T03:04:05+0530",
        "2020-01-02T03:04:05Z\n",
        "0000-01-01T00:00:00Z",
    ]
    texts_df = create_literal_df(spark, list(zip(valid + invalid)), "text string")
    instants = {text: datetime.fromisoformat(text) for text in valid}
    assert dict(collect_sorted_rows(texts_df, "text", parse_instant(col("text")))) == {
        **{text: ts.replace(tzinfo=ts.tzinfo or UTC) for text, ts in instants.items()},
        **dict.fromkeys(invalid),
    }


def test_pre_epoch_timestamps_round_down_to_period_start(spark):
    df = create_literal_df(
        spark, [[datetime(1969, 12, 31, 23, 59, 59, 1, UTC)]], "ts timestamp"
    )
    assert collect_sorted_rows(
        df, period_start("ts", 60), utc_day("ts"), format_utc("ts")
    ) == [
        (
            datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
            date(1969, 12, 31),
            "1969-12-31T23:59:59",
        )
    ]


def test_is_hot_excludes_threshold_value_and_nan(spark):
    temps = [26.0, 26.0000001, math.nan, math.inf, -math.inf, None]
    readings_df = create_readings_df(spark, [reading(0, temp) for temp in temps])
    assert collect_sorted_rows(readings_df.filter(is_hot()), "temp") == [
        (26.0000001,),
        (math.inf,),
    ]
    assert collect_sorted_rows(readings_df.filter(is_finite("temp")), "temp") == [
        (26.0,),
        (26.0000001,),
    ]


def test_empty_input_yields_zero_average_and_no_windows(spark):
    empty_df = create_readings_df(spark, [])
    assert collect_sorted_rows(empty_df.agg(*avg_and_count())) == [(0.0, 0)]
    assert compute_window_averages(empty_df, "ts").isEmpty()


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    readings_df = create_readings_df(
        spark, [reading(0, 20.0), reading(89.999, 30.0), reading(90, 1.0)]
    )
    assert collect_sorted_rows(compute_window_averages(readings_df, "ts", 90)) == [
        (at(0), 25.0, 2),
        (at(90), 1.0, 1),
    ]
