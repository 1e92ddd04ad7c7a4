"""Tests for physical plan properties that affect performance at scale but not query results."""

from functools import partial

import pytest
from pyspark.sql.functions import explode, lit, sequence

from gaugeworks.functions.measures import is_hot
from gaugeworks.functions.times import DAY
from gaugeworks.operators import joins, similarity
from gaugeworks.operators.csv_lines import validate_lines, filter_valid_lines
from gaugeworks.operators.messages import decode_readings, encode_messages
from gaugeworks.operators.pages import validate_records, filter_valid_records
from gaugeworks.operators.pruning import build_time_range_filter
from gaugeworks.operators.windows import filter_hot_readings
from gaugeworks.plans.archive import reports, upkeep
from gaugeworks.scratch import materialize
from gaugeworks.sources.datasets import CSV_LINES, MESSAGES, PAGES, READINGS
from gaugeworks.streaming import intake
from gaugeworks.streaming.replay import Replay
from tests.samples import (
    create_deliveries_df,
    delivery,
    reading,
    create_readings_df,
    collect_sorted_rows,
)


@pytest.fixture
def data_dir(test_data):
    return f"{test_data}/sf0.001"


@pytest.fixture
def explain(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "10000")

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_minute_averages_prune_columns_and_shuffle_only_partial_aggregates(
    spark, data_dir, explain
):
    plan = explain(upkeep.batch_minute_avg_count(spark, data_dir))
    assert plan.count("Exchange") == 1
    assert "partial_avg" in plan
    assert "ReadSchema: struct<ts:timestamp,temp:double>" in plan


def test_hot_threshold_filter_is_pushed_down(spark, data_dir, explain):
    assert "GreaterThan(temp,26.0)" in explain(
        READINGS.read(spark, data_dir).filter(is_hot())
    )


def test_time_range_filter_is_pushed_down_and_covers_all_requested_days(
    spark, data_dir, explain
):
    days = [0, 1, -20_000, *(n * n for n in range(2, 40))]
    requested_df = create_readings_df(
        spark, [reading(day * DAY + s) for day in days for s in (0, DAY - 1)]
    )
    range_filter = build_time_range_filter(requested_df, "ts", DAY)
    assert requested_df.filter(~range_filter).isEmpty()
    assert (
        create_readings_df(spark, [reading(-1), reading(1500 * DAY)])
        .filter(range_filter)
        .isEmpty()
    )
    assert "GreaterThanOrEqual(ts," in explain(
        READINGS.read(spark, data_dir).filter(range_filter)
    )


@pytest.mark.parametrize(
    ("dataset", "job", "costly_step"),
    [
        (MESSAGES, lambda df: filter_hot_readings(decode_readings(df)), '{"items":['),
        (PAGES, lambda df: filter_valid_records(validate_records(df)), '{"items":['),
        (
            CSV_LINES,
            lambda df: encode_messages(filter_valid_lines(validate_lines(df))),
            "extract_all",
        ),
    ],
    ids=["messages", "pages", "csv"],
)
def test_parsing_runs_once_in_the_jvm_without_a_shuffle(
    spark, data_dir, explain, dataset, job, costly_step
):
    plan = explain(job(dataset.read(spark, data_dir)))
    assert plan.count(costly_step) == 1
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_daily_ranking_applies_window_group_limit_before_shuffle(
    spark, data_dir, explain
):
    assert "row_number(), 10, Partial" in explain(
        reports.top_hot_sensors_per_day(spark, data_dir)
    )


@pytest.mark.parametrize("rows_per_key", [3, 400], ids=["even", "hot"])
def test_many_to_many_join_does_not_broadcast_exploded_rows(
    spark, explain, rows_per_key
):
    df = spark.range(rows_per_key).withColumn("key", explode(sequence(lit(1), lit(5))))
    pairs_df = joins.many_to_many_join(
        df, df.withColumnRenamed("id", "other_id"), "key"
    )
    assert "Broadcast" not in explain(pairs_df)
    assert pairs_df.count() == 5 * rows_per_key**2


def test_fuzzy_matching_does_not_broadcast_at_any_step(spark, explain, monkeypatch):
    plans = []

    def explain_and_materialize(df):
        plans.append(explain(df))
        return materialize(df)

    monkeypatch.setattr(similarity, "materialize", explain_and_materialize)
    texts_df = spark.range(1, 4).selectExpr(
        "id", "'x' AS block", "repeat('a', int(id)) AS text"
    )
    pairs_df = similarity.find_pairs_within_one_edit(texts_df, "text", ["block"])
    assert "Broadcast" not in "".join([*plans, explain(pairs_df)])
    assert collect_sorted_rows(pairs_df) == [(1, 2, 1), (2, 3, 1)]


@pytest.mark.parametrize("report", [reports.stuck_sensor_runs, reports.hot_spells])
def test_runs_are_detected_after_one_shuffle_without_coalescing(
    spark, data_dir, explain, report
):
    stages = explain(report(spark, data_dir)).split("Exchange")
    assert len(stages) == 3
    assert "REPARTITION_BY_NUM" in stages[-1]
    assert "Aggregate" not in stages[-1]


def test_duplicate_counts_are_joined_without_shuffling_readings_when_broadcastable(
    spark, work, explain, monkeypatch
):
    unique_table = work.table("unique")
    copies_table = work.table("copies")
    job = partial(
        intake.start_deduplication, table=unique_table, copies_table=copies_table
    )
    Replay(work, job).play(
        create_deliveries_df(spark, [delivery(1, 0), delivery(2, 9, taken=0)])
    )
    for broadcast_threshold, expected_shuffles in ((joins.BROADCAST_BYTES, 1), (0, 2)):
        monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_threshold)
        readings_df = intake.with_total_delivery_counts(
            work.read(unique_table), work.read(copies_table)
        )
        assert (
            explain(readings_df).count("Exchange hashpartitioning") == expected_shuffles
        )
        assert collect_sorted_rows(readings_df, "message_id", "copies") == [(1, 2)]
