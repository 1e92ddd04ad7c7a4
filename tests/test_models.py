"""Tests for the error bounds of estimates and the accuracy of models on held-out data."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from gaugeworks.analytics.profiles import (
    correlate_measures,
    estimate_daily_quantiles,
    estimate_activity,
    sketch_activity,
)
from gaugeworks.functions.times import DAY, HOUR, period_number
from gaugeworks.models.change_points import find_change_points
from gaugeworks.models.climate import cluster_profiles, compute_daily_profiles
from gaugeworks.models.forecast import forecast_next_hour, compute_hourly_means
from gaugeworks.models.motion import predict_motion
from gaugeworks.models.outliers import fit_gaussian_models, score_readings
from gaugeworks.plans.archive import learning
from gaugeworks.sources.datasets import READINGS
from tests.comparing import assert_same_rows
from tests.samples import at, reading, create_readings_df, collect_sorted_rows


@pytest.fixture
def data_dir(test_data):
    return f"{test_data}/sf0.01"


def generate_room_readings(sensor, days, temp_offset=lambda day: 0.0):
    """Generate half-hourly readings with daily seasonality and noise, plus `temp_offset(day)`."""
    rng = random.Random(sensor)
    times = [step / 48 for step in range(48 * days)]
    temps = (
        21 + 3 * math.sin(2 * math.pi * t) + rng.gauss(0, 0.2) + temp_offset(t)
        for t in times
    )
    return [reading(t * DAY, temp, sensor) for t, temp in zip(times, temps)]


def test_climate_clusters_are_compact_and_converged(spark, data_dir):
    profiles = learning.climate_clusters(spark, data_dir).toArrow().to_pandas()
    features = profiles[["avg_temp", "avg_humidity", "avg_co"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(profiles.cluster).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == profiles.cluster).mean() >= 0.98
    assert (
        squared_distances[profiles.index, profiles.cluster].sum() <= 0.35 * scaled.size
    )


@pytest.mark.parametrize(
    "temps", [[20.0, 20.0, 5.0], [20.0] * 30 + [20.001, 20.002, 70.0]]
)
def test_cluster_count_matches_distinct_profiles_up_to_four(spark, temps):
    rows = [
        reading(second, temp, str(n))
        for n, temp in enumerate(temps)
        for second in range(10)
    ]
    clustered_df = cluster_profiles(
        compute_daily_profiles(create_readings_df(spark, rows))
    )
    assert {
        cluster for (cluster,) in collect_sorted_rows(clustered_df, "cluster")
    } == set(range(len(set(temps))))


def test_forecast_outperforms_previous_hour_baseline(spark, data_dir):
    hourly = learning.temp_forecast_next_hour(spark, data_dir).toArrow().to_pandas()
    mae, baseline_mae = (
        (hourly[c] - hourly.actual).abs().mean() for c in ("predicted", "previous")
    )
    assert np.isfinite(hourly.predicted).all()
    assert mae <= 0.8 * baseline_mae


def test_forecast_does_not_leak_future_data(spark):
    def collect_forecasts(temp_offset):
        hourly_df = compute_hourly_means(
            create_readings_df(spark, generate_room_readings("a", 4, temp_offset))
        )
        early_forecasts_df = forecast_next_hour(hourly_df, at(2 * DAY)).filter(
            col("hour_start") <= at(3 * DAY)
        )
        return collect_sorted_rows(early_forecasts_df, "hour_start", "predicted")

    baseline = collect_forecasts(lambda day: 0.0)
    assert len(baseline) == 25
    assert_same_rows(collect_forecasts(lambda day: 9.0 * (day >= 3)), baseline)


def test_motion_classifier_has_high_auc_and_is_calibrated(spark, data_dir):
    held_out = learning.motion_classifier(spark, data_dir).toArrow().to_pandas()
    positives = held_out.motion.sum()
    negatives = (~held_out.motion).sum()
    u_statistic = (
        held_out.probability.rank()[held_out.motion].sum()
        - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) >= 0.8
    assert held_out.probability.mean() == pytest.approx(
        held_out.motion.mean(), abs=0.04
    )


def test_motion_probability_is_zero_without_positive_training_labels(spark):
    rows = [reading(0), reading(1, 30.0), reading(9, motion=True), reading(9, math.nan)]
    assert collect_sorted_rows(
        predict_motion(create_readings_df(spark, rows), at(5))
    ) == [("a", at(9), True, 0.0)]


def test_change_points_detect_persistent_shifts_and_ignore_transient_spikes(spark):
    rows = [
        *generate_room_readings("steady", 10),
        *generate_room_readings("incident", 10, lambda day: 12.0 * (5 <= day < 5.125)),
        *generate_room_readings("always drifting", 10, lambda day: 1.5 * day),
        *generate_room_readings("moved", 10, lambda day: -4.0 * (day >= 4.5)),
        *generate_room_readings("wearing out", 10, lambda day: 1.5 * max(day - 6, 0)),
    ]
    changes_df = find_change_points(
        compute_hourly_means(create_readings_df(spark, rows))
    )
    level_change, trend_change = collect_sorted_rows(
        changes_df, "sensor", "kind", "changed_at", "level_shift", "trend_after"
    )
    assert level_change[:4] == (
        "moved",
        "level",
        at(4.5 * DAY),
        pytest.approx(-4.0, abs=0.4),
    )
    assert (*trend_change[:2], trend_change[4]) == (
        "wearing out",
        "trend",
        pytest.approx(1.5, abs=0.2),
    )
    assert abs(trend_change[2] - at(6 * DAY)).total_seconds() <= 6 * HOUR


def test_outlier_score_is_squared_mahalanobis_distance(spark):
    samples = np.random.default_rng(1).normal(size=(60, 3)) @ [
        [1, 2, 0],
        [0, 3, 0.001],
        [1, 0, 0.002],
    ]
    samples += [20, 50, 0.1]
    rows = [
        reading(n, t, humidity=h, smoke=s)
        for n, (t, h, s) in enumerate(samples.tolist())
    ]
    constant_smoke_rows = [
        reading(n, t, "constant smoke", humidity=h)
        for n, (t, h, _) in enumerate(samples)
    ]
    readings_df = create_readings_df(spark, rows + constant_smoke_rows)
    centered = samples - samples.mean(axis=0)
    squared_distances = (centered @ np.linalg.inv(np.cov(samples.T)) * centered).sum(
        axis=1
    )
    scored_rows = collect_sorted_rows(
        score_readings(readings_df, fit_gaussian_models(readings_df)),
        "sensor",
        "ts",
        "score",
    )
    assert [score for _, _, score in scored_rows] == pytest.approx(
        [*squared_distances, *[None] * 60]
    )


def test_constant_measure_is_detected_across_partitions(spark):
    rng = random.Random(12)
    rows = [
        reading(n, rng.random(), str(sensor), humidity=rng.random(), smoke=sensor / 31)
        for sensor in range(1, 30)
        for n in range(30 + sensor)
    ]
    readings_df = create_readings_df(spark, rows).repartition(5)
    assert fit_gaussian_models(readings_df).isEmpty()
    non_null_pairs_df = (
        correlate_measures(readings_df)
        .dropna()
        .select("measure_a", "measure_b")
        .distinct()
    )
    assert collect_sorted_rows(non_null_pairs_df) == [("humidity", "temp")]


def test_activity_sketches_merge_without_double_counting(spark):
    def make_readings(hour, sensors):
        return [
            reading(hour * HOUR, 30.0 if n < 3000 else 20.0, str(n)) for n in sensors
        ]

    rows = (
        make_readings(0, range(20_000))
        + make_readings(1, range(10_000, 30_000))
        + [reading(DAY, sensor="")]
    )
    assert collect_sorted_rows(
        estimate_activity(sketch_activity(create_readings_df(spark, rows)))
    ) == [
        (
            level,
            at(start),
            readings,
            pytest.approx(active, rel=0.05),
            pytest.approx(hot, rel=0.05),
        )
        for level, start, readings, active, hot in [
            ("all", 0, 40_001, 30_001, 3000),
            ("day", 0, 40_000, 30_000, 3000),
            ("day", DAY, 1, 1, 0),
            ("hour", 0, 20_000, 20_000, 3000),
            ("hour", HOUR, 20_000, 20_000, 0),
            ("hour", DAY, 1, 1, 0),
        ]
    ]


def test_quantile_rank_error_is_within_one_percentile(spark):
    temps = pd.Series(np.random.default_rng(2).lognormal(size=20_000))
    rows = [reading(0, temp) for temp in [*temps, None, math.nan, math.inf]]
    estimates_df = estimate_daily_quantiles(create_readings_df(spark, rows)).filter(
        "measure = 'temp'"
    )
    actual = collect_sorted_rows(estimates_df, "percentile", "value_count", "estimate")
    assert [(p, count) for p, count, _ in actual] == [
        (p, 20_000) for p in (5, 25, 50, 75, 95, 99)
    ]
    assert all(
        abs(100 * (temps <= estimate).mean() - p) <= 1 for p, _, estimate in actual
    )


@pytest.mark.parametrize(("days_before_end", "every_hours"), [(6, 1), (1, 1), (4, 2)])
def test_injected_level_shifts_are_located_within_six_hours(
    spark, data_dir, days_before_end, every_hours
):
    shifted_at = at(-days_before_end * DAY)
    hourly_df = compute_hourly_means(READINGS.read(spark, data_dir))
    eligible_sensors_df = (
        hourly_df.groupBy("sensor").count().filter("count > 160").select("sensor")
    )
    is_sampled_hour = period_number("hour_start", HOUR) % every_hours == 0
    sampled_df = hourly_df.join(eligible_sensors_df, "sensor").filter(is_sampled_hour)
    level_shift = when(col("hour_start") >= shifted_at, 5.0).otherwise(0.0)
    detected = collect_sorted_rows(
        find_change_points(sampled_df.withColumn("temp", col("temp") + level_shift)),
        "changed_at",
    )
    true_positives = sum(
        abs(changed_at - shifted_at).total_seconds() <= 6 * HOUR
        for (changed_at,) in detected
    )
    assert true_positives >= 0.9 * eligible_sensors_df.count() > 0
    assert len(detected) - true_positives <= 0.15 * eligible_sensors_df.count()
