"""Detect persistent level shifts and trend changes in sensor measures.

Hourly means are processed in four-week blocks per sensor, so task size does not grow with sampling
rate or history. Each series is modeled as a level, daily seasonality, a mean-reverting AR(1)
component for weather, and noise. After removing transient outliers, step and ramp regressors are
evaluated at every hour and added greedily until none improves the fit enough.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    floor,
    sequence,
    timestamp_seconds,
    when,
)

from gaugeworks.functions.measures import is_plausible
from gaugeworks.functions.times import HOUR, period_number, period_start
from gaugeworks.session import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

_CHANGE_COLUMNS = (
    "hour",
    "kind",
    "level_shift",
    "trend_before",
    "trend_after",
    "strength",
)
_CHANGE_DDL = (
    "sensor string, measure string, hour bigint, kind string, level_shift double, "
    "trend_before double, trend_after double, strength double"
)
_BLOCK_HOURS = 28 * 24
# Overlap with adjacent blocks, so a change near a block boundary has data on both sides.
_MARGIN_HOURS = 7 * 24
# Longest transient, in hours, detected by a rolling median over 2 * _INCIDENT_HOURS + 1 hours.
_INCIDENT_HOURS = 6
# Hours required before and after a change to distinguish it from a transient.
_MIN_PERSISTENCE_HOURS = 2 * _INCIDENT_HOURS
# Extra gain a ramp needs over a constant trend, because its start time is a free parameter.
_CHANGE_TIME_PENALTY = 2.0
# The level and daily seasonality alone require seven coefficients.
_MIN_HOURS = 24
# Converts median absolute deviation to standard deviation for Gaussian noise.
_MAD_TO_SIGMA = 1.4826


def compute_hourly_levels(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Average the plausible values of each measure per ``sensor`` and ``hour_start``."""
    grouped = readings.dropna(subset=["sensor", "ts"]).groupBy(
        "sensor", period_start("ts", HOUR).alias("hour_start")
    )
    return grouped.agg(*(avg(when(is_plausible(m), col(m))).alias(m) for m in measures))


def find_change_points(
    hourly_df: DataFrame,
    measures: Sequence[str] = ("temp",),
    min_strength: float = 25.0,
) -> DataFrame:
    """Return one row per change point, given ``sensor``, ``hour_start`` and measure columns.

    ``kind`` is ``level`` for a step of ``level_shift`` at ``changed_at``, or ``trend`` for a change
    in slope. ``trend_before`` and ``trend_after`` are slopes per day. ``strength`` is the square of
    the change's size in standard errors, based on the sensor's own weather and noise variances, so
    it is independent of the measure's unit and the sensor's sampling rate.
    """

    def process_block(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        sensor, block_id = key
        records = []
        for measure in measures:
            series = pdf.set_index("hour")[measure].dropna().sort_index()
            records += [
                (sensor, measure, *change)
                for change in detect_block_changes(series, min_strength)
            ]
        changes = pd.DataFrame(records, columns=["sensor", "measure", *_CHANGE_COLUMNS])
        return changes[changes["hour"] // _BLOCK_HOURS == block_id]

    hour = period_number("hour_start", HOUR)
    block_bounds = (
        floor((hour + sign * _MARGIN_HOURS) / _BLOCK_HOURS) for sign in (-1, 1)
    )
    block = explode(sequence(*block_bounds)).alias("block")
    changed_at = timestamp_seconds(col("hour") * HOUR).alias("changed_at")
    return (
        hourly_df.select("sensor", hour.alias("hour"), *measures, block)
        .repartition(get_shuffle_partitions(hourly_df.sparkSession), "sensor", "block")
        .groupBy("sensor", "block")
        .applyInPandas(process_block, _CHANGE_DDL)
        .select("sensor", "measure", changed_at, *_CHANGE_COLUMNS[1:])
    )


def detect_block_changes(series: pd.Series, min_strength: float) -> list[tuple]:
    """Detect change points in one block of values, indexed by ascending hour number."""
    if len(series) < _MIN_HOURS or series.min() == series.max():
        return []
    series, noise_var, weather_var = _remove_transient_outliers(series)
    hours = series.index.to_numpy()
    days = (hours - hours[0]) / 24
    candidate_hours = hours[
        (hours - hours[0] >= _MIN_PERSISTENCE_HOURS)
        & (hours[-1] - hours >= _MIN_PERSISTENCE_HOURS)
    ]
    days_since = (hours[:, None] - candidate_hours) / 24
    # The weather component's autocorrelation decays to 1/e after one day.
    covariance = weather_var * np.exp(
        -np.abs(days[:, None] - days)
    ) + noise_var * np.eye(len(days))
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(covariance))
    values = whitening_matrix @ series.to_numpy()
    baseline = whitening_matrix @ np.column_stack(
        [np.ones(len(days)), _daily_fourier_terms(hours)]
    )
    # The first regressor models a pre-existing trend and is not reported as a change point.
    regressors = whitening_matrix @ np.column_stack(
        [days, days_since >= 0, np.maximum(days_since, 0)]
    )
    candidates = [(hours[0], "trend")] + [
        (h, kind) for kind in ("level", "trend") for h in candidate_hours
    ]

    strengths = _select_regressors(values, baseline, regressors, min_strength)
    selected = sorted(strengths, key=candidates.__getitem__)
    coefs = np.linalg.lstsq(
        np.column_stack([regressors[:, selected], baseline]), values, rcond=None
    )[0]
    changes, trend = [], 0.0
    for index, coef in zip(selected, coefs):
        hour, kind = candidates[index]
        level_shift, trend_delta = (coef, 0.0) if kind == "level" else (0.0, coef)
        if index > 0:
            changes.append(
                (hour, kind, level_shift, trend, trend + trend_delta, strengths[index])
            )
        trend += trend_delta
    return changes


def _select_regressors(
    values: np.ndarray,
    baseline: np.ndarray,
    regressors: np.ndarray,
    min_strength: float,
) -> dict[int, float]:
    """Select ``regressors`` by stepwise least squares, returning strengths by column index."""

    def find_best_regressor(included: list[int]) -> dict[int, float]:
        basis = np.linalg.qr(np.column_stack([baseline, regressors[:, included]]))[0]
        residual = values - basis @ (basis.T @ values)
        orthogonal = regressors - basis @ (basis.T @ regressors)
        gains = (residual @ orthogonal) ** 2 / (
            (orthogonal**2).sum(axis=0) + 1e-9 * (regressors**2).sum(axis=0)
        )
        gains[0] += _CHANGE_TIME_PENALTY
        best_gain = gains.max()
        # Apply a stricter test when the residual variance is higher than the model assumes.
        strength = best_gain / max((residual @ residual - best_gain) / len(values), 1)
        return {int(gains.argmax()): strength} if strength >= min_strength else {}

    selected: dict[int, float] = {}
    for _ in range(len(values) // _MIN_PERSISTENCE_HOURS):
        if not (added := find_best_regressor(list(selected))):
            break
        selected |= added
        # Re-evaluate each change point given the others, as it may move or become redundant.
        for index in list(selected):
            del selected[index]
            selected |= find_best_regressor(list(selected))
    return selected


def _remove_transient_outliers(series: pd.Series) -> tuple[pd.Series, float, float]:
    """Return the series without transient outliers, its noise variance and its weather variance.

    All three are based on medians, which makes them robust to the change points themselves.
    """
    hours = series.index.to_numpy()
    hourly = series.reindex(range(hours[0], hours[-1] + 1))
    detrended = (hourly - hourly.rolling(24, 1, center=True).mean()).dropna()
    fourier_terms = _daily_fourier_terms(hours)
    seasonal = np.zeros(len(hours))
    for _ in range(4):
        winsorized = np.clip(
            detrended - seasonal, *np.quantile(detrended - seasonal, [0.1, 0.9])
        )
        seasonal += (
            fourier_terms @ np.linalg.lstsq(fourier_terms, winsorized, rcond=None)[0]
        )
    level = (series - seasonal).reindex(hourly.index)
    noise_var = max(_robust_stddev(level.dropna().diff()) ** 2 / 2, 1e-4 * series.var())
    # Subtract sustained day-over-day drift so it is not counted as weather variance.
    detrended_diff = (
        level.diff(24) - level.diff(24).rolling(3 * 24, 1, center=True).median()
    )
    weather_var = max(
        _robust_stddev(detrended_diff) ** 2 / 2 - noise_var, noise_var / 2
    ) / (1 - math.exp(-1))
    median = level.rolling(2 * _INCIDENT_HOURS + 1, 1, center=True).median()
    deviation = (level - median).dropna().abs()
    return (
        series[deviation <= max(3 * math.sqrt(noise_var), deviation.median())],
        noise_var,
        weather_var,
    )


def _daily_fourier_terms(hours: np.ndarray) -> np.ndarray:
    angles = np.outer(hours % 24 * (2 * math.pi / 24), [1, 2, 3])
    return np.column_stack([np.sin(angles), np.cos(angles)])


def _robust_stddev(values: pd.Series) -> float:
    values = values.dropna()
    return (
        _MAD_TO_SIGMA * (values - values.median()).abs().median()
        if len(values)
        else 0.0
    )
