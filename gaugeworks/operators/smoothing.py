"""Distributed exponential smoothing that avoids processing a whole series in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from gaugeworks.operators.ordered import Series


def smooth_exponentially(
    df: DataFrame, series: Series, value_col: str, alpha: float
) -> DataFrame:
    """Add ``smoothed = alpha * value + (1 - alpha) * previous result``, seeded with the first value.

    The recurrence is linear, so each slice reduces to a single coefficient and offset. Scanning
    these per series gives each slice its exact initial value, after which all slices are smoothed
    in parallel. The sort order must have no ties.
    """
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be above 0 and at most 1")
    decay = 1 - alpha
    slice_keys = [*series.keys, "_slice"]
    sliced_df = df.withColumn("_slice", series.slice)
    slice_window = Window.partitionBy(*slice_keys)

    rows_from_end = (
        row_number().over(slice_window.orderBy(*map(desc, series.order))) - 1
    )
    slice_terms_df = (
        sliced_df.withColumn("_age", rows_from_end)
        .groupBy(*slice_keys)
        .agg(
            F.pow(lit(decay), count("*")).alias("_kept"),
            F.sum(alpha * F.pow(lit(decay), "_age") * col(value_col)).alias("_added"),
            max_by(value_col, "_age").alias("_first"),
        )
    )
    series_window = Window.partitionBy(*series.keys).orderBy("_slice")
    series_seed = when(row_number().over(series_window) == 1, col("_first"))
    seeds_df = _apply_linear_recurrence(
        slice_terms_df, slice_keys, series_seed, col("_kept"), col("_added")
    )

    seeded_df = sliced_df.join(
        seeds_df.select(*slice_keys, col("_before").alias("_start")), slice_keys
    )
    slice_seed = when(
        row_number().over(slice_window.orderBy(*series.order)) == 1, col("_start")
    )
    sort_cols = [*slice_keys, *series.order]
    smoothed_df = _apply_linear_recurrence(
        seeded_df, sort_cols, slice_seed, lit(decay), alpha * col(value_col)
    )
    return smoothed_df.select(*df.columns, col("_after").alias("smoothed"))


def _apply_linear_recurrence(
    df: DataFrame,
    sort_cols: list[str],
    seed: Column,
    coefficient: Column,
    offset: Column,
) -> DataFrame:
    """Compute ``_after = coefficient * _before + offset`` within each partition, in sort order.

    ``_before`` is ``seed`` where that is not null, otherwise the previous row's ``_after``.
    ``seed`` must be a window expression, because its partitioning also co-locates related rows.
    Each task holds one Arrow batch in memory at a time.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_result = 0.0
        for batch in batches:
            seeds, coefficients, offsets = (
                batch["_step"].field(index).to_numpy(zero_copy_only=False)
                for index in range(3)
            )
            is_unseeded = np.isnan(seeds)
            offsets = np.where(is_unseeded, offsets, offsets + coefficients * seeds)
            coefficients = np.where(is_unseeded, coefficients, 0.0)
            # Prefix scan: each pass doubles the number of steps accumulated in each row.
            stride = 1
            while stride < len(offsets):
                offsets[stride:] += coefficients[stride:] * offsets[:-stride]
                coefficients[stride:] *= coefficients[:-stride].copy()
                stride *= 2
            results = np.concatenate(
                ([last_result], offsets + coefficients * last_result)
            )
            last_result = results[-1]
            previous_values = pa.array(np.where(is_unseeded, results[:-1], seeds))
            output_batch = batch.drop_columns("_step").append_column(
                "_before", previous_values
            )
            yield output_batch.append_column("_after", pa.array(results[1:]))

    step = struct(
        seed.alias("restart"), coefficient.alias("kept"), offset.alias("added")
    )
    output_schema = f"{df.schema.toNullable().toDDL()}, _before double, _after double"
    return (
        df.withColumn("_step", step)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(scan_batches, output_schema)
    )
