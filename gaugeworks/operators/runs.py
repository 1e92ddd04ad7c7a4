"""Group a time series into runs of consecutive points (gaps and islands) using time slices."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, lit, when

from gaugeworks.functions.times import HOUR, MICROS, micros_between, period_number

AggregateFn = Callable[[str], Column]


@dataclass(frozen=True)
class RunSpec:
    """Rules for grouping consecutive points into runs and aggregating each run.

    A run ends when a column in ``same`` changes or the time gap exceeds ``max_gap_seconds``.
    ``totals`` maps columns to aggregate functions, which must be able to re-aggregate their own
    partial results, such as ``F.sum`` and ``F.max``.
    """

    keys: Sequence[str]
    same: Sequence[str] = ()
    max_gap_seconds: int | None = None
    totals: Mapping[str, AggregateFn] = field(default_factory=dict)

    def find(
        self,
        points_df: DataFrame,
        time_col: str,
        keep: Column | bool = True,
        slice_seconds: int = HOUR,
    ) -> DataFrame:
        """Return each run matching ``keep``, with ``start``, ``end``, ``points`` and its aggregates.

        Runs are first detected within time slices, in parallel. Only the first and last run of a
        slice can cross its boundary, so the task merging a series gets at most two rows per slice.
        """
        slice_keys = [*self.keys, "_slice"]
        slice_window = Window.partitionBy(*slice_keys).orderBy("start")
        intervals_df = points_df.withColumns(
            {
                "start": col(time_col),
                "end": col(time_col),
                "points": lit(1),
                "_slice": period_number(time_col, slice_seconds),
            }
        ).withColumns(
            {
                "_opens": lag("end").over(slice_window).isNull(),
                "_closes": lead("end").over(slice_window).isNull(),
            }
        )
        partial_runs_df = self._chain(
            intervals_df, slice_keys, {"_opens": F.max, "_closes": F.max}
        )
        is_boundary = col("_opens") | col("_closes")
        # Boundary runs share a null key for merging. Interior runs are complete and stay keyed by slice.
        keyed_df = partial_runs_df.filter(is_boundary | keep).withColumn(
            "_lane", when(~is_boundary, col("_slice"))
        )
        runs_df = self._chain(
            keyed_df, [*self.keys, "_lane"], {}, breaks=~col("_opens")
        )
        return runs_df.filter(lit(keep)).drop("_lane")

    def merge(self, partial_runs_df: DataFrame) -> DataFrame:
        """Merge contiguous runs that were detected in separate time ranges."""
        return self._chain(partial_runs_df, self.keys, {})

    def _chain(
        self,
        intervals_df: DataFrame,
        keys: Sequence[str],
        extra_aggs: Mapping[str, AggregateFn],
        breaks: Column | bool = False,
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("start")
        breaks = lit(breaks)
        for column in self.same:
            breaks |= col(column) != lag(column).over(window)
        if self.max_gap_seconds is not None:
            gap_micros = micros_between(lag("end").over(window), "start")
            breaks |= gap_micros > self.max_gap_seconds * MICROS
        aggs = {
            "start": F.min,
            "end": F.max,
            "points": F.sum,
            **self.totals,
            **extra_aggs,
        }
        return (
            intervals_df.withColumn("_breaks", breaks)
            .withColumn("_run", count_if("_breaks").over(window))
            .groupBy(*keys, "_run", *self.same)
            .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggs.items()))
            .drop("_run")
        )
