"""Window functions over series that are too long for one task.

``Window.partitionBy(sensor)`` sorts a whole sensor in one task. Here each series is cut into
*slices*, usually hours, that are sorted side by side. Only a row or two per slice then meet in a
window over the whole series, to carry results across the cuts. The results are exact.

The slice expression must never decrease along the order, and keys must not be null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from gaugeworks.functions.times import HOUR, MICROS, micros_between, period_number
from gaugeworks.operators.joins import HotKeys

# A slice of with_next_within is this many reaches long, so one row in this many is copied.
_LOOKAHEADS_PER_SLICE = 4
# In microseconds, from a minute down. Each divides the one before.
_FINER_SLICE_MICROS = (60 * MICROS, MICROS, 10_000, 100, 1)


@dataclass(frozen=True)
class Series:
    """How rows form series: the columns that name one, those that order it, and its slices."""

    keys: Sequence[str]
    order: Sequence[str]
    slice: Column

    @classmethod
    def over_time(
        cls, key: str, time: str, *tie_breakers: str, seconds: int = HOUR
    ) -> "Series":
        """One series per key in time order, in slices of the given length."""
        return cls([key], [time, *tie_breakers], period_number(time, seconds))

    @classmethod
    def by_volume(
        cls, rows: DataFrame, key: str, time: str, *tie_breakers: str
    ) -> "Series":
        """Like ``over_time``, but a slice with too many rows is cut finer, again and again.

        This runs one job, and one more per refinement. Rows with one instant stay together. Only
        the parts of a slice that was just cut are cut again, so none crumbles into single rows.
        """
        micros = unix_micros(time)
        start = finer = micros - pmod(micros, lit(HOUR * MICROS))
        is_cut = lit(True)
        for length in _FINER_SLICE_MICROS:
            parts = rows.filter(is_cut).select(key, finer.alias("start"))
            crowded = HotKeys.of(parts, key, "start").hashes
            if not crowded:
                break
            is_cut &= xxhash64(key, finer).isin(crowded)
            finer = micros - pmod(micros, lit(length))
            start = when(is_cut, finer).otherwise(start)
        return cls([key], [time, *tie_breakers], start)

    def with_previous(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous``, a struct of the given columns of the row before; null at the start."""
        previous = lag(struct(*columns))
        in_slice = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        marked = rows.withColumn("_slice", self.slice).withColumns(
            {
                "previous": previous.over(in_slice),
                "_last": lead("_slice").over(in_slice).isNull(),
            }
        )
        is_first = isnull("previous")
        across_slices = previous.over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        firsts = (
            marked.filter(is_first | col("_last"))
            .withColumn("_across", across_slices)
            .filter(is_first)
            .select(*rows.columns, "_across")
        )
        return marked.filter(~is_first).select(*rows.columns, "previous").union(firsts)

    def with_running_max(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the highest non-null value up to and including each row and its ties."""
        return self._with_running(rows, name, value, F.max, greatest)

    def with_running_sum(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the sum of a non-null value up to and including each row and its ties."""
        return self._with_running(
            rows, name, value, F.sum, lambda a, b: zeroifnull(a) + b
        )

    def _with_running(
        self,
        rows: DataFrame,
        name: str,
        value: Column,
        aggregate: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        slice_keys = [*self.keys, "_slice"]
        sliced = rows.withColumns({"_slice": self.slice, "_value": value})
        slices = Window.partitionBy(*self.keys).orderBy("_slice")
        earlier_slices = slices.rowsBetween(Window.unboundedPreceding, -1)
        carried = (
            sliced.groupBy(*slice_keys)
            .agg(aggregate("_value").alias("_total"))
            .select(
                *slice_keys, aggregate("_total").over(earlier_slices).alias("_carried")
            )
        )
        in_slice = aggregate("_value").over(
            Window.partitionBy(*slice_keys).orderBy(*self.order)
        )
        running = combine(col("_carried"), in_slice)
        return sliced.join(carried, slice_keys).select(
            *rows.columns, running.alias(name)
        )


def with_next_within(
    rows: DataFrame, key: str, time: str, reach_seconds: int, *columns: str
) -> DataFrame:
    """Add ``next``, the time and the given columns of the following row if that is within reach.

    With a limit on the reach nothing has to be carried across cuts: the rows at the head of a
    slice are lent to the slice before. A key's times must be distinct.
    """
    length = reach_seconds * _LOOKAHEADS_PER_SLICE
    reach = reach_seconds * MICROS
    own = period_number(time, length)
    at_head = pmod(unix_micros(time), lit(length * MICROS)) < reach
    slices = when(at_head, array(own, own - 1)).otherwise(array(own))
    in_slice = Window.partitionBy(key, "_slice").orderBy(time)
    near = when(micros_between(time, f"next.{time}") <= reach, col("next"))
    return (
        rows.withColumn("_slice", explode(slices))
        .withColumn("next", lead(struct(time, *columns)).over(in_slice))
        .filter(col("_slice") == own)
        .select(*rows.columns, near.alias("next"))
    )
