"""Join helpers for skewed keys.

Adaptive query execution also splits skewed joins, but not in stateful streams or when one side is
an aggregate on the join key. These helpers cover those cases.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from gaugeworks.operators.frames import cached
from gaugeworks.session import get_shuffle_partitions

BROADCAST_BYTES = 32 * 1024 * 1024
# A key with more rows than this is salted across SALT_BUCKETS buckets.
HOT_KEY_ROWS = 100_000
SALT_BUCKETS = 256
# Only the most frequent keys are salted. Any other key holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# Replication factor for a stream's lookup table when it is too large to broadcast.
STREAM_SALT_BUCKETS = 32


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the rows, serialized as JSON, fit in ``BROADCAST_BYTES``. Runs a Spark job."""
    size_bytes = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


@contextmanager
def join_side(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for joins within the context, adding a broadcast hint if they fit."""
    with cached(rows):
        yield broadcast(rows) if fits_broadcast(rows) else rows


def lookup(
    rows: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join a batch or stream to a lookup table that has one row per key.

    Uses a broadcast join if the table fits and a salted join otherwise. The table is read twice.
    A stream's hot keys are not known in advance, so all of its keys are salted.
    """
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    if not rows.isStreaming:
        return skew_aware_join(rows, lookup_df, *keys, how=how)
    num_salts = lit(STREAM_SALT_BUCKETS)
    return _join_salted(_add_salt(rows, num_salts), lookup_df, keys, num_salts, how)


@dataclass(frozen=True)
class HotKeys:
    """The skewed keys of a DataFrame, detected once and reused across joins."""

    keys: Sequence[str]
    hashes: Sequence[int]

    @classmethod
    def of(cls, rows: DataFrame, *keys: str, above: int | None = None) -> "HotKeys":
        """Find keys with more than ``above`` rows (default ``HOT_KEY_ROWS``). Runs a Spark job."""
        key_counts = rows.groupBy(xxhash64(*keys).alias("hash")).count()
        hot_keys = key_counts.filter(col("count") > (above or HOT_KEY_ROWS)).orderBy(
            desc("count")
        )
        return cls(keys, [row.hash for row in hot_keys.take(MAX_HOT_KEYS)])

    def join(
        self, rows: DataFrame, right_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join with hot keys salted in ``rows`` and replicated in ``right_df``.

        Right and full outer joins are not supported.
        """
        if not self.hashes:
            return rows.join(right_df, list(self.keys), how)
        num_salts = self._salts()
        return _join_salted(
            _add_salt(rows, num_salts), right_df, self.keys, num_salts, how
        )

    @contextmanager
    def joiner(self, rows: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a reusable inner join function that shuffles the distinct ``rows`` only once."""
        keys, num_salts = list(self.keys), self._salts()
        if self.hashes:
            keys, rows = [*keys, "_salt"], rows.withColumn(
                "_salt", pmod(F.hash("*"), num_salts)
            )
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        with cached(
            rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
        ) as partitioned_df:
            if self.hashes:
                yield lambda right_df: _join_salted(
                    partitioned_df, right_df, self.keys, num_salts, "inner"
                )
            else:
                yield lambda right_df: partitioned_df.join(right_df, keys)

    def _salts(self) -> Column:
        return when(
            xxhash64(*self.keys).isin(list(self.hashes)), SALT_BUCKETS
        ).otherwise(1)


def skew_aware_join(
    rows: DataFrame, right_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Detect the hot keys of ``rows`` and salt them for a single join."""
    return HotKeys.of(rows, *keys).join(rows, right_df, how)


def many_to_many_join(rows: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Join many-to-many with a lower hot key threshold, since the cost per key is quadratic.

    Both sides are always shuffled. They are usually exploded rows, whose size Spark estimates from
    the input to the explode, so it would otherwise collect them on the driver for a broadcast.
    """
    return HotKeys.of(rows, key, above=math.isqrt(HOT_KEY_ROWS)).join(
        rows, right_df.hint("merge")
    )


def _add_salt(rows: DataFrame, num_salts: Column) -> DataFrame:
    # The partition id spreads exact duplicates and, unlike rand(), is stable across task retries.
    return rows.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *rows.columns), num_salts)
    )


def _join_salted(
    salted_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    num_salts: Column,
    how: str,
) -> DataFrame:
    replicated_df = right_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
