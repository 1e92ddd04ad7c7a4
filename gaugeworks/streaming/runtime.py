"""Shared streaming runtime: checkpointing, publish-time watermarks and idempotent sinks."""

import json
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    raise_error,
    timestamp_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeworks.errors import JobError
from gaugeworks.folders import Folder
from gaugeworks.functions.times import MAX_EPOCH_MILLIS, MICROS, MINUTE
from gaugeworks.operators.frames import create_literal_df
from gaugeworks.operators.joins import join_side, lookup
from gaugeworks.operators.pruning import build_time_range_filter
from gaugeworks.session import defaults
from gaugeworks.sources.tables import TableLayout, Table

# The watermark value, in epoch microseconds, that marks end of input.
MAX_EPOCH_MICROS = MAX_EPOCH_MILLIS * 1000
INPUT_AFTER_END_ERROR = (
    "messages arrived after a final run had closed all windows; use a new checkpoint"
)

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream. After a crash it is retried with the same number and tag."""

    rows: DataFrame
    number: int
    # Unlike the batch number, the tag is unique across checkpoints.
    tag: str

    def append_once(self, table: Table, df: DataFrame) -> None:
        """Append idempotently by overwriting this batch's ``batch`` partitions of the table."""
        table.replace_partitions(df.withColumn("batch", lit(self.tag)))

    def earlier_rows(
        self, table: Table, incoming: DataFrame, time_col: str
    ) -> DataFrame:
        """Return rows written by other batches, pruned to the time ranges around ``incoming``."""
        pruned = table.read_partitions_of(incoming).filter(
            build_time_range_filter(incoming, time_col, MINUTE)
        )
        return pruned.filter(col("batch") != self.tag)

    def known_keys(
        self, table: Table, incoming: DataFrame, keys: list[str]
    ) -> AbstractContextManager[DataFrame]:
        """Return a context manager yielding the incoming keys already written by other batches.

        The last entry in ``keys`` must be the time column.
        """
        # Most of a long batch falls into new partitions, which have no existing keys to check.
        existing_partitions = [value for (value,) in table.partitions().collect()]
        candidates = incoming.filter(
            col(table.layout.partition_by[0]).isin(existing_partitions)
        )
        existing_keys = self.earlier_rows(table, candidates, keys[-1]).select(keys)
        return join_side(
            lookup(existing_keys, candidates.select(keys), *keys, how="left_semi")
        )


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job.

    ``checkpoint`` is the job's own directory on shared storage; a restart resumes from it. With a
    trigger ``interval`` such as ``"1 minute"`` the job runs until it is stopped. Without one it
    processes the available data and terminates.

    A publish-time window closes once the watermark reaches its end. The watermark trails the
    latest message by ``wait_seconds``, and ``tick`` advances it while the topic is idle.
    ``final`` signals end of input, which closes the remaining windows; later input is an error.
    A final run must read its input in one batch, so drain a rate-limited source with a normal run
    first.
    """

    checkpoint: str
    interval: str | None = None
    wait_seconds: int = MINUTE
    final: bool = False

    def __post_init__(self) -> None:
        if self.final and self.interval:
            raise ValueError("a final run cannot have a trigger interval")

    def tick(self, spark: SparkSession, watermark_micros: int) -> None:
        """Write a heartbeat declaring that all messages published before this time have arrived."""
        ticks_dir = self._clock(spark)
        filename = str(watermark_micros)
        if not ticks_dir.has(filename):
            ticks_dir.put(f"_{filename}", filename.encode())
            (ticks_dir / f"_{filename}").move_to(ticks_dir / filename)

    def tick_while_idle(
        self,
        spark: SparkSession,
        queries: Sequence[StreamingQuery],
        interval_seconds: float,
    ) -> None:
        """Advance the watermark whenever all queries are idle, until any of them terminates."""
        with _supervise_queries(queries):
            while True:
                drain_start = time.time()
                for query in queries:
                    query.processAllAvailable()
                if not all(query.isActive for query in queries):
                    return
                self.tick(spark, int((drain_start - self.wait_seconds) * MICROS))
                time.sleep(interval_seconds)

    def with_ticks(self, deliveries: DataFrame) -> DataFrame:
        """Union the deliveries with heartbeat rows that hold only a ``tick`` in microseconds."""
        spark = deliveries.sparkSession
        if self.final:
            self.tick(spark, MAX_EPOCH_MICROS)
        ticks = spark.readStream.text(self._clock(spark).uri)
        ticks = ticks.select(col("value").cast("bigint").alias("tick"))
        return deliveries.unionByName(ticks, allowMissingColumns=True)

    def clocked(self, deliveries: DataFrame) -> DataFrame:
        """Return the deliveries with a ``publish_time`` watermark that ticks also advance.

        Only rows can advance a watermark, so ticks are injected as synthetic deliveries and
        filtered out after the watermark operator.
        """
        publish_time = col("publish_time")
        if self._watermark_is_at_the_end(deliveries.sparkSession):
            publish_time = when(
                publish_time.isNotNull(), raise_error(INPUT_AFTER_END_ERROR)
            )
        tick_publish_time = timestamp_micros(col("tick") + self.wait_seconds * MICROS)
        return (
            self.with_ticks(deliveries)
            .withColumn("publish_time", coalesce(publish_time, tick_publish_time))
            .withWatermark("publish_time", f"{self.wait_seconds} seconds")
            # Referencing the watermarked column prevents predicate pushdown below the watermark.
            .filter(isnull("tick") | isnull("publish_time"))
            .drop("tick")
        )

    def own_table(
        self, spark: SparkSession, name: str, table: str, layout: TableLayout
    ) -> Table:
        """Open or create a table that the query ``name`` appends to.

        The table is tied to one checkpoint. Writing from another would skip or duplicate rows, so
        using a new checkpoint with a non-empty table raises ``JobError``.
        """
        target = Table(spark, table, layout).create()
        if not Folder(spark, self.checkpoint).has(name) and target.read().inputFiles():
            raise JobError(
                f"table {table} was not filled from checkpoint {self.checkpoint}"
            )
        return target

    def writer(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer that checkpoints under ``name`` in the job's checkpoint directory."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.option(
            "checkpointLocation", f"{self.checkpoint}/{name}"
        )
        return writer.trigger(**trigger)

    def append(
        self, name: str, df: DataFrame, table: str, layout: TableLayout
    ) -> StreamingQuery:
        """Append a stream to a dedicated table with exactly-once semantics."""
        target = self.own_table(df.sparkSession, name, table, layout)
        return self.writer(name, target.conformed(df)).format("parquet").toTable(table)

    def upsert(
        self,
        name: str,
        aggregates: DataFrame,
        table: str,
        layout: TableLayout,
        keys: Sequence[str],
    ) -> StreamingQuery:
        """Upsert a streaming aggregate into a table. The writes are idempotent."""
        target = Table(aggregates.sparkSession, table, layout).create()
        writer = self.writer(name, aggregates).outputMode("update")
        return writer.foreachBatch(
            lambda updates, _: target.upsert(updates, keys)
        ).start()

    def each_batch(
        self, name: str, df: DataFrame, handler: Callable[[MicroBatch], None]
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch. It must be idempotent, as a batch may be retried."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(MicroBatch(batch_df, batch_id, f"{query_id}-{batch_id}"))

        return self.writer(name, df).foreachBatch(process_batch).start()

    def _clock(self, spark: SparkSession) -> Folder:
        return (Folder(spark, self.checkpoint) / "ticks").create()

    def _watermark_is_at_the_end(self, spark: SparkSession) -> bool:
        """Return whether any query's last committed batch reached the end-of-input watermark."""
        if not self._clock(spark).has(str(MAX_EPOCH_MICROS)):
            return False
        checkpoint = Folder(spark, self.checkpoint)
        for commits in (checkpoint / name / "commits" for name in checkpoint.names()):
            if last_commit := max(
                filter(str.isdigit, commits.names()), key=int, default=None
            ):
                commit_metadata = json.loads(commits.get(last_commit).splitlines()[-1])
                if commit_metadata["nextBatchWatermarkMs"] >= MAX_EPOCH_MILLIS:
                    return True
        return False


StreamJob = Callable[[DataFrame, StreamRun], Sequence[StreamingQuery]]


@dataclass(frozen=True)
class CheckpointedState:
    """DataFrame state persisted between micro-batches in the job's checkpoint.

    Spark's built-in keyed state sends all of a key's new rows to one task. DataFrame state can be
    combined with a batch by any operator, including those that split a skewed key. Batches write to
    two directories alternately, so a retried batch can still read the state it started from.
    """

    run: StreamRun
    ddl: str

    def before(self, batch: MicroBatch) -> DataFrame:
        """Load the state saved by the previous batch."""
        spark = batch.rows.sparkSession
        if batch.number == 0:
            return create_literal_df(spark, [], self.ddl)
        return spark.read.schema(self.ddl).parquet(self._slot(batch.number - 1))

    def save(self, batch: MicroBatch, state_df: DataFrame) -> DataFrame:
        """Write the full state for the next batch and return it as read back from storage."""
        state_df.write.mode("overwrite").parquet(self._slot(batch.number))
        return state_df.sparkSession.read.schema(self.ddl).parquet(
            self._slot(batch.number)
        )

    def advance_clock(
        self, batch: MicroBatch, *candidates: int | None
    ) -> tuple[int, int]:
        """Advance the watermark to the latest candidate, never moving it backwards.

        Returns the previous and updated watermarks. All values are in epoch microseconds.
        """
        state_dir = Folder(batch.rows.sparkSession, self.run.checkpoint) / "carried"
        previous = (
            int(state_dir.get(f"clock-{(batch.number - 1) % 2}"))
            if batch.number
            else -MAX_EPOCH_MICROS
        )
        updated = max(
            micros for micros in (previous, *candidates) if micros is not None
        )
        state_dir.put(f"clock-{batch.number % 2}", str(updated).encode())
        return previous, updated

    def _slot(self, batch_id: int) -> str:
        return f"{self.run.checkpoint}/carried/{batch_id % 2}"


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB state for queries started in this block, unless the session sets a provider."""
    return defaults(
        spark, {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER}
    )


@contextmanager
def all_or_none() -> Iterator[list[StreamingQuery]]:
    """Yield a list for registering started queries, and stop them all if the block raises."""
    queries = []
    try:
        yield queries
    except BaseException:
        for query in queries:
            query.stop()
        raise


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with _supervise_queries(queries):
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]


@contextmanager
def _supervise_queries(queries: Sequence[StreamingQuery]) -> Iterator[None]:
    with all_or_none() as supervised:
        supervised += queries
        try:
            yield
        except StreamingQueryException as error:
            # Skip the trailing query plan, which may contain this message even if it wasn't raised.
            if (
                INPUT_AFTER_END_ERROR
                in str(error).partition("=== Streaming Query ===")[0]
            ):
                raise JobError(INPUT_AFTER_END_ERROR) from error
            raise
