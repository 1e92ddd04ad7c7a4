"""Replay recorded deliveries through a streaming job, for reprocessing or testing."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, unix_micros

from gaugeworks.functions.times import MICROS, period_number
from gaugeworks.operators.frames import repartition_small_scan
from gaugeworks.scratch import Workspace, create_scratch_folder
from gaugeworks.session import local_tuning
from gaugeworks.sources.topics import ParquetTopic
from gaugeworks.streaming.runtime import StreamJob, StreamRun, await_all

# Limits micro-batch size, since some jobs hold state for every message until the batch completes.
_DELIVERIES_PER_CORE = 2_000_000


class Replay:
    """Runs a streaming job against a dedicated topic and checkpoint in a workspace."""

    def __init__(self, workspace: Workspace, job: StreamJob):
        self.topic = ParquetTopic(workspace.spark, workspace.path("topic"))
        self.checkpoint = workspace.path("checkpoint")
        self.job = job

    def play(self, deliveries: DataFrame, cuts: Sequence[int] | None = None) -> None:
        """Replay all deliveries in publish order, then signal end of input.

        ``cuts`` are the batch boundaries in epoch microseconds, each starting a new batch. They
        default to ``get_even_batch_boundaries``. The job is restarted for each batch and reads it
        as a single micro-batch.
        """
        cuts = get_even_batch_boundaries(deliveries) if cuts is None else cuts
        for batch_index in self._deliver_waves(deliveries, cuts):
            self.run_job(final=batch_index == len(cuts))

    def play_with_halts(
        self, deliveries: DataFrame, pause_times: Sequence[int]
    ) -> Iterator[int]:
        """Replay up to each pause time, advance the watermark to it, and yield its 1-based index.

        End of input is not signaled, so the job can be resumed.
        """
        for pause_time, batch_index in zip(
            pause_times, self._deliver_waves(deliveries, pause_times)
        ):
            self.run_job()
            StreamRun(self.checkpoint).tick(deliveries.sparkSession, pause_time)
            self.run_job()
            yield batch_index + 1

    def run_job(self, final: bool = False) -> None:
        """Start the job from its checkpoint and wait for it to consume all available messages."""
        self.feed(self.topic.stream(), final)

    def feed(self, stream: DataFrame, final: bool = True) -> None:
        """Run the job directly on a stream, avoiding a staging copy when order does not matter."""
        with local_tuning(stream.sparkSession):
            await_all(self.job(stream, StreamRun(self.checkpoint, final=final)))

    def _deliver_waves(
        self, deliveries: DataFrame, cuts: Sequence[int]
    ) -> Iterator[int]:
        """Partition deliveries into batches in one pass, then publish each and yield its index."""
        staging = create_scratch_folder(deliveries.sparkSession)
        publish_micros = unix_micros("publish_time")
        preceding_cuts = F.filter(
            lit(list(cuts)).cast("array<bigint>"), lambda cut: cut <= publish_micros
        )
        batched = repartition_small_scan(deliveries).withColumn(
            "wave", size(preceding_cuts)
        )
        batched.write.partitionBy("wave").parquet(staging.uri, mode="append")
        for batch_index in range(len(cuts) + 1):
            if staging.has(f"wave={batch_index}"):
                self.topic.adopt(staging / f"wave={batch_index}")
            yield batch_index


def get_even_batch_boundaries(deliveries: DataFrame) -> list[int]:
    """Return boundaries for equal-duration batches: two, or more to fit the cluster's capacity."""
    publish_micros = unix_micros("publish_time")
    start, end, count = deliveries.agg(
        F.min(publish_micros), F.max(publish_micros), F.count("*")
    ).first()
    if count == 0:
        return []
    cores = deliveries.sparkSession.sparkContext.defaultParallelism
    num_batches = max(2, math.ceil(count / (cores * _DELIVERIES_PER_CORE)))
    return [start + (end - start) * i // num_batches for i in range(1, num_batches)]


def get_period_batch_boundaries(
    deliveries: DataFrame, period_seconds: int
) -> list[int]:
    """Return boundaries that put each non-empty, epoch-aligned period in its own batch."""
    periods = (
        deliveries.select(period_number("publish_time", period_seconds))
        .distinct()
        .collect()
    )
    return sorted(period * period_seconds * MICROS for (period,) in periods)[1:]
