"""Resize Arrow batches to keep per-task memory usage independent of input size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]

_SLICE_BYTES = 4 * 1024 * 1024
_BATCH_BYTES = 1024 * 1024
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` to text rows while limiting executor off-heap memory usage.

    A batch is buffered several times on its way to Python, and the allocators on both sides retain
    their peak allocation. Batches are therefore capped at 1 MiB, and each task releases its unused
    memory. The limit is read at execution time, so it stays set; an existing setting is respected.
    """
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, _BATCH_BYTES)

    def map_and_release_memory(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(map_and_release_memory, schema)


def split_batches(batches: Batches, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with a few megabytes of ``column`` each."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in _find_group_slices(
            np.cumsum(lengths, dtype=np.int64) // _SLICE_BYTES
        ):
            yield batch[row_slice]


def coalesce_batches(batches: Batches, min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches until they reach ``min_bytes``. The last one may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def align_batches_to_groups(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Realign batches sorted by integer keys so that no group spans two batches.

    Yields each batch with the row slices of its groups. For millions of tiny groups this is much
    cheaper than ``applyInArrow``, which transfers each group separately.
    """
    carryover = None
    for batch in filter(len, batches):
        if carryover is not None:
            batch = pa.concat_batches([carryover, batch])
        *group_slices, last_slice = _find_group_slices(
            *(batch[key].to_numpy() for key in keys)
        )
        carryover = batch[last_slice]
        if group_slices:
            yield batch[: last_slice.start], group_slices
    if carryover is not None:
        yield carryover, [slice(0, len(carryover))]


def _find_group_slices(*columns: np.ndarray) -> list[slice]:
    changes = np.flatnonzero(
        np.any([values[1:] != values[:-1] for values in columns], axis=0)
    )
    boundaries = [0, *(changes + 1).tolist(), len(columns[0])]
    return [
        slice(start, stop)
        for start, stop in zip(boundaries, boundaries[1:])
        if start < stop
    ]
