"""Pack tokenized documents into as few training sequences as possible.

Pieces are hash-partitioned into shards of bounded size. Each shard is packed best-fit-decreasing
and then improved by swaps between its underfull bins. Bins that remain underfull are reshuffled
into new shards, so that unused capacity can also be consolidated across shards.
"""

import bisect
import math
import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    raise_error,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from gaugeworks.llm.tokens import ID_BYTES, Vocabulary
from gaugeworks.scratch import interim_store, materialize
from gaugeworks.session import get_shuffle_partitions

# A bin is a list of piece lengths; pieces of equal length are interchangeable.
Bin = list[int]
PieceGroup = tuple[int, ...]


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and the packed ``ids``. Only a document's
    first piece can be shorter than ``capacity``. A null or empty text yields only the EOS token.
    Rows are not deduplicated, since a mix repeats documents on purpose. Rows without a ``doc_id``
    are skipped, and other columns are ignored.
    """
    valid_docs = docs.select(col("doc_id").cast("bigint"), "text").dropna(
        subset="doc_id"
    )
    tokenized = vocabulary.encode(valid_docs, "doc_id").withColumn(
        "ids", concat("ids", lit(struct.pack("<I", eos_id)))
    )
    n_tokens = (octet_length("ids") / ID_BYTES).cast("int")

    def build_piece(end, index):
        start = greatest(end - capacity, lit(0))
        return F.struct(
            index.alias("piece"),
            start.cast("bigint").alias("start"),
            (end - start).cast("bigint").alias("length"),
            substring("ids", start * ID_BYTES + 1, (end - start) * ID_BYTES).alias(
                "ids"
            ),
        )

    end_offsets = sequence((n_tokens - 1) % capacity + 1, n_tokens, lit(capacity))
    return tokenized.select("doc_id", inline(transform(end_offsets, build_piece)))


def pack_sequences(
    pieces: DataFrame,
    capacity: int = 2048,
    shard_pieces: int = 4096,
    max_rounds: int = 4,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``, overwriting those columns.

    A piece is a row with a ``length`` from 1 to ``capacity``; its other columns are passed through.
    Underfull sequences are repacked up to ``max_rounds`` times, stopping early if a round removes
    none. Pieces of equal length are placed in input order. Empty input produces empty output.
    """
    is_valid_length = col("length").between(1, capacity)
    singleton_bins = pieces.withColumns(
        {
            "length": when(is_valid_length, col("length")).otherwise(
                raise_error(f"a piece must have 1 to {capacity} tokens")
            ),
            "_piece": monotonically_increasing_id(),
        }
    ).withColumns(
        {
            "sequence_id": col("_piece"),
            "offset": lit(0).cast("bigint"),
            "_fill": col("length").cast("bigint"),
        }
    )
    is_underfull = col("_fill") < capacity
    with interim_store(pieces.sparkSession) as store:
        finished, packed, min_slack = [], store(singleton_bins), math.inf
        for round_index in range(max_rounds):
            bin_slack = when(col("offset") == 0, capacity - col("_fill"))
            count, slack = (
                packed.filter(is_underfull).agg(F.count("*"), F.sum(bin_slack)).first()
            )
            if not capacity <= (slack or 0) < min_slack:
                break
            finished.append(packed.filter(~is_underfull))
            n_shards = math.ceil(count / shard_pieces)
            packed = store(
                _repack(packed.filter(is_underfull), capacity, n_shards, round_index)
            )
            min_slack = slack
        return materialize(
            reduce(DataFrame.union, finished, packed).drop("_piece", "_fill")
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with its packed ``ids`` and piece ``offsets``."""
    pieces = array_sort(collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["offset"].alias("offsets"),
    )


def _repack(
    packed: DataFrame, capacity: int, n_shards: int, round_index: int
) -> DataFrame:
    columns = packed.columns

    def repack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("_piece")
        lengths = shard["length"].to_pylist()
        if round_index == 0:
            bins = best_fit_decreasing(lengths, capacity)
        else:
            grouped = shard.group_by("sequence_id", use_threads=False)
            bins = grouped.aggregate([("length", "list")])["length_list"].to_pylist()
        first, offset, fill = _compute_bin_layout(
            lengths, improve_packing(bins, capacity)
        )
        updates = {
            "sequence_id": shard["_piece"].take(first),
            "offset": offset,
            "_fill": fill,
        }
        return pa.table({name: updates.get(name, shard[name]) for name in columns})

    sharded = packed.withColumn(
        "_shard", pmod(xxhash64("sequence_id", lit(round_index)), n_shards)
    )
    # The data is small but expensive to process, so keep Spark from coalescing it into one task.
    sharded = sharded.repartition(
        min(n_shards, get_shuffle_partitions(packed.sparkSession)), "_shard"
    )
    return sharded.groupBy("_shard").applyInArrow(repack_shard, packed.schema)


def _compute_bin_layout(lengths: list[int], bins: list[Bin]) -> np.ndarray:
    """Return, per piece, the index of its bin's first piece, its offset, and the bin's fill."""
    pieces_by_length = defaultdict(list)
    for piece in reversed(range(len(lengths))):
        pieces_by_length[lengths[piece]].append(piece)
    layout = np.empty((3, len(lengths)), np.int64)
    for bin_ in bins:
        pieces = [pieces_by_length[length].pop() for length in bin_]
        offset = 0
        fill = sum(bin_)
        for piece in pieces:
            layout[:, piece] = pieces[0], offset, fill
            offset += lengths[piece]
    return layout


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[Bin]:
    """Put each length, longest first, into the fullest bin that has room for it."""
    bins: list[Bin] = []
    bins_by_slack: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect.bisect_left(bins_by_slack, (length, 0))
        if best_fit == len(bins_by_slack):
            bins_by_slack.append((capacity, len(bins)))
            bins.append([])
        slack, bin_id = bins_by_slack.pop(best_fit)
        bins[bin_id].append(length)
        bisect.insort(bins_by_slack, (slack - length, bin_id))
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap pieces until the sum of squared fills stops increasing, then drop empty bins.

    A swap moves one piece, or exchanges one for one, or two for one in either direction. Each pass
    visits the bins from fullest to emptiest, and a bin swaps only with later ones. Tokens therefore
    always move to the fuller bin, which increases the sum.
    """
    bins, changed = [list(bin_) for bin_ in bins], True
    while changed:
        changed = False
        underfull = sorted(
            (b for b in bins if 0 < sum(b) < capacity), key=sum, reverse=True
        )
        candidates = _SwapCandidates()
        for bin_id, bin_ in enumerate(underfull):
            candidates.add(bin_id, bin_)
        for bin_id, bin_ in enumerate(underfull):
            candidates.withdraw(bin_id)
            while bin_ and (swap := candidates.best_trade(bin_, capacity - sum(bin_))):
                outgoing, incoming, other_id = swap
                other_bin = underfull[other_id]
                # Earlier swaps in this pass may have left this bin emptier than the other one.
                if sum(bin_) + sum(incoming) - sum(outgoing) <= sum(other_bin):
                    break
                _swap_pieces(bin_, outgoing, incoming)
                _swap_pieces(other_bin, incoming, outgoing)
                candidates.withdraw(other_id)
                candidates.add(other_id, other_bin)
                changed = True
    return [bin_ for bin_ in bins if bin_]


class _SwapCandidates:
    """An index of swappable groups of one or two pieces, keyed by group size and token count."""

    def __init__(self):
        self._lots: dict[tuple[int, int], dict[int, PieceGroup]] = defaultdict(dict)
        self._keys_of: dict[int, set[tuple[int, int]]] = defaultdict(set)
        # One bitset per group size: bit n is set while a group with n tokens is available.
        self._totals = {1: 0, 2: 0}

    def add(self, bin_id: int, bin_: Bin) -> None:
        for group in _lots(bin_):
            size, total = len(group), sum(group)
            self._lots[size, total][bin_id] = group
            self._keys_of[bin_id].add((size, total))
            self._totals[size] |= 1 << total

    def withdraw(self, bin_id: int) -> None:
        for size, total in self._keys_of.pop(bin_id, ()):
            del self._lots[size, total][bin_id]
            if not self._lots[size, total]:
                self._totals[size] ^= 1 << total

    def best_trade(
        self, bin_: Bin, slack: int
    ) -> tuple[PieceGroup, PieceGroup, int] | None:
        """Return the (outgoing, incoming, other bin id) swap that fills the most slack, or None."""
        best_swap, best_gain = None, 0
        for outgoing in ((), *_lots(bin_)):
            fit_mask = (2 << sum(outgoing) + slack) - 1
            for size in (1, 2) if len(outgoing) == 1 else (1,):
                total = (self._totals[size] & fit_mask).bit_length() - 1
                if total - sum(outgoing) > best_gain:
                    other_id, incoming = next(reversed(self._lots[size, total].items()))
                    best_swap = (outgoing, incoming, other_id)
                    best_gain = total - sum(outgoing)
            if best_gain == slack:
                break
        return best_swap


def _lots(bin_: Bin) -> Iterator[PieceGroup]:
    lengths = sorted(set(bin_))
    yield from zip(lengths)
    yield from combinations(lengths, 2)
    yield from ((length, length) for length in lengths if bin_.count(length) > 1)


def _swap_pieces(bin_: Bin, outgoing: PieceGroup, incoming: PieceGroup) -> None:
    for length in outgoing:
        bin_.remove(length)
    bin_.extend(incoming)
