import math
import random
import struct
from collections import defaultdict
from itertools import accumulate, chain

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from gaugeworks.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_chunk,
    improve_packing,
    pack_sequences,
)
from gaugeworks.llm.tokens import Vocabulary
from gaugeworks.operators.frames import create_literal_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_edge_case_rows,
)
from tests.samples import collect_sorted_rows


def assert_gapless_sequences(packed, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id]) and offset + length <= capacity
        sequences[sequence_id].append(length)
    return sequences


def test_all_rows_round_trip_through_packed_sequences(spark, token_ids):
    texts = {n: generate_text(n, 3 * n) for n in range(40)} | {
        40: " a" * 127,
        41: " a" * 128,
    }
    docs = with_edge_case_rows(create_documents_df(spark, texts))
    packed = pack_sequences(tokenize_and_chunk(docs, Vocabulary(), 128), 128)
    chunk_lengths = assert_gapless_sequences(packed, 128)
    sequences = {
        sequence_id: (ids, offsets)
        for sequence_id, ids, offsets in collect_sorted_rows(assemble_sequences(packed))
    }
    assert all(
        sequences[n][1] == [0, *accumulate(lengths[:-1])]
        for n, lengths in chunk_lengths.items()
    )

    expected = []
    for doc_id, text in [
        *texts.items(),
        *EDGE_CASE_TEXTS.items(),
        *EDGE_CASE_TEXTS.items(),
    ]:
        ids = [*token_ids(text), 0]
        for chunk_index, end in enumerate(sorted(range(len(ids), 0, -128))):
            expected.append(
                (doc_id, chunk_index, max(end - 128, 0), *ids[max(end - 128, 0) : end])
            )
    placements = collect_sorted_rows(
        packed, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )
    assert [
        (
            *chunk_key,
            *struct.unpack_from(f"<{length}I", sequences[sequence_id][0], 4 * offset),
        )
        for *chunk_key, sequence_id, offset, length in placements
    ] == sorted(expected)


def test_unused_capacity_is_consolidated_across_shards(spark):
    rng = random.Random(2)
    lengths = [rng.randint(1, 70) for _ in range(2000)]
    packed = pack_sequences(
        create_literal_df(spark, list(zip(lengths)), "length bigint"),
        100,
        shard_pieces=100,
    )
    sequences = assert_gapless_sequences(packed, 100)
    assert sorted(chain(*sequences.values())) == sorted(lengths)
    assert len(sequences) <= math.ceil(sum(lengths) / 100) + 2


def test_local_search_uses_fewer_bins_than_best_fit():
    bins = best_fit_decreasing([5, 4, 4, 3, 2, 2], 10)
    assert len(bins) == 3
    assert sorted(map(sorted, improve_packing(bins, 10))) == [[2, 3, 5], [2, 4, 4]]


def test_local_search_swaps_two_chunks_for_one():
    assert sorted(map(sum, improve_packing([[10, 9], [5, 5, 8]], 20))) == [17, 20]


@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_chunks_and_never_reduces_sum_of_squared_loads(lengths):
    initial_bins = best_fit_decreasing(lengths, 30)
    bins = improve_packing(initial_bins, 30)
    assert sorted(chain(*bins)) == sorted(lengths) and all(
        0 < sum(items) <= 30 for items in bins
    )
    assert sum(sum(items) ** 2 for items in bins) >= sum(
        sum(items) ** 2 for items in initial_bins
    )


def test_rejects_oversized_chunk(spark):
    with pytest.raises(PySparkException, match="1 to 10 tokens"):
        pack_sequences(create_literal_df(spark, [[11]], "length bigint"), 10)


def test_empty_input(no_documents):
    assert pack_sequences(tokenize_and_chunk(no_documents, Vocabulary())).isEmpty()
