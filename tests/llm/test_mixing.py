import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from gaugeworks.llm.mixing import (
    run_flight_phase,
    mix_sources,
    replicate_documents,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, with_edge_case_rows
from tests.samples import collect_sorted_rows


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    balancing_vars = np.column_stack([[90, 40, 40, 12, 9, 7, 3, 1, 0], np.ones(9)])
    probabilities = rng.uniform(0.1, 0.9, 9)
    samples = np.array(
        [run_flight_phase(probabilities, balancing_vars, rng) for _ in range(1500)]
    )
    assert np.allclose(samples @ balancing_vars, probabilities @ balancing_vars)
    assert (samples % 1 > 0).sum(axis=1).max() <= 2
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.05)


def test_sources_meet_targets_regardless_of_partitioning(spark):
    texts = ["w " * (1 + n * 7 % 40) for n in range(900)]
    sources = ["tiny"] * 20 + ["mid"] * 280 + ["hot"] * 600
    docs = create_documents_df(spark, texts, source=sources.__getitem__)
    weights = weights_by_name({"hot": 1, "mid": 2, "tiny": 3})
    mix = mix_sources(docs, weights, shard_documents=16)
    total_words = F.sum(col("copies") * col("size"))
    totals = mix.groupBy("source", "source_size", "target").agg(
        total_words, avg("copies")
    )
    hot, mid, tiny = collect_sorted_rows(totals)
    remaining = hot[1] + mid[1] - 2 * tiny[1]
    assert [hot[2], mid[2], tiny[2]] == pytest.approx(
        [remaining / 3, 2 * remaining / 3, 3 * tiny[1]]
    )
    for _, size, target, sampled_words, avg_copies in (hot, mid, tiny):
        assert abs(sampled_words - target) <= 20 and avg_copies == pytest.approx(
            target / size, abs=0.01
        )
    assert collect_sorted_rows(
        mix_sources(docs.repartition(5), weights, shard_documents=16)
    ) == collect_sorted_rows(mix)
    copy_counts = replicate_documents(docs, mix).groupBy("doc_id").count()
    assert collect_sorted_rows(copy_counts) == collect_sorted_rows(
        mix.filter("copies > 0"), "doc_id", "copies"
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["Z", "a", "wordless", "é"]
    texts = ["" if source == "wordless" else "w " * 60_002 for source in sources]
    docs = with_edge_case_rows(
        create_documents_df(spark, texts, source=sources.__getitem__)
    )
    mix = mix_sources(docs, round_robin_weights([1, 2, 3]))
    unit = 4 * 60_002 / 6
    assert dict(collect_sorted_rows(mix, "source", "target")) == pytest.approx(
        {"Z": unit, "a": 2 * unit, "wordless": 0, "é": unit, None: 2 * unit}
    )
    sizes = sorted(
        (doc_id, len((text or "").split())) for doc_id, text in EDGE_CASE_TEXTS.items()
    )
    assert collect_sorted_rows(mix.filter("doc_id < 0"), "doc_id", "size") == sizes


def test_ranks_sources_across_range_partitions_and_redistributes_excess(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = np.array([2 ** (n * 7 % 11) for n in range(120)])
    docs = create_documents_df(
        spark, ["w " * size for size in sizes], source="host{:03d}".format
    )
    weights = np.resize([1, 2, 3], len(sizes))
    is_capped = np.zeros(len(sizes), bool)
    while True:
        allocations = (
            weights
            * (sizes.sum() - 3 * sizes[is_capped].sum())
            / weights[~is_capped].sum()
        )
        targets = np.where(is_capped, 3 * sizes, allocations)
        if (targets <= 3 * sizes).all():
            break
        is_capped |= targets > 3 * sizes
    actual = collect_sorted_rows(
        mix_sources(docs, round_robin_weights([1, 2, 3])), "source", "target"
    )
    assert [target for _, target in actual] == pytest.approx(targets)


def test_upsampling_is_capped_when_weighted_sources_are_too_small(spark):
    docs = create_documents_df(
        spark, ["w", "w " * 99], source=["listed", "other"].__getitem__
    )
    mix = mix_sources(docs, weights_by_name({"listed": 1}))
    assert collect_sorted_rows(mix, "source", "target", "copies") == [
        ("listed", 3, 3),
        ("other", 0, 0),
    ]


def test_empty_input(no_documents):
    assert mix_sources(no_documents, round_robin_weights([1])).isEmpty()
