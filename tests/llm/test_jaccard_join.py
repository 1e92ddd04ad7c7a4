import random

import pytest

from gaugeworks.llm.jaccard_join import ChosenPathJoin
from gaugeworks.llm.links import LinkCounter
from gaugeworks.llm.shingles import hash_shingles, compute_jaccard_matrix
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_edge_case_rows,
)
from tests.samples import collect_sorted_rows


def get_shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def jaccard(a, b):
    return len(a & b) / (len(a) + len(b) - len(a & b))


def find_near_duplicates_brute_force(texts):
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    neighbors = {
        a: [b for b in shingles if jaccard(shingles[a], shingles[b]) >= 0.8]
        for a in shingles
    }
    components = {doc_id: doc_id for doc_id in shingles}
    while components != (
        updated := {a: min(components[b] for b in neighbors[a]) for a in shingles}
    ):
        components = updated
    return sorted(
        (doc_id, components[doc_id], len(neighbors[doc_id]) - 1) for doc_id in shingles
    )


def apply_random_edits(text, seed, num_edits):
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_chains_duplicates_and_edge_cases_match_brute_force(spark):
    words = generate_text("chain", 400).split()
    chain = [" ".join(words[start : start + 200]) for start in range(0, 200, 15)]
    boundary_texts = [" ".join(map(str, range(length))) for length in (54, 44, 35)]
    short_texts = ["too short", "Too  short", "too"]
    texts = [*chain, *boundary_texts, chain[3], chain[3].upper(), *short_texts]
    texts = dict(enumerate(texts + [generate_text(n, 80) for n in range(40)]))
    actual = ChosenPathJoin().classes(
        with_edge_case_rows(create_documents_df(spark, texts))
    )
    assert collect_sorted_rows(actual) == find_near_duplicates_brute_force(
        texts | EDGE_CASE_TEXTS
    )


def test_large_clusters_and_shared_passages_match_brute_force(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    near_duplicates = [
        apply_random_edits(generate_text("original", 140), n, 1 + n % 2)
        for n in range(120)
    ]
    with_passage = [
        f"{generate_text('passage', 30)} {generate_text(n, 3 + n % 70)}"
        for n in range(150)
    ]
    texts = dict(enumerate(near_duplicates + with_passage + near_duplicates[:1] * 130))
    actual = ChosenPathJoin(bucket_sets=64, block_sets=16).classes(
        create_documents_df(spark, texts)
    )
    assert collect_sorted_rows(actual) == find_near_duplicates_brute_force(texts)


def test_minor_variants_are_linked_without_pairwise_comparison(spark, monkeypatch):
    candidate_counts = []
    original_compare = LinkCounter._compare

    def spy_compare(counter, candidates):
        candidate_counts.append(candidates.count())
        return original_compare(counter, candidates)

    monkeypatch.setattr(LinkCounter, "_compare", spy_compare)
    texts = [
        apply_random_edits(generate_text("original", 250), n, 2) for n in range(3000)
    ]
    actual = ChosenPathJoin().classes(create_documents_df(spark, texts))
    assert collect_sorted_rows(actual) == [(doc_id, 0, 2999) for doc_id in range(3000)]
    assert candidate_counts == [0]


def test_similarities_are_exact_for_long_texts():
    texts = [
        apply_random_edits(generate_text("long", 9000), n, 40 * n) for n in range(4)
    ] + ["", "other words"]
    expected = [
        [jaccard(get_shingles(a), get_shingles(b)) for b in texts] for a in texts
    ]
    assert (
        compute_jaccard_matrix([hash_shingles(text, 5) for text in texts]).tolist()
        == expected
    )


def test_required_runs_increase_with_path_depth_and_recall():
    assert ChosenPathJoin().runs_needed(1) < ChosenPathJoin().runs_needed(12)
    assert ChosenPathJoin(recall=0.9).runs_needed(4) < ChosenPathJoin().runs_needed(4)
    with pytest.raises(ValueError):
        ChosenPathJoin(recall=1)


def test_empty_input(no_documents):
    assert ChosenPathJoin().classes(no_documents).isEmpty()
