import random

import pytest

from gaugeworks.llm.licenses import scan_licenses
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, with_edge_case_rows
from tests.samples import collect_sorted_rows


@pytest.mark.parametrize("containment", [0.6, 1.0])
def test_filtered_template_search_matches_brute_force(spark, containment):
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(25)]

    def sample_words(max_words):
        return rng.choices(
            vocabulary, [1 / n for n in range(2, 27)], k=rng.randint(1, max_words)
        )

    templates = {" ".join(sample_words(14)): f"t{n}" for n in range(15)}
    corpus = [[sample_words(25) for _ in range(3)] for _ in range(120)]
    scores = (
        (
            doc_id,
            block_index,
            label,
            len(set(text.split()) & set(block)) / len(set(text.split())),
        )
        for doc_id, blocks in enumerate(corpus)
        for block_index, block in enumerate(blocks)
        for text, label in templates.items()
    )
    docs = create_documents_df(
        spark, [".\n".join(map(" ".join, blocks)) for blocks in corpus]
    )
    actual = scan_licenses(docs, templates, {}, containment).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert collect_sorted_rows(actual) == sorted(
        match for match in scores if match[3] >= containment
    )


def test_handles_phrases_wrapped_notices_and_edge_cases(spark):
    cases = {
        "See CC_BY-NC; it is UNDER the.\nMIT license": (10, [1, 6], []),
        "Offered under the GNU General\nPublic License, version 3.": (9, [], ["gpl-3"]),
        "All is well.\nRights reserved.": (5, [], []),
        "under the MİT license, cc by ncé": (7, [], []),
        f"{'x ' * 50_000}Released under the MIT License": (50_005, [50_001], ["mit"]),
    }
    edge_cases = {
        doc_id: (len((text or "").split()), [], [])
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    actual = scan_licenses(with_edge_case_rows(create_documents_df(spark, list(cases))))
    assert collect_sorted_rows(
        actual, "doc_id", "n_words", "places.word", "matches.label"
    ) == sorted(
        (doc_id, *case)
        for doc_id, case in [*enumerate(cases.values()), *edge_cases.items()]
    )


def test_empty_input(no_documents):
    assert scan_licenses(no_documents).isEmpty()
