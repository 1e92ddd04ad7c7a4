"""Toxicity model tests. The abusive texts and the slur "zorgl" are synthetic test data."""

import random
from collections import Counter

import numpy as np
import pytest

from gaugeworks.llm import toxicity
from gaugeworks.llm.label_model import LabelModel
from gaugeworks.llm.plans import TOXICITY_THRESHOLD
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    create_labels_df,
    generate_text,
    with_edge_case_rows,
)
from tests.samples import collect_sorted_rows


def make_corpus(insults):
    """Generate 500 texts, inserting two to four insults into every fifth text."""
    rng, texts = random.Random(6), []
    for doc_id in range(500):
        words = generate_text(doc_id, rng.randint(20, 150)).split()
        words += rng.choices(insults, k=0 if doc_id % 5 else rng.randint(2, 4))
        texts.append(" ".join(rng.sample(words, len(words))))
    return texts


def get_flagged_docs(model, docs):
    scores = collect_sorted_rows(model.score(docs))
    assert all(0 <= score <= 1 for _, score in scores)
    return len(scores), [
        doc_id for doc_id, score in scores if score >= TOXICITY_THRESHOLD
    ]


def test_label_model_recovers_accuracies_and_detects_correlated_votes():
    rng = np.random.default_rng(7)
    rates = np.array([[0.02, 0.05, 0.1, 0.03, 0.3], [0.8, 0.7, 0.9, 0.6, 0.35]])
    true_labels = rng.random(50_000) < 0.2
    votes = rng.random((len(true_labels), 5)) < rates[true_labels.astype(int)]
    votes = np.column_stack([votes, votes[:, 4]]).astype(float)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.prevalence == pytest.approx(0.2, abs=0.02)
    assert model.rates[:, :5] == pytest.approx(rates, abs=0.03)
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > 0.96


def test_out_of_lexicon_slurs_are_learned_from_labels(spark):
    docs = with_edge_case_rows(
        create_documents_df(
            spark, make_corpus([f"Zorgl{suffix}!" for suffix in SYLLABLES])
        )
    )
    labels = create_labels_df(
        spark, toxic={doc_id: int(doc_id % 5 == 0) for doc_id in range(200)}
    )
    model = toxicity.train(docs, labels, training_documents=300)
    assert get_flagged_docs(model, docs) == (
        500 + len(EDGE_CASE_TEXTS),
        list(range(0, 500, 5)),
    )
    clean_docs = docs.filter("doc_id IS NULL OR doc_id < 0 OR doc_id % 5 > 0")
    assert Counter(model.keep_below(docs, TOXICITY_THRESHOLD).collect()) == Counter(
        clean_docs.collect()
    )


def test_classifier_trains_on_weak_supervision_alone(spark):
    docs = create_documents_df(
        spark, make_corpus(["idiots", "vermin", "useless", "crétin", "bullshit"])
    )
    assert get_flagged_docs(toxicity.train(docs, create_labels_df(spark)), docs) == (
        500,
        list(range(0, 500, 5)),
    )


def test_empty_input(spark, no_documents):
    model = toxicity.train(no_documents, create_labels_df(spark))
    assert get_flagged_docs(model, no_documents) == (0, [])
    assert get_flagged_docs(
        model, create_documents_df(spark, [generate_text(1, 50), ""])
    ) == (2, [])
