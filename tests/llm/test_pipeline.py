"""End-to-end corpus pipeline tests. The abusive texts are synthetic test data."""

from collections import Counter

import corpus_pipeline
from gaugeworks.llm.corpus import DOCUMENT_COLUMNS, DOCUMENTS, LABELS
from gaugeworks.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_labels_df,
    generate_text,
    with_edge_case_rows,
)
from tests.samples import collect_sorted_rows


def test_each_stage_produces_expected_output_with_edge_case_rows(
    spark, work, token_ids
):
    clean = {n: generate_text(n, 100) for n in range(120)}
    toxic = {
        n: f"idiot {generate_text(n, 40)} scum {generate_text(-n, 9)} loser"
        for n in range(200, 230)
    }
    texts = clean | toxic | {300: f"{clean[0]}\n", 301: f"{clean[1]} again"}
    labels = create_labels_df(spark, toxic={n: int(n in toxic) for n in texts})
    labels.write.parquet(LABELS.location(work.path("data")))

    docs, ids_by_stage = (
        create_documents_df(spark, texts, source=lambda n: "ab"[n % 2]),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        docs = with_edge_case_rows(docs.filter("doc_id >= 0"))
        docs = materialize(stage(spark, docs, work.path("data")))
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        ]

    assert ids_by_stage["toxicity"] == sorted([*EDGE_CASE_TEXTS, *clean, 300, 301])
    assert ids_by_stage["exact_dedup"] == [-6, -4, -3, *range(1, 120), 300, 301]
    assert ids_by_stage["near_dedup"] == [-6, -4, -3, *range(1, 120), 300]
    # Of 72,001 words, source b is capped at 3x its 6,000; source a gets a quarter of the remainder.
    copies = Counter(n for n in ids_by_stage["mixing"] if n >= 0)
    by_source = Counter(("ab"[n % 2], count) for n, count in copies.items())
    assert by_source == {("a", 2): 45, ("a", 3): 15, ("b", 3): 60}
    row_counts = copies + Counter([*EDGE_CASE_TEXTS] * 2)
    expected_tokens = {
        n: count * (len(token_ids((texts | EDGE_CASE_TEXTS)[n])) + 1)
        for n, count in row_counts.items()
    }
    assert (
        dict(collect_sorted_rows(docs.groupBy("doc_id").sum("length")))
        == expected_tokens
    )


def test_empty_input(spark, work, no_documents):
    no_documents.write.parquet(DOCUMENTS.location(work.path("data")))
    create_labels_df(spark).limit(0).write.parquet(LABELS.location(work.path("data")))
    assert corpus_pipeline.run(spark, work.path("data")).isEmpty()
