"""Small test corpora. All texts, addresses and credentials in these tests are synthetic."""

import random

from pyspark.sql.functions import lit

from gaugeworks.llm.corpus import DOCUMENTS, LABELS
from gaugeworks.operators.frames import create_literal_df

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa xé yö".split()
# Column names that the operators use themselves, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "blob block bucket class_id copies count digest hub ids keep_id label length offset path piece "
    "places score sequence_id size stratum target tokenizer tokens words _due _piece _row"
).split()


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def create_documents_df(
    spark, texts, source=lambda doc_id: "web", lang=lambda doc_id: "en"
):
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    rows = [
        (doc_id, text, lang(doc_id), source(doc_id), len(text or ""))
        for doc_id, text in pairs
    ]
    return create_literal_df(spark, rows, DOCUMENTS.ddl).repartition(3)


def create_labels_df(spark, quality=None, toxic=None):
    quality, toxic = quality or {}, toxic or {}
    rows = [
        (doc_id, quality.get(doc_id), toxic.get(doc_id))
        for doc_id in {*quality, *toxic}
    ]
    return create_literal_df(
        spark, [*rows, (None, 1, 1), (-99, None, None)], LABELS.ddl
    )


EDGE_CASE_TEXTS = {
    -1: None,
    -2: "",
    -3: " \t\n",
    -4: generate_text("long", 60_000),
    -5: "tie",
    -6: "tie",
}


def with_edge_case_rows(docs):
    """Add ``EDGE_CASE_TEXTS`` and a null-ID row (twice each, null metadata) and conflicting columns."""
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*EDGE_CASE_TEXTS.items(), (None, "nameless")]
    ]
    edge_cases = create_literal_df(docs.sparkSession, rows * 2, DOCUMENTS.ddl)
    return docs.union(edge_cases).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clash"))
    )
