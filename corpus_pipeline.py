"""Pipeline that turns raw documents into packed training sequences.

Filters out toxic documents, removes exact and near duplicates, resamples the rest by source weight
and packs them into sequences. Each stage's output is materialized before the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.llm import plans
from gaugeworks.llm.corpus import (
    DOCUMENT_COLUMNS,
    DOCUMENTS,
    LABELS,
    deduplicate_by_key,
)
from gaugeworks.llm.exact_dedup import exact_duplicates
from gaugeworks.llm.id_sets import exclude_documents
from gaugeworks.llm.jaccard_join import ChosenPathJoin
from gaugeworks.llm.mixing import mix_sources, replicate_documents, round_robin_weights
from gaugeworks.llm.tokens import Vocabulary
from gaugeworks.scratch import interim_store, materialize

# Executor JVM heaps are fully grown by the last stage, leaving little memory for Python workers.
_TOKENIZER_MB = 12


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold, including null and empty texts."""
    docs = _deduplicate_documents(docs)
    model = plans.train_toxicity_model(docs, LABELS.read(spark, sf_dir))
    return model.keep_below(docs, plans.TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, treating null as empty.

    Keeps the longest text in each group; ties go to the first document.
    """
    docs = _deduplicate_documents(docs)
    return exclude_documents(docs, exact_duplicates(docs).filter("doc_id != keep_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words form one cluster."""
    docs = _deduplicate_documents(docs)
    return exclude_documents(
        docs, ChosenPathJoin().classes(docs).filter("doc_id != class_id")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero to three times with the same id."""
    docs = _deduplicate_documents(docs)
    return replicate_documents(
        docs, mix_sources(docs, round_robin_weights(plans.SOURCE_WEIGHTS))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences. Null or empty text is one EOS token."""
    return plans.build_packing_layout(docs, Vocabulary(memory_mb=_TOKENIZER_MB))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the sequence packing layout.

    Every stage reads untruncated texts, skips rows with a null ``doc_id``, drops columns outside
    the document schema, and returns empty output for empty input. Stages up to and including
    mixing deduplicate their input by ``doc_id``.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    with interim_store(spark) as store:
        for _, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(docs)


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs.select(*DOCUMENT_COLUMNS), "doc_id")
