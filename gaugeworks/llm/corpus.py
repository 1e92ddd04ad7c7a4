"""Corpus table definitions and shared helpers for handling document ids and text."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    struct,
    translate,
    xxhash64,
)

from gaugeworks.sources.datasets import Dataset

DOCUMENTS = Dataset(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
LABELS = Dataset("labels", "doc_id bigint, quality int, toxic int")
WEB_PAGES = Dataset("pages", "page_id bigint, url string, html string")

# One or more characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null key and keep the maximum row per key, by struct ordering.

    The duplicate check reads only the keys, so full rows are shuffled only if duplicates exist.
    """
    df = df.dropna(subset=list(keys))
    if df.groupBy(*keys).agg(count("*").alias("_rows")).filter("_rows > 1").isEmpty():
        return df
    return df.groupBy(*keys).agg(F.max(struct("*")).alias("_row")).select("_row.*")


def select_document_texts(
    docs_df: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``text`` (null as empty) and ``extra_columns``.

    All other columns are dropped, so their names cannot collide with an operator's own columns.
    """
    selected_df = docs_df.select(
        col("doc_id").cast("bigint"), text_or_empty(), *extra_columns
    )
    return deduplicate_by_key(selected_df, "doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def get_binary_labels(labels_df: DataFrame, column: str) -> DataFrame:
    """Return a 0 or 1 ``label`` per ``doc_id``, ignoring nulls and resolving conflicts to 1."""
    selected_df = labels_df.select("doc_id", col(column).cast("int").alias("label"))
    return (
        selected_df.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def sample_by_hash(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` rows by hashing a unique key, or all rows if there are fewer."""
    fraction = sample_size / max(df.count(), 1)
    return df.filter(pmod(xxhash64(key, lit("sample")), lit(2**52)) < fraction * 2**52)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
