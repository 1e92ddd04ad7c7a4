"""Filter or repeat documents by id, avoiding a shuffle of their text where possible.

An id set is stored as a bitmap, with one 64-bit mask per non-empty bucket of 64 consecutive ids.
With sequential ids, a bitmap covering tens of millions of documents is small enough to broadcast.
Its size is checked first; if it is too large, the documents are shuffled once instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
)

from gaugeworks.operators.joins import lookup
from gaugeworks.scratch import materialize

_BUCKET_BITS = 6


def exclude_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``rejected_df``, keeping null ids and all columns."""
    joined_df = lookup(
        _with_bitmap_bucket(docs_df), _build_bitmasks(rejected_df), "run", how="left"
    )
    return joined_df.filter(isnull("mask") | ~_is_member()).select("row.*")


def repeated(docs_df: DataFrame, counts_df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each document ``count_column`` times, dropping ids missing from ``counts_df``."""
    positive_df = counts_df.filter(col(count_column) > 0)
    repeats_df = positive_df.select(
        "doc_id", explode(sequence(lit(1), count_column)).alias("turn")
    )
    joined_df = lookup(
        _with_bitmap_bucket(docs_df), _build_bitmasks(repeats_df, "turn"), "run"
    )
    return joined_df.filter(_is_member()).select("row.*")


def _build_bitmasks(ids_df: DataFrame, *group_columns: str) -> DataFrame:
    """Build an id bitmap per ``group_columns`` value, as rows of ``run`` (bucket) and ``mask``."""
    bit = call_function("shiftleft", lit(1).cast("bigint"), _place("doc_id"))
    buckets = ids_df.dropna(subset="doc_id").groupBy(_run(), *group_columns)
    return materialize(buckets.agg(bit_or(bit).alias("mask")).drop(*group_columns))


def _with_bitmap_bucket(docs_df: DataFrame) -> DataFrame:
    # Nest the document columns in a struct to avoid name collisions with the bitmap columns.
    return docs_df.select(_run(), struct("*").alias("row"))


def _run() -> Column:
    return shiftright(col("doc_id").cast("bigint"), _BUCKET_BITS).alias("run")


def _place(id_column: str) -> Column:
    return pmod(col(id_column).cast("bigint"), 2**_BUCKET_BITS).cast("int")


def _is_member() -> Column:
    return bit_get("mask", _place("row.doc_id")) == 1
