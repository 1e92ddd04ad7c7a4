"""Exact deduplication by Grace hashing.

Each level merges duplicates within a partition, spills the remaining records to the shared folder
and hash-partitions them into buckets. A bucket that fits in memory is deduplicated in a single
open-addressing hash table. Oversized buckets recurse to the next level with a different hash.
Hashes only locate candidates: equality is decided by comparing the full contents.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, octet_length, pmod, xxhash64

from gaugeworks.llm.batches import Batches, map_texts, split_batches
from gaugeworks.llm.corpus import select_document_texts
from gaugeworks.operators.joins import lookup
from gaugeworks.scratch import Materializer, interim_store, materialize
from gaugeworks.session import get_shuffle_partitions

ASCII_SPACE = b" \t\n\v\f\r"

_DEDUP_RESULT_DDL = "doc_id bigint, keep_id bigint, group_size bigint"
_RECORD_DDL = f"{_DEDUP_RESULT_DDL}, chars bigint, digest binary, content binary"
# Per-record memory overhead in bytes, excluding the content.
_RECORD_OVERHEAD = 128
# Rehashing cannot separate duplicates, so oversized buckets merge in salted groups of this size.
_MERGE_FAN_IN = 1_000


def exact_duplicates(
    docs_df: DataFrame,
    ignored_chars: bytes = ASCII_SPACE,
    bucket_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Group documents with equal text after removing the ASCII characters in ``ignored_chars``.

    Returns ``doc_id``, ``keep_id``, ``group_size`` and ``digest`` (SHA-256 of the normalized text)
    per document. Each group keeps the longest original text, breaking ties by lowest id.

    Null, empty and blank texts form one group. A text larger than ``bucket_bytes`` is still
    compared in full. Rows are deduplicated by ``doc_id``, rows with a null id are skipped,
    other columns are ignored, and empty input produces empty output.
    """

    def normalize_and_merge(batches: Batches) -> Iterator[pa.RecordBatch]:
        records = (
            _build_dedup_records(batch, ignored_chars)
            for batch in split_batches(batches)
        )
        return _deduplicate_within_partition(records, bucket_bytes)

    with interim_store(docs_df.sparkSession) as store:
        spilled = store(
            map_texts(select_document_texts(docs_df), normalize_and_merge, _RECORD_DDL)
        )
        return materialize(_settle(spilled, bucket_bytes, store))


def _settle(
    spilled: DataFrame, bucket_bytes: int, store: Materializer, level: int = 0
) -> DataFrame:
    """Resolve each spilled record's final duplicate group. Only canonical records hold content."""
    canonical_df = spilled.filter("doc_id = keep_id")
    total_bytes = F.sum(octet_length("content") + _RECORD_OVERHEAD)
    num_tasks = get_shuffle_partitions(spilled.sparkSession)
    # Target half-full buckets on average, with several per task to balance the load.
    num_buckets = max(
        math.ceil(2 * (canonical_df.agg(total_bytes).first()[0] or 0) / bucket_bytes),
        8 * num_tasks,
    )
    canonical_df = canonical_df.withColumn(
        "bucket", pmod(xxhash64("digest", lit(level)), num_buckets)
    )
    sizes_df = canonical_df.groupBy("bucket").agg(
        total_bytes.alias("bytes"), count("*").alias("records")
    )
    oversized_df = store(
        sizes_df.filter((col("bytes") > bucket_bytes) & (col("records") > 1))
    )

    if oversized_df.isEmpty():
        resolved_df = _deduplicate_buckets(canonical_df)
    else:
        salt = pmod(xxhash64("doc_id"), ceil(col("records") / _MERGE_FAN_IN))
        salted_df = (
            lookup(canonical_df, oversized_df, "bucket")
            .repartition("digest", salt)
            .sortWithinPartitions("digest")
            .select(*spilled.columns)
        )
        merged_df = map_texts(
            salted_df,
            lambda batches: _deduplicate_within_partition(batches, bucket_bytes),
            _RECORD_DDL,
        )
        next_level_df = store(
            _settle(store(merged_df), bucket_bytes, store, level + 1).drop("digest")
        )
        small_buckets_df = lookup(canonical_df, oversized_df, "bucket", how="left_anti")
        resolved_df = _deduplicate_buckets(small_buckets_df).union(next_level_df)
    members_df = spilled.select("doc_id", "digest", col("keep_id").alias("leader"))
    joined_df = members_df.join(
        resolved_df.withColumnRenamed("doc_id", "leader"), "leader"
    )
    return joined_df.select("doc_id", "keep_id", "group_size", "digest")


def _deduplicate_buckets(canonical_df: DataFrame) -> DataFrame:
    def deduplicate_bucket(bucket: pa.Table) -> pa.Table:
        return _merge_duplicates(bucket).select(["doc_id", "keep_id", "group_size"])

    return canonical_df.groupBy("bucket").applyInArrow(
        deduplicate_bucket, _DEDUP_RESULT_DDL
    )


def _build_dedup_records(batch: pa.RecordBatch, ignored_chars: bytes) -> pa.RecordBatch:
    raw_texts = batch["text"].cast(pa.binary()).to_pylist()
    contents = [text.translate(None, ignored_chars) for text in raw_texts]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "group_size": np.ones(len(batch), np.int64),
            "chars": pc.utf8_length(batch["text"]).cast(pa.int64()),
            "digest": [hashlib.sha256(content).digest() for content in contents],
            "content": contents,
        }
    )


def _deduplicate_within_partition(
    batches: Batches, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge duplicates within each chunk of about ``chunk_bytes`` in a partition."""
    buffer = []
    for batch in split_batches(batches, "content"):
        buffer.append(batch)
        chunk = pa.Table.from_batches(buffer)
        if chunk.nbytes >= chunk_bytes and len(chunk) > 1:
            yield from _merge_duplicates(chunk).to_batches()
            buffer = []
    if buffer:
        yield from _merge_duplicates(pa.Table.from_batches(buffer)).to_batches()


def _merge_duplicates(records: pa.Table) -> pa.Table:
    """Map each record to its group's canonical record and null out the content of duplicates."""
    records = records.sort_by([("chars", "descending"), ("doc_id", "ascending")])
    canonical_idx = find_first_occurrences(
        records["digest"].to_pylist(), records["content"].to_pylist()
    )
    group_sizes = np.zeros(len(records), np.int64)
    np.add.at(group_sizes, canonical_idx, records["group_size"].to_numpy())
    return pa.table(
        {
            "doc_id": records["doc_id"],
            "keep_id": records["doc_id"].take(canonical_idx),
            "group_size": group_sizes[canonical_idx],
            "chars": records["chars"],
            "digest": records["digest"],
            "content": pc.if_else(
                canonical_idx == np.arange(len(records)), records["content"], None
            ),
        }
    )


def find_first_occurrences(digests: list[bytes], contents: list[bytes]) -> np.ndarray:
    """Return each value's first index, using a linear-probing hash table at most half full."""
    slots: list[int | None] = [None] * (2 * len(contents) + 1)
    first_indices = np.empty(len(contents), np.int64)
    for index, (digest, content) in enumerate(zip(digests, contents)):
        slot = int.from_bytes(digest[:8]) % len(slots)
        while slots[slot] is not None and contents[slots[slot]] != content:
            slot = (slot + 1) % len(slots)
        if slots[slot] is None:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices
