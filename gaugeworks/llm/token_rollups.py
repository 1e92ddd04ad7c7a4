"""Incrementally maintain token totals for a changing corpus without a full recount.

Each change is a signed delta and totals are sums, so a batch processes only its own rows plus one
row per total. ``TokenRollup`` takes deltas that include the counts to retract, as in a change feed.
``TokenLedger`` stores those counts itself, so a retraction only needs the document id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, octet_length

from gaugeworks.errors import JobError
from gaugeworks.folders import Folder
from gaugeworks.llm.commits import CommitLog
from gaugeworks.llm.corpus import deduplicate_by_key, select_document_texts
from gaugeworks.llm.tokens import ID_BYTES, Vocabulary
from gaugeworks.operators.joins import lookup
from gaugeworks.scratch import interim_store

_KEYS = ("source", "lang", "tokenizer")
_TOTALS_DDL = (
    "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint"
)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the tokens in each document.

    Returns ``doc_id``, ``source``, ``lang``, ``tokenizer`` (version) and ``n_tokens``.

    Null or empty text has zero tokens, and long text is not truncated. Rows are deduplicated by
    ``doc_id``, rows with a null ``doc_id`` are dropped, and other columns are ignored.
    """
    encoded = vocabulary.encode(
        select_document_texts(docs, "source", "lang"), "doc_id", "source", "lang"
    )
    return encoded.withColumns(
        {
            "tokenizer": lit(vocabulary.version),
            "n_tokens": (octet_length("ids") / ID_BYTES).cast("bigint"),
        }
    ).drop("ids")


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents."""
    return _to_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas that retract the counts of deleted documents."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas for documents whose count, source, language or tokenizer has changed."""
    return build_delete_deltas(before).union(build_insert_deltas(after))


def _to_signed_deltas(
    counts: DataFrame, sign: int, *passthrough_cols: str
) -> DataFrame:
    return counts.select(
        *passthrough_cols,
        *(col(key).cast("string") for key in _KEYS),
        lit(sign).cast("bigint").alias("n_documents"),
        (sign * coalesce("n_tokens", lit(0))).cast("bigint").alias("n_tokens"),
    )


class TokenRollup:
    """Document and token totals by source, language and tokenizer version, stored in a folder.

    A null source or language forms its own group. Groups with no documents are omitted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._commits = CommitLog(Folder(spark, folder), _TOTALS_DDL)

    def totals(self) -> DataFrame:
        """Return the current totals.

        Columns are ``source``, ``lang``, ``tokenizer``, ``n_documents`` and ``n_tokens``.
        """
        return self._commits.read_last()

    def commit(self, deltas: DataFrame, batch_id: int | str) -> bool:
        """Apply a batch atomically. Return False if ``batch_id`` was already applied.

        The signature is compatible with ``foreachBatch``. Raises ``JobError`` if the batch retracts
        more than a group contains. An empty batch leaves the totals unchanged.
        """
        if self._commits.has(str(batch_id)):
            return False
        with interim_store(deltas.sparkSession) as store:
            totals = store(_sum_deltas(deltas.unionByName(self.totals())))
            is_invalid = (
                "n_documents < 0 OR n_tokens < 0 OR (n_documents = 0 AND n_tokens > 0)"
            )
            if group := totals.filter(is_invalid).first():
                raise JobError(
                    f"batch {batch_id} takes back counts never added, leaving {group}"
                )
            self._commits.add(totals.filter("n_documents > 0"), str(batch_id))
        return True


class TokenLedger:
    """A token rollup backed by a write-ahead journal of per-document deltas, stored in a folder.

    Each batch is written to the journal before it is added to the totals. If a job fails in
    between, the next call to ``apply`` replays that batch before processing the new one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        root = Folder(spark, folder)
        self._journal = CommitLog(root / "journal", f"doc_id bigint, {_TOTALS_DDL}")
        self._rollup = TokenRollup(spark, (root / "totals").uri)

    def totals(self) -> DataFrame:
        """Return the totals as of the last completed batch, in the ``TokenRollup`` schema."""
        return self._rollup.totals()

    def apply(
        self, counts: DataFrame, batch_id: int | str, deleted: DataFrame | None = None
    ) -> bool:
        """Apply a batch idempotently. Return False if ``batch_id`` is already in the journal.

        Rows of ``counts`` (see ``count_tokens``) are upserted by document and tokenizer. Ids in
        ``deleted`` are removed first, across all tokenizers; unknown ids are ignored. Duplicate
        rows count once, rows with a null id or tokenizer are dropped, and null or negative counts
        are treated as zero.
        """
        self._catch_up()
        if self._journal.has(str(batch_id)):
            return False
        n_tokens = greatest("n_tokens", lit(0)).alias("n_tokens")
        counts = counts.select(col("doc_id").cast("bigint"), *_KEYS, n_tokens)
        with interim_store(counts.sparkSession) as store:
            upserts = deduplicate_by_key(
                store(_to_signed_deltas(counts, 1, "doc_id")), "doc_id", "tokenizer"
            )
            retractions = _to_signed_deltas(
                self._superseded(upserts, deleted), -1, "doc_id"
            )
            self._journal.add(upserts.union(retractions), str(batch_id))
        self._catch_up()
        return True

    def _superseded(self, upserts: DataFrame, deleted: DataFrame | None) -> DataFrame:
        """Return the current counts of the documents that a batch replaces or deletes."""
        join_keys = ("doc_id", "tokenizer")
        journal = self._journal.read_all()
        deleted_ids = (upserts.limit(0) if deleted is None else deleted).select(
            "doc_id"
        )
        remaining = lookup(journal, deleted_ids, "doc_id", how="left_anti")
        replaced = lookup(
            remaining, upserts.select(*join_keys), *join_keys, how="left_semi"
        )
        entries = lookup(journal, deleted_ids, "doc_id", how="left_semi").unionByName(
            replaced
        )
        return _sum_deltas(entries, "doc_id").filter("n_documents > 0")

    def _catch_up(self) -> None:
        if n_batches := self._journal.count():
            self._rollup.commit(self._journal.read_last().drop("doc_id"), n_batches)


def _sum_deltas(deltas: DataFrame, *extra_keys: str) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_documents", "n_tokens")]
    return deltas.groupBy(*extra_keys, *_KEYS).agg(*sums)
