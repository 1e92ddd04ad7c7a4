"""Count terms in texts, and mine the terms that distinguish one class of documents.

A term is a lower-case word, or a stem of four to seven characters followed by ``*``.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, log, zeroifnull

from gaugeworks.llm.batches import Batches, map_texts, split_batches
from gaugeworks.scratch import interim_store

_STEM_LENGTHS = (4, 5, 6, 7)
_OCCURRENCE_DDL = "term string, unmarked bigint, doc_id bigint, context string"


class EncodedWords:
    """The words of a batch of texts, dictionary-encoded with a per-batch vocabulary."""

    def __init__(self, texts: pa.Array):
        cleaned = pc.replace_substring_regex(texts, r"[^\pL\pN ]+", " ")
        word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(cleaned))
        encoded = word_lists.flatten().dictionary_encode()
        self.vocabulary = pc.utf8_lower(encoded.dictionary)
        self.codes = encoded.indices.to_numpy()
        self.rows = pc.list_parent_indices(word_lists).to_numpy()
        self.per_text = pc.list_value_length(word_lists).to_numpy()

    def terms(self) -> Iterator[pa.Array]:
        """Yield the vocabulary, then its stems of each length; null where a word is too short."""
        lengths = pc.utf8_length(self.vocabulary)
        yield pc.if_else(pc.greater(lengths, 0), self.vocabulary, None)
        for length in _STEM_LENGTHS:
            stems = pc.utf8_replace_slice(self.vocabulary, length, 2**31, "*")
            yield pc.if_else(pc.greater_equal(lengths, length), stems, None)

    def count(self, lexicons: Sequence[Sequence[str]]) -> np.ndarray:
        """Count, per text and lexicon, the words that match any of the lexicon's terms."""
        entries = [
            (term, index) for index, terms in enumerate(lexicons) for term in terms
        ]
        lookup = pa.table(
            {
                "term": pa.array([term for term, _ in entries], self.vocabulary.type),
                "lexicon": pa.array([index for _, index in entries], pa.int64()),
            }
        )
        matches = self._term_table().join(
            lookup, "term", join_type="inner", use_threads=False
        )
        matches = matches.group_by(["code", "lexicon"], use_threads=False).aggregate([])
        is_match = np.isin(self.codes, matches["code"].to_numpy(), kind="table")
        occurrences = pa.table(
            {"code": self.codes[is_match], "row": self.rows[is_match]}
        )
        hits = occurrences.join(matches, "code", use_threads=False)
        counts = np.zeros((len(self.per_text), len(lexicons)))
        np.add.at(counts, (hits["row"].to_numpy(), hits["lexicon"].to_numpy()), 1)
        return counts

    def _term_table(self) -> pa.Table:
        codes = np.arange(len(self.vocabulary), dtype=self.codes.dtype)
        return pa.concat_tables(
            pa.table({"term": t, "code": codes}) for t in self.terms()
        )


def mine_terms(examples: DataFrame, min_precision: float, max_terms: int) -> list[str]:
    """Return the terms that best predict ``marked`` in ``doc_id`` and ``text`` rows, best first.

    Occurrences of a term are deduplicated by the preceding word, so a heavily duplicated text does
    not contribute its entire vocabulary. A term must pass a likelihood-ratio test against the base
    rate, corrected for the number of candidate terms.
    """
    with interim_store(examples.sparkSession) as store:
        occurrences = map_texts(
            examples.select("doc_id", "text", "marked"),
            _extract_term_occurrences,
            _OCCURRENCE_DDL,
        )
        term_stats = store(
            occurrences.groupBy("term").agg(
                F.sum("unmarked").alias("unmarked"),
                F.count("doc_id").alias("marked"),
                count_distinct("context").alias("support"),
                (F.min("doc_id") < F.max("doc_id")).alias("in_several"),
            )
        )
        is_candidate = col("in_several") & (col("support") > 2)
        totals = term_stats.agg(
            F.sum("marked"), F.sum("unmarked"), count_if(is_candidate)
        )
        n_marked, n_unmarked, n_candidates = totals.first()
        if not (n_marked and n_unmarked):
            return []
        base_rate = n_marked / (n_marked + n_unmarked)
        support = col("support")
        false_positives = col("unmarked")
        precision = support / (support + false_positives)
        log_ratio = support * log(precision / base_rate)
        log_ratio += zeroifnull(
            false_positives * log((1 - precision) / (1 - base_rate))
        )
        candidates = term_stats.filter(
            is_candidate & (precision >= max(min_precision, base_rate))
        )
        significant = candidates.filter(log_ratio > math.log(n_candidates + 1))
        return [
            row.term
            for row in significant.orderBy(log_ratio.desc(), "term").take(max_terms)
        ]


def _extract_term_occurrences(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield one row per term occurrence in marked texts, and per-term counts for unmarked texts."""
    for batch in split_batches(batches):
        words = EncodedWords(batch["text"])
        is_marked = batch["marked"].to_numpy(zero_copy_only=False)[words.rows]
        prev_codes = np.where(
            np.diff(words.rows, prepend=-1), words.codes, np.roll(words.codes, 1)
        )
        bigrams = pc.unique(
            (words.codes.astype(np.int64) << 32 | prev_codes)[~is_marked]
        ).to_numpy()
        n_unmarked = np.bincount(bigrams >> 32, minlength=len(words.vocabulary))
        doc_ids = batch["doc_id"].take(words.rows[is_marked])
        contexts = words.vocabulary.take(prev_codes[is_marked])
        for terms in words.terms():
            counts = pa.table({"term": terms, "n": n_unmarked}).group_by(
                "term", use_threads=False
            )
            counts = counts.aggregate([("n", "sum")]).rename_columns(
                {"n_sum": "unmarked"}
            )
            marked_terms = terms.take(words.codes[is_marked])
            occurrences = pa.table(
                {"term": marked_terms, "doc_id": doc_ids, "context": contexts}
            )
            combined = pa.concat_tables(
                [counts, occurrences], promote_options="default"
            )
            yield from combined.filter(pc.is_valid(combined["term"])).to_batches()
