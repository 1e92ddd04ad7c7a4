"""A similarity self-join on word shingles, using the chosen-path method.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018):

1. Identical sets are deduplicated. Each set is encoded as a MinHash signature of 64 tokens.
2. A run starts with all sets in one bucket. A bucket samples 1/threshold token positions on
   average, and the sets that share a sampled token form a smaller bucket.
3. Small buckets are brute-forced on their signatures. Large buckets too dense to shrink by
   splitting are brute-forced in step 4. Runs repeat until the target recall is met.
4. The candidates are verified on their shingles, and their links counted; see ``links``.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from gaugeworks.llm.batches import (
    Batches,
    map_texts,
    split_batches,
    align_batches_to_groups,
)
from gaugeworks.llm.corpus import select_document_texts
from gaugeworks.llm.links import LinkCounter
from gaugeworks.llm.shingles import (
    SIGNATURE_LENGTH,
    label_connected_components,
    hash_shingles,
    signature,
)
from gaugeworks.operators.graphs import connected_components
from gaugeworks.operators.joins import lookup
from gaugeworks.scratch import Materializer, interim_store, materialize
from gaugeworks.session import get_shuffle_partitions

_SET_DDL = "doc_id bigint, digest binary, size bigint, tokens binary"
_TOKEN_BYTES = 4
_PLANNED_DEPTH = 8
# A bucket is dense if its average similarity reaches this fraction of the threshold.
_DENSITY_THRESHOLD = 0.8


@dataclass(frozen=True)
class ChosenPathJoin:
    """Links the documents whose shingles have a Jaccard similarity of ``threshold`` or more.

    There are no false positives. A pair exactly at the threshold is found with probability at least
    ``recall``, rising with similarity. ``bucket_sets`` and ``block_sets`` only control task size.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    bucket_sets: int = 512
    block_sets: int = 256
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        if self._least_agreement() == 0:
            raise ValueError("this recall cannot be reached at so low a threshold")

    def classes(self, docs_df: DataFrame) -> DataFrame:
        """Cluster near-duplicates and return ``doc_id``, ``class_id`` and ``n_links`` per document.

        ``class_id`` is the lowest id in the document's connected component. ``n_links`` counts the
        other documents it is linked to, including exact duplicates.

        A text of fewer than ``words`` words is one shingle, so null, empty and blank texts form one
        class. Long texts are compared in full. Rows are deduplicated by ``doc_id``, rows with a
        null id are skipped, other columns are ignored, and empty input produces empty output.
        """
        docs_df = select_document_texts(docs_df)
        with interim_store(docs_df.sparkSession) as store:
            signatures_df = store(
                map_texts(docs_df, partial(_compute_signatures, self.words), _SET_DDL)
            )
            sets_df = store(
                signatures_df.groupBy("digest").agg(
                    F.min("doc_id").alias("doc_id"),
                    count("*").alias("copies"),
                    *(any_value(name).alias(name) for name in ("size", "tokens")),
                )
            )
            counter = LinkCounter(self.words, self.threshold, self.block_sets, store)
            verified_df = store(
                counter.count(self._candidates(sets_df, store), sets_df, docs_df)
            )
            edges_df = verified_df.filter("links > 0").selectExpr(
                "doc_id AS id", "first AS `group`"
            )
            components_df = connected_components(store(edges_df.distinct())).toDF(
                "doc_id", "class_id"
            )
            link_counts_df = verified_df.groupBy("doc_id").agg(
                F.sum("links").alias("links")
            )
            classes_df = sets_df.join(link_counts_df, "doc_id", "left").join(
                components_df, "doc_id", "left"
            )
            classes_df = classes_df.select(
                "digest",
                coalesce("class_id", "doc_id").alias("class_id"),
                (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
            )
            linked_df = store(classes_df.filter("n_links > 0"))
            all_docs_df = lookup(
                signatures_df.select("doc_id", "digest"),
                linked_df,
                "digest",
                how="left",
            )
            return materialize(
                all_docs_df.select(
                    "doc_id",
                    coalesce("class_id", "doc_id").alias("class_id"),
                    zeroifnull("n_links").alias("n_links"),
                )
            )

    def runs_needed(self, depth: int) -> int:
        """Return the number of runs needed to meet the target recall after ``depth`` splits."""
        match_fractions, probabilities = self._agreements()
        min_children, extra_child_prob = divmod(1 / self.threshold, 1)
        survival = (np.arange(len(match_fractions)) >= self._least_agreement()).astype(
            float
        )
        for _ in range(depth):
            child_survival = match_fractions * survival
            survival = 1 - (1 - child_survival) ** min_children * (
                1 - extra_child_prob * child_survival
            )
        num_runs = 1
        while probabilities @ (1 - survival) ** num_runs > 1 - self.recall:
            num_runs += 1
        return num_runs

    def _agreements(self) -> tuple[np.ndarray, np.ndarray]:
        """Return token match fractions and their binomial probabilities at the threshold."""
        n, p = SIGNATURE_LENGTH, self.threshold
        probabilities = [
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        ]
        return np.linspace(0, 1, n + 1), np.array(probabilities)

    def _least_agreement(self) -> int:
        """Return the minimum number of matching tokens for a candidate pair.

        This cutoff accounts for less than half of the allowed false-negative rate.
        """
        return int(
            np.searchsorted(self._agreements()[1].cumsum(), (1 - self.recall) / 2)
        )

    def _candidates(self, sets_df: DataFrame, store: Materializer) -> DataFrame:
        """Return candidate groups as ``doc_id`` and ``hub``, the group's representative id.

        Runs execute in parallel. If a path exceeds the planned depth, additional runs compensate
        for the potential loss of recall.
        """
        sets_df = sets_df.select("doc_id", "tokens")
        candidate_dfs = []
        num_runs = 0
        depth = _PLANNED_DEPTH
        while num_runs < (required_runs := self.runs_needed(depth)):
            run_df, run_depth = self._run(
                sets_df, range(num_runs, required_runs), store
            )
            candidate_dfs = [*candidate_dfs, run_df]
            num_runs = required_runs
            depth = max(depth, run_depth)
        return store(reduce(DataFrame.union, candidate_dfs).distinct())

    def _run(
        self, sets_df: DataFrame, runs: range, store: Materializer
    ) -> tuple[DataFrame, int]:
        """Split buckets until each is small or dense. Return the candidates and depth reached."""
        root_paths = array(*(xxhash64(lit(self.seed), lit(run)) for run in runs))
        members_df = sets_df.withColumn("path", explode(root_paths))
        small_dfs = []
        dense_dfs = []
        while True:
            members_df = members_df.withColumn("path", explode(self._child_paths()))
            sizes_df = members_df.groupBy("path").count()
            large_paths_df = store(
                sizes_df.filter(col("count") > self.bucket_sets).select("path")
            )
            if large_paths_df.isEmpty():
                small_dfs.append(members_df.drop("tokens"))
                break
            small_dfs.append(
                lookup(
                    members_df.drop("tokens"), large_paths_df, "path", how="left_anti"
                )
            )
            large_buckets_df = store(
                lookup(members_df, large_paths_df, "path", how="left_semi")
            )
            dense_paths_df = store(self._dense_buckets(large_buckets_df))
            dense_dfs.append(
                lookup(large_buckets_df.drop("tokens"), dense_paths_df, "path").select(
                    "doc_id", "hub"
                )
            )
            members_df = lookup(
                large_buckets_df, dense_paths_df, "path", how="left_anti"
            )
        brute_force_df = self._brute_force(
            reduce(DataFrame.unionByName, small_dfs), sets_df
        )
        return reduce(DataFrame.union, dense_dfs, brute_force_df), len(small_dfs)

    def _child_paths(self) -> Column:
        """Return a set's child paths, one for each token position sampled by its current bucket."""
        children = []
        for child in range(math.ceil(1 / self.threshold)):
            position = pmod(xxhash64("path", lit(child)), SIGNATURE_LENGTH).cast("int")
            uniform_draw = pmod(xxhash64(lit(child), "path"), 2**20) / 2**20
            path = xxhash64("path", lit(child), _token(position))
            children.append(when(uniform_draw < 1 / self.threshold - child, path))
        return array_compact(array(*children))

    def _dense_buckets(self, large_buckets_df: DataFrame) -> DataFrame:
        """Return ``path`` and ``hub`` (lowest id) for buckets with high mean pairwise similarity.

        Each token is hashed to a random sign. At a given position, a bucket's squared mean sign
        estimates the fraction of its pairs that match, and it supports partial aggregation.
        """
        signs = [
            1 - 2 * pmod(F.hash(_token(lit(i))), 2) for i in range(SIGNATURE_LENGTH)
        ]
        means = array(*map(avg, signs))
        sum_of_squares = aggregate(means, lit(0.0), lambda acc, mean: acc + mean * mean)
        stats_df = large_buckets_df.groupBy("path").agg(
            F.min("doc_id").alias("hub"),
            (sum_of_squares / SIGNATURE_LENGTH).alias("similarity"),
        )
        return stats_df.filter(
            col("similarity") >= _DENSITY_THRESHOLD * self.threshold
        ).drop("similarity")

    def _brute_force(
        self, small_buckets_df: DataFrame, sets_df: DataFrame
    ) -> DataFrame:
        # Most buckets are singletons, so drop them before shuffling any signatures.
        bucket_size = count("*").over(Window.partitionBy("path"))
        members_df = (
            small_buckets_df.withColumn("company", bucket_size)
            .filter("company > 1")
            .drop("company")
        )
        buckets_df = members_df.join(sets_df, "doc_id").repartition(
            get_shuffle_partitions(sets_df.sparkSession), "path"
        )
        buckets_df = buckets_df.sortWithinPartitions("path", "doc_id")
        find_representatives = partial(
            _find_cluster_representatives, self._least_agreement()
        )
        return buckets_df.mapInArrow(find_representatives, "doc_id bigint, hub bigint")


def _compute_signatures(words: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = [
            hash_shingles(text, words) for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": [
                    hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
                ],
                "size": [len(shingles) for shingles in shingle_sets],
                "tokens": [signature(shingles).tobytes() for shingles in shingle_sets],
            }
        )


def _find_cluster_representatives(
    least_agreement: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Cluster each bucket's sets by matching tokens, using the cluster's lowest id as ``hub``."""
    for batch, bucket_slices in align_batches_to_groups(batches, "path"):
        ids = batch["doc_id"].to_numpy()
        tokens = np.frombuffer(b"".join(batch["tokens"].to_pylist()), np.uint32)
        tokens = tokens.reshape(len(ids), SIGNATURE_LENGTH)
        representative_ids = ids.copy()
        has_match = np.zeros(len(ids), bool)
        for rows in bucket_slices:
            match_counts = (tokens[rows, None] == tokens[rows]).sum(
                axis=2, dtype=np.uint8
            )
            adjacency = match_counts >= least_agreement
            if np.count_nonzero(adjacency) > len(adjacency):
                has_match[rows] = adjacency.sum(axis=1) > 1
                representative_ids[rows] = ids[rows][
                    label_connected_components(adjacency)
                ]
        yield pa.record_batch(
            {"doc_id": ids[has_match], "hub": representative_ids[has_match]}
        )


def _token(position: Column) -> Column:
    return substring("tokens", position * _TOKEN_BYTES + 1, _TOKEN_BYTES)
