"""Count similarity links among candidate shingle sets exactly, without materializing pairs as rows.

Candidates are sets that share a *hub*. Those with the same minimum hub form a *family*, which is
split into bounded blocks. A *tile* is a pair of blocks, and each pair of sets is compared in only
one tile.

A multi-block family has a *core*: the sets close enough to its center that any two are guaranteed
to be linked. Those pairs are counted without comparison, so the cost stays linear even for a text
with millions of near-duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from gaugeworks.llm.batches import (
    Batches,
    map_texts,
    split_batches,
    align_batches_to_groups,
)
from gaugeworks.llm.shingles import (
    label_connected_components,
    hash_shingles,
    compute_jaccard_matrix,
)
from gaugeworks.operators.joins import lookup
from gaugeworks.scratch import Materializer
from gaugeworks.session import get_shuffle_partitions

# A set uses one block slot per this many shingles, which also bounds a block's size in bytes.
_SHINGLES_PER_SLOT = 2_000


@dataclass(frozen=True)
class LinkCounter:
    """Count links between similar sets. ``block_sets`` affects task size but not the links."""

    words: int
    threshold: float
    block_sets: int
    store: Materializer

    def count(
        self, candidates: DataFrame, sets: DataFrame, docs: DataFrame
    ) -> DataFrame:
        """Return ``doc_id``, a partial ``links`` count, and the ``first`` set those links reach.

        All inputs have a ``doc_id``: ``candidates`` adds ``hub``, ``sets`` adds ``copies`` and
        ``size``, and ``docs`` adds ``text``. A link to a set counts once per copy of that set.
        """
        members = self._members(candidates, sets, docs)
        tile_links = self._compare(
            lookup(docs, self._visits(candidates, members), "doc_id")
        )
        core = members.filter("core")
        totals = core.groupBy("family").agg(
            F.sum("copies").alias("documents"), F.min("doc_id").alias("first")
        )
        n_links = col("documents") - col("copies")
        return tile_links.union(
            lookup(core, totals, "family").select("doc_id", n_links, "first")
        )

    def _members(
        self, candidates: DataFrame, sets: DataFrame, docs: DataFrame
    ) -> DataFrame:
        """Return one row per candidate with its ``family``, ``core`` flag and ``part``."""
        families = candidates.groupBy("doc_id").agg(F.min("hub").alias("family"))
        families = self.store(
            families.join(sets.select("doc_id", "copies", "size"), "doc_id")
        )
        members = self._with_parts(families.withColumn("core", lit(False)))
        oversized = self.store(
            members.dropna(subset="part").select("doc_id", "family", "part")
        )
        if oversized.isEmpty():
            return members
        flagged = families.join(
            self._cores(lookup(docs, oversized, "doc_id")), "doc_id", "left"
        )
        return self._with_parts(self.store(flagged.fillna({"core": False})))

    def _with_parts(self, members: DataFrame) -> DataFrame:
        """Hash-partition each (family, core) group into blocks; ``part`` is null for one block."""
        n_slots = F.sum(ceil(col("size") / _SHINGLES_PER_SLOT))
        n_parts = ceil(n_slots / self.block_sets).alias("parts")
        part_counts = members.groupBy("family", "core").agg(n_parts)
        joined = lookup(
            members,
            self.store(part_counts.filter("parts > 1")),
            "family",
            "core",
            how="left",
        )
        return joined.withColumn("part", pmod(xxhash64("doc_id"), "parts")).drop(
            "parts"
        )

    def _cores(self, members: DataFrame) -> DataFrame:
        members = self.store(members)
        centers = self.store(_compute_centers(members.filter("part = 0"), self.words))
        with_centers = lookup(members, centers, "family")
        mark_core_sets = partial(_mark_core_sets, self.words, self.threshold)
        return map_texts(with_centers, mark_core_sets, "doc_id bigint, core boolean")

    def _visits(self, candidates: DataFrame, members: DataFrame) -> DataFrame:
        """Return each set's ``block`` once per ``other`` block that it must be compared with."""
        group_key = struct("family", "core").alias("circle")
        block_id = xxhash64("family", "core", "part").alias("block")
        assigned = candidates.join(members, "doc_id").select(
            "doc_id", "copies", "hub", group_key, block_id
        )
        assigned = self.store(assigned)
        hub_blocks = self.store(assigned.select("hub", "circle", "block").distinct())
        hub_groups = hub_blocks.select("hub", "circle").distinct()
        pairs = hub_groups.join(hub_blocks.toDF("hub", "other_circle", "other"), "hub")
        pairs = pairs.filter("NOT circle.core OR circle != other_circle").drop(
            "other_circle"
        )
        comparisons = lookup(assigned, self.store(pairs), "hub", "circle")
        return self.store(
            comparisons.select("doc_id", "copies", "block", "other").distinct()
        )

    def _compare(self, comparisons: DataFrame) -> DataFrame:
        tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
        tiles = comparisons.withColumns(tile_keys).repartition(
            get_shuffle_partitions(comparisons.sparkSession), *tile_keys
        )
        tiles = tiles.sortWithinPartitions(*tile_keys, "doc_id")
        compare_tiles = partial(_compare_tiles, self.words, self.threshold)
        return map_texts(
            tiles, compare_tiles, "doc_id bigint, links bigint, first bigint"
        )


def _compute_centers(blocks: DataFrame, words: int) -> DataFrame:
    """Compute each family's center: the shingles in a majority of the texts of one sample block.

    A poor center affects performance but not correctness.
    """

    def compute_center(block: pa.Table) -> pa.Table:
        shingle_sets = [
            hash_shingles(text, words) for text in block["text"].to_pylist()
        ]
        shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        center = shingles[2 * counts > len(shingle_sets)]
        return pa.table({"family": block["family"][:1], "center": [center.tobytes()]})

    return blocks.groupBy("family").applyInArrow(
        compute_center, "family bigint, center binary"
    )


def _mark_core_sets(
    words: int, threshold: float, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Flag the sets close enough to their center that any two are guaranteed to be linked.

    Two sets share all center shingles except those missing from either. Each core set uses less
    than half of the margin that the threshold allows.
    """

    def is_core(text: str, center: bytes) -> bool:
        shingles = hash_shingles(text, words)
        center = np.frombuffer(center, np.uint64)
        n_missing = len(np.setdiff1d(center, shingles, assume_unique=True))
        return (
            n_missing + len(shingles) * threshold / (1 + threshold)
            < len(center) / 2 - 1e-6
        )

    for batch in split_batches(batches):
        core_flags = list(
            map(is_core, batch["text"].to_pylist(), batch["center"].to_pylist())
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "core": core_flags})


def _compare_tiles(
    words: int, threshold: float, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch, tiles in align_batches_to_groups(batches, "low", "high"):
        doc_ids, copies, block_ids = (
            batch[c].to_numpy() for c in ("doc_id", "copies", "block")
        )
        link_counts = np.zeros_like(doc_ids)
        component_ids = doc_ids.copy()
        is_self_join = batch["low"].to_numpy() == batch["high"].to_numpy()
        for rows in tiles:
            shingle_sets = [
                hash_shingles(t, words) for t in batch["text"][rows].to_pylist()
            ]
            pair_mask = (block_ids[rows, None] != block_ids[rows]) | is_self_join[rows]
            adjacency = (compute_jaccard_matrix(shingle_sets) >= threshold) & pair_mask
            np.fill_diagonal(adjacency, False)
            link_counts[rows] = adjacency @ copies[rows]
            component_ids[rows] = doc_ids[rows][label_connected_components(adjacency)]
        yield pa.record_batch(
            {"doc_id": doc_ids, "links": link_counts, "first": component_ids}
        )
