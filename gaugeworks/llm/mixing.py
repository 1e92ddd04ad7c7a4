"""Mix sources to target weights by balanced sampling.

This is the cube method of Deville and Tillé (2004), stratified as in Chauvet (2009). A sampling
rate of 1.4 includes each of a source's documents once, and a second time with probability 0.4. The
flight phase drives those probabilities to 0 or 1 along random directions that preserve the expected
word and document counts. It runs in bounded shards, each of which leaves at most two documents
undecided. Those are merged and reprocessed until at most two per source remain for the landing
phase.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gaugeworks.llm.corpus import WORD, select_document_texts
from gaugeworks.llm.id_sets import repeated
from gaugeworks.operators.joins import lookup
from gaugeworks.operators.ordered import Series
from gaugeworks.scratch import interim_store, materialize
from gaugeworks.session import get_shuffle_partitions

# Takes one row per ``source`` and adds a ``weight`` column, for example by joining a lookup table.
WeightFunction = Callable[[DataFrame], DataFrame]

_TOLERANCE = 1e-9


def weights_by_name(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that assigns weights by source name, defaulting to zero."""
    cases = [when(col("source").eqNullSafe(name), w) for name, w in weights.items()]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0)))


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin, in code point order with null last.

    Source cardinality can be high (e.g. web hosts), so range partitions are ranked in parallel.
    """

    def assign_weights(sources: DataFrame) -> DataFrame:
        position_cols = {
            "_range": spark_partition_id(),
            "_place": monotonically_increasing_id(),
        }
        # Materialize, because recomputing the sort could produce different partition boundaries.
        ordered = materialize(
            sources.orderBy(asc_nulls_last("source")).withColumns(position_cols)
        )
        ranked = Series([], ["_place"], col("_range")).with_running_sum(
            ordered, "_rank", lit(1)
        )
        weight_index = ((col("_rank") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns, lit(list(weights))[weight_index].alias("weight")
        )

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    max_copies: int = 3,
    seed: int = 0,
    shard_documents: int = 256,
) -> DataFrame:
    """Compute per-document copy counts for a weighted mix of the same size as the corpus.

    The total word count is allocated to sources using the weights from ``weight_fn``; null and
    negative weights count as zero. Each source is capped at ``max_copies`` times its word count,
    and the excess is redistributed to the other sources by weight.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target`` and
    ``copies``. A source misses its target by at most half of one document, usually a short one.
    The result depends on the seed, but not on row order or partitioning; ``doc_id`` breaks ties.

    Null is treated as its own source. Null texts have size 0, and sources with no words are not
    sampled. Long texts are never truncated. Rows that share a ``doc_id`` are treated as one
    document, rows without one are skipped, and other columns are ignored. Empty input produces
    empty output.
    """
    word_count = regexp_count("text", lit(WORD)).cast("bigint").alias("size")
    # Wrap the source in a struct to make the join key null-safe.
    stratum = struct(col("source").cast("string").alias("source")).alias("stratum")
    with interim_store(docs.sparkSession) as store:
        sizes = store(
            select_document_texts(docs, "source").select("doc_id", stratum, word_count)
        )
        sources = sizes.groupBy("stratum").agg(
            F.sum("size").alias("source_size"),
            ceil(count("*") / shard_documents).alias("shards"),
        )
        sources = _with_targets(
            store(weight_fn(sources.select("*", "stratum.source"))), max_copies
        )
        sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
        undecided = lookup(sizes, sources, "stratum").drop("stratum")
        undecided = undecided.withColumn(
            "copies", least(sampling_rate, lit(max_copies))
        )

        decided, fan_in = [], max(shard_documents // 2, 2)
        max_shards = sources.agg(F.max("shards")).first()[0] or 1
        is_decided = col("copies") == floor("copies")
        while True:
            sampled = store(_run_flight_phase_by_shard(undecided, seed, len(decided)))
            decided.append(sampled.filter(is_decided))
            if max_shards == 1:
                break
            max_shards = math.ceil(max_shards / fan_in)
            undecided = sampled.filter(~is_decided).withColumn(
                "shards", ceil(col("shards") / fan_in)
            )
        mix = reduce(DataFrame.union, decided).withColumn(
            "copies", col("copies").cast("int")
        )
        return materialize(
            mix.select("doc_id", "source", "size", "source_size", "target", "copies")
        )


def replicate_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row of ``docs`` by its ``copies`` in ``mix``."""
    return repeated(docs, mix, "copies")


def _with_targets(sources: DataFrame, max_copies: int) -> DataFrame:
    """Replace each source's ``weight`` with ``target``, its capped share of the total word count.

    Each iteration runs one aggregation and redistributes the words left over from capped sources
    among the others. This raises the words per unit of weight until no new source hits its cap.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = when(weight > 0, max_copies * col("source_size")).otherwise(0)
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= words_per_weight * weight
        words_left, weight_left, n_capped = sources.agg(
            F.sum(col("source_size") - when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not weight_left:
            break
        words_per_weight = max(words_per_weight, words_left / weight_left)
        prev_n_capped = n_capped
    target = least(cap.cast("double"), words_per_weight * weight)
    return sources.withColumn("target", target).drop("weight")


def _run_flight_phase_by_shard(
    undecided: DataFrame, seed: int, level: int
) -> DataFrame:
    def sample_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["size", "doc_id"], ascending=[False, True])
        rng = np.random.default_rng([seed, level, int(shard["doc_id"].min()) % 2**64])
        probs, base_copies = np.modf(shard["copies"].to_numpy())
        scaled_sizes = shard["size"].to_numpy() / max(shard["size"].max(), 1)
        probs = run_flight_phase(
            probs, np.column_stack([scaled_sizes, np.ones(len(shard))]), rng
        )
        if shard["shards"].iloc[0] == 1:
            # Landing phase: drop the document count constraint, then round the remaining document.
            probs = run_flight_phase(probs, scaled_sizes[:, None], rng).round()
        return shard.assign(copies=base_copies + probs).drop(columns="shard")

    shard_id = pmod(xxhash64("doc_id", lit(seed), lit(level)), col("shards"))
    n_partitions = get_shuffle_partitions(undecided.sparkSession)
    sharded = undecided.withColumn("shard", shard_id).repartition(
        n_partitions, "source", "shard"
    )
    return sharded.groupBy("source", "shard").applyInPandas(
        sample_shard, undecided.schema
    )


def run_flight_phase(
    probs: np.ndarray, constraints: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round inclusion probabilities to 0 or 1 while preserving ``probs @ constraints``.

    At most one probability per column of ``constraints`` remains fractional. Each step adjusts the
    first movable undecided unit and compensates with the others. It moves forward or backward until
    some unit reaches 0 or 1, choosing the direction at random so that expectations are unchanged.
    Ordering large units first leaves the small ones for the landing phase.
    """
    probs = probs.copy()
    while len(free := np.flatnonzero((probs > _TOLERANCE) & (probs < 1 - _TOLERANCE))):
        free_probs = probs[free]
        std = np.sqrt(free_probs * (1 - free_probs))
        basis, singular_values, _ = np.linalg.svd(
            constraints[free] * std[:, None], full_matrices=False
        )
        basis = basis[:, singular_values > singular_values[0] * 1e-12]
        movable = np.flatnonzero((basis**2).sum(axis=1) < 1 - _TOLERANCE)
        if not len(movable):
            break
        # Project the unit's coordinate axis onto the null space of the constraints.
        direction = -basis @ basis[movable[0]]
        direction[movable[0]] += 1
        direction *= std
        rate_to_one = direction / (1 - free_probs)
        rate_to_zero = direction / free_probs
        forward = 1 / max(rate_to_one.max(), -rate_to_zero.min())
        backward = 1 / max(rate_to_zero.max(), -rate_to_one.min())
        step = forward if rng.random() * (forward + backward) < backward else -backward
        probs[free] = free_probs + step * direction
    rounded = np.abs(probs.round())
    rounded[free] = probs[free]
    return rounded
