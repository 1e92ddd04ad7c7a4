"""Exact similarity joins that avoid all-pairs comparison within a block.

Ids with identical values are grouped first, so duplicates add no cost until pairs are expanded.
Candidates are matched on hashes and then verified on the values, so hash collisions are harmless.
Id groups and their counts are never broadcast: they are far larger in memory than on disk.
"""

import math
from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
)

from gaugeworks.operators.frames import create_literal_df
from gaugeworks.operators.joins import MAX_HOT_KEYS, skew_aware_join, many_to_many_join
from gaugeworks.scratch import materialize

# Ids sharing a value are split into groups of about this size, which are paired in separate tasks.
IDS_PER_BUNDLE = 256
# Floating-point tolerance, so a product such as 0.7 * 10 is not rounded up past its exact value.
_EPSILON = 1e-9
# Sets up to this size use multi-element signatures, with a cap on the combinations per width.
_SMALL_SET_SIZE = 32
_MAX_SIGNATURES = 128
_SIGNATURE_WIDTHS = (4, 3, 2)


def find_pairs_within_one_edit(
    df: DataFrame, text_col: str, block_cols: Sequence[str]
) -> DataFrame:
    """Return ``id_a``, ``id_b`` and the minimum edit ``distance`` (0 or 1) for matches within a block.

    Two strings are one edit apart only if deleting at most one character from each makes them
    equal, so these deletion variants serve as the join key. Blocking columns must not be null.
    """
    id_groups_df = _group_ids_by_value(df, [*block_cols, text_col])
    delete_pos = col("cut")
    # The last position is past the end of the string, which yields the original text.
    variant = concat(left(text_col, delete_pos), substr(text_col, delete_pos + 2))
    variants_df = (
        id_groups_df.select("key", *block_cols, text_col)
        .distinct()
        .withColumn("cut", explode(sequence(lit(0), length(text_col))))
        .select(xxhash64(*block_cols, variant).alias("form"), "key")
        .distinct()
    )
    joined_df = many_to_many_join(
        _as_struct(variants_df, "form", "a"),
        _as_struct(variants_df, "form", "b"),
        "form",
    )
    candidates_df = joined_df.filter("a.key < b.key")
    same_block = struct(*(f"a.{c}" for c in block_cols)) == struct(
        *(f"b.{c}" for c in block_cols)
    )
    distance = levenshtein(f"a.{text_col}", f"b.{text_col}", threshold=1)
    scored_df = _join_candidate_groups(candidates_df, id_groups_df).withColumn(
        "distance", distance
    )
    pairs_df = _expand_to_id_pairs(
        scored_df.filter(same_block & (col("distance") >= 0)), "distance"
    )
    return pairs_df.groupBy("id_a", "id_b").agg(F.min("distance").alias("distance"))


def find_similar_sets(
    memberships_df: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return ``id_a``, ``id_b`` and the Jaccard ``similarity`` of group sets that meet the threshold.

    Expects distinct rows of ``id`` and ``group``. Uses prefix filtering: with all sets sorted by
    ascending group frequency, similar sets must share one element of their prefixes, two if the
    prefixes are extended by one, and so on (Wang, Li and Feng, "Can We Beat the Prefix Filtering?",
    2012). Small sets join on up to four groups at once, which prunes dissimilar pairs even if no
    single group is rare.
    """
    memberships_df = memberships_df.filter(
        ~col("id").isin(_find_oversized_set_ids(memberships_df, threshold))
    )
    group_sizes_df = memberships_df.groupBy("group").agg(count("*").alias("members"))
    sorted_groups = sort_array(collect_list(struct("members", "group")))["group"]
    sets_df = (
        skew_aware_join(memberships_df, group_sizes_df, "group")
        .groupBy("id")
        .agg(sorted_groups.alias("set"))
    )
    id_groups_df = _group_ids_by_value(
        sets_df.filter(F.size("set") >= min_size), ["set"]
    )
    candidates_df = generate_candidate_pairs(
        id_groups_df.select("key", "set").distinct(), threshold
    )
    overlap = F.size(array_intersect("a.set", "b.set"))
    similarity = overlap / (F.size("a.set") + F.size("b.set") - overlap)
    scored_df = _join_candidate_groups(candidates_df, id_groups_df).withColumn(
        "similarity", similarity
    )
    return _expand_to_id_pairs(
        scored_df.filter(col("similarity") >= threshold), "similarity"
    )


def generate_candidate_pairs(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs ``a`` and ``b``, a superset of the similar pairs.

    Expects rows of ``key`` and an ordered ``set``.
    """
    # The overlap of two similar sets is at least this fraction of the sum of their sizes.
    overlap_ratio = threshold / (1 + threshold)
    # The smaller set of a pair determines the signature width.
    smaller_df = _build_prefix_signatures(
        sets_df, threshold, share=2 * overlap_ratio, least_partner=1, name="a"
    )
    larger_df = _build_prefix_signatures(
        sets_df, threshold, share=threshold, least_partner=threshold, name="b"
    )
    min_overlap = (col("a.size") + col("b.size")) * overlap_ratio - _EPSILON
    return many_to_many_join(smaller_df, larger_df, "signature").filter(
        (struct("a.size", "a.key") < struct("b.size", "b.key"))
        & (least("a.remaining", "b.remaining") >= min_overlap)
    )


def _find_oversized_set_ids(memberships_df: DataFrame, threshold: float) -> list[int]:
    """Return the ids of sets too large to match any other set, without building the sets."""
    largest_sets = (
        memberships_df.groupBy("id").count().orderBy(desc("count")).take(MAX_HOT_KEYS)
    )
    oversized_ids = []
    for (set_id, size), (_, next_size) in pairwise(largest_sets):
        if next_size >= size * threshold - _EPSILON:
            break
        oversized_ids.append(set_id)
    return oversized_ids


def _build_prefix_signatures(
    sets_df: DataFrame, threshold: float, share: float, least_partner: float, name: str
) -> DataFrame:
    """Hash combinations of each set's prefix elements into join signatures.

    Any set containing at least the fraction ``share`` of a set's elements contains one of its
    combinations. Signatures are generated at every width used by set sizes from
    ``least_partner * size`` to ``size``.
    """
    combos_by_size = []
    for size in range(1, int(_SMALL_SET_SIZE / least_partner + _EPSILON) + 1):
        match_sizes = range(_ceil_with_tolerance(size * least_partner), size + 1)
        widths = {
            _choose_signature_width(match_size, threshold) for match_size in match_sizes
        }
        max_unmatched = size - _ceil_with_tolerance(size * share)
        combos_by_size.append(
            (
                size,
                [c for w in widths for c in combinations(range(max_unmatched + w), w)],
            )
        )
    combos_df = create_literal_df(
        sets_df.sparkSession, combos_by_size, "size int, picks array<array<int>>"
    )
    size = col("size")
    prefix_indices = sequence(
        lit(0), (size - ceil(size * share - _EPSILON)).cast("int")
    )
    combo = explode(
        coalesce("picks", transform(prefix_indices, lambda index: array(index)))
    )
    joined_df = sets_df.withColumn("size", F.size("set")).join(
        broadcast(combos_df), "size", "left"
    )
    return joined_df.withColumn("pick", combo).select(
        xxhash64(transform("pick", lambda index: col("set")[index])).alias("signature"),
        struct("key", size, (size - col("pick")[0]).alias("remaining")).alias(name),
    )


def _choose_signature_width(size: int, threshold: float) -> int:
    """Return the number of elements per signature for joining a set to equal or larger sets."""
    max_match_size = int(size / threshold + _EPSILON)
    max_unmatched = max_match_size - _ceil_with_tolerance(max_match_size * threshold)
    for width in _SIGNATURE_WIDTHS if size <= _SMALL_SET_SIZE else ():
        if (
            width <= size * threshold
            and math.comb(max_unmatched + width, width) <= _MAX_SIGNATURES
        ):
            return width
    return 1


def _ceil_with_tolerance(number: float) -> int:
    return math.ceil(number - _EPSILON)


def _group_ids_by_value(df: DataFrame, value: Sequence[str]) -> DataFrame:
    """Return one row per id group, with the ``value`` columns, their hash as ``key``, and ``ids``."""
    hashed_df = materialize(
        df.select(*value, "id", xxhash64(*value).alias("key")).distinct()
    )
    salt = pmod(xxhash64("id"), ceil(col("count") / IDS_PER_BUNDLE))
    return materialize(
        skew_aware_join(
            hashed_df, hashed_df.groupBy("key").count().hint("merge"), "key"
        )
        .groupBy("key", *value, salt.alias("bundle"))
        .agg(collect_list("id").alias("ids"))
    )


def _as_struct(df: DataFrame, key: Column | str, name: str) -> DataFrame:
    return df.select(key, struct(*df.columns).alias(name))


def _join_candidate_groups(
    candidates_df: DataFrame, id_groups_df: DataFrame
) -> DataFrame:
    """Join id groups ``a`` and ``b`` to each candidate key pair and to each key's self-pair."""
    key_pairs_df = candidates_df.select("a.key", "b.key").union(
        id_groups_df.select("key", "key")
    )
    return (
        key_pairs_df.toDF("key_a", "key_b")
        .distinct()
        .join(
            _as_struct(id_groups_df, col("key").alias("key_a"), "a").hint("merge"),
            "key_a",
        )
        .join(
            _as_struct(id_groups_df, col("key").alias("key_b"), "b").hint("merge"),
            "key_b",
        )
    )


def _expand_to_id_pairs(matches_df: DataFrame, score: str) -> DataFrame:
    """Explode matched id groups into id pairs with ``id_a < id_b``."""
    # Groups with the same key are joined in both directions, so half their pairs are reversed duplicates.
    is_self_match = (col("key_a") == col("key_b")).alias("mirrored")
    return (
        matches_df.select(
            col("a.ids").alias("a"), col("b.ids").alias("b"), is_self_match, score
        )
        .filter(~col("mirrored") | (array_min("a") < array_max("b")))
        .repartition(matches_df.sparkSession.sparkContext.defaultParallelism)
        .withColumn("a", explode("a"))
        .withColumn("b", explode("b"))
        .filter("a < b OR (a > b AND NOT mirrored)")
        .select(least("a", "b").alias("id_a"), greatest("a", "b").alias("id_b"), score)
    )
