"""Exact top-k neighbors by shared group count, without generating all pairs in large groups.

The input is distinct rows of a member ``id`` and a ``group``, and is read several times.

In a small group every pair is a candidate, at a bounded cost per row. Each member's large groups
are sorted by descending size, and that list up to a given group is a *prefix* (the ``trail``
column). For any two members, the prefixes ending at their smallest shared large group contain all
the large groups they share. Members with the same prefix are interchangeable at that group, and ties
are broken by lowest id, so a prefix's few lowest ids represent all its members. Prefixes are compared
instead of members, and the largest group has a single prefix regardless of its size.

Many overlapping large groups produce many prefixes. Members of only a few large groups are therefore
paired by subset enumeration, at a cost linear in their number: each emits every subset of its groups,
and the few lowest ids for a subset are candidates for all members that emitted it.

The rare *hub*, a member with too many large groups to list, is counted directly against every
member of those groups. The thresholds affect performance, never the result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    bit_get,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from gaugeworks.operators.joins import HotKeys, skew_aware_join, many_to_many_join
from gaugeworks.scratch import materialize
from gaugeworks.session import get_shuffle_partitions

# A group with more members than this is considered large.
LARGE_GROUP_THRESHOLD = 64
# A member of more large groups than this is a hub.
MAX_POSTING_LIST_LENGTH = 1_000
# Subset enumeration is used for members of at most this many large groups.
MAX_SUBSET_GROUPS = 10


def find_top_overlaps(
    memberships: DataFrame,
    k: int,
    large_group_threshold: int = LARGE_GROUP_THRESHOLD,
    max_posting_list_length: int = MAX_POSTING_LIST_LENGTH,
    max_subset_groups: int = MAX_SUBSET_GROUPS,
) -> DataFrame:
    """Return each member's top ``k`` neighbors by shared groups, breaking ties by lowest id.

    The columns are ``id``, ``place`` (the rank), ``other_id`` and ``shared`` (the group count).
    """
    group_sizes = memberships.groupBy("group").agg(count("*").alias("members"))
    large_groups = group_sizes.filter(col("members") > large_group_threshold)
    large_groups = materialize(
        large_groups.withColumn("number", monotonically_increasing_id())
    )
    if large_groups.isEmpty():
        return _select_top_k(
            _count(_get_small_group_cooccurrences(memberships)), "id", k
        )

    hot_groups = HotKeys.of(memberships, "group")
    hot_members = HotKeys.of(memberships, "id")
    large_group_members = hot_groups.join(memberships, large_groups)
    hubs = materialize(
        large_group_members.groupBy("id")
        .count()
        .filter(col("count") > max_posting_list_length)
    )
    cooccurrences = _get_small_group_cooccurrences(
        hot_groups.join(memberships, large_groups, "left_anti")
    )
    if not hubs.isEmpty():
        hub_memberships = hot_members.join(large_group_members, hubs).select(
            "group", col("id").alias("other_id")
        )
        cooccurrences = cooccurrences.union(
            _symmetrize_pairs(hot_groups.join(large_group_members, hub_memberships))
        )
        large_group_members = hot_members.join(large_group_members, hubs, "left_anti")

    sorted_groups = sort_array(collect_list(struct("members", "number")), asc=False)[
        "number"
    ]
    posting_lists = materialize(
        large_group_members.groupBy("id").agg(sorted_groups.alias("crowds"))
    )
    is_short = size("crowds") <= max_subset_groups
    short_lists = posting_lists.filter(is_short)
    long_lists = posting_lists.filter(~is_short)
    # Request k + 1, because a member can appear among its own candidates.
    large_group_candidates = _get_subset_candidates(short_lists, k + 1)
    if not long_lists.isEmpty():
        large_group_candidates = large_group_candidates.union(
            _get_posting_list_candidates(short_lists, long_lists, k + 1)
        )
    candidates = (
        _add_large_group_counts(_count(cooccurrences), posting_lists, hot_members)
        .union(large_group_candidates.filter("id != other_id"))
        .groupBy("id", "other_id")
        .agg(F.max("shared").alias("shared"))
    )
    return _select_top_k(candidates, "id", k)


def _get_small_group_cooccurrences(memberships: DataFrame) -> DataFrame:
    """Return one row per co-occurrence; at most ``large_group_threshold`` rows per membership."""
    return (
        memberships.groupBy("group")
        .agg(collect_list("id").alias("ids"))
        .select("ids", explode("ids").alias("id"))
        .select("id", explode("ids").alias("other_id"))
    )


def _symmetrize_pairs(cooccurrences: DataFrame) -> DataFrame:
    """Add each pair's reverse and deduplicate, since hub-to-hub pairs are already symmetric."""
    forward_pairs = cooccurrences.select("group", "id", "other_id")
    return (
        forward_pairs.union(cooccurrences.select("group", "other_id", "id"))
        .distinct()
        .drop("group")
    )


def _count(cooccurrences: DataFrame) -> DataFrame:
    pairs = cooccurrences.filter("id != other_id").groupBy("id", "other_id")
    return pairs.agg(count("*").alias("shared"))


def _add_large_group_counts(
    pairs: DataFrame, posting_lists: DataFrame, hot_members: HotKeys
) -> DataFrame:
    """Add the number of large groups that each pair shares to its ``shared`` count."""
    hot_neighbors = HotKeys(["other_id"], hot_members.hashes)
    joined_df = hot_neighbors.join(
        hot_members.join(pairs, posting_lists, "left"),
        posting_lists.toDF("other_id", "other_crowds"),
        "left",
    )
    overlap_size = zeroifnull(array_size(array_intersect("crowds", "other_crowds")))
    return joined_df.select(
        "id", "other_id", (col("shared") + overlap_size).alias("shared")
    )


def _get_subset_candidates(posting_lists: DataFrame, k: int) -> DataFrame:
    """Generate candidate pairs by enumerating subsets of each member's large groups.

    Only large groups are counted. A member's top neighbors are included with their full count.
    """
    masks = sequence(lit(1), expr("shiftleft(1, size(crowds)) - 1"))
    subset = F.filter("crowds", lambda _, index: bit_get("mask", index) == 1).alias(
        "subset"
    )
    partitioned_df = posting_lists.repartition(
        get_shuffle_partitions(posting_lists.sparkSession), "id"
    )
    subsets = partitioned_df.withColumn("mask", explode(masks)).select("id", subset)
    id_rank = row_number().over(Window.partitionBy("subset").orderBy("id"))
    representatives = subsets.withColumn("place", id_rank).filter(f"place <= {k}")
    candidate_lists = representatives.groupBy("subset").agg(
        collect_list("id").alias("others")
    )
    matches = skew_aware_join(
        subsets, candidate_lists.filter(size("others") > 1), "subset"
    )
    return matches.select(
        "id", explode("others").alias("other_id"), size("subset").alias("shared")
    )


def _get_posting_list_candidates(
    short_lists: DataFrame, long_lists: DataFrame, k: int
) -> DataFrame:
    """Compare prefixes to find candidate pairs where at least one member has many large groups."""
    posting_lists = short_lists.withColumn("many", lit(False)).union(
        long_lists.withColumn("many", lit(True))
    )
    prefix = struct("many", F.slice("crowds", 1, col("index") + 1).alias("groups"))
    prefixes = posting_lists.select("*", posexplode("crowds").alias("index", "group"))
    prefixes = prefixes.select("id", "group", prefix.alias("trail"))
    id_rank = row_number().over(Window.partitionBy("trail").orderBy("id"))
    representatives = materialize(
        prefixes.withColumn("place", id_rank).filter(f"place <= {k}")
    )
    distinct_prefixes = representatives.filter("place = 1")
    candidates = representatives.select("group", "trail", "id").toDF(
        "group", "other_trail", "other_id"
    )
    pairs = many_to_many_join(
        distinct_prefixes.filter("trail.many"), candidates, "group"
    ).union(
        many_to_many_join(
            distinct_prefixes.filter("NOT trail.many"),
            candidates.filter("other_trail.many"),
            "group",
        )
    )
    overlap_size = size(array_intersect("trail.groups", "other_trail.groups"))
    top_candidates = _select_top_k(
        pairs.select("trail", "other_id", overlap_size.alias("shared")), "trail", k
    )
    return skew_aware_join(prefixes, top_candidates, "trail").select(
        "id", "other_id", "shared"
    )


def _select_top_k(candidates: DataFrame, key: str, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(key).orderBy(desc("shared"), "other_id")
    )
    ranked = candidates.select(key, rank.alias("place"), "other_id", "shared")
    return ranked.filter(col("place") <= k)
