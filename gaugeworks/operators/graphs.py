"""Graph algorithms on a bipartite membership graph of distinct (``id``, ``group``) rows.

Members are adjacent when they share a group. Member-to-member edges are never enumerated, since
their count is quadratic in group size; each step propagates from members to groups and back. The
input is read many times, so pass a materialized DataFrame. Intermediate results are written to the
shared scratch folder.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    when,
)

from gaugeworks.operators.joins import HotKeys, skew_aware_join
from gaugeworks.scratch import materialize, create_scratch_folder, materialize_to

# Number of PageRank iterations chained in one query plan before the scores are materialized.
_ITERATIONS_PER_CHECKPOINT = 2


def with_membership_counts(memberships: DataFrame) -> DataFrame:
    """Add ``members``, the size of the row's group, and ``groups``, the member's group count."""
    group_sizes = memberships.groupBy("group").agg(count("*").alias("members"))
    group_counts = memberships.groupBy("id").agg(count("*").alias("groups"))
    return HotKeys.of(memberships, "id").join(
        skew_aware_join(memberships, group_sizes, "group"), group_counts
    )


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``component_id``, the minimum id in its connected component.

    The minimum ids themselves are omitted. Uses the alternating large-star and small-star algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which converges in a
    logarithmic number of iterations.
    """
    min_ids = memberships.groupBy("group").agg(F.min("id").alias("low"))
    edges = skew_aware_join(memberships, min_ids, "group").select(
        col("id").alias("high"), "low"
    )
    while True:
        edges = materialize(edges.filter("high > low").distinct())
        if _is_star_forest(edges):
            return edges.toDF("id", "component_id")
        # Large star: replace each edge's low endpoint with that node's minimum neighbor.
        parents = _get_min_neighbors(edges).withColumnRenamed("high", "low")
        large_star_edges = skew_aware_join(edges, parents, "low", how="left").select(
            "high", coalesce("lowest", "low").alias("low")
        )
        # Small star: connect each node and all its lower neighbors to its minimum neighbor.
        node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
        edges = (
            HotKeys.of(edges, "high")
            .join(large_star_edges, _get_min_neighbors(large_star_edges))
            .select(node.alias("high"), col("lowest").alias("low"))
        )


def _get_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbor has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return nodes.filter("is_high = 1 AND links > 1").isEmpty()


def compute_pagerank(
    memberships: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for a random walk from a member, via one of its groups, to any member of it.

    Returns ``id``, its number of ``groups`` and its ``score``. The scores sum to 1.
    """
    members = materialize(memberships.groupBy("id").agg(count("*").alias("groups")))
    uniform_score = 1 / max(members.count(), 1)
    scores = members.withColumn("score", lit(uniform_score))
    score = (1 - damping) * uniform_score + damping * F.sum("share")
    with _propagation_joins(memberships) as (to_groups, to_members):
        for remaining in reversed(range(iterations)):
            member_contribs = scores.select(
                "id", (col("score") / col("groups")).alias("share")
            )
            group_contribs = (
                to_groups(member_contribs)
                .groupBy("group")
                .agg(avg("share").alias("share"))
            )
            incoming_contribs = to_members(group_contribs).groupBy("id")
            scores = incoming_contribs.agg(
                count("*").alias("groups"), score.alias("score")
            )
            if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = materialize(scores)
    return scores


def compute_shortest_paths(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search from the ids in ``sources``, with no depth limit.

    Returns each reachable ``id`` with its ``degrees`` of separation and ``via_id``, its lowest-id
    neighbor in the previous level. Whenever half of the remaining members have been visited, their
    rows are pruned from the graph.
    """
    spark = memberships.sparkSession
    levels_dir = create_scratch_folder(spark)
    depth = 0
    source_nodes = sources.select("id", lit(None).cast("bigint").alias("via_id"))
    previous = frontier = materialize_to(source_nodes, levels_dir / "degrees=0")
    frontier_size = frontier.count()
    while True:
        visits_until_prune = memberships.select("id").distinct().count() / 2
        with _propagation_joins(memberships) as (to_groups, to_members):
            while frontier_size and visits_until_prune >= 0:
                frontier_groups = (
                    to_groups(frontier)
                    .groupBy("group")
                    .agg(F.min("id").alias("via_id"))
                )
                neighbors = (
                    to_members(frontier_groups)
                    .groupBy("id")
                    .agg(F.min("via_id").alias("via_id"))
                )
                # An edge spans at most one level, so only the last two levels can be revisited.
                unvisited = neighbors.join(previous.union(frontier), "id", "left_anti")
                depth, visits_until_prune = (
                    depth + 1,
                    visits_until_prune - frontier_size,
                )
                previous, frontier = frontier, materialize_to(
                    unvisited, levels_dir / f"degrees={depth}"
                )
                frontier_size = frontier.count()
        visited = spark.read.schema("id bigint, via_id bigint, degrees int").parquet(
            levels_dir.uri
        )
        if not frontier_size:
            return visited
        expanded = visited.filter(col("degrees") < depth)
        memberships = materialize(
            skew_aware_join(memberships, expanded, "id", how="left_anti")
        )


@contextmanager
def _propagation_joins(memberships: DataFrame) -> Iterator[tuple[Callable, Callable]]:
    """Yield join functions that propagate values from members to groups and groups to members."""
    edges = memberships.select("id", "group")
    with (
        HotKeys.of(edges, "id").joiner(edges) as to_groups,
        HotKeys.of(edges, "group").joiner(edges) as to_members,
    ):
        yield to_groups, to_members
