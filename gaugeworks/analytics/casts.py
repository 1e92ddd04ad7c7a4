"""Character co-occurrence reports. Episode lists are merged across rows with the same id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    trim,
    zeroifnull,
)

from gaugeworks.operators import graphs
from gaugeworks.operators.joins import skew_aware_join
from gaugeworks.operators.overlap import find_top_overlaps
from gaugeworks.operators.similarity import (
    find_similar_sets,
    find_pairs_within_one_edit,
)
from gaugeworks.scratch import materialize


def build_episode_bridge(characters: DataFrame) -> DataFrame:
    """Return one row per character and episode, with cast size and episodes per character."""
    episode_number = regexp_extract("group", r"/(\d{1,18})\z", 1).try_cast("bigint")
    return graphs.with_membership_counts(_build_membership_graph(characters)).select(
        "id",
        col("group").alias("episode_url"),
        episode_number.alias("episode_no"),
        "position",
        col("members").alias("cast_size"),
        col("groups").alias("character_episodes"),
    )


def find_top_co_stars(characters: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each character's top co-stars, ranked by number of shared episodes."""
    return find_top_overlaps(_build_membership_graph(characters), top_n)


def find_similar_characters(
    characters: DataFrame, threshold: float = 0.7, min_size: int = 4
) -> DataFrame:
    """Return all character pairs with similar episode sets of at least ``min_size`` episodes."""
    return find_similar_sets(_build_membership_graph(characters), threshold, min_size)


def find_likely_duplicates(characters: DataFrame) -> DataFrame:
    """Return id pairs with the same species and origin whose names are within edit distance 1.

    Case and whitespace are normalized before matching; accents are not.
    """
    name = trim(regexp_replace(lower("name"), r"[ \t\n\r]+", " ")).alias("name")
    origin = coalesce("origin.url", lit("")).alias("origin")
    normalized = characters.select("id", "species", origin, name).filter(
        col("name") != ""
    )
    return find_pairs_within_one_edit(normalized, "name", ["species", "origin"])


def find_character_components(characters: DataFrame) -> DataFrame:
    """Return each character's connected component, with its character and episode counts."""
    appearances = _build_membership_graph(characters)
    # An episode belongs to exactly one component, so it can be counted under any one cast member.
    episode_counts = (
        appearances.groupBy("group").agg(F.min("id").alias("id")).groupBy("id").count()
    )
    members = materialize(
        _distinct_ids(characters)
        .join(graphs.connected_components(appearances), "id", "left")
        .join(episode_counts, "id", "left")
        .withColumn("component_id", coalesce("component_id", "id"))
    )
    components = members.groupBy("component_id").agg(
        count("*").alias("characters"), zeroifnull(F.sum("count")).alias("episodes")
    )
    return skew_aware_join(members, components, "component_id").select(
        "id", *components.columns
    )


def compute_character_pagerank(
    characters: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compute PageRank for each character with at least one episode."""
    scores = graphs.compute_pagerank(_build_membership_graph(characters), iterations)
    return scores.withColumnRenamed("groups", "episodes")


def compute_distances_from_lead(characters: DataFrame) -> DataFrame:
    """Compute shortest-path distances from the character with the most episodes.

    The distance is null for unreachable characters.
    """
    appearances = _build_membership_graph(characters)
    ids = _distinct_ids(characters)
    episode_counts = ids.join(appearances.groupBy("id").count(), "id", "left")
    lead = episode_counts.orderBy(desc_nulls_last("count"), "id").limit(1)
    distances = graphs.compute_shortest_paths(appearances, lead)
    return ids.join(distances, "id", "left").select("id", "degrees", "via_id")


def _distinct_ids(characters: DataFrame) -> DataFrame:
    return characters.select("id").distinct()


def _build_membership_graph(characters: DataFrame) -> DataFrame:
    """Build distinct character-episode edges, with the episode in the ``group`` column.

    ``position`` is the episode's lowest 1-based index in the character's episode lists.
    """
    edges = characters.select("id", posexplode("episode").alias("index", "group"))
    position = (F.min("index") + 1).alias("position")
    return materialize(
        edges.filter(isnotnull("group")).groupBy("id", "group").agg(position)
    )
