"""Tests for operators that split large groups, using pure Python reference implementations."""

import random
from collections import defaultdict
from functools import partial
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from gaugeworks.analytics.series import get_temperature_points
from gaugeworks.operators import graphs, joins, similarity
from gaugeworks.operators.frames import create_literal_df
from gaugeworks.operators.order_statistics import order_statistics, percentile_position
from gaugeworks.operators.ordered import Series, with_next_within
from gaugeworks.operators.overlap import find_top_overlaps
from gaugeworks.operators.runs import RunSpec
from gaugeworks.operators.smoothing import smooth_exponentially
from gaugeworks.streaming.replay import Replay
from gaugeworks.streaming.sites import start_site_averages
from tests.comparing import assert_same_rows
from tests.samples import at, create_deliveries_df, delivery, collect_sorted_rows


@pytest.fixture(autouse=True)
def everything_is_large(monkeypatch, configure):
    """Force the large-data code paths: disable broadcasts and treat nearly every key as hot."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(similarity, "IDS_PER_BUNDLE", 2)


@pytest.fixture
def points():
    rng = random.Random(5)
    times = accumulate(rng.choice([1, 600, 900, 901, 20_000]) for _ in range(400))
    return [("a", at(time), float(rng.choice([1, 1, 1, 2]))) for time in times]


def create_points_df(spark, points):
    return create_literal_df(spark, points, "sensor string, ts timestamp, temp double")


def create_memberships_df(spark, groups_by_member):
    rows = [
        (member, str(group))
        for member, groups in groups_by_member.items()
        for group in groups
    ]
    return create_literal_df(spark, rows, "id bigint, group string")


def generate_random_groups(seed, members, groups, sizes):
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, groups + 1)]
    ids = rng.sample(range(-99, 999), members)
    return {
        member: set(rng.choices(range(groups), weights, k=rng.choice(sizes)))
        for member in ids
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = create_literal_df(
        spark, [[key] for key in ["a"] * 50 + ["b", "c", None] * 2], "key string"
    )
    lookup_df = create_literal_df(
        spark, [("a", 1), ("b", 2), ("z", 3)], "key string, fact int"
    )
    expected = collect_sorted_rows(left_df.join(lookup_df, "key", how))
    assert (
        collect_sorted_rows(joins.lookup(left_df, lookup_df, "key", how=how))
        == expected
    )


def test_stream_static_join_handles_roster_too_large_to_broadcast(spark, work):
    roster_df = create_literal_df(spark, [("a", "hall")], "sensor string, site string")
    job = partial(
        start_site_averages, roster=roster_df, table=work.table("t"), length="5 minutes"
    )
    rows = [delivery(n, 0, sensor="a" if n else "b") for n in range(50)]
    Replay(work, job).play(create_deliveries_df(spark, rows), cuts=[])
    assert collect_sorted_rows(work.read(work.table("t")), "site", "count") == [
        ("hall", 49),
        ("unassigned", 1),
    ]


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(1000).withColumn("key", (col("id") == 0).cast("int"))
    joined_df = joins.skew_aware_join(
        skewed_df, skewed_df.groupBy("key").count(), "key"
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
    assert max(count for _, count in partition_counts_df.collect()) < 700


def test_lag_lead_and_running_sum_span_slice_boundaries(spark, points):
    series = Series.over_time("sensor", "ts")
    df = create_points_df(spark, points)
    df = with_next_within(series.with_previous(df, "ts"), "sensor", "ts", 900)
    df = series.with_running_sum(df, "total", col("temp"))
    times = [ts for _, ts, _ in points]
    next_times = [
        b if (b - a).total_seconds() <= 900 else None for a, b in zip(times, times[1:])
    ]
    totals = accumulate(temp for _, _, temp in points)
    assert collect_sorted_rows(df, "ts", "previous.ts", "next.ts", "total") == list(
        zip(times, [None, *times], [*next_times, None], totals)
    )


def test_skewed_hours_are_preaggregated_without_changing_results(spark, points, capsys):
    duplicates = [("b", at(0), float(temp)) for temp in range(500)]
    lower_duplicates = [(sensor, ts, temp - 1) for sensor, ts, temp in points[::5]]
    invalid = [(None, at(0), 1.0), ("b", None, 1.0), ("b", at(0), float("inf"))]
    result_df = get_temperature_points(
        create_points_df(spark, duplicates + lower_duplicates + points + invalid)
    )
    result_df.explain()
    assert "partial_max" in capsys.readouterr().out.partition("REPARTITION_BY_NUM")[2]
    assert collect_sorted_rows(result_df) == [*points, ("b", at(0), 499.0)]


def test_runs_span_slice_boundaries(spark, points):
    gaps = [(b[1] - a[1]).total_seconds() > 900 for a, b in zip(points, points[1:])]
    sessionized = zip(accumulate(gaps, initial=0), points)
    runs = [
        [p for _, p in run]
        for _, run in groupby(sessionized, lambda s: (s[0], s[1][2]))
    ]
    result_df = RunSpec(["sensor"], ["temp"], 900).find(
        create_points_df(spark, points), "ts"
    )
    assert collect_sorted_rows(result_df, "start", "end", "points") == [
        (r[0][1], r[-1][1], len(r)) for r in runs
    ]


@pytest.mark.parametrize("alpha", [0.2, 0.001])
def test_smoothing_spans_slice_and_arrow_batch_boundaries(
    spark, configure, points, alpha
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    dense_points = [("b", at(second / 4), float(second % 17)) for second in range(5000)]
    expected = [
        (sensor, ts, smoothed)
        for series in (points, dense_points)
        for (sensor, ts, _), smoothed in zip(
            series,
            accumulate(
                (p[2] for p in series), lambda acc, x: alpha * x + (1 - alpha) * acc
            ),
        )
    ]
    df = create_points_df(spark, points + dense_points)
    smoothed_df = smooth_exponentially(
        df, Series.over_time("sensor", "ts"), "temp", alpha
    )
    assert_same_rows(
        collect_sorted_rows(smoothed_df, "sensor", "ts", "smoothed"), expected
    )


def test_order_statistics_are_exact_at_every_magnitude(spark):
    rng = random.Random(6)
    value_pool = [
        0.0,
        -0.0,
        5e-324,
        -1.7e308,
        1.7e308,
        -3.0,
        *(1 + n * 1e-12 for n in range(9)),
    ]
    groups = {size: sorted(rng.choices(value_pool, k=size)) for size in range(1, 60)}
    rows = [(size, value) for size, values in groups.items() for value in values]
    positions = {
        "low": lit(1),
        "middle": percentile_position(50),
        "high": percentile_position(95),
    }
    result_df = order_statistics(
        create_literal_df(spark, rows, "k int, v double"), ["k"], "v", positions
    )
    assert collect_sorted_rows(result_df) == [
        (n, n, len(set(v)), v[0], v[(n - 1) // 2], v[-(-95 * n // 100) - 1])
        for n, v in groups.items()
    ]


@pytest.mark.parametrize("limits", [(0, 1000), (6, 1000, 0), (6, 4, 2), (1000, 1000)])
def test_top_overlaps_are_independent_of_skew_thresholds(spark, limits):
    groups_by_member = generate_random_groups(
        7, members=90, groups=40, sizes=[1, 1, 2, 3, 12]
    )
    expected = []
    for member, groups in groups_by_member.items():
        ranked = sorted(
            (-len(groups & other_groups), other)
            for other, other_groups in groups_by_member.items()
        )
        neighbors = [
            (other, -neg_overlap)
            for neg_overlap, other in ranked
            if neg_overlap and other != member
        ]
        expected += [
            (member, rank, *neighbor)
            for rank, neighbor in enumerate(neighbors[:3], start=1)
        ]
    result_df = find_top_overlaps(
        create_memberships_df(spark, groups_by_member), 3, *limits
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    groups_by_member = generate_random_groups(
        8, members=120, groups=14, sizes=[2, 5, 9, 30]
    )
    groups_by_member |= {
        1000: set(range(20, 27)),
        **{1001 + n: set(range(20, 30)) for n in range(7)},
    }
    groups_by_member |= {
        2000: set(range(500)),
        2001: set(range(100)),
        2002: set(range(70)),
    }
    pairs = [
        (
            a,
            b,
            len(groups_by_member[a] & groups_by_member[b])
            / len(groups_by_member[a] | groups_by_member[b]),
        )
        for a, b in combinations(sorted(groups_by_member), 2)
    ]
    result_df = similarity.find_similar_sets(
        create_memberships_df(spark, groups_by_member), threshold
    )
    assert collect_sorted_rows(result_df) == [
        pair for pair in pairs if pair[2] >= threshold
    ]


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def test_finds_all_pairs_within_one_edit(spark):
    rng = random.Random(9)
    rows = [
        (
            rng.randrange(120),
            rng.choice("xy"),
            "".join(rng.choices("aé🦋", k=rng.randint(1, 5))),
        )
        for _ in range(200)
    ]
    distances_by_pair = defaultdict(list)
    for a, b in combinations(sorted(rows), 2):
        if a[0] != b[0] and a[1] == b[1]:
            distances_by_pair[a[0], b[0]].append(edit_distance(a[2], b[2]))
    df = create_literal_df(spark, rows, "id bigint, block string, text string")
    assert collect_sorted_rows(
        similarity.find_pairs_within_one_edit(df, "text", ["block"])
    ) == sorted(
        (*pair, min(distances))
        for pair, distances in distances_by_pair.items()
        if min(distances) <= 1
    )


def test_connected_components_of_long_chains(spark):
    ids = random.Random(10).sample(range(-200, 200), 150)
    chains = ids[:100], ids[100:149], ids[149:]
    groups_by_member = {
        m: {(c[0], n), (c[0], n + 1)} for c in chains for n, m in enumerate(c)
    }
    assert collect_sorted_rows(
        graphs.connected_components(create_memberships_df(spark, groups_by_member))
    ) == sorted(
        (member, min(chain))
        for chain in chains
        for member in chain
        if member != min(chain)
    )


def test_shortest_paths_break_ties_by_lowest_predecessor_id(spark):
    groups_by_member = {9: "ab", 5: "ac", 3: "bc", 7: "cd", 1: "d", 2: "z"}
    source_df = create_literal_df(spark, [[9]], "id bigint")
    result_df = graphs.compute_shortest_paths(
        create_memberships_df(spark, groups_by_member), source_df
    )
    expected = [(1, 3, 7), (3, 1, 9), (5, 1, 9), (7, 2, 3), (9, 0, None)]
    assert collect_sorted_rows(result_df, "id", "degrees", "via_id") == expected


def test_pagerank_distributes_scores_across_groups_and_members(spark):
    groups_by_member = generate_random_groups(
        11, members=30, groups=12, sizes=[1, 2, 8]
    )
    scores = dict.fromkeys(groups_by_member, 1 / 30)
    for _ in range(3):
        contributions = defaultdict(list)
        for member, groups in groups_by_member.items():
            for group in groups:
                contributions[group].append(scores[member] / len(groups))
        scores = {
            member: 0.15 / 30
            + 0.85 * sum(sum(contributions[g]) / len(contributions[g]) for g in groups)
            for member, groups in groups_by_member.items()
        }
    result_df = graphs.compute_pagerank(
        create_memberships_df(spark, groups_by_member), iterations=3
    )
    assert_same_rows(collect_sorted_rows(result_df, "id", "score"), scores.items())


def test_skewed_hour_is_subdivided_without_changing_results(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    points = [
        ("a", at(second), 1.0) for second in [n / 10 for n in range(900)] + [3000, 9000]
    ]
    df = create_points_df(spark, points)
    series = Series.by_volume(df, "sensor", "ts")
    assert max(count for _, count in df.groupBy(series.slice).count().collect()) <= 50
    totals_df = series.with_running_sum(df, "total", col("temp"))
    assert collect_sorted_rows(totals_df, "ts", "total") == [
        (p[1], n) for n, p in enumerate(points, start=1)
    ]


def test_sets_without_rare_groups_generate_few_candidate_pairs(spark, monkeypatch):
    monkeypatch.undo()
    rng = random.Random(14)
    sets = [(key, sorted(rng.sample(range(50), 8))) for key in range(1000)]
    df = create_literal_df(spark, sets, "key bigint, set array<int>")
    assert similarity.generate_candidate_pairs(df, 0.7).count() < 3000


def test_shortest_paths_along_chain_are_read_in_one_scan(spark, monkeypatch):
    monkeypatch.undo()
    chain_df = create_memberships_df(
        spark, {member: {member, member + 1} for member in range(7)}
    )
    result_df = graphs.compute_shortest_paths(
        chain_df, create_literal_df(spark, [[0]], "id bigint")
    )
    assert collect_sorted_rows(result_df, "id", "degrees") == [
        (member, member) for member in range(7)
    ]
    assert "Union" not in result_df._jdf.queryExecution().optimizedPlan().toString()


def test_skewed_hours_beyond_hot_key_limit_are_not_subdivided(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    df = create_points_df(spark, [("a", at(20 * n), 1.0) for n in range(5 * 180)])
    slice_col = Series.by_volume(df, "sensor", "ts").slice
    assert df.select(slice_col).distinct().count() == 60 + 4
