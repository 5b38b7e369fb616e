"""Test the generic operators against brute-force reference implementations on random data."""

from __future__ import annotations

import math
import random
import statistics
from datetime import timedelta
from itertools import combinations, pairwise
from unittest import mock

import pytest
from pyspark.sql.functions import col, floor

from leanseason.operators import components
from leanseason.operators.components import connected_components
from leanseason.operators.execution import run_concurrently, with_retries
from leanseason.operators.groups import join_groups
from leanseason.operators.history import versions_from_log
from leanseason.operators.keyed import first_per_key, last_per_key
from leanseason.operators.proximity import EARTH_RADIUS_KM, cluster_by_proximity
from leanseason.operators.ranking import (
    find_median_bounds,
    with_rank,
    with_preceding_total,
)
from tests.build import at, create_df
from tests.compare import collect_rows, collect_sorted_rows


def reference_connected_components(nodes, edges) -> set[frozenset]:
    members = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in members[a]:
            members.update(
                dict.fromkeys(members[a] | members[b], members[a] | members[b])
            )
    return set(members.values())


def haversine_km(point_a, point_b) -> float:
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    haversine = (
        math.sin((lat1 - lat2) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(haversine)))


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    df = create_df(
        spark,
        "k int, n int, v int",
        [{"k": 1, "n": n, "v": v} for n, v in ((2, 5), (1, None), (3, None))],
    )
    assert collect_rows(first_per_key(df, ["k"], ["n"])) == [(1, 1, None)]
    assert collect_rows(last_per_key(df, ["k"], ["n"])) == [(1, 3, None)]


@pytest.mark.parametrize("widths", [(), (50,), (100, 10), (10_000,)])
def test_median_bounds_are_exact_for_any_bucket_width(spark, widths):
    rng = random.Random(1)
    groups = {
        size: [rng.randrange(-300, 300) // rng.choice((1, 40)) for _ in range(size)]
        for size in range(1, 60)
    }
    df = create_df(
        spark,
        "g int, v int",
        [{"g": g, "v": v} for g, values in groups.items() for v in (*values, None)],
    )
    bounds = find_median_bounds(
        df, ["g"], "v", [floor(col("v") / width) for width in widths], sortable=0
    )
    expected = [
        (g, len(v), statistics.median_low(v), statistics.median_high(v))
        for g, v in groups.items()
    ]
    assert collect_sorted_rows(bounds, "g", "n", "low", "high") == expected


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_groups", [0, 100])
def test_join_groups_matches_plain_join_when_broadcast_or_salted(
    spark, how, broadcast_groups
):
    df = spark.range(300).selectExpr("if(id % 3 = 0, 0, id % 20) AS g", "id")
    groups = spark.range(-2, 15).selectExpr("id AS g", "id * 2 AS fact")
    joined = join_groups(
        df, groups, ["g"], how, broadcast_groups=broadcast_groups, share_rows=20
    )
    assert collect_sorted_rows(joined) == collect_sorted_rows(df.join(groups, "g", how))


def test_tied_scores_share_a_rank_and_leave_a_gap(spark):
    df = create_df(
        spark,
        "g int, s int",
        [{"g": g, "s": s} for g, s in ((1, 9), (1, 9), (1, 4), (2, 4))],
    )
    assert collect_sorted_rows(with_rank(df, ["g"], "s", "rank")) == [
        (1, 4, 3),
        (1, 9, 1),
        (1, 9, 1),
        (2, 4, 1),
    ]


def test_versions_span_time_bucket_boundaries(spark):
    rng, start = random.Random(2), at("2024-11-01")
    entries, expected = [], []
    for key in range(12):
        times = [
            start + timedelta(minutes=m)
            for m in sorted(rng.sample(range(300), rng.randint(1, 90)))
        ]
        timeline = [
            (time, rng.choice((None, 1, 1, 1, 1, 2)))
            for time in [None] * (key % 2) + times
        ]
        entries += [
            {"k": key, "valid_from": time, "v": value} for time, value in timeline
        ]
        changes = [
            timeline[0],
            *(
                entry
                for previous, entry in pairwise(timeline)
                if entry[1] != previous[1]
            ),
        ]
        boundaries = [time and time.replace(tzinfo=None) for time, _ in changes] + [
            None
        ]
        expected += [
            (key, n + 1, value, *boundaries[n : n + 2])
            for n, (_, value) in enumerate(changes)
        ]
    df = create_df(
        spark, "k int, valid_from timestamp, v int", rng.sample(entries, len(entries))
    )
    assert collect_sorted_rows(versions_from_log(df, ["k"], "v")) == expected


def test_running_totals_carry_across_range_partitions(spark):
    df = spark.range(500).selectExpr("id * 7 % 500 AS n", "id * 7 % 500 AS amount")
    totals = with_preceding_total(df, ["n"], "amount", "before")
    assert collect_sorted_rows(totals, "n", "before") == [
        (n, sum(range(n))) for n in range(500)
    ]
    assert (
        with_preceding_total(df.filter("n < 0"), ["n"], "amount", "before").count() == 0
    )


def test_connected_components_is_empty_without_edges(spark):
    assert (
        collect_rows(
            connected_components(create_df(spark, "a bigint, b bigint", [])),
            "node",
            "component",
        )
        == []
    )


@pytest.mark.parametrize("share_rows", [20, 1000])
def test_connected_components_match_reference_on_chain_star_and_random_edges(
    spark, monkeypatch, share_rows
):
    monkeypatch.setattr("leanseason.operators.components.SHARE_ROWS", share_rows)
    rng = random.Random(3)
    edges = [
        *pairwise(rng.sample(range(120), 120)),
        *((200, leaf) for leaf in range(201, 260)),
        *(rng.sample(range(300, 400), 2) for _ in range(50)),
    ]
    edges_df = create_df(
        spark, "a bigint, b bigint", [{"a": a, "b": b} for a, b in edges]
    )
    labels = collect_rows(connected_components(edges_df))
    nodes = {node for edge in edges for node in edge}
    assert sorted(node for node, _ in labels) == sorted(nodes)
    assert {
        frozenset(n for n, c in labels if c == component) for _, component in labels
    } == reference_connected_components(nodes, edges)


@pytest.mark.parametrize("max_comparisons", [1, 1024])
def test_proximity_clusters_match_all_pairs_reference(spark, max_comparisons):
    rng = random.Random(4)

    def sample_points(latitude, longitude, degrees, size):
        return [
            (latitude + rng.uniform(0, degrees), longitude + rng.uniform(0, degrees))
            for _ in range(size)
        ]

    points = (
        sample_points(10, 10, 3, 200)
        + [(0.0, 179.95), (0.0, -179.95), (89.95, 0.0), (89.95, 180.0)]
        + [(5.0, 5.0)] * 9
    )
    # Pairs of dense clusters whose nearest points are just inside or just outside the distance threshold.
    for step in range(8):
        points += sample_points(0, 20 + step, 0.05, 45) + sample_points(
            0.268 + step / 1000, 20 + step, 0.05, 45
        )
    # A ring around a dense cluster, with a radius close to the distance threshold.
    points += sample_points(0, 40, 0.0001, 60) + [
        (0.2249 * math.sin(n), 40 + 0.2249 * math.cos(n)) for n in range(60)
    ]
    rows = [
        {"id": n, "latitude": lat, "longitude": lon}
        for n, (lat, lon) in enumerate(points)
    ]
    points_df = create_df(spark, "id bigint, latitude double, longitude double", rows)
    clusters = cluster_by_proximity(points_df, "id", 25, max_comparisons)
    edges = [
        (a, b)
        for a, b in combinations(range(len(points)), 2)
        if haversine_km(points[a], points[b]) <= 25
    ]
    expected = [
        (n, min(group), len(group))
        for group in reference_connected_components(range(len(points)), edges)
        for n in group
    ]
    assert collect_sorted_rows(clusters) == sorted(expected)


def test_run_concurrently_finishes_other_tasks_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_with_retries_raises_last_error_when_retries_are_exhausted():
    divisors = [0, 0, 0, 0, 0, 2]
    with pytest.raises(ZeroDivisionError):
        with_retries(lambda: 1 / divisors.pop(0), retries=2)
    assert with_retries(lambda: 1 / divisors.pop(0), retries=2) == 0.5


def test_connected_components_skips_further_iterations_when_few_edges_remain(spark):
    chain = spark.range(2000).selectExpr("id AS a", "id + 1 AS b").filter("a != 999")
    with mock.patch.object(
        components, "_renamed", wraps=components._renamed
    ) as relabel_spy:
        labels = collect_sorted_rows(connected_components(chain))
    assert relabel_spy.call_count == 1
    assert labels == [(node, 0 if node < 1000 else 1000) for node in range(2001)]
