"""Test nearest-neighbour search against a brute-force NumPy reference."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from leanseason.llm import neighbours
from leanseason.llm.dimension_scan import DimensionScan, normalise_vectors
from leanseason.llm.queries import nearest_neighbours
from leanseason.llm.settings import read_corpus_table
from tests.compare import collect_rows, collect_sorted_rows
from tests.llm.corpus import table


def vectors(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def generate_points(kind: str) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.standard_normal((3000, 48))
    if kind == "clustered":
        points = 3 * rng.standard_normal((30, 48))[rng.integers(0, 30, 3000)] + points
    if kind == "uneven":
        points *= rng.lognormal(0, 0.5, (3000, 1))
        points[::3] = 2 * points[0]
    return points.astype(np.float32)


@pytest.mark.parametrize("kind", ["scattered", "clustered", "uneven"])
def test_recall_is_high_and_scores_are_exact(spark, monkeypatch, kind):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 700)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 80)
    points = generate_points(kind)
    vectors_df = vectors(spark, list(enumerate(points)))
    index = neighbours.build_index(vectors_df, sample_values=48 * 1000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    probes = neighbours.choose_probes(index, queries_df, 20, trials=50)
    result_df = neighbours.search(index, queries_df, 20, probes)
    actual, hits = collect_sorted_rows(result_df), 0
    assert index.bounds[-1] == 3000
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, 3000, 20) for rank in range(1, 21)
    ]
    for start in range(0, len(actual), 20):
        query_id = actual[start][0]
        scores = (points.astype(np.float64) * points[query_id]).cumsum(axis=1)[:, -1]
        scores[query_id] = -np.inf
        top_k = [(-score, vec_id) for _, _, vec_id, score in actual[start : start + 20]]
        assert top_k == sorted((-scores[vec_id], vec_id) for _, vec_id in top_k)
        hits += len(
            {vec_id for _, vec_id in top_k}
            & set(np.argsort(-scores, kind="stable")[:20])
        )
    assert hits / len(actual) >= 0.92
    assert neighbours.measure_recall(index, queries_df, result_df, 20) == pytest.approx(
        hits / len(actual)
    )
    assert kind != "clustered" or probes <= len(index.lists.centres) // 8


def test_exact_search_matches_brute_force_and_approximate_search_prunes_dimensions(
    spark, data_root
):
    embeddings_df = read_corpus_table(spark, str(data_root / "sf0.1"), "embeddings")
    ids, points = map(
        np.array, zip(*collect_sorted_rows(embeddings_df, "vec_id", "embedding"))
    )
    expected = []
    for query_id, point in zip(ids[ids % 20 == 0], points[ids % 20 == 0]):
        scores = np.where(
            ids == query_id, -np.inf, (points * point).cumsum(axis=1)[:, -1]
        )
        expected += [
            (query_id, rank + 1, ids[idx], scores[idx])
            for rank, idx in enumerate(np.argsort(-scores, kind="stable")[:20])
        ]
    assert (
        collect_sorted_rows(
            nearest_neighbours(spark, str(data_root / "sf0.1"), exact=True)
        )
        == expected
    )

    index = neighbours.build_index(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    pairs_compared, dimensions_read = accumulators = [
        spark.sparkContext.accumulator(0) for _ in range(2)
    ]
    actual = collect_rows(
        neighbours.search(
            index,
            queries_df,
            20,
            neighbours.choose_probes(index, queries_df, 20),
            effort=accumulators,
        )
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.92 * len(expected)
    assert 0 < dimensions_read.value < 0.8 * index.dimensions * pairs_compared.value


def test_inverted_list_count_is_not_limited_by_driver_sample_size(spark):
    index = neighbours.build_index(
        vectors(spark, list(enumerate(generate_points("scattered")))),
        sample_values=48 * 96,
    )
    assert (
        len(index.lists.cells) == 12
        and len(index.lists.centres) >= 40
        and index.bounds[-1] == 3000
    )


def test_oversized_vectors_are_fully_scored_without_affecting_index_dimensions(spark):
    rows = [
        (0, [1, 0] + [1] * 50_000),
        (1, [0, 0] + [1] * 60_000),
        (2, [3, 1]),
        (3, [-1, 1]),
        (20, [1, 1]),
    ]
    index = neighbours.build_index(vectors_df := vectors(spark, rows))
    actual = collect_sorted_rows(
        neighbours.search(index, vectors_df.filter("vec_id % 20 = 0"), 20, probes=1)
    )
    assert index.dimensions == 2
    assert [row[2:] for row in actual] == [
        (1, 50_000),
        (2, 3),
        (20, 1),
        (3, -1),
        (2, 4),
        (0, 1),
        (1, 0),
        (3, 0),
    ]


def test_shard_is_replicated_only_for_queries_routed_to_it(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 100)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 50)
    points = generate_points("clustered")
    index = neighbours.build_index(vectors(spark, list(enumerate(points))))
    queries_df = vectors(
        spark, [*((-n, points[0]) for n in range(1, 201)), (-201, -points[0])]
    )
    candidates_df, routed_queries_df = neighbours.assign_shards_and_blocks(
        index, neighbours.route_queries(index, queries_df, 20, probes=1)
    )
    queries_per_block = Counter(collect_rows(routed_queries_df, "shard", "block"))
    assert (
        set(collect_rows(candidates_df, "shard", "block")) == set(queries_per_block)
        and max(queries_per_block.values()) < 100
    )
    replica_counts = Counter(collect_rows(candidates_df, "vec_id"))
    assert (
        set(replica_counts.values()) == {1, 4} and len(replica_counts) < len(points) / 4
    )


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid_rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, -5]),
        (4, [-1, 0, 7]),
        (5, [2.0**100]),
        (6, [2.0**-100, 1]),
    ]
    valid_rows += [(3, [2, 5]), (0, [1, 9])]
    invalid_rows = [
        (20, None),
        (40, [0, -0.0]),
        (60, []),
        (7, [1, None]),
        (8, [math.nan, 1]),
        (9, [-math.inf]),
        (None, [9]),
    ]
    vectors_df = vectors(spark, valid_rows + invalid_rows)
    result_df = neighbours.search(
        neighbours.build_index(vectors_df),
        vectors_df.filter("vec_id % 20 = 0"),
        20,
        probes=1,
    )
    expected = [(5, 2.0**100), (2, 2.0), (3, 2.0), (3, 2.0), (6, 2.0**-100), (4, -1.0)]
    assert collect_sorted_rows(result_df) == [
        (0, rank + 1, *row) for rank, row in enumerate(expected)
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = vectors(spark, rows)
    index = neighbours.build_index(vectors_df)
    assert (
        collect_rows(
            neighbours.search(
                index, vectors_df, 20, neighbours.choose_probes(index, vectors_df, 20)
            )
        )
        == []
    )


def test_distant_candidates_are_pruned_before_last_block():
    rng = np.random.default_rng(2)
    scan = DimensionScan.plan(128, 16, significance=0.005, seed=0)
    query = normalise_vectors(rng.standard_normal((1, 128)))[0]
    near = query + 0.02 * rng.standard_normal((5, 128))
    far = rng.standard_normal((995, 128))
    candidates = normalise_vectors(np.vstack([near, far]))[0]
    _, candidate_indices, cosines, dimensions_read = scan.survivors(
        scan.blocks(query), scan.blocks(candidates), np.full((1, 1000), 0.9)
    )
    assert (
        candidate_indices.tolist() == [0, 1, 2, 3, 4]
        and dimensions_read < 5 * 128 + 995 * 17
    )
    assert cosines == pytest.approx(candidates[:5] @ query[0], abs=1e-6)


def test_pruning_error_rate_per_block_matches_significance_level():
    scan = DimensionScan.plan(64, 16, significance=0.02, seed=0)
    partial_squared_norms = (
        normalise_vectors(np.random.default_rng(3).standard_normal((100_000, 64)))[0]
        ** 2
    ).cumsum(axis=1)
    error_rates = [
        np.mean(partial_squared_norms[:, end - 1] > threshold)
        for end, threshold in zip(scan.block_ends[:-1], scan.share_limits)
    ]
    assert error_rates == pytest.approx([0.02] * 3, abs=0.002)
