from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
import pytest

from leanseason.llm import mixing, queries
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import get_executed_plan, table, with_edge_case_rows, split_words


def create_source_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def compute_targets(sizes_df, **kwargs):
    return mixing.source_targets(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, (5, 2, 1)), **kwargs
    )


def test_excess_budget_is_redistributed_until_no_target_exceeds_its_cap(spark):
    # With sources sorted by code point (nulls last), the weights are 5, 2, 1, 5, 2 and 1.
    word_counts = {"": 10, "B": 60, "a": 500, "b": 0, "é": 230, None: 200}
    sizes_df = mixing.document_sizes(
        create_source_df(
            spark, [(1, "w " * count, source) for source, count in word_counts.items()]
        )
    )
    expected = {"": 30.0, "B": 180.0, "a": 197.5, "b": 0.0, "é": 395.0, None: 197.5}
    assert_same_rows(
        collect_rows(compute_targets(sizes_df)),
        [(source, word_counts[source], expected[source]) for source in word_counts],
    )
    edge_case_weights = [("a", 1.0), ("B", None), ("é", -1.0), ("absent", 4.0)]
    weights_df = table(
        spark, edge_case_weights, source=pa.string(), weight=pa.float64()
    )
    capped_df = mixing.source_targets(sizes_df, weights_df, budget=10)
    assert dict(collect_rows(capped_df, "source", "target")) == dict.fromkeys(
        word_counts, 0.0
    ) | {"a": 1500.0}


def test_sampled_source_size_is_within_half_a_document_of_target(spark):
    rng = random.Random(1)
    text_rows = with_edge_case_rows("w " * rng.randint(1, 400) for _ in range(900))
    sources = ["hot"] * 4 + ["a", "b", "c", None]
    rows = [
        (doc_id, text, rng.choice(sources) if len(text or "") < 9999 else "long")
        for doc_id, text in text_rows
    ]
    input_df = create_source_df(spark, rows + [(5000, None, "silent")])
    sizes_df = mixing.document_sizes(input_df)
    targets_df = compute_targets(sizes_df)
    sampled_df = mixing.sample_copy_counts(sizes_df, targets_df, fan_in=8)
    result = collect_rows(
        sampled_df, "doc_id", "source", "size", "source_size", "target", "copies"
    )
    expected_sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    ]
    assert_same_rows(
        [row[:3] for row in result], [*expected_sizes, (5000, "silent", 0)]
    )
    for source, source_size, target in {(row[1], row[3], row[4]) for row in result}:
        source_docs = [(row[2], row[5]) for row in result if row[1] == source]
        assert (
            abs(sum(size * copies for size, copies in source_docs) - target)
            <= max(source_docs)[0] / 2
        )
        for size, copies in source_docs:
            assert copies in (
                (math.floor(target / source_size), math.ceil(target / source_size))
                if size
                else (0,)
            )
    assert max(row[5] for row in result) <= 3

    assert_same_rows(
        collect_rows(
            mixing.sample_copy_counts(sizes_df.repartition(5), targets_df, fan_in=8)
        ),
        collect_rows(sampled_df),
    )
    mixed_df = mixing.repeat_documents(input_df, sampled_df)
    expected_counts = Counter()
    for doc_id, source, *_, copies in result:
        expected_counts[doc_id, source] += copies
    assert (
        mixed_df.dtypes == input_df.dtypes
        and Counter(collect_rows(mixed_df, "doc_id", "source")) == expected_counts
    )
    assert get_executed_plan(mixed_df).count("Exchange") == 2


def test_copy_counts_are_rounded_per_row_for_null_or_duplicate_ids(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 50)
    rows = [(None, f"{n} {'w ' * 9}", "a") for n in range(301)] + [
        (7, "w " * 10, "b")
    ] * 300
    input_df = create_source_df(
        spark, rows + [(n % 3, f"{n % 20} {'w ' * 9}", None) for n in range(300)]
    )
    sizes_df = mixing.document_sizes(input_df)
    sampled_df = mixing.sample_copy_counts(sizes_df, compute_targets(sizes_df))
    result = collect_rows(sampled_df, "source", "copies")
    mixed_rows = collect_rows(mixing.repeat_documents(input_df, sampled_df), "source")
    assert len(result) == 901
    for source, weight, expected_copies in (
        ("a", 5, {1, 2}),
        ("b", 2, {0, 1}),
        (None, 1, {0, 1}),
    ):
        copies = [count for row_source, count in result if row_source == source]
        assert (
            set(copies) == expected_copies
            and abs(sum(copies) - 901 * weight / 8) <= 0.5
        )
        assert mixed_rows.count((source,)) == sum(copies)


def test_source_mix_query_matches_reference_targets(spark, data_root):
    rows = collect_rows(
        spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")),
        "doc_id",
        "text",
        "source",
    )
    sizes = {doc_id: len(split_words(text)) for doc_id, text, _ in rows}
    word_counts = Counter()
    for doc_id, _, source in rows:
        word_counts[source] += sizes[doc_id]
    weights, targets = (
        dict(
            zip(
                sorted(word_counts, key=lambda source: (source is None, source)),
                cycle((5, 2, 1)),
            )
        ),
        {},
    )
    while weights:
        budget_per_weight = Fraction(
            word_counts.total() - sum(targets.values()), sum(weights.values())
        )
        capped_targets = {
            source: 3 * word_counts[source]
            for source in weights
            if budget_per_weight * weights[source] > 3 * word_counts[source]
        }
        targets |= capped_targets or {
            source: budget_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    result = collect_rows(queries.source_mix(spark, str(data_root / "sf0.01")))
    assert_same_rows(
        [row[:4] for row in result],
        [
            (doc_id, sizes[doc_id], word_counts[source], float(targets[source]))
            for doc_id, _, source in rows
        ],
    )
    for source, target in targets.items():
        source_docs = [(row[1], row[4]) for row in result if row[5] == source]
        assert (
            abs(sum(sampled_size for _, sampled_size in source_docs) - target)
            <= max(source_docs)[0] / 2
        )
        assert all(
            sampled_size in (0, size, 2 * size, 3 * size)
            for size, sampled_size in source_docs
        )


def test_pivotal_sampling_preserves_total_size_and_expected_values():
    rng = np.random.default_rng(2)
    fractions = np.array([0.9, 0.1, 0.5, 0.5, 0.0, 0.37, 0.0])
    sizes = np.array([100, 70, 30, 30, 9, 2, 0])
    outcomes = np.array(
        [mixing.pivot(fractions, sizes, rng.random(7)) for _ in range(20_000)]
    )
    assert np.allclose(outcomes @ sizes, fractions @ sizes)
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(fractions, abs=0.012)


def test_empty_input_produces_empty_mix(spark):
    sizes_df = mixing.document_sizes(create_source_df(spark, []))
    assert (
        collect_rows(
            mixing.repeat_documents(
                create_source_df(spark, []),
                mixing.sample_copy_counts(sizes_df, compute_targets(sizes_df)),
            )
        )
        == []
    )
