from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from leanseason.llm import divergence, quadtree
from leanseason.llm.quadtree import Quadtree
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    ascii_lower,
    get_executed_plan,
    generate_text,
    table,
    with_edge_case_rows,
)


def create_grouped_df(spark, rows):
    return table(spark, rows, text=pa.string(), lang=pa.string(), source=pa.string())


def brute_force(rows: list[tuple], top: int) -> tuple[list[tuple], list[tuple]]:
    tokenize = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+").findall
    docs = [
        (tokenize(ascii_lower(text)), lang or "", source or "")
        for text, lang, source in rows
    ]
    pairs, top_terms = [], []

    def rank_descending(scores):
        return [
            (*entry, rank)
            for rank, entry in enumerate(
                sorted(scores.items(), key=lambda e: (-e[1], e[0])), 1
            )
        ]

    def compute_smoothed_shares(counts, vocab):
        total = sum(counts[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

    for lang in {lang for _, lang, _ in docs}:
        lang_docs = [
            (terms, source) for terms, doc_lang, source in docs if doc_lang == lang
        ]
        vocab = [
            term
            for term, doc_freq in Counter(
                t for terms, _ in lang_docs for t in set(terms)
            ).items()
            if doc_freq >= 3
        ]
        counts = {
            name: Counter(
                t for terms, source in lang_docs if source == name for t in terms
            )
            for _, name in lang_docs
        }
        p, q = {
            name: compute_smoothed_shares(counts[name], vocab) for name in counts
        }, compute_smoothed_shares(sum(counts.values(), Counter()), vocab)
        for name, shares in p.items():
            other_sources = set(p) - {name}
            divergences = {
                other: sum((shares[t] - p[other][t]) ** 2 // p[other][t] for t in vocab)
                for other in other_sources
            }
            term_scores = {
                t: (shares[t] - q[t]) ** 2 // q[t]
                for t in vocab
                if counts[name][t] and shares[t] > q[t]
            }
            pairs += [(lang, name, *entry) for entry in rank_descending(divergences)]
            top_terms += [
                (lang, name, *entry) for entry in rank_descending(term_scores)[:top]
            ]
    return pairs, top_terms


@pytest.mark.parametrize("tile", [{}, {"band_groups": 3, "strip_terms": 100}])
def test_audit_matches_brute_force_regardless_of_tile_size(spark, tile):
    rng = random.Random(1)
    sources = ["hot"] * 5 + ["a", "B", "é", "😀", "￮", "", None]
    texts = with_edge_case_rows(
        generate_text(rng, rng.randint(1, 60)).title() for _ in range(300)
    )
    rows = [
        (text, rng.choice(["en", "en", "", None]), rng.choice(sources))
        for _, text in texts + texts[300:] * 2
    ]
    rows += [
        ("12 34", "en", "mute"),
        ("once", "no terms", "a"),
        (None, "no terms", "b"),
        *[("a b", "alone", "a")] * 3,
    ]
    matrix, (expected_pairs, expected_terms) = divergence.count_terms(
        create_grouped_df(spark, rows)
    ), brute_force(rows, top=7)
    assert ("no terms", "a", "b", 0, 1) in expected_pairs
    assert_same_rows(
        collect_rows(divergence.source_divergences(matrix, **tile)), expected_pairs
    )
    top_terms_df = divergence.top_distinctive_terms(matrix, top=7)
    assert_same_rows(collect_rows(top_terms_df), expected_terms)
    assert "7, Partial" in get_executed_plan(top_terms_df)


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_fewer_than_two_groups_return_empty_results(spark, rows):
    matrix = divergence.count_terms(create_grouped_df(spark, rows))
    assert (
        collect_rows(divergence.source_divergences(matrix))
        == collect_rows(divergence.top_distinctive_terms(matrix))
        == []
    )


def test_shares_stay_exact_for_trillions_of_occurrences(spark):
    count = 7 * 10**12 - 1
    total = 21 * 10**12 - 4
    num_terms = 5
    counts_df = spark.sql(
        f"SELECT {count} AS count, {total} AS total, {num_terms}L AS terms"
    )
    assert counts_df.select(divergence._share("count", "total")).first()[
        0
    ] == 1 + 10**9 * (count + 1) // (total + num_terms)


@pytest.mark.parametrize("density", [0, 0.01, 0.3, 1])
def test_quadtree_join_on_column_matches_brute_force(monkeypatch, density):
    monkeypatch.setattr(quadtree, "STEP_PAIRS", 50)
    rng = np.random.default_rng(1)
    matrices = [
        np.nonzero(rng.random(shape) < density) for shape in ((5, 300), (9, 300))
    ]
    left, right = (
        Quadtree.of(rows, columns, columns, side=300) for rows, columns in matrices
    )
    matched_pairs = [
        pair
        for left_idx, right_idx in left.meetings(right)
        for pair in zip(
            left.rows[left_idx],
            left.values[left_idx],
            right.rows[right_idx],
            right.values[right_idx],
        )
    ]
    left_cells, right_cells = (
        list(zip(*map(np.ndarray.tolist, matrix))) for matrix in matrices
    )
    assert sorted(matched_pairs) == [
        (*a, *b) for a in left_cells for b in right_cells if a[1] == b[1]
    ]


def test_all_zero_quadrant_has_no_node():
    origin = np.zeros(1, int)
    assert [
        len(level) for level in Quadtree.of(origin, origin, origin, side=1 << 20).levels
    ] == [1] * 20
