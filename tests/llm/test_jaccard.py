"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from leanseason.llm import jaccard
from leanseason.llm import shingles as shingling
from leanseason.llm.shingles import Similarity
from leanseason.llm.signature_tree import (
    ConnectedComponents,
    Node,
    Signature,
    find_candidate_pairs,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    ascii_lower,
    documents,
    apply_random_edits,
    generate_text,
    with_edge_case_rows,
    split_words,
)
from tests.metrics import collect_plan_metric


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(
    sets: list[frozenset], threshold_pct: int
) -> list[tuple[int, int]]:
    pairs = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b)
        for a, b, n in pairs
        if n and 100 * n >= threshold_pct * (len(sets[a]) + len(sets[b]) - n)
    ]


def components(rows: list[tuple], similarity: Similarity) -> list[tuple]:
    sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for a, b in find_similar_pairs(sets, similarity.percent):
        for member in (merged := groups[a] | groups[b]):
            groups[member] = merged
    min_ids = (
        min((rows[n][0] for n in group if rows[n][0] is not None), default=None)
        for group in groups
    )
    return [
        (doc_id, len(shingle_set), min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, sets, min_ids)
    ]


def build_borderline_corpus() -> list[tuple]:
    """Build clustered and chained near-duplicates straddling the threshold, duplicates, and texts sharing a passage."""
    rng = random.Random(1)
    base = generate_text(rng, 90)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 70)]
    for _ in range(14):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = (
        [apply_random_edits(rng, base, rng.choice((1, 1, 2, 2, 3))) for _ in range(70)]
        + chain
        + [base.upper()] * 30
    )
    texts += [
        f"{passage} {generate_text(rng, rng.randint(1, 14))}" for _ in range(30)
    ] + [generate_text(rng, 30) for _ in range(20)]
    long_text = generate_text(rng, 8000)
    texts = rng.sample(texts, len(texts)) + [
        long_text,
        apply_random_edits(rng, long_text, 90),
        long_text[:20_000],
    ]
    return [*with_edge_case_rows(texts), (None, base)]


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SETS", 4)
    monkeypatch.setattr(jaccard, "FAN_OUT", 4)
    monkeypatch.setattr(jaccard, "NODE_BITS", 512)


def test_components_match_brute_force_when_groups_span_many_tiles(spark, small_tiles):
    rows = build_borderline_corpus()
    similarity = Similarity(4, 85)
    with mock.patch.object(
        jaccard, "_promising_children", wraps=jaccard._promising_children
    ) as step_spy:
        actual = collect_rows(
            jaccard.jaccard_components(documents(spark, rows), similarity)
        )
    assert_same_rows(actual, components(rows, similarity))
    assert step_spy.call_count > 1


def test_join_returns_all_similar_pairs_of_distinct_texts(spark, small_tiles):
    rows = [row for row in build_borderline_corpus() if row[0] is not None][:-1]
    min_id_by_text = {
        text or "": doc_id for doc_id, text in sorted(rows, key=lambda row: -row[0])
    }
    ids = list(min_id_by_text.values())
    sets = [shingles(text, 5) for text in min_id_by_text]
    expected = [
        (*sorted((ids[a], ids[b])), len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in find_similar_pairs(sets, 80)
    ]
    members_df, pairs_df = jaccard.jaccard_join(documents(spark, rows))
    assert len(expected) > 100
    assert_same_rows(collect_rows(pairs_df), expected)
    assert_same_rows(
        collect_rows(members_df),
        [
            (n, len(shingles(t, 5)), min_id_by_text[t] if split_words(t) else n)
            for n, t in rows
        ],
    )


def test_templated_texts_are_compared_once_across_shared_groups(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SETS", 16)
    rng = random.Random(5)
    similarity = Similarity(1, 90)
    template = " ".join(f"t{n}" for n in range(40))
    rows = [
        (n, " ".join([template, *(f"s{slot}{rng.choice('ab')}" for slot in range(24))]))
        for n in range(320)
    ]
    tile_pairs = []
    original_step = jaccard._promising_children

    def record_step(*args):
        tile_pairs.append(original_step(*args))
        return tile_pairs[-1]

    monkeypatch.setattr(jaccard, "_promising_children", record_step)
    actual = collect_rows(
        jaccard.jaccard_components(documents(spark, rows), similarity)
    )
    assert_same_rows(actual, components(rows, similarity))
    assert 0 < tile_pairs[-1].count() <= 20 * 21 // 2


@pytest.mark.parametrize("most_receivers", [2, 3])
def test_multi_hop_counting_matches_single_hop_with_bounded_fan_out(
    spark, monkeypatch, most_receivers
):
    input_df = documents(spark, build_borderline_corpus())
    hop_spy = mock.Mock(wraps=shingling._answers)
    single_hop_rows = collect_rows(
        shingling.build_reduced_sets(input_df, 0, Similarity())
    )
    monkeypatch.setattr(shingling, "MOST_RECEIVERS", most_receivers)
    monkeypatch.setattr(shingling, "_answers", hop_spy)
    assert_same_rows(
        collect_rows(shingling.build_reduced_sets(input_df, 0, Similarity())),
        single_hop_rows,
    )
    assert hop_spy.call_count > 1
    for hop in hop_spy.call_args_list:
        for endpoints in zip(*collect_rows(hop.args[0], "sender", "receiver")):
            assert max(Counter(endpoints).values()) <= most_receivers


def test_join_returns_no_rows_for_empty_input(spark):
    assert [collect_rows(df) for df in jaccard.jaccard_join(documents(spark, []))] == [
        [],
        [],
    ]


def test_dedup_keeps_one_row_per_component_with_inclusive_threshold(spark):
    words = [f"w{n}" for n in range(24)]
    full_text, at_threshold, reversed_text, below_threshold = map(
        " ".join, (words, words[:20], words[::-1], words[:4:-1])
    )
    rows = [(7, full_text), (3, at_threshold), (3, at_threshold), (None, full_text)]
    rows += [(4, reversed_text), (5, below_threshold), (8, ""), (9, None)]
    input_df = documents(spark, rows + [(None, "alone"), (7, "same id")])
    deduped_df = jaccard.drop_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert_same_rows(
        collect_rows(deduped_df, "doc_id", "text"),
        [(3, at_threshold), *rows[4:], (None, "alone"), (7, "same id")],
    )


def test_dedup_shuffles_only_candidate_duplicates(spark):
    rng = random.Random(5)
    rows = [(doc_id, generate_text(rng, 20)) for doc_id in range(500)]
    deduped_df = jaccard.drop_near_duplicates(
        documents(spark, [*rows, (500, rows[0][1]), rows[1]])
    )
    assert collect_plan_metric(deduped_df, "Exchange", "shuffleRecordsWritten") < 20
    assert_same_rows(collect_rows(deduped_df, "doc_id", "text"), rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_has_no_similar_pairs(spark, rows):
    assert_same_rows(
        collect_rows(jaccard.jaccard_components(documents(spark, rows))),
        [(n, 0, n) for n, _ in rows],
    )


def test_hashed_signatures_have_no_false_negatives():
    rng = np.random.default_rng(2)
    sets = [rng.choice(60, rng.integers(35, 55), replace=False) for _ in range(40)]
    expected = set(
        find_similar_pairs([frozenset(tokens.tolist()) for tokens in sets], 75)
    )
    for bits in (7, 32, 60):
        tree = Node.over(
            [Signature.of_set(tokens % bits, len(tokens)) for tokens in sets],
            0,
            len(sets),
        )
        candidates = set(find_candidate_pairs(tree, tree, 75))
        assert candidates >= expected and (bits < 60 or candidates == expected)


@pytest.mark.parametrize("step", [0, 100])
def test_traversal_is_linear_for_near_duplicates_and_disjoint_sets(step):
    sets = [np.append(np.arange(50) + n * step, 99_000 + n) for n in range(256)]
    tree = Node.over([Signature.of_set(tokens, 51) for tokens in sets], 0, 256)
    known_components = ConnectedComponents(range(256))
    with mock.patch.object(
        Signature, "may_link", autospec=True, side_effect=Signature.may_link
    ) as comparison_spy:
        candidates = list(find_candidate_pairs(tree, tree, 80, known_components))
    assert len(candidates) == len(known_components.merges()) == (0 if step else 255)
    assert comparison_spy.call_count < 8 * 256
