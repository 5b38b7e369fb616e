from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from leanseason.llm import packing
from leanseason.llm.packing_plan import plan_patterns, solve_repeats
from leanseason.llm.settings import PACKING_VOCABULARY
from leanseason.llm.tokenizing import Vocabulary, tokenizer_file
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, generate_text, with_edge_case_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(tokenizer_file(PACKING_VOCABULARY), 2)


def build_and_check_plan(histogram: np.ndarray):
    patterns = plan_patterns(histogram)
    packed_counts = np.zeros_like(histogram)
    for pattern in patterns:
        np.add.at(packed_counts, list(pattern.lengths), pattern.repeats)
        assert pattern.repeats > 0 and sum(pattern.lengths) < len(histogram)
    assert np.array_equal(packed_counts, histogram)
    return patterns


def test_nonnegative_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(1)
    combinations = np.array(
        [
            (a, b, 24 - a - b)
            for a in range(25)
            for b in range(a + 1)
            if 0 <= 24 - a - b <= b
        ]
    )
    matrix = np.array([np.bincount(row, minlength=25) for row in combinations]).T
    weights = np.arange(25) / 24
    for _ in range(30):
        demand = rng.integers(0, 1000, 25) * (rng.random(25) < 0.6)
        repeats = solve_repeats(combinations, demand, weights)
        gradient = matrix.T @ (weights**2 * (matrix @ repeats - demand))
        assert (
            repeats.min() >= 0
            and gradient.min() > -1e-5
            and np.abs(gradient[repeats > 0]).max() < 1e-5
        )


@pytest.mark.parametrize("scale", [1, 10**7])
def test_plan_has_high_packing_efficiency_and_bounded_pattern_count(scale):
    lengths = np.random.default_rng(2).lognormal(6.5, 1, 30_000).astype(int) % 4096 + 1
    patterns = build_and_check_plan(np.bincount(lengths, minlength=4097) * scale)
    num_sequences = sum(pattern.repeats for pattern in patterns)
    assert (
        lengths.sum() * scale >= 0.995 * 4096 * num_sequences
        and len(patterns) < 3 * 4096
    )
    assert (
        sum(pattern.repeats for pattern in patterns if pattern.solved)
        > 0.7 * num_sequences
    )


@pytest.mark.parametrize("window", [1, 2, 7, 100, 300])
def test_plan_covers_length_histogram_exactly(window):
    rng = np.random.default_rng(window)
    for density in (0, 0.02, 0.3, 1):
        build_and_check_plan(
            np.append(0, rng.integers(1, 50, window) * (rng.random(window) < density))
        )


def brute_force_min_sequences(
    lengths: list[int], window: int, bin_loads: tuple[int, ...] = ()
) -> int:
    """Return the minimum sequence count by trying each piece in every sequence it fits and in a new one."""
    if not lengths:
        return len(bin_loads)
    length, *remaining = lengths
    placements = [
        (*bin_loads[:i], load + length, *bin_loads[i + 1 :])
        for i, load in enumerate(bin_loads)
        if load + length <= window
    ]
    return min(
        brute_force_min_sequences(remaining, window, placement)
        for placement in [*placements, (*bin_loads, length)]
    )


def test_small_plan_is_within_one_sequence_of_optimal():
    rng = random.Random(4)
    for _ in range(60):
        lengths = rng.choices(range(1, 17), k=9)
        num_sequences = sum(
            pattern.repeats
            for pattern in build_and_check_plan(np.bincount(lengths, minlength=17))
        )
        assert 0 <= num_sequences - brute_force_min_sequences(lengths, 16) <= 1


def test_every_token_is_packed_into_exactly_one_sequence(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(packing, "SMALLEST_SHARE", 20)
    rng = random.Random(3)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    texts = [generate_text(rng, rng.randint(1, 70)) for _ in range(300)]
    rows = with_edge_case_rows([*texts, *["same"] * 150, "a " * 63, "a " * 64])
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, piece in enumerate(np.split(ids, range(64, len(ids), 64))):
            expected.append(
                (doc_id, 64 * piece_index, len(piece), len(ids), piece.tobytes())
            )
    packed_df = packing.pack_documents(documents(spark, rows), vocabulary, window=64)
    pieces = collect_rows(packed_df)
    sequences = defaultdict(bytes)
    assert_same_rows([piece[:5] for piece in pieces], expected)
    for *_, ids, sequence_id, offset in sorted(pieces, key=lambda piece: piece[5:]):
        assert 4 * offset == len(sequences[sequence_id])
        sequences[sequence_id] += ids
    length_counts = Counter(len(ids) // 4 for ids in sequences.values())
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(length_counts) == 64
        and length_counts[64] >= 0.95 * len(sequences)
    )
    assert_same_rows(
        collect_rows(
            packing.pack_documents(documents(spark, rows[::-1]), vocabulary, window=64)
        ),
        pieces,
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def serialise_ids(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    pieces = [
        (0, 2, None, 1, serialise_ids(7)),
        (0, 0, 5, 2, serialise_ids(8, 9)),
        (1, 0, 6, 4, serialise_ids(1, 2, 3, 4)),
    ]
    pieces_df = spark.createDataFrame(
        pieces, "sequence_id long, offset long, doc_id long, length long, ids binary"
    )
    expected = [
        (0, (5, None), (2, 1), 3, serialise_ids(8, 9, 7, 300, 300, 300)),
        (1, (6,), (4,), 4, serialise_ids(1, 2, 3, 4)),
    ]
    assert_same_rows(
        collect_rows(packing.assemble_sequences(pieces_df, window=6, pad_id=300)),
        expected,
    )


def test_empty_input_produces_no_pieces_or_sequences(spark, vocabulary):
    pieces_df = packing.pack_documents(documents(spark, []), vocabulary)
    assert (
        collect_rows(pieces_df)
        == collect_rows(packing.assemble_sequences(pieces_df, window=4096, pad_id=0))
        == []
    )
