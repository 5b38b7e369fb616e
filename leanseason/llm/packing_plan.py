"""Plan sequence packing from a histogram of chunk lengths (Krell et al., "Efficient sequence packing", 2021).

Runtime depends on the window size, not on the number of chunks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """The chunk lengths used by each of ``repeats`` sequences. ``solved`` is False for greedily packed patterns."""

    lengths: tuple[int, ...]
    repeats: int
    solved: bool


def plan_patterns(
    histogram: np.ndarray, max_depth: int = 3, n_bins: int = 256
) -> list[PackingPattern]:
    """Return patterns that use exactly ``histogram[n]`` chunks of each length n. The last index is the window size.

    Lengths are rounded up into at most ``n_bins`` bins. All combinations of up to ``max_depth`` bins that fill the
    window are enumerated, and non-negative least squares gives a repeat count for each. The rounded counts are
    allocated from the actual lengths while chunks remain, and the remainder is packed greedily with no depth limit.
    """
    available = np.array(histogram, np.int64)
    window = len(histogram) - 1
    n_bins = min(n_bins, window)
    length_to_bin = -(-np.arange(window + 1) * n_bins // window)
    combinations = np.array(list(_combinations(n_bins, max_depth, n_bins)))
    # Penalise each surplus or missing chunk in proportion to its length.
    repeats = solve_repeats(
        combinations,
        np.bincount(length_to_bin, available),
        weights=np.arange(n_bins + 1) / n_bins,
    )
    patterns = []
    for index in np.argsort(-repeats, kind="stable")[
        : np.count_nonzero(repeats >= 0.5)
    ]:
        slot_candidates = [
            np.flatnonzero(length_to_bin == size)[::-1]
            for size in combinations[index]
            if size
        ]
        patterns += _allocate_patterns(
            slot_candidates, int(repeats[index] + 0.5), available
        )
    while available.any():
        lengths = _fill_window(available)
        patterns.append(
            PackingPattern(
                lengths,
                _consume_pieces(available, lengths, int(available.max())),
                solved=False,
            )
        )
    return patterns


def _combinations(
    total: int, n_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield descending tuples of ``n_parts`` integers up to ``max_value`` that sum to ``total``. 0 is an empty slot."""
    if n_parts == 0:
        yield ()
        return
    for first in range(-(-total // n_parts), min(total, max_value) + 1):
        for rest in _combinations(total - first, n_parts - 1, first):
            yield first, *rest


def solve_repeats(
    combinations: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Find x >= 0 minimising ``|weights * (A x - counts)|``, where column j of A counts the bins in combination j.

    Uses the Lawson-Hanson active-set method, which selects at most one combination per bin, so few repeats are lost
    to rounding. Only the selected columns of A are materialised.
    """
    target = weights * counts
    tolerance = 1e-9 * target.max()
    support = np.empty(0, np.int64)
    x = np.empty(0)
    columns = np.empty((0, len(counts)))
    for _ in range(5 * len(counts)):
        gains = (weights * (target - x @ columns))[combinations].sum(axis=1)
        gains[support] = 0
        if gains.max() <= tolerance:
            break
        support = np.append(support, gains.argmax())
        x = np.append(x, 0.0)
        columns = np.vstack(
            [
                columns,
                weights * np.bincount(combinations[support[-1]], minlength=len(counts)),
            ]
        )
        while np.any(
            (unconstrained := np.linalg.solve(columns @ columns.T, columns @ target))
            < 0
        ):
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = x[negative] / (x[negative] - unconstrained[negative])
            mask = np.arange(len(support)) != negative[step_sizes.argmin()]
            support = support[mask]
            x = (x + step_sizes.min() * (unconstrained - x))[mask]
            columns = columns[mask]
        x = unconstrained
    repeats = np.zeros(len(combinations))
    repeats[support] = x
    return repeats


def _allocate_patterns(
    slot_candidates: list[np.ndarray], quota: int, available: np.ndarray
) -> Iterator[PackingPattern]:
    """Yield patterns for up to ``quota`` sequences, filling each slot with its first available candidate length."""
    while quota:
        lengths: tuple[int, ...] = ()
        for candidates in slot_candidates:
            length = next(
                (
                    int(length)
                    for length in candidates
                    if available[length] > lengths.count(length)
                ),
                None,
            )
            if length is None:
                return
            lengths += (length,)
        repeats = _consume_pieces(available, lengths, quota)
        quota -= repeats
        yield PackingPattern(lengths, repeats, solved=True)


def _fill_window(available: np.ndarray) -> tuple[int, ...]:
    """Greedily add the longest chunk that fits, preferring one that fills the window alone or with one more chunk."""
    remaining = available.copy()
    capacity = len(available) - 1
    lengths = []
    remaining[0] = 1
    while (candidates := np.flatnonzero(remaining[: capacity + 1])[1:]).size:
        exact_fits = candidates[
            remaining[capacity - candidates] > (2 * candidates == capacity)
        ]
        length = int((exact_fits if exact_fits.size else candidates)[-1])
        lengths.append(length)
        remaining[length] -= 1
        capacity -= length
    return tuple(lengths)


def _consume_pieces(
    available: np.ndarray, lengths: tuple[int, ...], max_repeats: int
) -> int:
    """Subtract a pattern's chunks from ``available`` up to ``max_repeats`` times and return the repeat count."""
    length_counts = Counter(lengths)
    repeats = min(
        max_repeats,
        *(int(available[length]) // count for length, count in length_counts.items()),
    )
    for length, count in length_counts.items():
        available[length] -= repeats * count
    return repeats
