"""A sparse matrix stored as a k^2-tree with k = 2 (Brisaboa, Ladra and Navarro, 2009)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from leanseason.llm.buffers import run_offsets

# Maximum number of node pairs expanded in one step of a dual-tree traversal.
STEP_PAIRS = 1 << 15


@dataclass(frozen=True)
class Quadtree:
    """A quadtree stored level by level, with a 2 x 2 bitmap per node marking its non-empty quadrants.

    Only non-empty quadrants have a child on the next level, indexed by the number of preceding set bits. The set bits
    of the last level are the non-zero cells, and ``rows`` and ``values`` are stored in the same order.
    """

    levels: tuple[np.ndarray, ...]
    rows: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, side: int
    ) -> Quadtree:
        """Build a tree from distinct cells of a square matrix with at least ``side`` rows and columns."""
        height = max(side - 1, 1).bit_length()
        morton_codes = np.zeros(len(rows), np.int64)
        rows = rows.astype(np.int64)
        columns = columns.astype(np.int64)
        for bit in reversed(range(height)):
            morton_codes = (
                morton_codes << 2 | (rows >> bit & 1) << 1 | columns >> bit & 1
            )
        order = np.argsort(morton_codes)
        morton_codes, levels = morton_codes[order], []
        for _ in range(height):
            sibling_offsets = run_offsets(morton_codes >> 2)
            bits = np.zeros((len(sibling_offsets) - 1, 4), bool)
            bits[
                np.repeat(np.arange(len(bits)), np.diff(sibling_offsets)),
                morton_codes & 3,
            ] = True
            levels.insert(0, bits.reshape(-1, 2, 2))
            morton_codes = morton_codes[sibling_offsets[:-1]] >> 2
        return cls(tuple(levels), rows[order], values[order])

    def meetings(self, other: Quadtree) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Join two trees of equal height on column, yielding the indices of all matching cell pairs in batches.

        Both trees are traversed together through quadrants that cover the same columns. A pair is pruned if either
        quadrant is empty.
        """
        left_ranks = self._ranks()
        right_ranks = other._ranks()
        root = np.zeros(1, np.int32)
        stack = [(0, root, root)] if len(self.rows) and len(other.rows) else []
        while stack:
            depth, left, right = stack.pop()
            if depth == len(self.levels):
                yield left, right
                continue
            # Axes: node pair, left row half, right row half, column half.
            both_nonempty = (
                self.levels[depth][left][:, :, None, :]
                & other.levels[depth][right][:, None, :, :]
            )
            matches = np.flatnonzero(both_nonempty)
            pair, column_half = matches >> 3, matches & 1
            left = left_ranks[depth][left[pair] * 4 + (matches >> 1 & 2) + column_half]
            right = right_ranks[depth][right[pair] * 4 + (matches & 2) + column_half]
            for start in range(0, len(left), STEP_PAIRS):
                stack.append(
                    (
                        depth + 1,
                        left[start : start + STEP_PAIRS],
                        right[start : start + STEP_PAIRS],
                    )
                )

    def _ranks(self) -> list[np.ndarray]:
        return [np.cumsum(bits, dtype=np.int32) - 1 for bits in self.levels]
