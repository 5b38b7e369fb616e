"""Signature trees over sets, with dual-tree traversal inside a single task (Mamoulis, Cheung and Lian, 2003)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np


class Signature(NamedTuple):
    """A summary of all sets in a node's subtree."""

    bitmap: int  # Bitwise OR of the sets' token bits.
    hidden: int  # Maximum number of tokens lost to bit collisions within one set.
    smallest: int  # Minimum set size.
    largest: int  # Maximum number of tokens that one set can share.

    @classmethod
    def of_set(cls, bits: np.ndarray, size: int) -> Signature:
        """Build the signature of a set of ``size`` tokens whose potentially shared tokens map to ``bits``."""
        flags = np.zeros(int(bits.max()) + 1, bool)
        flags[bits] = True
        bitmap = int.from_bytes(np.packbits(flags, bitorder="little"), "little")
        return cls(bitmap, len(bits) - bitmap.bit_count(), size, len(bits))

    @classmethod
    def covering(cls, signatures: Iterable[Signature]) -> Signature:
        bitmaps, collision_counts, min_sizes, shared_counts = zip(*signatures)
        return cls(
            reduce(or_, bitmaps),
            max(collision_counts),
            min(min_sizes),
            max(shared_counts),
        )

    def most_overlap(self, other: Signature) -> int:
        """Return an upper bound on overlap between the nodes' sets. Exact for single sets with one bit per token."""
        bitmap_bound = (self.bitmap & other.bitmap).bit_count() + min(
            self.hidden, other.hidden
        )
        return min(bitmap_bound, self.largest, other.largest)

    def may_link(self, other: Signature, percent: int) -> bool:
        max_overlap = self.most_overlap(other)
        min_union = (
            max(self.smallest, max_overlap)
            + max(other.smallest, max_overlap)
            - max_overlap
        )
        return 100 * max_overlap >= percent * min_union


class Node(NamedTuple):
    """A binary tree node covering the set indices in ``[first, end)``. Each leaf holds a single set."""

    signature: Signature
    first: int
    end: int
    children: tuple[Node, ...]

    @classmethod
    def over(cls, signatures: Sequence[Signature], first: int, end: int) -> Node:
        if end - first == 1:
            return cls(signatures[first], first, end, ())
        middle = (first + end) // 2
        children = cls.over(signatures, first, middle), cls.over(
            signatures, middle, end
        )
        return cls(
            Signature.covering(child.signature for child in children),
            first,
            end,
            children,
        )


class ConnectedComponents:
    """Union-find over a few hundred sets. Sets with the same label start in the same component."""

    def __init__(self, labels: Sequence[int]):
        self._labels = labels
        self._merged_into = {label: label for label in labels}
        self._members = dict.fromkeys(labels, 0)
        for index, label in enumerate(labels):
            self._members[label] |= 1 << index

    def connect(self, left: int, right: int) -> None:
        root, child = sorted(
            (self._lowest(self._labels[left]), self._lowest(self._labels[right]))
        )
        self._merged_into[child] = root
        self._members[root] |= self._members[child]

    def include(self, left: Node, right: Node) -> bool:
        """Return whether all sets under both nodes are already in the same component."""
        member_mask = ((1 << left.end) - (1 << left.first)) | (
            (1 << right.end) - (1 << right.first)
        )
        return not member_mask & ~self._members[self._lowest(self._labels[left.first])]

    def merges(self) -> list[tuple[int, int]]:
        """Return ``(root, label)`` for each non-root label, where the root is the smallest label in its component."""
        return [
            (root, label)
            for label in self._members
            if (root := self._lowest(label)) != label
        ]

    def _lowest(self, label: int) -> int:
        while (parent := self._merged_into[label]) != label:
            self._merged_into[label] = self._merged_into[parent]
            label = parent
        return label


def find_candidate_pairs(
    left_root: Node,
    right_root: Node,
    percent: int,
    components: ConnectedComponents | None = None,
) -> Iterator[tuple[int, int]]:
    """Traverse two trees together, or one against itself, and yield the set pairs whose signatures allow a match.

    If ``components`` is given, each pair is merged into it and node pairs that are already fully connected are pruned.
    A cluster of near-duplicates then takes a number of steps linear in its size.
    """
    stack = [(left_root, right_root)]
    while stack:
        left, right = stack.pop()
        if (
            components
            and components.include(left, right)
            or not left.signature.may_link(right.signature, percent)
        ):
            continue
        if left is right:
            stack += (
                [left.children, *zip(left.children, left.children)]
                if left.children
                else []
            )
        elif left.end - left.first > right.end - right.first:
            stack += [(child, right) for child in left.children]
        elif right.children:
            stack += [(left, child) for child in right.children]
        else:
            if components:
                components.connect(left.first, right.first)
            yield left.first, right.first
