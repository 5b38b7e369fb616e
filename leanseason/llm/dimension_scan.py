"""Vector scan that reads one block of dimensions at a time and prunes candidates early.

After a random rotation, the fraction of a squared distance contributed by the first d of D dimensions follows a
Beta(d/2, (D - d)/2) distribution, regardless of the data. A partial distance therefore gives a hypothesis test of
whether a candidate is within the distance threshold (Gao and Long, "ADSampling", 2023). Vectors are stored in column
blocks, so each test reads only the dimensions it needs (Kuffo, Krippner and Boncz, "PDX", 2025).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Upper bound on the rounding error of cosine similarities computed from rotated float32 vectors.
ROUNDING_TOLERANCE = 2e-5


def normalise_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised vectors and their original norms. Zero vectors stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    norms = np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
    return scaled / norms, (max_abs * norms)[:, 0]


class ScanResult(NamedTuple):
    """Query index, candidate index and cosine of each unpruned pair, plus the total dimensions read for all pairs."""

    rows: np.ndarray
    columns: np.ndarray
    cosines: np.ndarray
    dimensions_read: int


@dataclass(frozen=True)
class DimensionScan:
    """A rotation, block end offsets, and upper quantiles of the fraction of squared distance seen after each block."""

    rotation: np.ndarray
    block_ends: tuple[int, ...]
    share_limits: tuple[float, ...]

    @classmethod
    def plan(
        cls, dimensions: int, block_dimensions: int, significance: float, seed: int
    ) -> DimensionScan:
        """Plan a scan whose tests each wrongly prune a candidate with probability at most ``significance`` (never if 0)."""
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((dimensions, dimensions))
        )
        ends = range(block_dimensions, dimensions, block_dimensions)
        limits = (
            _beta_quantile(end, dimensions, 1 - significance) if significance else 1.0
            for end in ends
        )
        return cls(rotation, (*ends, dimensions), (*limits, 1.0))

    def blocks(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Rotate unit vectors and split them into column blocks."""
        rotated = (unit_vectors @ self.rotation).astype(np.float32)
        return [
            np.ascontiguousarray(block)
            for block in np.split(rotated, self.block_ends[:-1], axis=1)
        ]

    def survivors(
        self,
        queries: list[np.ndarray],
        candidates: list[np.ndarray],
        min_cosines: np.ndarray,
    ) -> ScanResult:
        """Return the query-candidate pairs that are not pruned for falling below their ``min_cosines`` threshold.

        Only the first block is read for all pairs. Later blocks are read only for the remaining pairs.
        """
        radii = np.where(
            min_cosines > -1, 2 - 2 * np.clip(min_cosines, -1, 2), np.inf
        ).astype(np.float32)
        distances = (
            _squared_norms(queries[0])[:, None]
            + _squared_norms(candidates[0])
            - 2 * queries[0] @ candidates[0].T
        )
        active = distances <= self.share_limits[0] * radii + 2 * ROUNDING_TOLERANCE
        dims_read = radii.size * self.block_ends[0]
        (rows, columns), distances, radii = (
            np.nonzero(active),
            distances[active],
            radii[active],
        )
        for query_block, candidate_block, limit in zip(
            queries[1:], candidates[1:], self.share_limits[1:]
        ):
            differences = query_block.take(rows, axis=0)
            differences -= candidate_block.take(columns, axis=0)
            distances = distances + _squared_norms(differences)
            dims_read = dims_read + differences.size
            active = np.flatnonzero(distances <= limit * radii + 2 * ROUNDING_TOLERANCE)
            rows = rows[active]
            columns = columns[active]
            distances = distances[active]
            radii = radii[active]
        return ScanResult(
            rows, columns, 1 - distances.astype(np.float64) / 2, dims_read
        )


def _squared_norms(block: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", block, block)


def _beta_quantile(prefix_dims: int, dimensions: int, probability: float) -> float:
    """Return a quantile of Beta(prefix_dims/2, (dimensions - prefix_dims)/2).

    The density is integrated numerically using the substitution ``x = sin(angle) ** 2``.
    """
    angles = np.linspace(0, np.pi / 2, 1 << 14)[1:-1]
    log_density = (prefix_dims - 1) * np.log(np.sin(angles)) + (
        dimensions - prefix_dims - 1
    ) * np.log(np.cos(angles))
    cumulative_mass = np.exp(log_density - log_density.max()).cumsum()
    return float(
        np.sin(
            angles[np.searchsorted(cumulative_mass, probability * cumulative_mass[-1])]
        )
        ** 2
    )
