"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

Each feature of an item takes a small integer value, its *level*. The log-odds of label 1 are a sum of weights, one for
each level of the item and of its two neighbours. Every pair of adjacent labels also has a transition weight. Chains
are concatenated for batch processing: ``offsets`` holds the start of each chain, followed by the end of the last.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Posterior(NamedTuple):
    """Per-item marginal probabilities of label 1, expected transition counts, and the log normaliser."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_normaliser: float


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary linear-chain CRF.

    ``weights`` is indexed by feature, relative position (previous, current, next) and level. ``transitions`` is
    indexed by label and next label.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        levels: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        level_count: int,
        penalty: float,
        steps: int,
    ) -> LinearChainCRF:
        """Maximise the conditional log-likelihood minus an L2 term, ``penalty`` times half the squared weight norm."""
        by_feature = np.ascontiguousarray(levels.T, np.intp)
        has_previous = _chain_positions(offsets)[1:] > 0
        transition_counts = np.bincount(
            (2 * labels[:-1] + labels[1:])[has_previous], minlength=4
        ).reshape(2, 2)

        def build_model(params: np.ndarray) -> LinearChainCRF:
            return cls(
                params[4:].reshape(len(by_feature), 3, level_count),
                params[:4].reshape(2, 2),
            )

        def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_model(params)
            logits = model.log_odds(by_feature.T, offsets)
            posterior = forward_backward(logits, model.transitions, offsets)
            # An item's levels contribute to the logits of the next item, the item itself and the previous item.
            errors = np.zeros((3, len(labels)))
            errors[1] = posterior.marginals - labels
            errors[0, :-1], errors[2, 1:] = (
                errors[1, 1:] * has_previous,
                errors[1, :-1] * has_previous,
            )
            weight_gradients = [
                np.bincount(feature, error, level_count)
                for feature in by_feature
                for error in errors
            ]
            nll = (
                posterior.log_normaliser
                - logits[labels == 1].sum()
                - (transition_counts * model.transitions).sum()
            )
            gradient = np.concatenate(
                [(posterior.transitions - transition_counts).ravel(), *weight_gradients]
            )
            return nll + penalty * (params @ params) / 2, gradient + penalty * params

        return build_model(
            _minimise_lbfgs(
                compute_loss, np.zeros(4 + len(by_feature) * 3 * level_count), steps
            )
        )

    def log_odds(self, levels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return per-item log-odds, ignoring transitions. ``levels`` has a row per item and a column per feature."""
        as_previous, logits, as_next = sum(
            weights.take(feature, axis=1)
            for weights, feature in zip(self.weights, levels.T)
        )
        has_previous = _chain_positions(offsets)[1:] > 0
        logits[1:] += as_previous[:-1] * has_previous
        logits[:-1] += as_next[1:] * has_previous
        return logits

    def marginals(self, levels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its entire chain."""
        return forward_backward(
            self.log_odds(levels, offsets), self.transitions, offsets
        ).marginals


def forward_backward(
    logits: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> Posterior:
    """Run exact inference on all chains with the forward-backward algorithm."""
    log_scale = np.logaddexp(0, logits)
    emissions = np.exp(np.stack([-log_scale, logits - log_scale]))
    transition_matrix = np.exp(transitions)
    positions = _chain_positions(offsets)
    reverse_positions = _chain_positions(offsets[-1] - offsets[::-1])
    forward = _forward_messages(emissions, transition_matrix, positions) * emissions
    backward = _forward_messages(
        emissions[:, ::-1], transition_matrix.T, reverse_positions
    )[:, ::-1]
    unary = forward * backward
    pairwise = (
        forward[:, None, :-1]
        * transition_matrix[:, :, None]
        * (backward * emissions)[None, :, 1:]
    )
    expected_counts = (
        pairwise * ((positions[1:] > 0) / pairwise.sum(axis=(0, 1)))
    ).sum(axis=2)
    return Posterior(
        unary[1] / unary.sum(axis=0),
        expected_counts,
        float((np.log(forward.sum(axis=0)) + log_scale).sum()),
    )


def _forward_messages(
    emissions: np.ndarray, transition_matrix: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return each item's forward message: the weight that the preceding items give to each of its two labels.

    This is a cumulative product of 2x2 matrices. It is computed as a prefix scan with recursive doubling, so a chain of
    a million items needs twenty array operations instead of a million.
    """
    products = np.where(positions > 0, transition_matrix[:, :, None], 1.0) * emissions
    stride = 1
    active_indices = np.flatnonzero(positions)
    while len(active_indices):
        left = products.take(active_indices - stride, axis=2)
        right = products.take(active_indices, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, active_indices] = combined / combined.sum(axis=(0, 1))
        stride *= 2
        active_indices = active_indices[positions[active_indices] >= stride]
    beliefs = np.roll(products[0] / products[0].sum(axis=0), 1, axis=1)
    return np.where(
        positions > 0,
        transition_matrix[0, :, None] * beliefs[0]
        + transition_matrix[1, :, None] * beliefs[1],
        1.0,
    )


def _chain_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each item's zero-based position within its chain."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex ``loss_fn`` that returns the loss and gradient."""
    (loss, gradient), history = loss_fn(params), deque(maxlen=20)
    for _ in range(steps):
        if np.abs(gradient).max() < 1e-4:
            break
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        step, grad_delta = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
        for step, grad_delta in history:
            direction = (
                direction
                + (alphas.pop() - grad_delta @ direction / (step @ grad_delta)) * step
            )
        while (trial := loss_fn(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
            if np.abs(direction).max() < 1e-9:
                return params
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params
