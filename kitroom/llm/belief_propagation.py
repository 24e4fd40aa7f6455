"""Loopy belief propagation on a pairwise random field, vectorized over edges sharing a potential."""

from collections.abc import Sequence

import numpy as np

_DAMPING = 0.25
_MAX_SWEEPS = 100


class Edges:
    """Edges that share the log potential ``weights[tail label, head label]``, and their messages."""

    def __init__(self, tails: np.ndarray, heads: np.ndarray, weights: np.ndarray):
        self.tails = tails
        self.heads = heads
        self.weights = weights
        self._potential = np.exp(weights - weights.max())
        self._to_heads, self._to_tails = np.zeros(
            (2, len(weights), len(tails)), weights.dtype
        )

    def pass_messages(self, beliefs: np.ndarray, tolerance: float) -> bool:
        """Pass messages both ways, updating log ``beliefs`` in place. Return whether any changed."""
        forward_messages = self._potential.T @ _cavity_distribution(
            beliefs, self.tails, self._to_tails
        )
        changed = _update_messages(
            forward_messages, self._to_heads, self.heads, beliefs, tolerance
        )
        backward_messages = self._potential @ _cavity_distribution(
            beliefs, self.heads, self._to_heads
        )
        return (
            _update_messages(
                backward_messages, self._to_tails, self.tails, beliefs, tolerance
            )
            or changed
        )

    def expected_pairs(self, beliefs: np.ndarray) -> np.ndarray:
        """Return the expected count of each label pair, summed over all edges."""
        tail_probs = _cavity_distribution(beliefs, self.tails, self._to_tails)
        head_probs = _cavity_distribution(beliefs, self.heads, self._to_heads)
        normalizers = (tail_probs * (self._potential @ head_probs)).sum(axis=0)
        return self._potential * ((tail_probs / normalizers) @ head_probs.T)


def propagate_beliefs(
    unary_scores: np.ndarray, edge_groups: Sequence[Edges], tolerance: float = 0.01
) -> np.ndarray:
    """Compute log beliefs per label and variable from ``unary_scores`` by message passing.

    A message is not updated while it is within ``tolerance`` of its recomputed value, so a converged
    component stays unchanged however many iterations other connected components need.
    """
    beliefs = unary_scores.copy()
    for _ in range(_MAX_SWEEPS):
        if not any([group.pass_messages(beliefs, tolerance) for group in edge_groups]):
            break
    return beliefs


def softmax(log_weights: np.ndarray) -> np.ndarray:
    """Convert each column of log weights to a probability distribution."""
    weights = np.exp(log_weights - log_weights.max(axis=0))
    return weights / weights.sum(axis=0)


def _cavity_distribution(
    beliefs: np.ndarray, variables: np.ndarray, incoming_messages: np.ndarray
) -> np.ndarray:
    return softmax(beliefs.take(variables, axis=1) - incoming_messages)


def _update_messages(
    new_messages: np.ndarray,
    log_messages: np.ndarray,
    receivers: np.ndarray,
    beliefs: np.ndarray,
    tolerance: float,
) -> bool:
    residuals = np.log(new_messages / new_messages.mean(axis=0)) - log_messages
    active_edges = np.flatnonzero(np.abs(residuals).max(axis=0) > tolerance)
    for label, step in enumerate((1 - _DAMPING) * residuals.take(active_edges, axis=1)):
        log_messages[label, active_edges] += step
        np.add.at(beliefs[label], receivers[active_edges], step)
    return len(active_edges) > 0
