"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

Sequences are concatenated in flat arrays. ``position`` is an item's 0-based index in its sequence.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 30


def _propagate_messages(messages: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    return np.logaddexp(
        messages[:, :1] + transitions[0], messages[:, 1:] + transitions[1]
    )


def _logsumexp(scores: np.ndarray) -> np.ndarray:
    return np.logaddexp(scores[:, 0], scores[:, 1])


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores a label sequence by summing ``features @ weights`` for each item with
    label 1 and ``transitions[a, b]`` for each transition from label ``a`` to label ``b``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        position: np.ndarray,
        labels: np.ndarray,
        penalty: float = 0.05,
        tolerance: float = 1e-6,
    ) -> "ChainCrf":
        """Fit the model by maximum likelihood with an L2 ``penalty``.

        Training stops when the relative decrease in loss falls below ``tolerance``.
        """

        def build_model(parameters: np.ndarray) -> ChainCrf:
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = build_model(parameters).loss(features, position, labels)
            return (
                loss + penalty * parameters @ parameters / 2,
                gradient + penalty * parameters,
            )

        return build_model(
            _minimize(objective, np.zeros(features.shape[1] + 4), tolerance)
        )

    def marginals(self, features: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its full sequence."""
        _, forward, backward = self._forward_backward(features, position)
        joint = forward + backward
        return np.exp(joint[:, 1] - _logsumexp(joint))

    def loss(
        self, features: np.ndarray, position: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient (weights, then transitions)."""
        emissions, forward, backward = self._forward_backward(features, position)
        log_partition = _logsumexp(forward + backward)
        next_idx = np.flatnonzero(position)
        pair_log_probs = (
            (forward[next_idx - 1] - log_partition[next_idx, None])[:, :, None]
            + self.transitions
            + (emissions + backward)[next_idx, None, :]
        )
        pair_counts = np.bincount(
            2 * labels[next_idx - 1] + labels[next_idx], minlength=4
        )
        gold_score = emissions[:, 1] @ labels + self.transitions.ravel() @ pair_counts
        errors = np.exp(forward[:, 1] + backward[:, 1] - log_partition) - labels
        gradient = [
            errors @ features,
            np.exp(pair_log_probs).sum(axis=0).ravel() - pair_counts,
        ]
        return log_partition[position == 0].sum() - gold_score, np.concatenate(gradient)

    def _forward_backward(
        self, features: np.ndarray, position: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the log-space emission, forward and backward scores per item and label."""
        emissions = np.column_stack([np.zeros(len(features)), features @ self.weights])
        order = np.argsort(position, kind="stable")
        timesteps = np.split(order, np.cumsum(np.bincount(position)))[1:-1]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in timesteps:
            forward[idx] += _propagate_messages(forward[idx - 1], self.transitions)
        for idx in reversed(timesteps):
            backward[idx - 1] = _propagate_messages(
                emissions[idx] + backward[idx], self.transitions.T
            )
        return emissions, forward, backward


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over a history of (step, gradient difference) pairs."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction = direction + step * (
            alpha - grad_diff @ direction / (step @ grad_diff)
        )
    return direction


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimize a strictly convex ``objective`` using L-BFGS with backtracking line search."""
    loss, gradient = objective(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = _descent_direction(gradient, history)
        while (trial := objective(point + step))[0] > loss + 1e-4 * gradient @ step:
            step = step / 2
        if loss - trial[0] <= tolerance * max(loss, 1):
            return point + step
        history.append((step, trial[1] - gradient))
        point, (loss, gradient) = point + step, trial
