"""A linear-chain conditional random field with the labels bad (0) and good (1) (Lafferty et al., 2001).

A line's emission score for "good" is linear in its own features and those of the previous and next lines. With two
labels, forward and backward messages are scalar log odds, and each step is vectorised across all chains in a batch.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 20


class Chains:
    """A batch of non-empty line sequences, stored as a ragged array of feature rows.

    Attributes:
        context: Each line's features, those of its two neighbours, and a bias term. At a chain boundary, the line's
            own features replace the missing neighbour's.
        steps: For each chain position after the first, the indices of the lines at that position.
    """

    def __init__(self, features: np.ndarray, offsets: np.ndarray):
        self.firsts = offsets[:-1]
        self.lasts = offsets[1:] - 1
        prev_features = np.roll(features, 1, axis=0)
        next_features = np.roll(features, -1, axis=0)
        prev_features[self.firsts], next_features[self.lasts] = (
            features[self.firsts],
            features[self.lasts],
        )
        self.context = np.column_stack(
            [features, prev_features, next_features, np.ones(len(features))]
        )
        lengths = np.diff(offsets)
        starts_by_length = self.firsts[np.argsort(-lengths, kind="stable")]
        active_counts = len(lengths) - np.bincount(lengths).cumsum()[1:-1]
        self.steps = [
            starts_by_length[:count] + position
            for position, count in enumerate(active_counts, 1)
        ]


class _Messages(NamedTuple):
    """Per-line log odds of "good" from the forward-backward algorithm.

    Attributes:
        evidence: The line's own emission score.
        forward: Log odds from the line and all preceding lines.
        backward: Log odds from all following lines.
    """

    evidence: np.ndarray
    forward: np.ndarray
    backward: np.ndarray


@dataclass(frozen=True)
class LineCrf:
    """A CRF with emission ``weights`` on a line's context and scores ``transitions[a, b]`` for label ``a`` to ``b``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        chains: Chains,
        labels: np.ndarray,
        penalty: float = 1.0,
        max_steps: int = 150,
    ) -> LineCrf:
        """Fit by maximum likelihood with an L2 ``penalty``. With no training lines, every marginal is 0.5."""

        def unpack(parameters: np.ndarray) -> LineCrf:
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = unpack(parameters).loss(chains, labels)
            return (
                loss + penalty * parameters @ parameters / 2,
                gradient + penalty * parameters,
            )

        return unpack(
            _minimise(objective, np.zeros(chains.context.shape[1] + 4), max_steps)
        )

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return the marginal probability that each line is good, given its whole chain."""
        messages = self._messages(chains)
        return _sigmoid(messages.forward + messages.backward)

    def loss(self, chains: Chains, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the negative log likelihood and its gradient with respect to the weights, then the transitions."""
        (bad_to_bad, bad_to_good), (good_to_bad, good_to_good) = self.transitions
        emissions, forward, backward = self._messages(chains)
        non_initial = np.delete(np.arange(len(labels)), chains.firsts)
        prev_forward = forward[non_initial - 1]
        log_partition = (
            np.logaddexp(bad_to_bad, prev_forward + good_to_bad).sum()
            + np.logaddexp(0, forward[chains.lasts]).sum()
        )
        observed_counts = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        )

        marginals = _sigmoid(forward + backward)
        p_good = marginals[non_initial]
        p_bad = 1 - marginals[non_initial]
        good_to_bad_count = p_bad @ _sigmoid(prev_forward + good_to_bad - bad_to_bad)
        good_to_good_count = p_good @ _sigmoid(
            prev_forward + good_to_good - bad_to_good
        )
        expected_counts = np.array(
            [
                p_bad.sum() - good_to_bad_count,
                p_good.sum() - good_to_good_count,
                good_to_bad_count,
                good_to_good_count,
            ]
        )
        loss = (
            log_partition
            - emissions @ labels
            - observed_counts @ self.transitions.ravel()
        )
        return loss, np.append(
            (marginals - labels) @ chains.context, expected_counts - observed_counts
        )

    def _messages(self, chains: Chains) -> _Messages:
        emissions = chains.context @ self.weights
        forward = emissions.copy()
        backward = np.zeros(len(emissions))
        for lines in chains.steps:
            forward[lines] += _propagate_message(forward[lines - 1], self.transitions)
        for lines in reversed(chains.steps):
            backward[lines - 1] = _propagate_message(
                emissions[lines] + backward[lines], self.transitions.T
            )
        return _Messages(emissions, forward, backward)


def _propagate_message(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    (bad_to_bad, bad_to_good), (good_to_bad, good_to_good) = transitions.tolist()
    return np.logaddexp(bad_to_good, log_odds + good_to_good) - np.logaddexp(
        bad_to_bad, log_odds + good_to_bad
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    (value, gradient), history = objective(x), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (1, 1 + np.linalg.norm(gradient))
        direction = direction * np.dot(step, grad_diff) / np.dot(grad_diff, grad_diff)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )

        if -gradient @ direction <= 1e-6 * (1 + value):
            break
        while (trial := objective(x + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    return x
