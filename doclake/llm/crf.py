"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) on flat arrays.

Scores and posteriors have one row per label and one column per item. Sequences are concatenated:
sequence ``i`` covers the items from ``bounds[i]`` up to, but excluding, ``bounds[i + 1]``.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from doclake.llm.words import counts_to_offsets, concat_ranges

_WEIGHT_LEARNING_RATE = 0.15
_TRANSITION_LEARNING_RATE = 0.6
_WEIGHT_DECAY = 0.01


class Batch(NamedTuple):
    """A batch of labelled sequences. Item ``owners[j]`` has the feature ``features[j]``."""

    owners: np.ndarray
    features: np.ndarray
    labels: np.ndarray
    bounds: np.ndarray


def scatter_add(
    groups: np.ndarray, values: np.ndarray, indices: np.ndarray, num_groups: int
) -> np.ndarray:
    """For each row of ``values``, add the entry at ``indices[j]`` to output column ``groups[j]``."""
    return np.array(
        [np.bincount(groups, row.take(indices), num_groups) for row in values], float
    )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's posterior over the labels and the expected count of each transition.

    Sequences are packed by time step, longest first, so each step is a single matrix product.
    """
    lengths = np.diff(bounds)
    batch_sizes = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1][1:]
    starts = bounds[np.argsort(-lengths, kind="stable")]
    time_steps = np.arange(len(batch_sizes)).repeat(batch_sizes)
    order = starts[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)] + time_steps
    offsets = counts_to_offsets(batch_sizes)
    steps = [
        (slice(prev_start, prev_start + count), slice(start, start + count))
        for prev_start, start, count in zip(offsets, offsets[1:], batch_sizes[1:])
    ]

    emissions = np.exp(scores - scores.max(axis=0)).take(order, axis=1)
    exp_transitions = np.exp(transitions)
    forward = emissions.copy()
    scale = np.ones(len(order))
    first_step = slice(0, batch_sizes[0] if len(batch_sizes) else 0)
    forward[:, first_step] /= forward[:, first_step].sum(axis=0)
    for prev, curr in steps:
        unnormalized = exp_transitions.T @ forward[:, prev] * emissions[:, curr]
        scale[curr] = unnormalized.sum(axis=0)
        forward[:, curr] = unnormalized / scale[curr]

    emissions /= scale
    backward = np.ones_like(forward)
    pair_sums = np.zeros_like(exp_transitions)
    for prev, curr in reversed(steps):
        message = emissions[:, curr] * backward[:, curr]
        backward[:, prev] = exp_transitions @ message
        pair_sums += forward[:, prev] @ message.T

    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return (forward * backward).take(inverse_order, axis=1), pair_sums * exp_transitions


def train(
    batches: Iterable[Batch], num_labels: int, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transition scores by AdaGrad on the L2-regularized log-likelihood."""
    weights = np.zeros((num_labels, num_features))
    transitions = np.zeros((num_labels, num_labels))
    weight_sq_grads = np.ones_like(weights)
    transition_sq_grads = np.ones_like(transitions)
    for batch in batches:
        num_items = len(batch.labels)
        scores = scatter_add(batch.owners, weights, batch.features, num_items)
        posteriors, expected = forward_backward(scores, transitions, batch.bounds)
        residuals = np.eye(num_labels)[:, batch.labels] - posteriors
        successor_idx = np.setdiff1d(np.arange(num_items), batch.bounds)
        observed = np.zeros_like(transitions)
        np.add.at(
            observed, (batch.labels[successor_idx - 1], batch.labels[successor_idx]), 1
        )
        gradient = scatter_add(batch.features, residuals, batch.owners, num_features)
        _adagrad_step(weights, gradient, weight_sq_grads, _WEIGHT_LEARNING_RATE)
        _adagrad_step(
            transitions,
            observed - expected,
            transition_sq_grads,
            _TRANSITION_LEARNING_RATE,
        )
    return weights, transitions


def _adagrad_step(
    params: np.ndarray, gradient: np.ndarray, sq_grads: np.ndarray, learning_rate: float
) -> None:
    regularized_grad = gradient - _WEIGHT_DECAY * params
    sq_grads += regularized_grad**2
    params += learning_rate * regularized_grad / np.sqrt(sq_grads)
