"""Decoding and fitting of linear-chain models, vectorised across sequences."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from lapsebook.llm.batches import lengths_to_offsets, offsets_to_parent_indices

MAX_FITTING_STEPS = 1000
GRADIENT_TOLERANCE = 1e-5


class PackedSequences:
    """Sequences packed in time-major order, longest first, so each time step is a contiguous slice.

    ``bounds`` holds the sequence offsets in the flat input. ``place[i]`` is the packed index of
    item i, and ``items`` is the inverse permutation.
    """

    def __init__(self, bounds: np.ndarray) -> None:
        sequence_ids = offsets_to_parent_indices(bounds)
        time_steps = np.arange(len(sequence_ids)) - bounds[sequence_ids]
        length_ranks = np.argsort(np.argsort(-np.diff(bounds), kind="stable"))
        step_bounds = lengths_to_offsets(np.bincount(time_steps))
        self.place = step_bounds[time_steps] + length_ranks[sequence_ids]
        self.items = np.empty_like(self.place)
        self.items[self.place] = np.arange(len(sequence_ids))
        self._step_bounds = memoryview(step_bounds)

    def steps(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield aligned (previous, current) slices for each time step after the first."""
        steps = range(1, len(self._step_bounds) - 1)
        for step in reversed(steps) if backwards else steps:
            prev_start, start, stop = self._step_bounds[step - 1 : step + 2]
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)


class Transitions(NamedTuple):
    """Transition score matrix, indexed by previous label (row) and next label (column)."""

    scores: np.ndarray

    def best_entry(self, previous: np.ndarray) -> np.ndarray:
        return (previous[:, :, None] + self.scores).max(axis=1)

    def best_origin(self, previous: np.ndarray) -> np.ndarray:
        return (previous[:, :, None] + self.scores).argmax(axis=1)


class SwitchPenalty(NamedTuple):
    """Constant penalty for any label change, making each step linear in the number of labels."""

    cost: float

    def best_entry(self, previous: np.ndarray) -> np.ndarray:
        return np.maximum(
            previous, np.maximum.reduce(previous, 1, keepdims=True) - self.cost
        )

    def best_origin(self, previous: np.ndarray) -> np.ndarray:
        keep_label = previous >= previous.max(axis=1, keepdims=True) - self.cost
        return np.where(
            keep_label,
            np.arange(previous.shape[1]),
            previous.argmax(axis=1, keepdims=True),
        )


def viterbi(
    emissions: np.ndarray, bounds: np.ndarray, transitions: Transitions | SwitchPenalty
) -> np.ndarray:
    """Return the labels on each sequence's best path. ``emissions`` has one column per label."""
    packed = PackedSequences(bounds)
    path_scores = emissions[packed.items].astype(np.float64)
    for prev, curr in packed.steps():
        path_scores[curr] += transitions.best_entry(path_scores[prev])

    backpointers = transitions.best_origin(path_scores).ravel()
    row_starts = np.arange(len(path_scores)) * path_scores.shape[1]
    labels = path_scores.argmax(axis=1)
    for prev, curr in packed.steps(backwards=True):
        labels[prev] = backpointers[row_starts[prev] + labels[curr]]
    return labels[packed.place]


class ChainCrf(NamedTuple):
    """Linear-chain conditional random field with feature-by-label weights and transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return viterbi(features @ self.weights, bounds, Transitions(self.transitions))

    def expectations(
        self, features: np.ndarray, bounds: np.ndarray
    ) -> tuple[float, ChainCrf]:
        """Compute the total log normaliser and expected feature counts using forward-backward."""
        packed = PackedSequences(bounds)
        emissions = (features @ self.weights)[packed.items]
        forward, backward = emissions.copy(), np.zeros_like(emissions)
        for prev, curr in packed.steps():
            forward[curr] += np.logaddexp.reduce(
                forward[prev, :, None] + self.transitions, 1
            )
        for prev, curr in packed.steps(backwards=True):
            suffix_scores = (emissions[curr] + backward[curr])[:, None, :]
            backward[prev] = np.logaddexp.reduce(suffix_scores + self.transitions, 2)

        emissions, forward, backward = (
            arr[packed.place] for arr in (emissions, forward, backward)
        )
        log_z = np.logaddexp.reduce(forward + backward, 1, keepdims=True)
        successors = _items_with_predecessor(bounds)
        pair_scores = (
            forward[successors - 1, :, None]
            + (emissions + backward - log_z)[successors, None, :]
        )
        expected_counts = ChainCrf(
            features.T @ np.exp(forward + backward - log_z),
            np.exp(pair_scores + self.transitions).sum(axis=0),
        )
        return np.delete(log_z, successors).sum(), expected_counts

    def refitted(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        bounds: np.ndarray,
        l2_strength: float,
    ) -> ChainCrf:
        """Fit a MAP estimate to labelled sequences, with a Gaussian prior centred on this model."""
        one_hot = np.eye(len(self.transitions))[labels]
        successors = _items_with_predecessor(bounds)
        observed = np.vstack(
            [features.T @ one_hot, one_hot[successors - 1].T @ one_hot[successors]]
        ).ravel()
        prior_mean = np.vstack(self).ravel()
        scale = max(len(labels), 1)

        def build_model(parameters: np.ndarray) -> ChainCrf:
            matrix = parameters.reshape(-1, len(self.transitions))
            return ChainCrf(*np.vsplit(matrix, [len(self.weights)]))

        def compute_loss_and_gradient(
            parameters: np.ndarray,
        ) -> tuple[float, np.ndarray]:
            log_z, expected = build_model(parameters).expectations(features, bounds)
            delta = parameters - prior_mean
            loss = log_z - observed @ parameters + l2_strength * delta @ delta / 2
            gradient = np.vstack(expected).ravel() - observed + l2_strength * delta
            return loss / scale, gradient / scale

        return build_model(_minimise_bfgs(compute_loss_and_gradient, prior_mean))


def _items_with_predecessor(bounds: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(offsets_to_parent_indices(bounds)) == 0) + 1


def _minimise_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function with BFGS. ``objective`` returns (loss, gradient)."""
    point, (loss, gradient) = start, objective(start)
    identity = inverse_hessian = np.eye(len(start))
    for _ in range(MAX_FITTING_STEPS):
        if np.abs(gradient).max() < GRADIENT_TOLERANCE:
            return point
        step = -inverse_hessian @ gradient
        while (trial := objective(point + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        factor = identity - np.outer(step, gradient_delta) / (step @ gradient_delta)
        inverse_hessian = factor @ inverse_hessian @ factor.T + np.outer(step, step) / (
            step @ gradient_delta
        )
        point, (loss, gradient) = point + step, trial
    raise ArithmeticError(f"the fit has not converged after {MAX_FITTING_STEPS} steps")
