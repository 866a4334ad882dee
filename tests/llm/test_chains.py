"""Test Viterbi decoding and CRF fitting against brute-force enumeration of all paths."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from lapsebook.llm import chains
from lapsebook.llm.batches import lengths_to_offsets
from lapsebook.llm.chains import ChainCrf, SwitchPenalty, Transitions, viterbi

BOUNDS = lengths_to_offsets([0, 3, 1, 6, 0, 2, 6, 4, 0])


def brute_force_path_scores(
    scores: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    return {
        path: sum(row[label] for row, label in zip(scores, path))
        + sum(transitions[step] for step in pairwise(path))
        for path in product(range(len(transitions)), repeat=len(scores))
    }


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_best_path_for_each_chain(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(BOUNDS[-1], 3))
    matrix = rng.normal(size=(3, 3))
    scores[::4, 1] = -np.inf
    for transition_model, transitions in (
        (Transitions(matrix), matrix),
        (SwitchPenalty(1.0), np.eye(3) - 1),
    ):
        path_scores = (
            brute_force_path_scores(scores[start:end], transitions)
            for start, end in pairwise(BOUNDS)
        )
        expected = [
            label for paths in path_scores for label in max(paths, key=paths.get)
        ]
        assert viterbi(scores, BOUNDS, transition_model).tolist() == expected


@pytest.fixture
def training_set():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(BOUNDS[-1], 2))
    return features, (features[:, 0] + rng.normal(size=len(features)) > 0).astype(int)


def test_fit_maximizes_brute_force_regularized_likelihood(training_set):
    features, labels = training_set

    def objective(parameters: np.ndarray) -> float:
        value = -(parameters**2).sum() / 2
        for start, end in pairwise(BOUNDS):
            paths = brute_force_path_scores(
                features[start:end] @ parameters[:2], parameters[2:]
            )
            value += paths[tuple(labels[start:end])] - np.logaddexp.reduce(
                np.fromiter(paths.values(), float)
            )
        return value

    fitted = np.vstack(
        ChainCrf(np.zeros((2, 2)), np.zeros((2, 2))).refitted(
            features, labels, BOUNDS, 1
        )
    )
    for delta in 0.01 * np.eye(8).reshape(8, 4, 2):
        assert objective(fitted) > max(
            objective(fitted + delta), objective(fitted - delta)
        )


def test_fit_raises_when_not_converged(training_set, monkeypatch):
    monkeypatch.setattr(chains, "MAX_FITTING_STEPS", 2)
    with pytest.raises(ArithmeticError):
        ChainCrf(np.zeros((2, 2)), np.zeros((2, 2))).refitted(*training_set, BOUNDS, 1)
