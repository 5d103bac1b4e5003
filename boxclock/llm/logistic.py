"""Sparse logistic regression with non-negative weights, for a bounded sample of examples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

# The non-zero entries of a symmetric matrix, keyed by row and then column.
Coupling = Mapping[int, Mapping[int, float]]

_MAX_PASSES = 40
_SWEEPS_PER_PASS = 8
_TOLERANCE = 1e-3


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_sparse_logistic(
    columns: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    l1_penalties: np.ndarray,
    coupling: Coupling,
) -> tuple[np.ndarray, float]:
    """Return the weights ``w >= 0`` and bias that minimize ``log loss + l1_penalties @ w + w @ coupling @ w``.

    ``columns`` holds the row indices and values of each feature's non-zero entries. Coordinate descent
    runs on an active set: features with non-zero weights plus those with the most negative gradients.
    A pseudocount of 0.5 per class keeps the bias finite.
    """
    weights, bias = np.zeros(len(columns)), 0.0
    logits = np.zeros(len(labels))

    def compute_derivatives(feature: int) -> tuple[float, float]:
        (row_indices, values), coupling_row = columns[feature], coupling.get(
            feature, {}
        )
        probs = sigmoid(logits[row_indices])
        coupling_gradient = 2 * sum(
            value * weights[other] for other, value in coupling_row.items()
        )
        gradient = (
            (probs - labels[row_indices]) @ values
            + l1_penalties[feature]
            + coupling_gradient
        )
        return gradient, (probs * (1 - probs)) @ values**2 + 2 * coupling_row.get(
            feature, 0.0
        )

    active: list[int] = []
    for _ in range(_MAX_PASSES):
        previous_logits = logits.copy()
        for _ in range(_SWEEPS_PER_PASS):
            probs = sigmoid(np.append(logits, bias))
            step = _clipped_newton_step(
                probs.sum() - labels.sum() - 0.5, probs @ (1 - probs)
            )
            bias += step
            logits += step
            for feature in active:
                step = max(
                    _clipped_newton_step(*compute_derivatives(feature)),
                    -weights[feature],
                )
                weights[feature] += step
                row_indices, values = columns[feature]
                logits[row_indices] += step * values
        active = np.flatnonzero(weights).tolist()
        inactive = sorted(
            (compute_derivatives(feature)[0], feature)
            for feature in np.flatnonzero(weights == 0).tolist()
        )
        candidates = [
            feature
            for gradient, feature in inactive[: len(active) + 16]
            if gradient < -_TOLERANCE
        ]
        if (
            not candidates
            and np.abs(logits - previous_logits).max(initial=0) < _TOLERANCE
        ):
            break
        active += candidates
    return weights, float(bias)


def _clipped_newton_step(gradient: float, curvature: float) -> float:
    return min(max(-gradient / (curvature + 1e-9), -1.0), 1.0)
