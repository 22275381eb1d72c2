"""Sparse logistic regression with a penalty on logit differences between paired inputs."""

from dataclasses import dataclass

import numpy as np

_MAX_BIAS = -1.0
# Label noise rate: the probability of a positive label that is unrelated to the features.
_UNEXPLAINED = 0.05
_MAX_PASSES = 60
_SWEEPS_PER_PASS = 8
_NEW_FEATURES_PER_PASS = 16
_MAX_STEP = 1.0
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )

    def column(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and values of a column's nonzero entries."""
        entries = np.flatnonzero(self.columns == index)
        return self.rows[entries], self.values[entries]

    def minus(self, other: "SparseRows") -> "SparseRows":
        width = self.shape[1] + 1
        flat_indices = (
            np.r_[self.rows, other.rows] * width + np.r_[self.columns, other.columns]
        )
        unique_indices, inverse = np.unique(flat_indices, return_inverse=True)
        values = np.bincount(inverse, np.r_[self.values, -other.values])
        return SparseRows(
            *np.divmod(unique_indices[values != 0], width),
            values[values != 0],
            self.shape
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_paired_logistic(
    examples: SparseRows,
    labels: np.ndarray,
    pair_diffs: SparseRows,
    l1_penalties: np.ndarray,
    pair_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the model and return non-negative feature weights and a negative bias.

    The objective is the class-balanced logistic loss, plus each weight times its entry in
    ``l1_penalties``, plus ``pair_penalty`` times the squared logit difference for each row of
    ``pair_diffs``. Coordinate descent runs on a small active set, and each pass adds the features
    with the steepest gradients. Positive examples that the model cannot explain are
    down-weighted to avoid overfitting noisy labels.
    """
    class_weights = np.where(labels, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    weights, bias = np.zeros(examples.shape[1]), _MAX_BIAS
    logits, logit_diffs = np.full(len(labels), bias), np.zeros(pair_diffs.shape[0])
    active_set = {}

    def gradient_and_hessian(
        rows: np.ndarray | slice, values: np.ndarray
    ) -> tuple[float, float]:
        probs = sigmoid(logits[rows])
        weighted = sample_weights[rows] * values
        return weighted @ (probs - labels[rows]), weighted @ (
            values * probs * (1 - probs)
        )

    def newton_step(gradient: float, hessian: float) -> float:
        return max(-_MAX_STEP, min(_MAX_STEP, -gradient / (hessian + 1e-9)))

    def run_sweep() -> float:
        nonlocal bias
        steps = []
        for feature, ((rows, values), (pair_rows, diff_values)) in active_set.items():
            gradient, hessian = gradient_and_hessian(rows, values)
            gradient += l1_penalties[feature] + 2 * pair_penalty * (
                diff_values @ logit_diffs[pair_rows]
            )
            hessian += 2 * pair_penalty * (diff_values @ diff_values)
            steps.append(max(newton_step(gradient, hessian), -weights[feature]))
            weights[feature] += steps[-1]
            logits[rows] += steps[-1] * values
            logit_diffs[pair_rows] += steps[-1] * diff_values
        bias_step = newton_step(
            *gradient_and_hessian(slice(None), np.ones(len(labels)))
        )
        steps.append(min(bias_step, _MAX_BIAS - bias))
        bias += steps[-1]
        logits[:] += steps[-1]
        return max(map(abs, steps))

    for _ in range(_MAX_PASSES):
        signal_probs = sigmoid(logits) * (1 - _UNEXPLAINED)
        sample_weights = class_weights * np.where(
            labels, signal_probs / (signal_probs + _UNEXPLAINED), 1
        )
        gradients = examples.column_sums(sample_weights * (sigmoid(logits) - labels))
        gradients = (
            gradients
            + l1_penalties
            + 2 * pair_penalty * pair_diffs.column_sums(logit_diffs)
        )
        gradients[weights > 0] = 0
        steepest = np.argsort(gradients, kind="stable")[:_NEW_FEATURES_PER_PASS]
        new_features = steepest[gradients[steepest] < -_CONVERGENCE_TOLERANCE]
        active_set = {
            feature: columns
            for feature, columns in active_set.items()
            if weights[feature] > 0
        }
        active_set |= {
            feature: (examples.column(feature), pair_diffs.column(feature))
            for feature in new_features
        }
        if max(run_sweep() for _ in range(_SWEEPS_PER_PASS)) < _CONVERGENCE_TOLERANCE:
            break
    return weights, bias
