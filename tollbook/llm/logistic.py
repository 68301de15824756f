"""Sparse logistic regression on sets of hashed features, with calibrated outputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tollbook.llm.arrays import lengths_to_offsets, segment_sums

NUM_FEATURES = 2**20

_BATCH_ROWS = 32
_MIN_STEPS = 500
_LEARNING_RATE = 0.3
_L1_PENALTY = 3.0
# Number of pseudo-observations at the base rate used to smooth each feature's odds.
_PRIOR_ROWS = 20
_MIN_SCALE = 0.1


@dataclass(frozen=True)
class LogisticModel:
    """Model whose log-odds are a bias plus the sum of a row's feature weights. Only non-zero weights are stored."""

    features: np.ndarray
    weights: np.ndarray
    bias: float = 0.0

    @classmethod
    def fit(
        cls, rows: Sequence[np.ndarray], labels: np.ndarray, sample_weights: np.ndarray
    ) -> LogisticModel:
        """Train on pre-shuffled rows using FTRL-Proximal (McMahan et al., "Ad Click Prediction", 2013).

        Features are scaled by their individual predictive strength (Wang and Manning, "Baselines and Bigrams", 2012).
        L1 regularization keeps uninformative features at zero weight, so long texts do not accumulate noise.
        """
        batches = []
        for start in range(0, len(rows), _BATCH_ROWS):
            batch_slice = slice(start, start + _BATCH_ROWS)
            flat_features, offsets = flatten_features(rows[batch_slice])
            features, inverse_idx = np.unique(flat_features, return_inverse=True)
            batches.append(
                (features, inverse_idx.astype(np.int32), offsets, batch_slice)
            )
        scales = _feature_scales(rows, labels)
        linear_acc = np.zeros(NUM_FEATURES)
        grad_sq_sum = np.zeros(NUM_FEATURES)

        def compute_weights(features: np.ndarray) -> np.ndarray:
            soft_thresholded = linear_acc[features] - np.clip(
                linear_acc[features], -_L1_PENALTY, _L1_PENALTY
            )
            return (
                -soft_thresholded
                * _LEARNING_RATE
                / (1 + np.sqrt(grad_sq_sum[features]))
            )

        for features, inverse_idx, offsets, batch_slice in batches * (
            1 + _MIN_STEPS // max(len(batches), 1)
        ):
            weights = compute_weights(features)
            probs = sigmoid(
                segment_sums((weights * scales[features])[inverse_idx], offsets)
            )
            errors = (probs - labels[batch_slice]) * sample_weights[batch_slice]
            gradient = (
                np.bincount(inverse_idx, errors.repeat(np.diff(offsets)))
                * scales[features]
            )
            new_grad_sq_sum = grad_sq_sum[features] + gradient**2
            linear_acc[features] += (
                gradient
                - (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum[features]))
                / _LEARNING_RATE
                * weights
            )
            grad_sq_sum[features] = new_grad_sq_sum
        active_features = np.flatnonzero(np.abs(linear_acc) > _L1_PENALTY)
        return cls(
            active_features, compute_weights(active_features) * scales[active_features]
        )

    def log_odds(self, flat_features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row, given the flattened features and row offsets."""
        dense_weights = np.zeros(NUM_FEATURES, np.float32)
        dense_weights[self.features] = self.weights
        return segment_sums(dense_weights[flat_features], offsets) + self.bias

    def calibrated(
        self, rows: Sequence[np.ndarray], labels: np.ndarray
    ) -> LogisticModel:
        """Return a copy calibrated on held-out rows (Platt scaling).

        Falls back to predicting their base rate if the fitted slope is not positive.
        """
        scores = self.log_odds(*flatten_features(rows))
        prior_log_odds = base_log_odds(labels)
        positives = labels.sum()
        negatives = (1 - labels).sum()
        targets = labels * (positives + 1) / (positives + 2) + (1 - labels) / (
            negatives + 2
        )
        design_matrix = np.column_stack([scores, np.ones(len(scores))])
        coefficients = np.array([0.0, prior_log_odds])
        for _ in range(60):
            probs = sigmoid(design_matrix @ coefficients)
            hessian = design_matrix.T @ (
                design_matrix * (probs * (1 - probs))[:, None]
            ) + np.eye(2)
            coefficients -= 0.5 * np.linalg.solve(
                hessian, design_matrix.T @ (probs - targets)
            )
        slope, intercept = (
            coefficients if coefficients[0] > 0 else (0.0, prior_log_odds)
        )
        return LogisticModel(
            self.features, self.weights * slope, self.bias * slope + intercept
        )


def flatten_features(rows: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated features of all rows and the row offsets."""
    return np.concatenate([np.zeros(0, np.int32), *rows]), lengths_to_offsets(
        [len(row) for row in rows]
    )


def base_log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of a positive label, or 0 if there are no labels."""
    return float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _feature_scales(rows: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Compute each feature's scale from the absolute difference between its log-odds and the prior log-odds.

    A feature present in every row acts as the bias term and gets a scale of 1.
    """
    positives = np.zeros(NUM_FEATURES)
    negatives = np.zeros(NUM_FEATURES)
    for row, label in zip(rows, labels):
        positives[row] += label
        negatives[row] += 1 - label
    prior_log_odds = base_log_odds(labels)
    feature_log_odds = np.log(
        (positives + _PRIOR_ROWS * sigmoid(prior_log_odds))
        / (negatives + _PRIOR_ROWS * sigmoid(-prior_log_odds))
    )
    return np.where(
        positives + negatives > len(rows) - 0.5,
        1,
        np.abs(feature_log_odds - prior_log_odds) + _MIN_SCALE,
    )
