"""Logistic regression on a bounded sample, with sample weights and soft labels in [0, 1]."""

from typing import NamedTuple

import numpy as np

from starmart.ml.newton import Derivatives, minimize

SPARSE_STEPS = 600


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseMatrix":
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_dense(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit coefficients for a small number of dense features using Newton's method."""

    def compute_derivatives(coefficients: np.ndarray) -> Derivatives:
        log_odds = features @ coefficients
        probabilities = sigmoid(log_odds)
        loss = weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features
        return Derivatives(
            loss + l2_penalty * coefficients @ coefficients / 2,
            (weights * (probabilities - labels)) @ features + l2_penalty * coefficients,
            hessian + l2_penalty * np.eye(len(coefficients)),
        )

    return minimize(compute_derivatives, np.zeros(features.shape[1]), tolerance=1e-6)


def fit_sparse(
    features: SparseMatrix,
    labels: np.ndarray,
    weights: np.ndarray,
    l1_penalty: float,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative coefficients and an intercept on non-negative sparse features.

    Uses accelerated proximal gradient descent (Beck and Teboulle, 2009), scaling each feature's
    step by a bound on its curvature. A pseudo-observation labelled 0.5 keeps the intercept finite.
    """
    features_t = features.transposed()
    row_bounds = weights * (features.times(np.ones(features.shape[1])) + 1) / 4
    curvature = np.append(
        features_t.times(row_bounds) + l2_penalty, row_bounds.sum() + 1
    )
    params = lookahead = np.zeros(len(curvature))
    for step in range(SPARSE_STEPS):
        residuals = weights * (
            sigmoid(features.times(lookahead) + lookahead[-1]) - labels
        )
        gradient = np.append(
            features_t.times(residuals) + l2_penalty * lookahead[:-1] + l1_penalty,
            residuals.sum() + sigmoid(lookahead[-1]) - 0.5,
        )
        next_params = lookahead - gradient / curvature
        next_params[:-1] = next_params[:-1].clip(min=0)
        params, lookahead = next_params, next_params + step / (step + 3) * (
            next_params - params
        )
    return params[:-1], float(params[-1])
