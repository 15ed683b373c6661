"""Cumulative-link ordinal regression on sparse features.

A single weight vector scores each row, and ordered thresholds map scores to ordinal labels:
``P(label > j) = logistic(score - threshold[j])``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from accountwire.llm.optimizer import Parameters, minimize


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``count`` rows in coordinate (COO) format."""

    count: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.count)


@dataclass(frozen=True)
class OrdinalModel:
    """Weights shared by all labels, with one threshold between each pair of adjacent labels."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return ``P(label > j)`` for each row and each threshold ``j``."""
        return (
            1 + np.tanh((features.times(self.weights)[:, None] - self.thresholds) / 2)
        ) / 2


def model_from_parameters(parameters: Parameters) -> OrdinalModel:
    """Build a model, adding positive gaps to the first threshold to keep thresholds ordered."""
    gaps = np.append(0.0, np.exp(parameters["log_gaps"]))
    return OrdinalModel(parameters["weights"], parameters["first"] + np.cumsum(gaps))


def loss_and_gradients(
    parameters: Parameters,
    features: SparseRows,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple[float, Parameters]:
    """Return the weighted negative log-likelihood plus an L2 penalty, and its gradients."""
    weights = parameters["weights"]
    exceedance = np.pad(
        model_from_parameters(parameters).exceedance(features),
        ((0, 0), (1, 1)),
        constant_values=(1, 0),
    )
    row_indices = np.arange(features.count)
    upper = exceedance[row_indices, labels]
    lower = exceedance[row_indices, labels + 1]
    likelihood = upper - lower + 1e-12
    d_upper = sample_weights * upper * (1 - upper) / likelihood
    d_lower = sample_weights * lower * (1 - lower) / likelihood
    d_score = d_lower - d_upper
    width = exceedance.shape[1]
    d_thresholds = np.bincount(labels, d_upper, width) - np.bincount(
        labels + 1, d_lower, width
    )
    suffix_sums = np.cumsum(d_thresholds[-2:0:-1])[::-1]
    d_weights = np.bincount(
        features.column, features.value * d_score[features.row], len(weights)
    )
    return penalty * weights @ weights / 2 - sample_weights @ np.log(likelihood), {
        "weights": d_weights + penalty * weights,
        "first": suffix_sums[:1],
        "log_gaps": suffix_sums[1:] * np.exp(parameters["log_gaps"]),
    }


def fit_ordinal(
    features: SparseRows,
    n_features: int,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    ridge: float = 0.1,
    steps: int = 400,
) -> OrdinalModel:
    """Fit a model for labels from 0 to ``labels.max()`` by penalised maximum likelihood."""
    parameters = {
        "weights": np.zeros(n_features),
        "first": np.zeros(1),
        "log_gaps": np.zeros(max(int(labels.max()) - 1, 0)),
    }
    normalised_weights = sample_weights / sample_weights.sum()
    penalty = ridge / features.count

    def compute_gradients() -> Parameters:
        return loss_and_gradients(
            parameters, features, labels, normalised_weights, penalty
        )[1]

    minimize(parameters, compute_gradients, steps, rate=0.15)
    return model_from_parameters(parameters)
