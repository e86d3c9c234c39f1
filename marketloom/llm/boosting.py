"""Gradient-boosted trees for binary classification (Friedman, 2001) on small integer features.

The trees are complete binary trees, so scoring takes a few array lookups and runs in the task that holds the text.
"""

from dataclasses import dataclass

import numpy as np

from marketloom.llm.text_arrays import sigmoid

# Feature values must be in the range [0, LEVELS).
LEVELS = 64

_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A decision tree. Node i routes a row to child 2i + 2 if ``row[features[i]] > limits[i]``, otherwise to 2i + 1."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        nodes = np.zeros(len(x), int)
        row_indices = np.arange(len(x))
        for _ in range(len(self.features).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (x[row_indices, self.features[nodes]] > self.limits[nodes])
            )
        return self.leaves[nodes - len(self.features)]


def log_odds(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    """Return the sum of the trees' predictions for each row."""
    return sum((tree.predict(x) for tree in trees), np.zeros(len(x)))


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    n_trees: int = 80,
    depth: int = 6,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit boosted trees, each taking one damped Newton step on the logistic loss of the current ensemble."""
    trees, margins = [], np.zeros(len(x))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        trees.append(_fit_tree(x, probs - y, probs * (1 - probs), depth, learning_rate))
        margins += trees[-1].predict(x)
    return trees


def fit_calibration(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds (Platt, 1999)."""
    n_positive = y.sum()
    targets = np.where(
        y, (n_positive + 1) / (n_positive + 2), 1 / (len(y) - n_positive + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design @ coefficients)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + 1e-6 * np.eye(
            2
        )
        coefficients -= np.linalg.solve(hessian, design.T @ (probs - targets))
    return float(coefficients[0]), float(coefficients[1])


def _fit_tree(
    x: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    """Grow a tree level by level, choosing each node's best split from a (feature, value) histogram."""
    n_bins = x.shape[1] * LEVELS
    feature_bins = x + np.arange(x.shape[1]) * LEVELS
    weights = [np.repeat(values, x.shape[1]) for values in (gradients, hessians)]
    nodes, splits = np.zeros(len(x), int), []
    for level in range(depth):
        bins = (feature_bins + nodes[:, None] * n_bins).ravel()
        grad, hess = (
            np.bincount(bins, w, n_bins << level).reshape(-1, LEVELS).cumsum(axis=1)
            for w in weights
        )
        gains = grad**2 / (hess + _PENALTY) + (grad[:, -1:] - grad) ** 2 / (
            hess[:, -1:] - hess + _PENALTY
        )
        splits.append(gains.reshape(-1, n_bins).argmax(axis=1))
        features, thresholds = np.divmod(splits[-1][nodes], LEVELS)
        nodes = 2 * nodes + (x[np.arange(len(x)), features] > thresholds)
    steps = np.bincount(nodes, gradients, 1 << depth) / (
        np.bincount(nodes, hessians, 1 << depth) + _PENALTY
    )
    return Tree(*np.divmod(np.concatenate(splits), LEVELS), -learning_rate * steps)
