"""Gradient-boosted trees for a yes-or-no label, small enough to be applied inside a task.

The trees are oblivious: all nodes of a level ask the same question, so scoring is a few comparisons of whole columns.
"""

from typing import NamedTuple

import numpy as np

_MAX_BINS = 32
_L2_REGULARIZATION = 1.0


class BoostedTrees(NamedTuple):
    """For each tree, the ``columns`` and ``cuts`` of its levels, and the values of its ``leaves``."""

    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        reached = (features[:, self.columns] > self.cuts) @ 2 ** np.arange(
            self.columns.shape[1]
        )[::-1]
        return self.leaves[np.arange(len(self.leaves)), reached].sum(axis=1)


class Calibration(NamedTuple):
    """Turns margins into probabilities (Platt, 1999)."""

    slope: float
    intercept: float

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    rate: float = 0.3,
) -> BoostedTrees:
    """Minimise the logistic loss by Newton steps, choosing each level's question from histograms of the gradients."""
    edges = [
        np.unique(np.quantile(column, np.arange(_MAX_BINS) / _MAX_BINS, method="lower"))
        for column in features.T
    ]
    binned = [np.searchsorted(cuts, column) for cuts, column in zip(edges, features.T)]
    model = BoostedTrees(
        np.zeros((trees, depth), int),
        np.zeros((trees, depth)),
        np.zeros((trees, 2**depth)),
    )
    margins = np.zeros(len(labels))
    for tree in range(trees):
        probabilities = sigmoid(margins)
        residuals, curvatures = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(labels), int)
        for level in range(depth):
            gains = [
                _compute_split_gains(nodes, bins, len(cuts), residuals, curvatures)
                for bins, cuts in zip(binned, edges)
            ]
            column = int(np.argmax([gain.max() for gain in gains]))
            cut = int(gains[column].argmax())
            model.columns[tree, level], model.cuts[tree, level] = (
                column,
                edges[column][cut],
            )
            nodes = 2 * nodes + (binned[column] > cut)
        pull, weight = (
            np.bincount(nodes, values, 2**depth) for values in (residuals, curvatures)
        )
        model.leaves[tree] = rate * pull / (weight + _L2_REGULARIZATION)
        margins += model.leaves[tree, nodes]
    return model


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit on rows that the trees have not seen. Softened labels keep the slope finite if they are separable."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(inputs @ weights)
        curvature = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        weights += np.linalg.solve(curvature, inputs.T @ (targets - probabilities))
    return Calibration(*weights.tolist())


def threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """The lowest threshold from 0.5 up that selects rows with that ``precision``, or infinity if none does."""
    for threshold in np.linspace(0.5, 0.99, 50):
        selected = labels[probabilities >= threshold]
        if len(selected) and selected.mean() >= precision:
            return float(threshold)
    return np.inf


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _compute_split_gains(
    nodes: np.ndarray,
    bins: np.ndarray,
    cuts: int,
    residuals: np.ndarray,
    curvatures: np.ndarray,
) -> np.ndarray:
    """For each cut of one column, how much splitting all nodes there would lower the loss, up to a constant."""
    cells = nodes * (cuts + 1) + bins
    size = (nodes.max() + 1) * (cuts + 1)
    pull, weight = (
        np.bincount(cells, part, size).reshape(-1, cuts + 1).cumsum(1)
        for part in (residuals, curvatures)
    )
    below = pull**2 / (weight + _L2_REGULARIZATION)
    above = (pull[:, -1:] - pull) ** 2 / (weight[:, -1:] - weight + _L2_REGULARIZATION)
    return (below + above).sum(axis=0)[:-1]
