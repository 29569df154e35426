"""Gradient-boosted trees for binary classification, with probability calibration.

The trees are oblivious, with one split per level, so scoring a batch takes a few array operations.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Each tree's split `features` and thresholds (`cuts`) by level, and leaf values (`leaves`)."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds of each row."""
        total = np.zeros(len(rows))
        for tree in zip(self.features, self.cuts, self.leaves):
            total += _predict_tree(rows, *tree)
        return total


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    *,
    depth: int = 6,
    learning_rate: float = 0.3,
    l2: float = 1.0,
    tolerance: float = 1e-4,
) -> BoostedTrees:
    """Fit trees by Newton boosting until the mean logistic loss improves by less than `tolerance`."""
    quantiles = np.linspace(0, 1, _BINS - 1)
    bin_edges = [
        np.unique(np.quantile(np.unique(column), quantiles, method="lower"))
        for column in rows.T
    ]
    binned = [
        np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)
    ]
    margins = np.zeros(len(rows))
    trees = []
    loss_reduction = np.inf
    while loss_reduction >= tolerance:
        probabilities = sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        leaf_indices, splits = np.zeros(len(rows), np.int64), []
        for level in range(depth):
            gains = [
                _split_gains(leaf_indices, bins, 2**level, gradients, hessians, l2)
                for bins in binned
            ]
            feature, split_bin = np.unravel_index(
                np.argmax(gains), (len(binned), _BINS)
            )
            splits.append(
                (
                    feature,
                    bin_edges[feature][min(split_bin, len(bin_edges[feature]) - 1)],
                )
            )
            leaf_indices |= (binned[feature] > split_bin).astype(np.int64) << level
        grad_sums, hess_sums = (
            np.bincount(leaf_indices, weights, 2**depth)
            for weights in (gradients, hessians)
        )
        leaf_values = -learning_rate * grad_sums / (hess_sums + l2)
        trees.append((*zip(*splits), leaf_values))
        loss_reduction = _logistic_loss(margins, labels) - _logistic_loss(
            margins + leaf_values[leaf_indices], labels
        )
        margins += leaf_values[leaf_indices]
    return BoostedTrees(*map(np.array, zip(*trees)))


def fit_platt(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds (Platt, 1999)."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-6:
        probabilities = sigmoid(design @ coefficients)
        hessian = (
            design.T * (probabilities * (1 - probabilities))
        ) @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - probabilities))
        while _logistic_loss(design @ (coefficients + step), targets) > _logistic_loss(
            design @ coefficients, targets
        ):
            step /= 2
        coefficients += step
    return float(coefficients[0]), float(coefficients[1])


def find_precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold in 0.50, 0.51, ..., 0.99 that reaches `precision` on held-out rows.

    Returns infinity if none does.
    """
    for threshold in np.arange(50, 100) / 100:
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            return float(threshold)
    return np.inf


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _predict_tree(rows, features, thresholds, leaf_values) -> np.ndarray:
    return leaf_values[
        (rows[:, features] > thresholds) @ (1 << np.arange(len(thresholds)))
    ]


def _split_gains(
    leaf_indices, bins, num_leaves: int, gradients, hessians, l2: float
) -> np.ndarray:
    """Return the gain, up to a constant, from splitting all leaves after each bin of one feature."""
    histogram_indices = leaf_indices * _BINS + bins
    left_grad, left_hess = (
        np.bincount(histogram_indices, weights, num_leaves * _BINS)
        .reshape(num_leaves, _BINS)
        .cumsum(axis=1)
        for weights in (gradients, hessians)
    )
    right_gain = (left_grad[:, -1:] - left_grad) ** 2 / (
        left_hess[:, -1:] - left_hess + l2
    )
    return (left_grad**2 / (left_hess + l2) + right_gain).sum(axis=0)


def _logistic_loss(margins: np.ndarray, targets: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, margins) - targets * margins))
