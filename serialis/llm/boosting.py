"""Histogram-based gradient-boosted trees, stored as flat arrays."""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 64
_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 2


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per row; the children of node ``n`` are ``2n + 1`` and ``2n + 2``.

    A sample goes to the right child if its feature value exceeds the node's threshold. Nodes that
    do not split have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorized over samples and trees at each level."""
        num_trees, num_internal_nodes = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.base + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute a feature's upper bin edges, each midway between two observed values.

    Half are quantile-based and half are evenly spaced, so that sparse tails are also covered.
    """
    distinct = np.unique(values)
    grid = np.linspace(0, 1, _NUM_BINS // 2, endpoint=False)
    candidate_edges = np.append(
        np.quantile(values, grid), distinct[0] + grid[1:] * np.ptp(distinct)
    )
    lower_indices = np.unique(np.searchsorted(distinct, candidate_edges, "right") - 1)
    edges = (
        distinct[lower_indices] + np.append(distinct, np.inf)[lower_indices + 1]
    ) / 2
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histograms = [
        [
            np.bincount(flat_bins, weights, num_nodes * _NUM_BINS)
            for weights in (gradient, hessian, None)
        ]
        for flat_bins in nodes * _NUM_BINS + bins
    ]
    left = (
        np.reshape(histograms, (len(bins), 3, num_nodes, _NUM_BINS))
        .transpose(1, 2, 0, 3)
        .cumsum(3)
    )
    parent = left[..., -1:]
    right = parent - left
    scores = [
        stats[0] ** 2 / (stats[1] + _L2_PENALTY) for stats in (left, right, parent)
    ]
    gains = (scores[0] + scores[1] - scores[2]) * (
        np.minimum(left[2], right[2]) >= _MIN_LEAF_ROWS
    )
    features = gains.max(axis=2).argmax(axis=1)
    gains = gains[np.arange(num_nodes), features]
    # Empty bins produce consecutive splits with equal gain; pick the middle for the widest margin.
    first = gains.argmax(axis=1)
    last = _NUM_BINS - 1 - gains[:, ::-1].argmax(axis=1)
    middle = (first + last) // 2
    split_bins = np.where(
        gains[np.arange(num_nodes), middle] == gains.max(axis=1), middle, first
    )
    return features, np.where(gains.max(axis=1) > 1e-9, split_bins, _NUM_BINS - 1)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float,
) -> BoostedTrees:
    """Fit trees to binary labels using Newton steps on the logistic loss.

    Each tree uses a seeded random half of the features, so that no single feature dominates.
    """
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = (trees if len(samples) else 0, 2**depth - 1)
    leaves = np.zeros((shape[0], 2**depth))
    model = BoostedTrees(
        base_margin, np.zeros(shape, np.intp), np.full(shape, np.inf), leaves
    )
    if not len(samples):
        return model

    edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T)], np.uint8
    )
    margins = np.full(len(samples), base_margin)
    rng = np.random.default_rng(0)
    for tree in range(trees):
        sampled_features = np.sort(rng.permutation(len(bins))[: (len(bins) + 2) // 2])
        sampled_bins = bins[sampled_features]
        predictions = _sigmoid(margins)
        gradient, hessian = labels - predictions, predictions * (1 - predictions)
        nodes = np.zeros(len(samples), np.intp)
        for num_nodes in 2 ** np.arange(depth):
            features, split_bins = _find_best_splits(
                sampled_bins, nodes, num_nodes, gradient, hessian
            )
            model.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = sampled_features[
                features
            ]
            model.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                sampled_features[features], split_bins
            ]
            goes_right = (
                sampled_bins[features[nodes], np.arange(len(samples))]
                > split_bins[nodes]
            )
            nodes = 2 * nodes + goes_right
        gradient_sums, hessian_sums = (
            np.bincount(nodes, weights, 2**depth) for weights in (gradient, hessian)
        )
        leaves[tree] = learning_rate * gradient_sums / (hessian_sums + _L2_PENALTY)
        margins += leaves[tree, nodes]
    return model
