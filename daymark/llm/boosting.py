"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    # Fraction of features sampled per tree, so the model doesn't rely on a single feature.
    feature_share: float = 0.25
    seed: int = 0
    # L2 regularization of leaf values and minimum split criteria limit overfitting to label noise.
    penalty: float = 1.0
    min_gain: float = 0.1
    min_leaf_weight: float = 0.1


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array. Node i has children 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the node's threshold, which is infinite for
    nodes that don't split. All paths therefore have the same length, so traversal is vectorized
    across samples and trees.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray
    base_log_odds: float

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        settings: BoostingSettings = BoostingSettings(),
    ) -> "BoostedTrees":
        """Minimize logistic loss with Newton steps. A model fitted on no rows predicts 0.5."""
        num_leaves = 1 << settings.depth
        model = cls(
            np.zeros((settings.trees, num_leaves - 1), np.intp),
            np.full((settings.trees, num_leaves - 1), np.inf),
            np.zeros((settings.trees, num_leaves)),
            float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        )
        if not len(rows):
            return model
        edges = np.array([_bin_edges(column, settings.bins) for column in rows.T])
        binned = np.array(
            [
                np.searchsorted(col_edges, column)
                for col_edges, column in zip(edges, rows.T)
            ]
        )
        log_odds = np.full(len(rows), model.base_log_odds)
        row_indices = np.arange(len(rows))
        rng = np.random.default_rng(settings.seed)
        # Sample at least as many features as levels so that a tree can learn feature interactions.
        features_per_tree = max(
            math.ceil(settings.feature_share * len(edges)), settings.depth
        )
        for tree in range(settings.trees):
            sampled_features = rng.permutation(len(edges))[:features_per_tree]
            sampled_bins = binned[sampled_features]
            probs = _sigmoid(log_odds)
            gradient = labels - probs
            hessian = probs * (1 - probs)
            node = np.zeros(len(rows), np.intp)
            for width in 1 << np.arange(settings.depth):
                best_index, split_bin = _find_best_splits(
                    sampled_bins, node, width, gradient, hessian, settings
                )
                feature = sampled_features[best_index]
                model.features[tree, width - 1 : 2 * width - 1] = feature
                model.thresholds[tree, width - 1 : 2 * width - 1] = edges[
                    feature, split_bin
                ]
                node = 2 * node + (binned[feature[node], row_indices] > split_bin[node])
            grad_sum = np.bincount(node, gradient, num_leaves)
            hess_sum = np.bincount(node, hessian, num_leaves)
            model.leaf_values[tree] = (
                settings.learning_rate * grad_sum / (hess_sum + settings.penalty)
            )
            log_odds += model.leaf_values[tree, node]
        return model

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(rows), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(rows, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(
            self.base_log_odds
            + self.leaf_values[tree, node - num_internal_nodes].sum(axis=1)
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges, midway between each quantile and the next value, padded with inf."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.unique(
        np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    )
    edges = (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2
    return np.pad(edges, (0, num_bins - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    width: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and bin for each node in a tree level.

    Bins up to and including the split bin go left. If a node doesn't split, all bins go left.
    """
    hist_indices = binned + node * settings.bins

    def compute_left_sums(values: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(indices, values, width * settings.bins)
                for indices in hist_indices
            ]
        )
        return (
            histograms.reshape(len(hist_indices), width, -1)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    def score_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + settings.penalty)

    left_grad = compute_left_sums(gradient)
    left_hess = compute_left_sums(hessian)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gain = score_leaf(left_grad, left_hess) + score_leaf(
        total_grad - left_grad, total_hess - left_hess
    )
    gain -= score_leaf(total_grad, total_hess)
    gain[np.minimum(left_hess, total_hess - left_hess) < settings.min_leaf_weight] = (
        -np.inf
    )
    gain = gain.reshape(width, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), settings.bins)
    return feature, np.where(
        gain.max(axis=1) > settings.min_gain, split_bin, settings.bins - 1
    )
