"""Gradient-boosted trees for a yes-or-no label, small enough to score inside any task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Features are whole numbers below this, so each value is its own histogram bin.
N_FEATURE_BINS = 64


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees as rows of arrays. A row goes right at a node if `feature` exceeds `cut`."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 40,
        depth: int = 5,
        learning_rate: float = 0.3,
        penalty: float = 1.0,
    ) -> BoostedTrees:
        """Minimise the logistic loss by Newton steps, growing each tree level by level."""
        n_rows, n_features = features.shape
        feature, cut = np.zeros((2, n_trees, 2**depth - 1), np.int64)
        leaf = np.zeros((n_trees, 2**depth))
        log_odds = np.zeros(n_rows)
        bins = features + N_FEATURE_BINS * np.arange(n_features)

        def fit_of(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
            return slope**2 / (curvature + penalty)

        for tree in range(n_trees):
            predicted, node = _sigmoid(log_odds), np.zeros(n_rows, np.int64)
            derivatives = (labels - predicted, predicted * (1 - predicted))
            per_cell = np.repeat(derivatives, n_features, axis=1)
            for width in (2**level for level in range(depth)):
                shape = (width, n_features, N_FEATURE_BINS)
                cells = (bins + node[:, None] * n_features * N_FEATURE_BINS).ravel()
                sums = [
                    np.bincount(cells, weights, np.prod(shape)) for weights in per_cell
                ]
                left = np.reshape(sums, (2, *shape)).cumsum(axis=-1)
                gains = fit_of(*left) + fit_of(*(left[..., -1:] - left))
                chosen, value = np.divmod(
                    gains.reshape(width, -1).argmax(axis=1), N_FEATURE_BINS
                )
                level = slice(width - 1, 2 * width - 1)
                feature[tree, level], cut[tree, level] = chosen, value
                node = 2 * node + (
                    features[np.arange(n_rows), chosen[node]] > value[node]
                )
            slope, curvature = (np.bincount(node, d, 2**depth) for d in derivatives)
            leaf[tree] = learning_rate * slope / (curvature + penalty)
            log_odds += leaf[tree, node]
        return cls(feature, cut, leaf)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """The chance of a yes for each row."""
        n_trees, n_inner = self.feature.shape
        rows = np.arange(len(features))[:, None]
        trees = np.arange(n_trees)
        node = np.zeros((len(features), n_trees), np.int64)
        for _ in range(n_inner.bit_length()):
            is_right = features[rows, self.feature[trees, node]] > self.cut[trees, node]
            node = 2 * node + 1 + is_right
        return _sigmoid(self.leaf[trees, node - n_inner].sum(axis=1))
