"""An isolation forest (Liu, Ting and Zhou, 2008) trained on inliers only."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def _average_path_length(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of `n_points`."""
    if n_points <= 2:
        return max(n_points - 1, 0)
    return 2 * (math.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points


@dataclass(frozen=True)
class IsolationForest:
    """An array-backed forest with one tree per row; node `i` has children `2i + 1` and `2i + 2`.

    Each node splits `feature` at `cut`, drawn between the `low` and `high` of its training points,
    and adds `steps` to the path length. An out-of-range point could have been isolated by that
    split had it been in the training set. Path lengths are discounted by that probability, so
    anomalies are detected even in features that are constant in the training data. Distances well
    below `resolution` have little effect.
    """

    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    steps: np.ndarray
    usual_path: float
    resolution: float

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        n_trees: int = 128,
        max_samples: int = 256,
        resolution: float = 0.05,
        seed: int = 0,
    ) -> IsolationForest:
        """Fit each tree on up to `max_samples` rows of `points`, which must not be empty."""
        rng = np.random.default_rng(seed)
        max_depth = max(math.ceil(math.log2(max_samples)), 1)
        shape = (n_trees, 2 ** (max_depth + 1) - 1)
        feature = np.zeros(shape, np.int16)
        threshold = np.full(shape, np.inf)
        steps = np.zeros(shape)
        low = np.full(shape, -np.inf)
        high = np.full(shape, np.inf)
        total_path_length = 0.0
        for tree in range(n_trees):
            sample = rng.choice(points, min(max_samples, len(points)), replace=False)
            stack = [(0, sample)]
            while stack:
                node, node_points = stack.pop()
                idx = tree, node
                if node >= 2**max_depth - 1 or (node and len(node_points) < 2):
                    steps[idx] = _average_path_length(len(node_points))
                else:
                    feature[idx], steps[idx] = rng.integers(points.shape[1]), 1
                    values = node_points[:, feature[idx]]
                    low[idx], high[idx] = values.min(), values.max()
                    threshold[idx] = low[idx] + rng.random() * (high[idx] - low[idx])
                    if low[idx] == high[idx]:
                        threshold[idx] = np.inf
                    is_right = values > threshold[idx]
                    stack += [
                        (2 * node + 1, node_points[~is_right]),
                        (2 * node + 2, node_points[is_right]),
                    ]
                total_path_length += steps[idx] * len(node_points) / len(sample)
        return cls(
            feature,
            threshold,
            low,
            high,
            steps,
            total_path_length / n_trees,
            resolution,
        )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: about 0.5 for inliers, up to 1 for points isolated immediately."""
        rows = np.arange(len(points))
        path_lengths = np.zeros(len(points))
        trees = zip(self.feature, self.cut, self.low, self.high, self.steps)
        for feature, threshold, low, high, steps in trees:
            node = np.zeros(len(points), np.int64)
            survival_prob = np.ones(len(points))
            for _ in range(len(steps).bit_length()):
                path_lengths += survival_prob * steps[node]
                values = points[rows, feature[node]]
                lower = low[node]
                upper = high[node]
                distance = np.maximum(np.maximum(lower - values, values - upper), 0)
                survival_prob *= 1 - distance / (
                    distance + upper - lower + self.resolution
                )
                node = 2 * node + 1 + (values > threshold[node])
        return 2 ** (-path_lengths / len(self.steps) / self.usual_path)
