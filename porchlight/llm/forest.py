"""An isolation forest over points in the unit cube.

See Liu, Ting and Zhou, "Isolation Forest" (2008). A point is anomalous if few random splits are needed to
isolate it. This variant samples each split from the node's full bounding cell rather than from the range of its
points, so a tree also isolates values far from any training point, even for a feature that was constant.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_POINTS_PER_BATCH = 2048


@dataclass(frozen=True)
class IsolationForest:
    """All trees as flat node arrays, roots first. Siblings are adjacent, and each leaf points to itself."""

    trees: int
    max_depth: int
    feature: np.ndarray
    split: np.ndarray
    left_child: np.ndarray
    path_length: np.ndarray
    usual_length: float

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        trees: int = 100,
        points_per_tree: int = 256,
        max_depth: int = 16,
        seed: int = 0,
    ) -> IsolationForest:
        """Fit all trees level by level, each on its own random subsample of the points."""
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        points = points[
            np.concatenate(
                [
                    rng.choice(len(points), sample_size, replace=False)
                    for _ in range(trees)
                ]
            )
        ]
        node = np.repeat(np.arange(trees), sample_size)
        low = np.zeros((trees, points.shape[1]))
        high = np.ones((trees, points.shape[1]))
        levels, level_offset = [], 0
        for depth in range(max_depth + 1):
            nodes = np.arange(len(low))
            node_sizes = np.bincount(node, minlength=len(nodes))
            should_split = (node_sizes > 1) & (depth < max_depth)
            feature = rng.integers(points.shape[1], size=len(nodes))
            threshold = np.where(
                should_split,
                rng.uniform(low[nodes, feature], high[nodes, feature]),
                np.inf,
            )
            left = 2 * (np.cumsum(should_split) - 1)
            child = level_offset + np.where(should_split, len(nodes) + left, nodes)
            levels.append(
                (feature, threshold, child, depth + _average_path_length(node_sizes))
            )
            level_offset += len(nodes)
            points, node = points[should_split[node]], node[should_split[node]]
            node = left[node] + (
                points[np.arange(len(node)), feature[node]] > threshold[node]
            )
            low = np.repeat(low[should_split], 2, axis=0)
            high = np.repeat(high[should_split], 2, axis=0)
            high[left[should_split], feature[should_split]] = low[
                left[should_split] + 1, feature[should_split]
            ] = threshold[should_split]
        return cls(
            trees,
            max_depth,
            *map(np.concatenate, zip(*levels)),
            max(float(_average_path_length(sample_size)), 1.0),
        )

    def anomaly_scores(self, points: np.ndarray) -> np.ndarray:
        """Return scores from 0 to 1. A shorter mean root-to-leaf path gives a higher score."""
        batches = np.array_split(points, len(points) // _POINTS_PER_BATCH + 1)
        return 2.0 ** (
            -np.concatenate([self._mean_path_length(batch) for batch in batches])
            / self.usual_length
        )

    def _mean_path_length(self, points: np.ndarray) -> np.ndarray:
        node = np.tile(np.arange(self.trees), (len(points), 1))
        for _ in range(self.max_depth):
            node = self.left_child[node] + (
                np.take_along_axis(points, self.feature[node], axis=1)
                > self.split[node]
            )
        return self.path_length[node].mean(axis=1)


def _average_path_length(num_points: np.ndarray | int) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of `num_points` points."""
    num_others = np.maximum(np.subtract(num_points, 1), 1)
    return np.where(
        np.greater(num_points, 2),
        2 * (np.log(num_others) + np.euler_gamma - num_others / (num_others + 1)),
        num_points == 2,
    )
