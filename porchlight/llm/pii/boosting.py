"""Gradient-boosted trees with logistic loss, evaluated as a single Spark SQL expression.

See Friedman, "Greedy Function Approximation" (2001); leaf values are computed with a Newton step. Features are
small integers, so Spark first aggregates the examples into label counts per distinct feature combination.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, exp, expr

_RIDGE = 1.0
_MIN_GAIN = 0.05


@dataclass(frozen=True)
class Split:
    """A decision node: rows with `feature <= limit` go to `low`, the rest to `high`. A numeric child is a leaf."""

    feature: str
    limit: int
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        num_trees: int = 40,
        max_depth: int = 4,
        learning_rate: float = 0.5,
    ) -> BoostedTrees:
        """Fit the trees to the boolean `label` column.

        The aggregated examples are collected to the driver, so their number must be bounded.
        """
        rows = examples.groupBy(*features).agg(count_if("label"), count("*")).collect()
        table = np.array(sorted(rows), np.int64).reshape(-1, len(features) + 2)
        feature_values = dict(zip(features, table.T))
        positives = table[:, -2]
        totals = table[:, -1]
        margins, fitted_trees = np.zeros(len(table)), []
        for _ in range(num_trees):
            probability = 1 / (1 + np.exp(-margins))
            builder = _TreeBuilder(
                feature_values,
                positives - totals * probability,
                totals * probability * (1 - probability),
                learning_rate,
            )
            fitted_trees.append(builder.grow(np.arange(len(table)), max_depth, margins))
        return cls(tuple(fitted_trees))

    @classmethod
    def from_json(cls, text: str) -> BoostedTrees:
        return cls(tuple(json.loads(text, object_hook=lambda fields: Split(**fields))))

    def to_json(self) -> str:
        return json.dumps(self.trees, default=asdict)

    def probability(self) -> Column:
        return 1 / (1 + exp(-expr(" + ".join(map(_as_sql, self.trees)))))


@dataclass(frozen=True)
class _TreeBuilder:
    values: dict[str, np.ndarray]
    gradient: np.ndarray
    curvature: np.ndarray
    step: float

    def grow(
        self, rows: np.ndarray, max_depth: int, margins: np.ndarray
    ) -> Split | float:
        """Build a tree for the given row indices and add its leaf values to `margins` in place."""
        candidate_splits = (
            self._best_limit(rows, feature)
            for feature in self.values
            if max_depth and len(rows)
        )
        gain, feature, threshold = max(candidate_splits, default=(0, "", 0))
        if gain < _MIN_GAIN:
            leaf_value = float(
                self.step
                * self.gradient[rows].sum()
                / (self.curvature[rows].sum() + _RIDGE)
            )
            margins[rows] += leaf_value
            return leaf_value
        low_mask = self.values[feature][rows] <= threshold
        return Split(
            feature,
            threshold,
            *(
                self.grow(child_rows, max_depth - 1, margins)
                for child_rows in (rows[low_mask], rows[~low_mask])
            ),
        )

    def _best_limit(self, rows: np.ndarray, feature: str) -> tuple[float, str, int]:
        values = self.values[feature][rows]
        cum_grad, cum_hess = (
            np.bincount(values, derivative[rows]).cumsum()
            for derivative in (self.gradient, self.curvature)
        )
        split_scores = cum_grad**2 / (cum_hess + _RIDGE) + (
            cum_grad[-1] - cum_grad
        ) ** 2 / (cum_hess[-1] - cum_hess + _RIDGE)
        return (
            split_scores.max() - split_scores[-1],
            feature,
            int(split_scores.argmax()),
        )


def _as_sql(tree: Split | float) -> str:
    if isinstance(tree, Split):
        return f"if({tree.feature} <= {tree.limit}, {_as_sql(tree.low)}, {_as_sql(tree.high)})"
    return f"{tree:.6f}D"
