"""Fixed-effects least squares (one intercept per group), computed in a single aggregation.

Centering every variable on its group mean eliminates the intercepts. The slopes are then solved from
the pooled within-group covariance matrix, whose size depends only on the number of features, not on
the number of rows or groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, covar_pop, lit

from porchlight.sizing import materialize_with_metrics

# Relative cutoff below which singular values of the feature correlation matrix are treated as zero.
_RANK_TOLERANCE = 1e-12

# Relative floating-point noise that merging partial aggregates can introduce in a constant column.
_ROUNDING_ERROR = 1e-13


@dataclass(frozen=True)
class GroupedFit:
    """Fitted slopes, with the `row_count` and `intercept` of each group.

    If the system is rank-deficient, `is_unique` is false and the slopes are the minimum-norm solution.
    """

    slopes: dict[str, float]
    groups: DataFrame
    row_count: int
    is_unique: bool


def fit_within_groups(
    df: DataFrame, by: Sequence[str], features: Sequence[str], target: str
) -> GroupedFit:
    """Regress `target` on `features` with one intercept per group. These columns must not contain nulls."""
    variables = [*features, target]
    pairs = list(combinations_with_replacement(variables, 2))
    moments = df.groupBy(*by).agg(
        count("*").alias("row_count"),
        *(avg(name).alias(name) for name in variables),
        array(*(covar_pop(left, right) * count("*") for left, right in pairs)).alias(
            "products"
        ),
    )
    pooled = array(
        *(
            coalesce(F.sum(col("products")[index]), lit(0.0))
            for index in range(len(pairs))
        )
    )
    magnitudes = array(*(coalesce(F.max(F.abs(name)), lit(0.0)) for name in features))
    moments, metrics = materialize_with_metrics(
        moments, products=pooled, magnitudes=magnitudes, rows=F.sum("row_count")
    )
    row_count = metrics["rows"] or 0

    scatter = np.zeros((len(variables), len(variables)))
    scatter[np.triu_indices_from(scatter)] = metrics["products"]
    scatter += np.triu(scatter, 1).T
    noise_floor = _ROUNDING_ERROR * np.array(metrics["magnitudes"]) * np.sqrt(row_count)
    solution, is_unique = _solve_normal_equations(
        scatter[:-1, :-1], scatter[:-1, -1], noise_floor
    )

    slopes = dict(zip(features, solution.tolist()))
    groups = moments.select(
        *by, "row_count", (col(target) - weighted_sum(slopes)).alias("intercept")
    )
    return GroupedFit(slopes, groups, row_count, is_unique)


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the named columns."""
    return sum((col(name) * weight for name, weight in weights.items()), lit(0.0))


def _solve_normal_equations(
    xtx: np.ndarray, xty: np.ndarray, noise_floor: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Solve the normal equations in correlation form, so the rank check is independent of feature scale.

    A feature whose spread is at or below its `noise_floor` is constant within groups and is scaled to zero.
    """
    spread = np.sqrt(np.diag(xtx))
    scale = np.divide(
        1.0, spread, out=np.zeros_like(spread), where=spread > noise_floor
    )
    scaled_slopes, _, rank, _ = np.linalg.lstsq(
        xtx * np.outer(scale, scale), xty * scale, rcond=_RANK_TOLERANCE
    )
    return scaled_slopes * scale, bool(rank == len(scale))
