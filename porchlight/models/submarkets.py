"""Cluster sales into submarkets by location and price, using k-means with deterministic initialization.

The initial clusters are the eight combinations of north/south, east/west and high/low price. Lloyd
iterations can only improve on them, and no random seed is needed. Most iterations run on a coarse,
fixed-size histogram of the features, so the full sales data is scanned only a few times.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    ceil,
    col,
    count,
    count_if,
    element_at,
    expr,
    lit,
    ln,
    stddev_pop,
)

from porchlight.functions.columns import alias_columns
from porchlight.functions.numeric import clamp
from porchlight.operators.cleaning import (
    filter_in_bounds,
    filter_positive,
    select_typed,
)
from porchlight.operators.features import with_price_per_sqft
from porchlight.operators.frames import with_columns_once
from porchlight.schema import COORDINATE_COLUMNS
from porchlight.scope import CALIFORNIA, BoundingBox
from porchlight.sizing import materialize_with_metrics

_AXES = ("north", "east", "dear")

# The histogram has 8 bins per standard deviation and spans 3 on each side of the mean: at most 49^3 cells.
_BINS_PER_DEVIATION = 8
_OUTERMOST_BIN = 24

Centres = dict[int, list[float]]


def cluster_submarkets(
    sold: DataFrame, tolerance: float = 0.01, bounds: BoundingBox = CALIFORNIA
) -> DataFrame:
    """Assign a `submarket` (0 to 7) to each sale with valid coordinates, price and living area.

    Iteration stops when the fraction of sales closer to another submarket's centroid than to their
    own is at most `tolerance`.
    """
    sales = select_typed(
        sold, "listing_key", *COORDINATE_COLUMNS, "close_price", "living_area"
    )
    sales = with_price_per_sqft(
        filter_in_bounds(filter_positive(sales, "close_price", "living_area"), bounds)
    )
    output_columns = ("listing_key", *COORDINATE_COLUMNS, "price_per_sqft")
    points = _standardise_features(sales.select(*output_columns))

    assignment = _nearest(_centres_from_histogram(points))
    centroids, _ = _run_lloyd_step(points, assignment, assignment)
    while True:
        next_assignment = _nearest(centroids)
        centroids, reassigned_fraction = _run_lloyd_step(
            points, next_assignment, assignment
        )
        if reassigned_fraction <= tolerance:
            return points.select(*output_columns, assignment.alias("submarket"))
        assignment = next_assignment


def _standardise_features(sales: DataFrame) -> DataFrame:
    """Materialize the sales for repeated scans and add features scaled to zero mean and unit variance."""
    features = dict(
        zip(_AXES, (col("latitude"), col("longitude"), ln("price_per_sqft")))
    )
    materialized, moments = materialize_with_metrics(
        sales,
        **{
            axis: array(avg(value), stddev_pop(value))
            for axis, value in features.items()
        },
    )
    return materialized.withColumns(
        {
            axis: (features[axis] - mean) / stddev if stddev else lit(0.0)
            for axis, (mean, stddev) in moments.items()
        }
    )


def _centres_from_histogram(points: DataFrame) -> Centres:
    """Run Lloyd's algorithm to convergence on histogram cells, weighted by their point counts."""
    bins = [
        clamp(ceil(col(axis) * _BINS_PER_DEVIATION), -_OUTERMOST_BIN, _OUTERMOST_BIN)
        for axis in _AXES
    ]
    cells = (
        points.groupBy(*bins)
        .agg(*alias_columns(size=count("*"), mean=array(*map(avg, _AXES))))
        .collect()
    )
    if not cells:
        return {}
    sizes = np.array([cell["size"] for cell in cells])
    means = np.array([cell["mean"] for cell in cells])
    labels, best_cost = (means > 0) @ 2 ** np.arange(len(_AXES)), np.inf
    while True:
        cluster_ids = np.unique(labels)
        centroids = np.array(
            [
                np.average(means[labels == n], axis=0, weights=sizes[labels == n])
                for n in cluster_ids
            ]
        )
        distances = np.square(means[:, np.newaxis] - centroids).sum(axis=2)
        cell_costs = sizes * distances.min(axis=1)
        if not cell_costs.sum() < best_cost:
            return dict(zip(cluster_ids.tolist(), centroids.tolist()))
        labels, best_cost = cluster_ids[distances.argmin(axis=1)], cell_costs.sum()
        # Reinitialize empty clusters from the highest-cost cells.
        empty_clusters = np.setdiff1d(np.arange(2 ** len(_AXES)), labels)[
            : np.count_nonzero(cell_costs)
        ]
        labels[np.argsort(-cell_costs)[: len(empty_clusters)]] = empty_clusters


def _run_lloyd_step(
    points: DataFrame, assignment: Column, previous_assignment: Column
) -> tuple[Centres, float]:
    """Return the centroid of each cluster (at most eight) and the fraction of points that were reassigned."""
    clusters = (
        with_columns_once(
            points, {"group": assignment, "previous": previous_assignment}
        )
        .groupBy("group")
        .agg(
            *alias_columns(
                centre=array(*map(avg, _AXES)),
                points=count("*"),
                moved=count_if(col("group") != col("previous")),
            )
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in clusters) / max(
        sum(row.points for row in clusters), 1
    )
    return {row.group: row.centre for row in clusters}, reassigned_fraction


def _nearest(centroids: Centres) -> Column:
    """Return the cluster ID of the nearest centroid, breaking ties by lowest ID."""
    if not centroids:
        return lit(0)
    cluster_ids = sorted(centroids)
    distance_exprs = (
        " + ".join(
            f"pow({axis} - {coord:.17e}, 2)" for axis, coord in zip(_AXES, centroids[n])
        )
        for n in cluster_ids
    )
    distances = expr(f"array({', '.join(distance_exprs)})")
    return element_at(
        lit(cluster_ids), array_position(distances, array_min(distances)).cast("int")
    )
