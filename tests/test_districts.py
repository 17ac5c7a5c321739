"""Tests for the district spatial join, using exact point-in-polygon checks on whole polygons as the reference."""

from __future__ import annotations

import math
import random
from fractions import Fraction
from itertools import pairwise

import pytest

from porchlight.operators import districts
from tests.support import (
    district,
    get_physical_plan,
    record,
    recorded_stages,
    collect_sorted_rows,
    square,
)


def create_sales_at_points(tables, *points):
    """Create a DataFrame with one sale per (longitude, latitude) point, keyed by the point's index."""
    return tables.sold(
        *(record(key, longitude=x, latitude=y) for key, (x, y) in enumerate(points))
    )


def is_strictly_inside(rings, point):
    """Return whether the point is strictly inside the polygon, using northward ray casting in rational arithmetic."""
    x, y = map(Fraction, point)
    crossings = 0
    for start, end in (edge for ring in rings for edge in pairwise(ring)):
        (ax, ay), (bx, by) = (map(Fraction, vertex) for vertex in sorted((start, end)))
        if ax == bx == x and ay <= y <= by:
            return False
        if ax < bx and ax <= x <= bx:
            intersection_y = ay + (by - ay) * (x - ax) / (bx - ax)
            if intersection_y == y:
                return False
            crossings += x < bx and intersection_y > y
    return crossings % 2 == 1


def test_spatial_join_matches_exact_reference_for_irregular_polygons(
    tables, either_plan
):
    rng = random.Random(2)

    # Snapping to a 1/128-degree grid puts many points exactly on edges, vertices and cell boundaries.
    def snap_to_grid(x, y):
        return [round(x * 128) / 128, round(y * 128) / 128]

    def generate_star_ring(x, y, min_radius, max_radius):
        polar_coords = [
            (rng.uniform(min_radius, max_radius), 2 * math.pi * step / 24)
            for step in range(24)
        ]
        ring = [
            snap_to_grid(x + radius * math.cos(angle), y + radius * math.sin(angle))
            for radius, angle in polar_coords
        ]
        return [*ring, ring[0]][:: rng.choice([1, -1])]

    # The polygons straddle the south-west corner of the market's bounding box, outside which the grid is coarse.
    centres = [(rng.uniform(-124.0, -123.8), rng.uniform(32.5, 32.7)) for _ in range(4)]
    polygons = [
        [generate_star_ring(x, y, 0.06, 0.2), generate_star_ring(x, y, 0.01, 0.05)]
        for x, y in centres
    ]
    points = [
        snap_to_grid(rng.uniform(-124.15, -123.65), rng.uniform(32.35, 32.85))
        for _ in range(900)
    ]

    districts_df = tables.districts(
        *(district(position, rings) for position, rings in enumerate(polygons))
    )
    matched_df = districts.points_within(
        create_sales_at_points(tables, *points), districts_df
    ).dropna(subset="feature_pos")
    expected = [
        (key, position)
        for key, point in enumerate(points)
        for position, rings in enumerate(polygons)
        if is_strictly_inside(rings, point)
    ]
    assert len(expected) > 300
    assert collect_sorted_rows(matched_df, "listing_key", "feature_pos") == expected


def test_assign_district_excludes_boundaries_and_holes_and_prefers_lowest_position(
    tables,
):
    districts_df = tables.districts(
        district(7, [square(-120, 36, 1), square(-119.75, 36.25, 0.25)]),
        district(3, [square(-119.25, 36.75, 1)], [square(10, -50, 1)]),
        district(1, [square(-121, 35, 5)], district_type="High"),
    )
    cases = {
        (-119.9, 36.1): 7,
        (-119.1, 36.9): 3,
        (10.5, -49.5): 3,
        (-120, 36.5): None,
        (-119.5, 37): None,
        (-120, 36): None,
        (-119.6, 36.4): None,
        (-119.75, 36.4): None,
        (None, -49.5): None,
        (10.5, None): None,
    }
    assigned_df = districts.assign_district(
        create_sales_at_points(tables, *cases), districts_df
    )
    assert collect_sorted_rows(assigned_df, "listing_key", "feature_pos") == list(
        enumerate(cases.values())
    )


def test_assign_district_uses_broadcast_join_without_shuffle(tables):
    plan = get_physical_plan(
        districts.assign_district(
            create_sales_at_points(tables, (-120, 36)),
            tables.districts(district(1, [square(-120, 36, 0.1)])),
        )
    )
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_oversized_layer_is_not_broadcast(tables, large_input_plans):
    plan = get_physical_plan(
        districts.assign_district(
            create_sales_at_points(tables, (-120, 36)),
            tables.districts(district(1, [square(-120, 36, 0.1)])),
        )
    )
    assert "Broadcast" not in plan


def test_nearest_district_is_limited_to_two_kilometres(tables):
    districts_df = tables.districts(
        district(5, [square(-120, 36, 0.25)]), district(2, [square(-119.75, 36, 0.25)])
    )
    points = [
        (-119.75, 36.1),
        (-119.9, 35.99),
        (-119.9, 35.99),
        (-119.9, 35.98),
        (-119.9, 36.1),
    ]
    assert collect_sorted_rows(
        districts.nearest_district(
            create_sales_at_points(tables, *points), districts_df
        ).drop("district_name")
    ) == [
        (35.98, -119.9, 1, None, None),
        (35.99, -119.9, 2, 5, 1112),
        (36.1, -119.75, 1, 2, 0),
    ]


def test_dense_points_near_detailed_boundary_are_not_shuffled_per_edge(
    spark, tables, either_plan
):
    south_boundary = [[-120 + step / 20_000, 36] for step in range(401)]
    districts_df = tables.districts(
        district(
            1, [[*south_boundary, [-119.98, 36.02], [-120, 36.02], south_boundary[0]]]
        )
    )
    rng = random.Random(3)
    points = [
        (rng.uniform(-119.995, -119.985), rng.uniform(35.99, 35.999))
        for _ in range(3000)
    ]
    sales_df = create_sales_at_points(tables, *points)
    with recorded_stages(spark) as stages:
        actual = collect_sorted_rows(
            districts.nearest_district(sales_df, districts_df), "latitude", "distance_m"
        )

    metres_per_degree = 111_195
    assert actual == [
        (y, pytest.approx((36 - y) * metres_per_degree, abs=0.6))
        for y in sorted(y for _, y in points)
    ]
    assert sum(stage.bytes_shuffled for stage in stages) < 200 * len(points)
