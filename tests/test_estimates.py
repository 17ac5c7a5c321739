"""Tests for sketch error bounds and unbiased sampling."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest

from porchlight.operators import sketches
from porchlight.operators.frames import constant_table
from porchlight.scope import shift_month
from tests.support import PERIOD, collect_sorted_rows


@pytest.fixture(scope="module")
def many_sales(spark):
    """Generate enough synthetic sales to force sketch compaction, with up to two rows per listing key."""
    return spark.range(60_000, numPartitions=6).selectExpr(
        "if(id % 97 = 0, NULL, id DIV 2) AS listing_key",
        "CASE WHEN id % 1000 = 1 THEN 'Rare' WHEN id % 7 > 0 THEN 'Busy' END AS county_or_parish",
        "string(date_add('2024-01-01', int(pmod(hash(id), 900)))) AS close_date",
        "if(id % 50 = 0, 'n/a', string(pmod(hash(id, 1), 900000) - 1000)) AS close_price",
        "string(pmod(hash(id, 2), 3000)) AS living_area",
        "'500000' AS list_price",
        "string(NULL) AS original_list_price",
    )


def priced_rows(sales_df):
    return [
        row
        for row in sales_df.collect()
        if row.close_price.isdigit() and int(row.close_price) > 0
    ]


def within_ranks(estimate, values, lower_quantile, upper_quantile):
    sorted_values, count = sorted(values), len(values)
    min_rank = max(math.floor(lower_quantile * count), 1)
    max_rank = min(math.ceil(upper_quantile * count) + 1, count)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_percentile_estimates_are_within_rank_error_bound(many_sales):
    rows = priced_rows(many_sales)
    actual = sketches.ratio_percentiles(many_sales).collect()
    assert len(actual) == 3 * 2 * 5
    for county, feature, pct, count, estimate in actual:
        divisor_col = {"price_per_sqft": "living_area", "sale_to_list": "list_price"}[
            feature
        ]
        values = [
            int(row[3]) / int(row[divisor_col])
            for row in rows
            if row[1] == county and int(row[divisor_col])
        ]
        assert count == len(values)
        assert within_ranks(estimate, values, pct / 100 - 0.002, pct / 100 + 0.002)


def test_trailing_summary_merges_monthly_sketches(many_sales):
    rows = [tuple(row) for row in priced_rows(many_sales)]
    actual = sketches.trailing_summary(
        sketches.monthly_sketches(many_sales, PERIOD), PERIOD
    ).collect()
    assert Counter(row.county_or_parish for row in actual)["Busy"] == 30
    for county, month, count, median_price, distinct_sales in actual:
        start_month = f"{shift_month(date.fromisoformat(f'{month}-01'), -11):%Y-%m}"
        window_rows = [
            row
            for row in rows
            if row[1] == county and start_month <= row[2][:7] <= month
        ]
        assert count == len(window_rows)
        assert within_ranks(
            median_price, [int(row[3]) for row in window_rows], 0.48, 0.52
        )
        assert distinct_sales == pytest.approx(
            len({row[0] for row in window_rows} - {None}), rel=0.05, abs=2
        )


def test_cardinality_estimates_are_within_five_percent(many_sales):
    df = many_sales.selectExpr(
        "*",
        "elt(int(listing_key % 4) + 1, '', ' ', '5', '5.0') AS texts",
        "double('nan') AS constant",
    )
    values_by_column = dict(zip(df.columns, zip(*df.collect())))
    for name, non_null_count, estimate in sketches.column_cardinality(df).collect():
        values = [value for value in values_by_column.pop(name) if value is not None]
        assert non_null_count == len(values)
        assert estimate == pytest.approx(len(set(map(repr, values))), rel=0.05)
    assert not values_by_column


def test_finds_frequent_coordinates_in_high_cardinality_data(spark):
    points_df = spark.range(100_000, numPartitions=5).selectExpr(
        "CASE WHEN id % 1000 = 1 THEN '34.50' "
        "WHEN id % 3 = 0 THEN if(id % 2 = 0, '0', '-0') ELSE string(id) END AS latitude",
        "'-118' AS longitude",
    )
    assert collect_sorted_rows(sketches.frequent_coordinates(points_df)) == [
        (0, -118, 33_301, 100_000),
        (34.5, -118, 100, 100_000),
    ]


def create_district_sales_df(spark, listing_keys, district="D"):
    return constant_table(
        spark,
        [(key, district) for key in listing_keys],
        "listing_key int, district_name string",
    )
